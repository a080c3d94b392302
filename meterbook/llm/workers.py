"""Utilities for running this package's vectorized code in Spark tasks, on batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from meterbook.files import Folder
from meterbook.runtime import new_scratch_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, once per application, so they can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, new_scratch_dir(spark, "code"))
        name = f"{_PACKAGE_DIR.name}-tasks.zip"
        folder.create(name, zip_buffer.getvalue())
        sc.addPyFile(folder / name)
        _shipped_app_ids.add(sc.applicationId)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int,
    column: Column | None = None,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``column`` (default: sanitized text) in batches of about ``batch_bytes``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk])
            for texts in batches
            for chunk in slices_by_bytes(texts, batch_bytes)
        )

    ship_package(spark)
    return arrow_udf(apply, return_type)(sanitized_text() if column is None else column)


def slices_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes, releasing unused Arrow memory to the OS after each one."""
    for chunk in slices_by_weight(np.diff(flat_bytes(values)[1]), limit):
        yield chunk
        pa.default_memory_pool().release_unused()


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is at most ``limit``."""
    return equal_value_slices((np.cumsum(weights) - weights) // limit)


def equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal ``values``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
        )
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the number of parts per item, return each part's item index and its position within that item."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(counts)[item_indices],
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
