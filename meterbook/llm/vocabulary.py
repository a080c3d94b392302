"""Broadcast tokenizer files to executors and encode each distinct word in a batch only once."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from meterbook.llm.workers import binary_array, flat_bytes

# Token IDs are packed into binary values as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
_WORDS_PER_BATCH = 20_000


def tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file (about 1-2 MB) so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_by_words(
    texts: pa.Array, encode: Callable[[Iterator[list[str]]], pa.Array]
) -> pa.Array:
    """Return each text's token IDs by applying ``encode`` to the distinct words and reassembling the results.

    Words are passed to ``encode`` in batches because they take ten times as much memory as Python objects.
    """
    words, word_offsets = _split_into_words(texts)
    distinct_words = words.dictionary.cast(pa.string())
    batch_starts = range(0, len(distinct_words) + 1, _WORDS_PER_BATCH)
    encoded = encode(
        distinct_words[start : start + _WORDS_PER_BATCH].to_pylist()
        for start in batch_starts
    )
    return concatenate_groups(encoded.take(words.indices), word_offsets)


def concatenate_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate consecutive ``values`` into one binary value per group delimited by ``group_offsets``."""
    data, offsets = flat_bytes(values)
    return binary_array(data, offsets[group_offsets])


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, dictionary-encoded, and the index of each text's first word.

    Texts are split before each space that is adjacent to a printable ASCII character. Tokenizers that split
    on whitespace, or attach a space to the following word, never produce a token across such a boundary.
    """
    data, offsets = flat_bytes(texts)
    is_printable = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append(
        (data == 0x20) & (is_printable[:-2] | is_printable[2:]), True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = binary_array(data, boundaries).dictionary_encode()
    return words, np.searchsorted(boundaries, offsets)
