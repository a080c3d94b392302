"""Pack tokenized documents into training sequences with little padding.

Spark counts chunks by length, `packing_plan` turns that histogram into patterns, and the n-th chunk of
each length is assigned to the n-th pattern slot for that length. A document is split only if it is
longer than the window, or if too few other documents could fill the remaining space.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from meterbook.llm.frames import with_group_index, unique_column_name
from meterbook.llm.packing_plan import Pattern, resolve_exact_patterns, plan_layout
from meterbook.llm.vocabulary import ID, encode_by_words, broadcast_file
from meterbook.llm.word_vocabulary import WordEncoder, parse_tokenizer_config
from meterbook.llm.workers import (
    binary_array,
    enumerate_parts,
    flat_bytes,
    sizes_to_offsets,
    ship_package,
    slices_by_bytes,
    sanitized_text,
)
from meterbook.runtime import stage

# Round lengths up into this many buckets for the least-squares step only, to keep that problem small.
LENGTH_BUCKETS = 256
_BATCH_BYTES = 6 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    max_padding: float | None = 0.02,
    convert_ids: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Split documents with `chunk_documents` and assign the chunks to sequences with `pack_chunks`."""
    chunks_df = chunk_documents(docs, tokenizer_path, end_id=end_id, window=window)
    return pack_chunks(
        chunks_df, window, max_padding=max_padding, convert_ids=convert_ids
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into ``window``-token chunks; the last may be shorter.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the chunk's ``ids`` as little-endian unsigned 32-bit
    integers. Null or empty text yields only ``end_id``. Each row is treated as a separate document regardless of
    its ``doc_id``, and other columns are ignored.
    Texts are never truncated. Empty input returns an empty DataFrame.
    """
    ship_package(docs.sparkSession)
    tokenizer_bc = broadcast_file(docs.sparkSession, tokenizer_path)
    parse_tokenizer_config(tokenizer_bc.value)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], _BATCH_BYTES):
                ids = encode_by_words(
                    batch["text"][row_slice], _get_word_encoder(tokenizer_bc.value)
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], ids, end_id, window
                )

    texts_df = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks_df: DataFrame,
    window: int = 2048,
    depth: int = 3,
    *,
    max_padding: float | None = None,
    convert_ids: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Chunks are not split unless ``max_padding`` is set and the padding ratio would exceed it. In that case, chunks
    whose lengths cause the excess are split further, along with their ``ids`` if present. ``convert_ids`` maps
    the final ``ids`` to a smaller value, such as a checksum, before the shuffle.

    No sequence exceeds ``window``, and a length outside 1 to ``window`` raises ``ValueError``. Chunks are computed
    once and staged in the shared directory. Assignments do not depend on input partitioning, duplicate chunks
    each get their own slot, and existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    chunks_df = stage(chunks_df.drop("sequence_id", "offset"), "pieces")
    num_buckets = min(window, LENGTH_BUCKETS)
    length = col("length")
    counts = dict(
        chunks_df.groupBy(when(length.between(1, window), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length between 1 and {window}"
        )
    layout = plan_layout(counts, window, num_buckets, depth, max_padding)
    patterns = resolve_exact_patterns(counts, layout, window, num_buckets, depth)

    row_id_col = unique_column_name(chunks_df, "address")
    file_metadata = chunks_df.metadataColumn("_metadata")
    chunks_df = chunks_df.withColumn(
        row_id_col,
        concat_ws(":", file_metadata["file_name"], file_metadata["row_index"]),
    )
    chunks_df = _split_chunks(chunks_df, layout.parts).withColumn(
        row_id_col, concat_ws(":", row_id_col, "start")
    )
    if convert_ids:
        chunks_df = chunks_df.withColumn("ids", convert_ids(col("ids")))

    # Compute assignments on a narrow projection so that all other columns are shuffled only once.
    keys_df = chunks_df.select(row_id_col, "doc_id", "start", "length")
    # Safe to broadcast: the window size bounds the number of patterns, and therefore this table.
    slots_df = broadcast(
        chunks_df.sparkSession.createDataFrame(_build_slot_table(patterns))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("length"), "rank")
    assignments_df = (
        with_group_index(
            keys_df,
            "rank",
            "length",
            ["doc_id", "start"],
            sum(counts.values()),
            [row_id_col],
        )
        .join(slots_df, "length")
        .filter("rank >= first_rank AND rank < first_rank + places")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) % repeats")
        )
        .select(
            row_id_col,
            "sequence_id",
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )
    return chunks_df.join(assignments_df.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(
    packed_df: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return one row per packed sequence with its ``ids`` (padded to ``window``), ``doc_ids`` and ``lengths``."""
    chunks = col("pieces")
    ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            rpad(ids, window * ID.itemsize, lit(np.array(pad_id, ID).tobytes())).alias(
                "ids"
            ),
            chunks["doc_id"].alias("doc_ids"),
            chunks["length"].alias("lengths"),
        )
    )


@lru_cache(maxsize=1)
def _get_word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, window: int
) -> pa.RecordBatch:
    data, offsets = flat_bytes(encoded)
    ids = np.insert(data.view(ID), offsets[1:] // ID.itemsize, end_id)
    doc_tokens = np.diff(offsets) // ID.itemsize + 1
    doc_idx, chunk_idx = enumerate_parts(-(-doc_tokens // window))
    lengths = np.minimum(doc_tokens[doc_idx] - chunk_idx * window, window)
    columns = [
        doc_ids.take(doc_idx),
        chunk_idx * window,
        lengths,
        doc_tokens[doc_idx],
        binary_array(ids, sizes_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def _split_chunks(
    chunks_df: DataFrame, parts: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Split each chunk into the ``parts`` for its length. The window size bounds the broadcast lookup table."""
    splits = [
        ((original_length, offset, length),)
        for original_length, lengths in parts.items()
        for offset, length in zip(accumulate(lengths, initial=0), lengths)
        if length < original_length
    ]
    if not splits:
        return chunks_df
    name = unique_column_name(chunks_df, "cut")
    splits_df = chunks_df.sparkSession.createDataFrame(
        splits, f"{name} struct<whole: int, skipped: int, length: int>"
    )
    split = col(name)
    offset = coalesce(split["skipped"], lit(0))
    length = coalesce(split["length"], "length")
    updates = {"start": col("start") + offset, "length": length}
    if "ids" in chunks_df.columns:
        updates["ids"] = substring(
            "ids", offset * ID.itemsize + 1, length.cast("int") * ID.itemsize
        )
    return (
        chunks_df.join(broadcast(splits_df), col("length") == split["whole"], "left")
        .withColumns(updates)
        .drop(name)
    )


def _build_slot_table(patterns: Sequence[Pattern]) -> pa.Table:
    """Build a table mapping chunk rank ranges to sequence id ranges, with one row per pattern and length."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for lengths, repeats in patterns:
        for length, count in Counter(lengths).items():
            rows.append(
                (length, next_rank[length], count * repeats, next_sequence, repeats)
            )
            next_rank[length] += count * repeats
        next_sequence += repeats
    names = ["length", "first_rank", "places", "first_sequence", "repeats"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)
