"""Near-duplicate detection with SimHash, using a similarity join on the popcounts of fingerprint segments.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on their
Hamming distance. The range join buckets the points into several unit grids, each ignoring different
groups of coordinates. Points within distance d differ in at most d groups, so they share a cell in the
grid that ignores those groups. Within a cell, pairs that pass the bound are verified by Hamming distance.
"""

import math
import string
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from meterbook.llm.components import connected_components, compute_star_edges
from meterbook.llm.expressions import map_sliding_windows, joined, let, split_words
from meterbook.llm.frames import (
    choose_bucket_count,
    hash_bucket,
    unique_column_name,
    with_tiles,
)
from meterbook.llm.workers import (
    enumerate_parts,
    sizes_to_offsets,
    is_run_start,
    ship_package,
    slices_by_weight,
)
from meterbook.operators.joins import join_aggregates
from meterbook.runtime import checkpoint

# Popcounts cluster around their mean, so short segments give far fewer points per cell than long ones.
SEGMENTS = 32
_LOW_BITS = 0x5555_5555_5555_5555
_CHANCE_OF_EQUAL_COUNTS = 3 / 8
# Shuffling a point into one more grid costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 100

PART_ROWS = 1024
POINTS_PER_SHARE = 200_000
_HASHES_AT_ONCE = 1 << 17


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. No matching pair is missed. Fingerprints are
    deduplicated before the join, and each task emits only a spanning forest of its edges.

    Null texts and texts with no words have fingerprint zero and are matched like any other. Duplicate rows
    are preserved. A row with a null ``doc_id`` joins its component but never determines its id. Other columns
    are ignored. Texts are never truncated. Empty input produces an empty result.
    """
    fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    component_ids = groups.groupBy("root").agg(
        expr("min(leader.id) FILTER (WHERE NOT leader.lacks_id) AS component_id")
    )
    component_lookup = join_aggregates(groups, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_aggregates(fingerprints, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each `group_by_simhash` group, with its columns unchanged.

    All null texts and texts with no words form one group. Ties on id are broken by the text hash. A row with
    a null id is kept only if its group has no non-null id. Exact duplicate rows are reduced to one.
    """
    _, groups = _group_fingerprints(docs, shingle_words, max_distance)
    row_num_col, *join_keys = [
        unique_column_name(docs, name)
        for name in ("copy", "lacks_id", "id", "text_hash")
    ]
    representatives = (
        groups.groupBy("root")
        .agg(F.min("leader").alias("leader"))
        .select("leader.*")
        .toDF(*join_keys)
    )
    # The join and the window share one shuffle. The window removes duplicate rows of each representative.
    return (
        docs.withColumns(dict(zip(join_keys, _document_key(xxhash64("text")))))
        .join(representatives.hint("shuffle_hash"), join_keys)
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
        )
        .filter(col(row_num_col) == 1)
        .drop(row_num_col, *join_keys)
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        is_short = size(words).between(1, shingle_words - 1)
        shingle_hashes = map_sliding_windows(
            words, shingle_words, lambda *shingle: xxhash64(joined(*shingle))
        )
        return when(is_short, array(xxhash64(array_join(words, " ")))).otherwise(
            shingle_hashes
        )

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", _majority_bits(batch["hashes"])
            )

    ship_package(docs.sparkSession)
    lower_text = translate(
        coalesce(col("text"), lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        let(split_words(lower_text), hash_shingles).alias("hashes"),
    ).mapInArrow(add_fingerprints, "doc_id long, text_hash long, fingerprint long")


def link_similar_fingerprints(points: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``root``) between distinct fingerprints, with the same connectivity as all near pairs."""
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must lie between 0 and {SEGMENTS - 1}")
    ship_package(points.sparkSession)
    num_points = points.count()
    grid_masks = _build_grid_masks(num_points, max_distance)
    fingerprint = col("fingerprint")
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    popcounts = low.bitwiseXOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))
    cells = array(
        *[popcounts.bitwiseAND(lit(mask).cast("long")) for mask in grid_masks]
    )
    bucketed_df = points.select("fingerprint", posexplode(cells).alias("grid", "cell"))
    num_buckets = choose_bucket_count(
        points.sparkSession, num_points * len(grid_masks), POINTS_PER_SHARE
    )
    # Unsplit cells are batched into hash buckets, thousands per task. Each tile of a skewed cell is its own group.
    is_unsplit = (col("low_part") == 0) & (col("high_part") == 0)
    return (
        with_tiles(bucketed_df, ["grid", "cell"], "fingerprint", PART_ROWS)
        .withColumn("tile", xxhash64("grid", "cell", "low_part", "high_part"))
        .select(
            when(is_unsplit, hash_bucket(num_buckets, "tile"))
            .otherwise(col("tile"))
            .alias("share"),
            "tile",
            fingerprint,
        )
        .groupBy("share")
        .applyInArrow(
            lambda table: _find_edges_in_tiles(table, max_distance),
            "node long, root long",
        )
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and each distinct one's representative document and component ``root``."""
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    representative = F.min(struct(*_document_key(col("text_hash"))))
    points = checkpoint(
        fingerprints.groupBy("fingerprint").agg(representative.alias("leader"))
    )
    roots = connected_components(
        link_similar_fingerprints(points, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints, points.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _document_key(text_hash: Column) -> list[Column]:
    """Build a composite key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return [
        doc_id.isNull().alias("lacks_id"),
        coalesce(doc_id, lit(0)).alias("id"),
        text_hash.alias("text_hash"),
    ]


def _build_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return a bitmask of the coordinates each grid uses. Larger inputs justify the cost of more, finer grids."""

    def estimate_cost(num_groups: int) -> float:
        cell_size = num_points * _CHANCE_OF_EQUAL_COUNTS ** (
            SEGMENTS * (1 - max_distance / num_groups)
        )
        return math.comb(num_groups, max_distance) * (
            _COMPARISONS_PER_COPY + cell_size / 2
        )

    num_groups = min(range(max_distance + 1, SEGMENTS + 1), key=estimate_cost)
    masks = [
        sum(0b11 << 2 * segment for segment in range(group, SEGMENTS, num_groups))
        for group in range(num_groups)
    ]
    grid_masks = [
        sum(subset) for subset in combinations(masks, num_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _find_edges_in_tiles(table: pa.Table, max_distance: int) -> pa.Table:
    """Compare all pairs within each tile, one row offset at a time across tiles, and return matches as star edges."""
    table = table.sort_by("tile")
    tile_ids = np.append(np.cumsum(is_run_start(table["tile"].to_numpy())), -1)
    fingerprints = table["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    low = bits & _LOW_BITS
    high = (bits >> 1) & _LOW_BITS
    # With unary-encoded counts, the Manhattan distance can be computed as a Hamming distance.
    unary_counts = (low | high) | ((low & high) << 1)

    nodes = roots = fingerprints[:0]
    left = np.arange(len(fingerprints))
    for offset in count(1):
        left = left[tile_ids[left] == tile_ids[left + offset]]
        candidates = left[
            np.bitwise_count(unary_counts[left] ^ unary_counts[left + offset])
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        nodes = np.append(nodes, fingerprints[matches])
        roots = np.append(roots, fingerprints[matches + offset])
        if not len(left):
            return pa.table(list(compute_star_edges(nodes, roots)), ["node", "root"])
        if len(nodes) > 4 * len(fingerprints):
            nodes, roots = compute_star_edges(nodes, roots)


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    sizes = hash_lists.value_lengths().to_numpy().astype(np.int64)
    bit_counts = np.zeros((len(sizes), 64), np.int64)
    for chunk in slices_by_weight(sizes, _HASHES_AT_ONCE):
        bit_counts[chunk] = _count_bits(
            hash_lists[chunk].flatten().to_numpy().view(np.uint64), sizes[chunk]
        )
    return pa.array(
        np.packbits(2 * bit_counts > sizes[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _count_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per list. A word packs eight 8-bit counters, limiting chunks to 255 hashes."""
    chunk_counts = -(-sizes // 255)
    list_idx, chunk_idx = enumerate_parts(chunk_counts)
    sum_chunks = partial(
        np.add.reduceat, indices=sizes_to_offsets(sizes)[list_idx] + 255 * chunk_idx
    )
    totals = np.zeros((len(list_idx) + 1, 64), np.int64)
    for bit in range(8):
        counters = sum_chunks((hashes >> bit) & 0x0101_0101_0101_0101)
        totals[1:, bit::8] = counters.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(totals.cumsum(axis=0)[sizes_to_offsets(chunk_counts)], axis=0)
