"""Embedding deduplication using spherical k-means cells and blockwise cosine similarity within each cell.

Each vector's primary cell is that of its nearest centroid. It is also replicated as a "visitor" to cells
whose boundary is close. Each primary member of a cell is compared with all other members, including visitors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from meterbook.llm.components import connected_components, compute_star_edges
from meterbook.llm.frames import with_tiles
from meterbook.llm.workers import sizes_to_offsets, ship_package
from meterbook.operators.joins import join_aggregates, broadcast_if_small
from meterbook.runtime import checkpoint

PART_ROWS = 2048
SAMPLE_ROWS_PER_CELL = 16
MAX_SAMPLE_ROWS = 500_000
KMEANS_ITERATIONS = 10
_PRODUCTS_AT_ONCE = 1 << 21


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    cell_rows: int = 256,
    spread: float = 2.5,
    sample_values: int = 1 << 23,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same ``label`` are linked if their double-precision cosine similarity is at least
    ``min_cosine``. ``component_id`` is the smallest ``vec_id`` in the connected component; that vector is ``kept``.

    Centroids are fitted on a sample of at most ``sample_values`` scalar values, and each label uses enough
    centroids to get about ``cell_rows`` primary members per cell. All vectors are then assigned to cells, and
    oversized cells are tiled rather than truncated. A vector is replicated to another cell if the boundary is
    within ``spread`` times the typical per-dimension distance to a neighbour at ``min_cosine``. A link is missed
    only if it spans more than twice that margin perpendicular to a boundary; ``math.inf`` gives full recall.

    Vectors that are null, zero, unlabelled or contain a null or non-finite value have no links. Rows with a
    null ``vec_id`` have no links and are not kept. Vectors of different dimensions are never linked. Repeated
    rows count as duplicates of each other. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    ship_package(embeddings.sparkSession)
    content_hash = unhex(sha2(to_json(struct("label", "embedding")), 256))
    hashed_df = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        when(_is_valid_embedding(), content_hash).alias("content"),
    )
    # Collapse exact duplicates into one point, weighted by their row count.
    points_df = checkpoint(
        hashed_df.filter(_is_valid_embedding())
        .groupBy("content", "label", "embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), count("*").alias("weight"))
    )
    label_stats_df = checkpoint(
        points_df.groupBy(size("embedding").alias("dimension"), "label")
        .agg(
            ceil(count("*") / cell_rows).alias("cell_count"), count("*").alias("points")
        )
        .filter("points > 1")
    )
    matches_df = points_df.select(
        "node", col("weight").alias("links"), col("node").alias("root")
    ).limit(0)
    for dimension, num_cells in (
        label_stats_df.groupBy("dimension").max("cell_count").collect()
    ):
        large_labels_df = label_stats_df.filter(
            (col("dimension") == dimension) & (col("cell_count") > 1)
        )
        same_dim_df = points_df.filter(size("embedding") == dimension).drop("content")
        same_dim_df = join_aggregates(
            same_dim_df,
            broadcast_if_small(large_labels_df.select("label", "cell_count")),
            ["label"],
            "left",
        )
        sample_rows = min(
            sample_values // dimension,
            MAX_SAMPLE_ROWS,
            8 * SAMPLE_ROWS_PER_CELL * num_cells,
        )
        centroids = fit_centroids(same_dim_df, num_cells, max(1, sample_rows))
        margin = math.sqrt(2 - 2 * min_cosine) * min(1.0, spread / math.sqrt(dimension))
        matches_df = matches_df.unionByName(
            _compare_in_cells(same_dim_df, centroids, margin, min_cosine)
        )
    matches_df = checkpoint(matches_df)

    components_df = (
        points_df.select("content", "node", "weight")
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(matches_df.filter("root < node")), "node", "left")
    )
    component_id = coalesce("root", "node", col("vec_id").cast("long"))
    return join_aggregates(
        hashed_df.select("vec_id", "content"), components_df, ["content"], "left"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("weight", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def fit_centroids(points_df: DataFrame, num_cells: int, sample_rows: int) -> np.ndarray:
    """Fit unit centroids with spherical k-means on the ``sample_rows`` points with the lowest ``node`` hashes."""
    sample_ids_df = (
        points_df.orderBy(xxhash64("node")).select("node").limit(sample_rows)
    )
    sample = (
        points_df.join(broadcast(sample_ids_df), "node")
        .select(xxhash64("node").alias("draw"), "embedding")
        .toArrow()
    )
    vectors = _normalize_vectors(
        sample.sort_by("draw")["embedding"].combine_chunks()
    ).astype(np.float32)
    centroids = vectors[
        : min(num_cells, math.ceil(len(vectors) / SAMPLE_ROWS_PER_CELL))
    ]
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                cosines.argmax(axis=1)
                for _, cosines in _cosine_blocks(vectors, centroids)
            ]
        )
        sums = np.stack(
            [np.bincount(assignments, values, len(centroids)) for values in vectors.T],
            axis=1,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(
            sums, norms, out=centroids.astype(np.float64), where=norms > 0
        ).astype(np.float32)
    return centroids.astype(np.float64)


def _is_valid_embedding() -> Column:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite
        & exists(vector, lambda x: x != 0)
    )


def _compare_in_cells(
    points_df: DataFrame, centroids: np.ndarray, margin: float, min_cosine: float
) -> DataFrame:
    """Return the weighted ``links`` count and tile-local component ``root`` for each linked ``node`` in each tile."""
    centroids_bc = points_df.sparkSession.sparkContext.broadcast(centroids)

    def assign_batch(embeddings: pa.Array, cell_counts: pa.Array) -> pa.Array:
        return _assign_cells(
            _normalize_vectors(embeddings),
            cell_counts.fill_null(1).to_numpy(),
            centroids_bc.value,
            margin,
        )

    assigned_df = checkpoint(
        points_df.withColumn(
            "cells", arrow_udf(assign_batch, "array<int>")("embedding", "cell_count")
        )
    )
    is_visitor = col("cell") != col("cells")[0]
    # Visitor rows only need their primary cell, so drop the rest of the list.
    members_df = assigned_df.withColumn("cell", explode("cells")).withColumn(
        "cells", when(is_visitor, F.slice("cells", 1, 1)).otherwise(col("cells"))
    )
    return (
        with_tiles(
            members_df.drop("cell_count"),
            ["label", "cell"],
            "node",
            PART_ROWS,
            is_visitor,
        )
        .groupBy("label", "cell", "low_part", "high_part")
        .applyInArrow(
            lambda tile: _compare_tile(tile, min_cosine),
            "node long, links long, root long",
        )
    )


def _assign_cells(
    vectors: np.ndarray, cell_counts: np.ndarray, centroids: np.ndarray, margin: float
) -> pa.Array:
    """Return each vector's primary cell, followed by the cells with a boundary within ``margin``.

    Only the first ``cell_counts[i]`` cells are considered for vector i.
    """
    cell_lists = []
    for block, cosines in _cosine_blocks(vectors, centroids):
        cosines[np.arange(len(centroids)) >= cell_counts[block, None]] = -np.inf
        primary_cells = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(0, 2 - 2 * centroids[primary_cells] @ centroids.T)
        )
        vector_idx, cell_idx = np.nonzero(
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * centroid_distances + 1e-6
        )
        cell_idx = cell_idx[
            np.lexsort([cell_idx != primary_cells[vector_idx], vector_idx])
        ].astype(np.int32)
        cell_lists.append(
            pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(vector_idx)).astype(np.int32), cell_idx
            )
        )
    return pa.concat_arrays(cell_lists)


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Find the links owned by this tile.

    If two vectors are replicated to each other's cells, the pair is counted only in the lower-numbered cell.
    """
    cell, low_part, high_part = [
        tile[name][0].as_py() for name in ("cell", "low_part", "high_part")
    ]
    node, weight, part = [tile[name].to_numpy() for name in ("node", "weight", "part")]
    vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    cells = tile["cells"].combine_chunks()
    cell_counts = cells.value_lengths().to_numpy()
    all_cells = cells.flatten().to_numpy()
    primary_cells = all_cells[sizes_to_offsets(cell_counts)[:-1]]
    membership_keys = np.repeat(np.arange(len(node)), cell_counts) << 32 | all_cells

    primary_idx = np.flatnonzero(primary_cells == cell)
    links = np.zeros(len(node), np.int64)
    members = node[:0]
    roots = node[:0]
    for block, cosines in _cosine_blocks(vectors[primary_idx], vectors):
        left, right = np.nonzero(cosines >= min_cosine)
        left = primary_idx[block][left]
        is_owned = np.where(
            primary_cells[right] == cell, left < right, primary_cells[right] > cell
        )
        lower_cell_idx = np.flatnonzero(primary_cells[right] < cell)
        is_owned[lower_cell_idx] = ~np.isin(
            left[lower_cell_idx] << 32 | primary_cells[right[lower_cell_idx]],
            membership_keys,
        )
        is_owned &= (low_part == high_part) | (part[left] != part[right])
        left, right = left[is_owned], right[is_owned]
        np.add.at(links, left, weight[right])
        np.add.at(links, right, weight[left])
        members, roots = compute_star_edges(
            np.append(members, node[left]), np.append(roots, node[right])
        )

    linked_idx = np.flatnonzero(links)
    linked_idx = linked_idx[np.argsort(node[linked_idx])]
    root = node[linked_idx]
    root[np.searchsorted(root, members)] = roots
    return pa.table(
        {"node": node[linked_idx], "links": links[linked_idx], "root": root}
    )


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_blocks(
    vectors: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    block_size = max(1, _PRODUCTS_AT_ONCE // len(candidates))
    for start in range(0, len(vectors), block_size):
        yield slice(start, start + block_size), vectors[
            start : start + block_size
        ] @ candidates.T
