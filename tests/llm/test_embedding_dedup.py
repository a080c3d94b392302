import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from meterbook.llm import embedding_dedup, queries
from meterbook.llm.embedding_dedup import group_similar_embeddings
from meterbook.llm.frames import with_tiles
from tests.llm.corpus import (
    assert_same_rows,
    read_sample_rows,
    find_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (key, degree, roots[key], key == roots[key])
        for key, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def generate_clustered_rows(
    dimension: int, n_clusters: int, n_rows: int
) -> list[tuple]:
    """Generate clusters with pairwise cosine similarities both above and below the threshold."""
    rng = np.random.default_rng(dimension)
    cluster_ids = rng.integers(n_clusters, size=n_rows)
    vectors = rng.normal(size=(n_clusters, dimension))[cluster_ids] + rng.normal(
        0, 0.27, (n_rows, dimension)
    )
    return list(
        zip(
            rng.permutation(n_rows).tolist(),
            vectors.tolist(),
            (cluster_ids % 2).tolist(),
        )
    )


def test_sample_components_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", ["vec_id", "embedding", "label"])
    assert_same_rows(
        queries.embedding_components(spark, sample_dir), brute_force_dedup(rows)
    )


def test_infinite_spread_is_exact_across_cells_tiles_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 60)
    rows = generate_clustered_rows(8, 12, 400)
    rows += [(1000 + i, *rows[0][1:]) for i in range(200)]
    actual_df = group_similar_embeddings(
        spark.createDataFrame(rows, SCHEMA), cell_rows=20, spread=math.inf
    )
    assert_same_rows(actual_df, brute_force_dedup(rows))


def test_default_spread_has_high_recall_with_many_cells_and_small_sample(spark):
    rows = generate_clustered_rows(64, 1500, 4000)
    expected = {key: degree for key, degree, *_ in brute_force_dedup(rows)}
    groups_df = group_similar_embeddings(
        spark.createDataFrame(rows, SCHEMA), cell_rows=30, sample_values=64 * 1000
    )
    actual = dict(groups_df.select("vec_id", "n_links").collect())
    assert actual.keys() == expected.keys() and all(
        actual[key] <= expected[key] for key in actual
    )
    assert sum(actual.values()) >= 0.99 * sum(expected.values()) > 3000


def test_skewed_labels_with_shared_centroids_match_brute_force(spark):
    rows = [
        (key, vector, key % 7 if key < 150 else 9)
        for key, vector, _ in generate_clustered_rows(8, 12, 600)
    ]
    rows += [
        (1000, rows[0][1], 10),
        (1001, [2 * value for value in rows[0][1]], 10),
        (1002, rows[0][1], 11),
    ]
    actual_df = group_similar_embeddings(
        spark.createDataFrame(rows, SCHEMA), cell_rows=10, spread=math.inf
    )
    assert_same_rows(actual_df, brute_force_dedup(rows))


def test_tiles_cover_each_pair_once_and_skip_visitor_only_pairs(spark):
    members_df = spark.range(400).withColumn("cell", lit(0))
    tiled_df = with_tiles(members_df, ["cell"], "id", 20, is_visitor=col("id") >= 30)
    pair_counts = Counter()
    for low, high, tile in (
        tiled_df.groupBy("low_part", "high_part")
        .agg(expr("collect_list((id, part))"))
        .collect()
    ):
        assert len(tile) < 4 * 20
        pair_counts.update(
            (a.id, b.id)
            for a, b in combinations(sorted(tile), 2)
            if low == high or a.part != b.part
        )
    assert pair_counts == Counter(
        pair for pair in combinations(range(400), 2) if pair[0] < 30
    )
    assert tiled_df.filter("id >= 30").count() == 2 * 370


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(key, 0, key, True) for key, *_ in rows]
    rows += [
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (1, [1e300, 2.1e300], 1),
        (None, [1.0, 2.0], 1),
    ]
    actual_df = group_similar_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert_same_rows(
        actual_df,
        [
            *singletons,
            (1, 2, 1, True),
            (2, 2, 1, False),
            (2, 2, 1, False),
            (None, 0, None, False),
        ],
    )


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert group_similar_embeddings(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        group_similar_embeddings(spark.createDataFrame([], SCHEMA), 1.5)
