import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterbook.llm import queries, simhash
from meterbook.llm.components import connected_components
from tests.llm.corpus import (
    assert_same_rows,
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_hamming_distance(values, max_distance: int = 3) -> dict:
    edges = [
        pair
        for pair in combinations(set(values), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(values, edges)


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance([value for _, value in fingerprints])
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def test_sample_components_match_brute_force(spark, sample_dir):
    assert_same_rows(
        queries.simhash_components(spark, sample_dir),
        expected_rows(read_sample_rows(sample_dir)),
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None), (2, " ")], []],
    ids=["awkward", "wordless", "empty"],
)
def test_edge_case_components_match_brute_force(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.simhash_components(spark, tmp_path), expected_rows(rows))


@pytest.mark.parametrize(
    ("distance", "copy_cost"), [(3, 100), (3, 0.001), (5, 100), (0, 100)]
)
def test_components_are_exact_with_skewed_cells_or_finer_grids(
    spark, monkeypatch, distance, copy_cost
):
    monkeypatch.setattr(simhash, "PART_ROWS", 24)
    monkeypatch.setattr(simhash, "_COMPARISONS_PER_COPY", copy_cost)
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        values.append(
            rng.choice(values[: rng.choice([1, 400])])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    values = {value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.link_similar_fingerprints(fingerprints_df, distance).collect()
    assert find_connected_components(values, edges) == cluster_by_hamming_distance(
        values, distance
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
        (7, generate_text(2)),
        (7, generate_text(3)),
    ]
    rows += [(None, generate_text(4)), (9, None), (8, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in (1, 4, 5, 6, 8)]
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(4800, 5200) if leaf != 5000],
        (-2, -1),
        (-2, -1),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        connected_components(edges_df),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )
