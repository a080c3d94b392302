import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import queries, string_runs, suffix_dedup
from meterbook.llm.string_runs import Run
from meterbook.llm.suffixes import Block, WindowShape
from tests.llm.corpus import (
    assert_same_rows,
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window_size: int = 50) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each row by indexing every byte window."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_ranks, results = {}, []
    for rank, data in sorted(texts):
        for start in range(len(data) - window_size + 1):
            min_ranks.setdefault(data[start : start + window_size], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if min_ranks[data[start : start + window_size]] < rank:
                removal_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [list(match.span()) for match in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def findings(docs_df, window_size: int = 50):
    spans_expr = "transform(removed_spans, span -> array(span.start, span.end))"
    return suffix_dedup.find_repeats(docs_df, window_size).selectExpr(
        "doc_id", spans_expr, "kept_bytes"
    )


def generate_overlapping_texts(seed: int) -> list[tuple[int, str]]:
    """Generate texts from overlapping fragments of one source, with many fragments close to the window size."""
    rng = random.Random(seed)
    source = generate_text(seed, 400)
    footer = generate_text(seed + 1, 20)

    def sample_fragment() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(35, 70)] + rng.choice(
            ["", "x", "é", "ab" * rng.randint(20, 40)]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 5)))
        + footer * (i % 2)
        + str(i)
        for i in range(200)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_sample_repeated_passages_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    sizes = [len((text or "").encode()) for _, text in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(sizes, brute_force_dedup(rows))
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(("size", "crowded"), [(50, 20_000), (50, 6), (9, 20), (64, 6)])
def test_finds_repeats_near_window_size_with_and_without_anchor_skew(
    spark, monkeypatch, configure, size, crowded
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_ANCHOR", crowded)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_AT_ONCE", 300)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rows = generate_overlapping_texts(size)
    assert_same_rows(
        findings(documents(spark, rows), size), brute_force_dedup(rows, size)
    )


@pytest.mark.parametrize(("peers", "crowded"), [(6, 20_000), (4, 6)])
def test_multi_hop_routing_preserves_results(spark, monkeypatch, peers, crowded):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(suffix_dedup, "MAX_PEERS", peers)
    monkeypatch.setattr(suffix_dedup, "CROWDED_ANCHOR", crowded)
    rows = generate_overlapping_texts(peers) + [(1000, None), (1001, "")]
    assert_same_rows(findings(documents(spark, rows)), brute_force_dedup(rows))
    assert findings(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(st.integers(1, 150), st.integers(2, 13))
def test_routing_delivers_every_message_within_peer_limit(n_buckets, max_peers):
    senders, targets = np.divmod(np.arange(n_buckets**2), n_buckets)
    for stride in suffix_dedup.hop_strides(n_buckets, max_peers):
        receivers = suffix_dedup.next_hop(targets, senders, stride)
        assert all(
            np.bincount(endpoints).max() <= max_peers
            for endpoints in np.unique([senders, receivers], axis=1)
        )
        senders = receivers
    assert np.array_equal(senders, targets)


def test_duplicated_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows()
    rows += [(100 + i, text) for i, (_, text) in enumerate(rows)]
    assert_same_rows(
        findings(with_conflicting_columns(documents(spark, rows))),
        brute_force_dedup(rows),
    )
    assert findings(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_periodic_texts_are_deduplicated_with_few_suffixes(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_ANCHOR", crowded)
    patterns = ["-", "ab", "word ", "0123456789" * 2 + "abcdef", generate_text(1, 9)]
    texts = [
        f"{size}{(pattern * size)[:size]}{size}"
        for pattern in patterns
        for size in (49, 50, 53, 90, 5_000)
    ]
    assert_same_rows(
        findings(documents(spark, enumerate(texts))),
        brute_force_dedup(list(enumerate(texts))),
    )
    assert (
        len(
            Block(
                0,
                np.arange(2),
                pa.array(["-" * 10**6, "word " * 10**5]),
                WindowShape(50),
            ).anchored_suffixes()
        )
        < 10
    )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    passage = "0123456789" * 6
    rows = [
        (1, f"é{passage}é"),
        (2, f"aĩ{passage}èz"),
        (3, None),
        (4, passage),
        (5, "short"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = suffix_dedup.remove_repeats(docs_df)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and deduplicated_df.first().meta == docs_df.first().meta
    )
    expected = [rows[0], (2, "az"), (3, None), (4, ""), (5, "short")]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept_bytes"),
        [(*row, "theirs") for row in expected],
    )


@pytest.mark.parametrize("peers", [suffix_dedup.MAX_PEERS, 6])
def test_documents_are_scanned_once(spark, monkeypatch, sample_dir, peers):
    monkeypatch.setattr(suffix_dedup, "MAX_PEERS", peers)
    result_df = queries.repeated_passages(spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(STRINGS, max_size=12), min_size=1, max_size=12),
    st.integers(1, 25),
)
def test_merged_front_coded_runs_are_sorted_with_correct_prefix_lengths(
    string_lists, n_copies
):
    matrices = [
        np.array(strings, np.uint8).reshape(-1, 5) for strings in string_lists
    ] * n_copies
    runs = Run(
        *map(
            np.concatenate,
            zip(*[Run.sort(strings, strings.sum(axis=1)) for strings in matrices]),
        )
    )
    decoded = string_runs.front_decode(
        string_runs.front_code(runs.strings, runs.shared), runs.shared, 5
    )
    merged = string_runs.merge(runs._replace(strings=decoded), list(map(len, matrices)))
    assert merged.strings.tolist() == sorted(runs.strings.tolist())
    assert (
        merged.shared.tolist()
        == string_runs.common_prefix_lengths(merged.strings).tolist()
    )
    assert merged.tags.tolist() == merged.strings.sum(axis=1).tolist()
