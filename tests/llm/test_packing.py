import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import packing, packing_plan, queries
from meterbook.llm.vocabulary import encode_by_words
from meterbook.llm.word_vocabulary import WordEncoder
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def word_encoder(word_tokenizer_path):
    return WordEncoder(Path(word_tokenizer_path).read_text())


def group_by_sequence(chunks, window: int) -> list[list]:
    """Group chunks by sequence in offset order, asserting contiguous ids and offsets and no window overflow."""
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence_id, group in enumerate(sequences):
        *offsets, end = accumulate((chunk.length for chunk in group), initial=0)
        assert [(chunk.sequence_id, chunk.offset) for chunk in group] == [
            (sequence_id, offset) for offset in offsets
        ]
        assert end <= window
    return sequences


def expected_pieces(rows, library_ids, window: int) -> list[tuple]:
    tokenized = [
        (doc_id, np.array([*library_ids(text), 1], "<u4")) for doc_id, text in rows
    ]
    return [
        (doc_id, start, len(ids), ids[start : start + window].tobytes())
        for doc_id, ids in tokenized
        for start in range(0, len(ids), window)
    ]


def test_packs_all_sample_tokens_with_low_padding(spark, sample_dir, library_ids):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(read_sample_rows(sample_dir), library_ids, 2048)
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, doc_tokens, ids in expected
    )
    assert sum(chunk.length for chunk in chunks) >= 0.98 * 2048 * len(
        group_by_sequence(chunks, 2048)
    )


def test_packs_edge_case_rows_into_padded_sequences(
    spark, word_tokenizer_path, library_ids
):
    rows, window = make_edge_case_rows(), 300
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = packing.pack_documents(
        docs_df, word_tokenizer_path, end_id=1, window=window
    )
    chunks = packed_df.collect()
    actual = Counter(
        (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids) for chunk in chunks
    )
    assert actual == Counter(expected_pieces(rows, library_ids, window))

    sequences = (
        packing.assemble_sequences(packed_df, pad_id=7, window=window)
        .orderBy("sequence_id")
        .collect()
    )
    for sequence, group in zip(
        sequences, group_by_sequence(chunks, window), strict=True
    ):
        assert (
            sequence.ids
            == (b"".join(chunk.ids for chunk in group) + b"\7\0\0\0" * window)[
                : 4 * window
            ]
        )
        assert sequence.doc_ids == [chunk.doc_id for chunk in group]
    assert packing.pack_documents(
        documents(spark, []), word_tokenizer_path, end_id=1
    ).isEmpty()


def test_splits_documents_further_to_limit_padding(
    spark, word_tokenizer_path, library_ids
):
    texts = [" ".join(f"{i * j % 10}" for j in range(1100 + i % 3)) for i in range(150)]
    docs_df = documents(spark, [*enumerate(texts), (150, None)])
    chunks = sorted(
        packing.pack_documents(docs_df, word_tokenizer_path, end_id=1).collect()
    )
    assert sum(chunk.length for chunk in chunks) >= 0.97 * 2048 * len(
        group_by_sequence(chunks, 2048)
    )
    for text, (_, doc_chunks) in zip(
        [*texts, None], groupby(chunks, lambda chunk: chunk.doc_id), strict=True
    ):
        ids = b""
        for chunk in doc_chunks:
            assert (4 * chunk.start, 4 * chunk.length) == (len(ids), len(chunk.ids))
            ids += chunk.ids
        assert np.frombuffer(ids, "<u4").tolist() == [*library_ids(text), 1]
    assert (
        packing.pack_documents(
            docs_df, word_tokenizer_path, end_id=1, max_padding=None
        ).count()
        == 151
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 100), st.sampled_from([1, 3, 1000, 10**11]), max_size=6
    )
)
def test_layout_respects_max_padding_for_arbitrary_lengths(counts):
    parts, patterns = packing_plan.plan_layout(
        counts, window=100, classes=32, depth=3, max_padding=0.05
    )
    assert all(
        sum(lengths) == total and min(lengths) > 0 for total, lengths in parts.items()
    )
    used_units = sum(
        -(-length * 32 // 100) * counts[total]
        for total, lengths in parts.items()
        for length in lengths
    )
    assert sum(sum(sizes) * repeats for sizes, repeats in patterns) == used_units
    assert sum(repeats for _, repeats in patterns) <= 1.05 * used_units / 32 + 1


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 100), st.sampled_from([1, 3, 1000, 10**11]), max_size=12
    )
)
def test_exact_patterns_use_every_item_once_and_fit_window(counts):
    layout = packing_plan.plan_layout(
        counts, window=100, classes=32, depth=3, max_padding=0.05
    )
    remaining = Counter()
    for total, lengths in layout.parts.items():
        remaining.update(
            {
                length: count * counts[total]
                for length, count in Counter(lengths).items()
            }
        )
    for lengths, repeats in packing_plan.resolve_exact_patterns(
        counts, layout, window=100, classes=32, depth=3
    ):
        assert sum(lengths) <= 100 and repeats > 0
        remaining.subtract(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert not any(remaining.values())


def test_short_chunks_have_no_rounding_overhead(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 = 0, 1, id % 29 + 1) AS length"
    )
    packed = packing.pack_chunks(chunks_df).collect()
    assert len(packed) == 30_000
    assert len(group_by_sequence(packed, 2048)) == -(
        -sum(chunk.length for chunk in packed) // 2048
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.text(), st.text("'srelvtmdAΣ !.1\n\u0301"), st.text("ab")),
        min_size=1,
        max_size=5,
    )
)
def test_encode_by_words_matches_reference_tokenizer(word_encoder, library_ids, texts):
    encoded = encode_by_words(pa.array(texts), word_encoder).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 = 0, 20, id % 64 + 1) AS length"
    )
    expected, actual = [
        sorted(packing.pack_chunks(chunks_df.repartition(n), 64).collect())
        for n in (1, 7)
    ]
    assert (
        expected == actual and len(expected) == 3000 and group_by_sequence(expected, 64)
    )
    with pytest.raises(ValueError, match="between 1 and 32"):
        packing.pack_chunks(chunks_df, 32)


def test_least_squares_outperforms_greedy_packing():
    histogram = np.bincount([5, 4, 3, 3, 3, 2] * 1000, minlength=11)
    assert sum(repeats for _, repeats in packing_plan.plan_packing(histogram)) <= 2001
    assert (
        sum(repeats for _, repeats in packing_plan.plan_packing(histogram, depth=1))
        > 2050
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24),
    st.integers(1, 4),
)
def test_plan_uses_every_item_once_and_nnls_solution_is_optimal(counts, depth):
    histogram = np.array([0, *counts])
    window = len(counts)
    packed_counts = np.zeros_like(histogram)
    for lengths, repeats in packing_plan.plan_packing(histogram, depth):
        assert sum(lengths) <= window
        packed_counts += repeats * np.bincount(lengths, minlength=window + 1)
    assert packed_counts.tolist() == histogram.tolist()

    patterns = [
        lengths + (0,) * (depth - len(lengths))
        for lengths in packing_plan.integer_partitions(window, depth, window)
    ]
    repeats = packing_plan.non_negative_least_squares(np.array(patterns), histogram)
    matrix = np.array(
        [np.bincount(lengths, minlength=window + 1)[1:] for lengths in patterns]
    )
    neg_gradient = matrix @ (counts - repeats @ matrix) / max(1, *counts)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-7
        and np.abs(neg_gradient[repeats > 0]).max(initial=0) < 1e-7
    )
