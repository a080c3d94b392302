from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import queries, token_counts
from meterbook.llm.token_counts import TokenCounter, count_tokens
from meterbook.llm.transducer import Transducer, running_counts
from meterbook.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_edge_case_rows,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

TEXTS = st.one_of(
    st.text(),
    st.text("'srelvtmdA !.1\ń"),
    st.text("ab"),
    st.sampled_from(EDGE_CASE_TEXTS[1:]),
)


@pytest.fixture(scope="module")
def counter(word_tokenizer_path):
    return TokenCounter(Path(word_tokenizer_path).read_text())


def test_sample_counts_match_reference_tokenizer(spark, sample_dir, library_ids):
    counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert_same_rows(
        queries.document_token_counts(spark, sample_dir),
        [(*row, row[-1] > 2048) for row in counts],
    )


def test_edge_case_counts_match_reference_tokenizer(
    spark, word_tokenizer_path, library_ids
):
    rows = make_edge_case_rows()
    actual_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), word_tokenizer_path
    )
    assert_same_rows(
        actual_df.select("doc_id", "n_tokens"),
        [(doc_id, len(library_ids(text))) for doc_id, text in rows],
    )
    assert count_tokens(documents(spark, []), word_tokenizer_path).isEmpty()


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.sampled_from([1, 3, 16, 192]))
def test_counts_match_reference_tokenizer_for_any_chunk_size(
    counter, library_ids, texts, chunk_symbols
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "CHUNK_SYMBOLS", chunk_symbols)
        patch.setattr(token_counts, "MAX_TRANSITIONS", 2000)
        assert counter.count(texts).tolist() == [
            len(library_ids(text)) for text in texts
        ]


def test_running_counts_propagates_state_across_chunks():
    def add_with_carry(state, symbol):
        return (state + symbol) % 7, (state + symbol) // 7

    symbols = np.random.default_rng(0).integers(10, size=3000)
    boundaries = np.arange(0, 3001, 10)
    text_ids = np.repeat([0, 1], [100, 200])
    expected = [
        symbols[1000 * text_id : end].sum() // 7
        for text_id, end in zip(text_ids, boundaries[1:])
    ]
    assert (
        running_counts(
            Transducer(0, add_with_carry), symbols, boundaries, text_ids
        ).tolist()
        == expected
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), tokenizer_path("byte_bpe_50k.json"))
