from base64 import b64decode
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import byte_bpe, queries
from meterbook.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    assert_same_rows,
    make_edge_case_rows,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])
TEXTS = st.one_of(
    st.text(ASSIGNED_CHARACTERS), st.text("'sl aé1!\n\t\xa0\x1c"), st.text("ab")
)


@cache
def rank_file(name: str) -> str:
    return Path(tokenizer_path(name)).read_text()


@cache
def library(name: str) -> tiktoken.Encoding:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file(name).splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_ids(text: str | None, name: str = RANK_FILES[0]) -> bytes:
    return np.array(library(name).encode_ordinary(text or ""), "<u4").tobytes()


def test_sample_digests_match_tiktoken(spark, sample_dir):
    rows = [
        (doc_id, expected_ids(text), (text or "").encode())
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(data).hexdigest())
        for doc_id, ids, data in rows
    ]
    assert_same_rows(queries.byte_bpe_digests(spark, sample_dir), expected)


@pytest.mark.parametrize("name", RANK_FILES)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    rows = make_edge_case_rows()
    path = tokenizer_path(name)
    encoded_df = byte_bpe.encode_documents(
        with_conflicting_columns(documents(spark, rows)), path
    )
    actual_df = byte_bpe.decode_documents(encoded_df, path).select(
        "doc_id", "ids", "decoded"
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, expected_ids(text, name), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert byte_bpe.encode_documents(documents(spark, []), path).isEmpty()


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_tiktoken_for_arbitrary_texts(texts):
    assert byte_bpe.encode(
        rank_file(RANK_FILES[0]), pa.array(texts)
    ).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("name", RANK_FILES)
def test_encode_matches_tiktoken_for_every_vocabulary_token(name):
    words = [
        token.decode(errors="ignore")
        for token in byte_bpe.load_merges(rank_file(name)).tokens.to_pylist()
    ]
    encoded = byte_bpe.encode(rank_file(name), pa.array(words))
    assert encoded.to_pylist() == [expected_ids(word, name) for word in words]
