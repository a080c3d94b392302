"""Byte-level BPE by merge replay: each merge is applied once, in rank order, to all words in a batch.

Each task stores the distinct words from many megabytes of text as linked lists of tokens. An inverted
index maps each mergeable pair to its positions. Applying a merge visits only those positions and
indexes the pairs that the new tokens form with their neighbours. No text is shuffled.
"""

import heapq
from base64 import b64decode
from collections.abc import Iterable
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from meterbook.llm.frames import with_struct_fields
from meterbook.llm.vocabulary import (
    ID,
    concatenate_groups,
    encode_by_words,
    broadcast_file,
)
from meterbook.llm.workers import (
    binary_array,
    equal_value_slices,
    flat_bytes,
    map_texts,
)

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MERGE_BATCH_BYTES = 8 << 20

_NO_TOKEN = -1
_POSITIONS_PER_BATCH = 1 << 19


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``ids`` with the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    ``ranks_path`` points to a rank file in tiktoken format. There are no special tokens. Null text yields
    no ids, and identical texts always get the same ids.
    Texts are never truncated, and an empty input returns an empty DataFrame.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)
    return docs.withColumn(
        "ids",
        map_texts(
            docs.sparkSession,
            lambda texts: encode(ranks.value, texts),
            "binary",
            MERGE_BATCH_BYTES,
        ),
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``ids``. Null ids yield empty bytes; unknown ids raise."""
    ranks = broadcast_file(encoded.sparkSession, ranks_path)
    ids = coalesce("ids", lit(b""))
    return encoded.withColumn(
        "decoded",
        map_texts(
            encoded.sparkSession,
            lambda batch: decode(ranks.value, batch),
            "binary",
            MERGE_BATCH_BYTES,
            ids,
        ),
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Combine `encode_documents` and `decode_documents`, using one Python process per task instead of two."""
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(ranks.value, texts)
        return pa.StructArray.from_arrays(
            [ids, decode(ranks.value, ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession,
            encode_and_decode,
            "ids binary, decoded binary",
            MERGE_BATCH_BYTES,
        ),
    )


def encode(rank_file: str, texts: pa.Array) -> pa.Array:
    return encode_by_words(texts, partial(_encode_words, load_merges(rank_file)))


def decode(rank_file: str, ids: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(ids)
    return concatenate_groups(
        load_merges(rank_file).tokens.take(data.view(ID)), offsets // ID.itemsize
    )


class MergeTable(NamedTuple):
    """BPE lookup tables: token bytes by rank, the rank of each byte, and sorted ``pairs`` with their ``merged`` ranks."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NO_TOKEN)


@lru_cache(maxsize=2)
def load_merges(rank_file: str) -> MergeTable:
    """Build the merge table. Two tokens merge if their concatenation is a token, whose rank is the merge rank."""
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file.splitlines())
    }
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks must run from 0 without gaps")
    merges = [
        (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    pairs, merged = np.array([*sorted(merges), (2**63 - 1, _NO_TOKEN)]).T.copy()
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return MergeTable(
        pa.array(sorted(ranks, key=ranks.get), pa.binary()), byte_ranks, pairs, merged
    )


def _encode_words(merges: MergeTable, word_lists: Iterable[list[str]]) -> pa.Array:
    """Return the token ids of each word, encoding each `SPLIT_PATTERN` match separately."""
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    matches = pa.concat_arrays(
        [
            pa.array(map(pretokenize, words), pa.list_(pa.string()))
            for words in word_lists
        ]
    )
    pieces = matches.flatten().dictionary_encode()
    return concatenate_groups(
        _MergeState(merges, pieces.dictionary).run().take(pieces.indices),
        matches.offsets.to_numpy(),
    )


class _MergeState:
    """Words stored as doubly linked lists over byte positions, with one extra position as a sentinel.

    ``rank`` holds the pending merge rank of the pair at each position, and ``index`` maps ranks back to positions.
    """

    def __init__(self, merges: MergeTable, words: pa.Array):
        data, self.offsets = flat_bytes(words)
        self.merges = merges
        self.token = np.append(merges.byte_ranks[data], np.int32(_NO_TOKEN))
        positions = np.arange(len(data) + 1, dtype=np.int32)
        self.next = positions + 1
        self.previous = positions - 1
        self.rank = np.empty_like(positions)
        self.next[self.offsets - 1] = self.previous[self.offsets] = len(data)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for batch in np.array_split(positions, 1 + len(data) // _POSITIONS_PER_BATCH):
            self._file(batch)

    def run(self) -> pa.Array:
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.concatenate(self.index.pop(rank))
            # Skip stale entries: they stay in the index when an earlier merge consumes one of their tokens.
            if len(positions := positions[self.rank[positions] == rank]):
                self._merge(rank, np.sort(positions))
        remaining = np.flatnonzero(self.token != _NO_TOKEN)
        return binary_array(
            self.token[remaining].astype(ID), np.searchsorted(remaining, self.offsets)
        )

    def _merge(self, rank: int, left: np.ndarray) -> None:
        right = self.next[left]
        # In a run of overlapping pairs such as "aaaa", merge every other pair, starting from the left.
        if (overlaps := right[:-1] == left[1:]).any():
            indices = np.arange(len(left))
            merge_mask = (
                indices
                - np.maximum.accumulate(
                    np.where(np.append(False, overlaps), 0, indices)
                )
            ) % 2 == 0
            left, right = left[merge_mask], right[merge_mask]
        self.token[left], self.token[right], self.rank[right] = (
            rank,
            _NO_TOKEN,
            _NO_TOKEN,
        )
        self.next[left] = successors = self.next[right]
        self.previous[successors] = left
        predecessors = self.previous[left]
        self._file(
            np.concatenate(
                [
                    predecessors[:1],
                    predecessors[1:][predecessors[1:] != left[:-1]],
                    left,
                ]
            )
        )

    def _file(self, positions: np.ndarray) -> None:
        """Add the pairs starting at ``positions`` to the index, keyed by merge rank."""
        self.rank[positions] = ranks = self.merges.rank_of(
            self.token[positions], self.token[self.next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_TOKEN])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        for rank_slice in equal_value_slices(ranks):
            rank = int(ranks[rank_slice.start])
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[rank_slice])
