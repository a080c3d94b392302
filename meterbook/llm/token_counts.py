"""Count tokens exactly, without materializing them, by running the tokenizer as a finite-state transducer."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterbook.llm.transducer import Transducer, running_counts
from meterbook.llm.vocabulary import broadcast_file
from meterbook.llm.word_bpe import WordBpe
from meterbook.llm.word_vocabulary import (
    WordVocabulary,
    composed,
    parse_tokenizer_config,
)
from meterbook.llm.workers import map_texts, sizes_to_offsets

CHUNK_SYMBOLS = 192
# To bound memory use, a worker resets its transition cache once it exceeds this size.
MAX_TRANSITIONS = 1_500_000
_BATCH_BYTES = 2 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the number of token IDs the ``tokenizers`` library would produce for each ``text``.

    ``tokenizer_path`` points to a BPE tokenizer with end-of-word markers (see `word_vocabulary`). BOS and
    EOS tokens are excluded, but an added token that appears in the text counts as one. Null text has zero
    tokens. No shuffle is needed, and identical texts always get the same count.
    Texts are never truncated, and an empty input returns an empty DataFrame.
    """
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)
    parse_tokenizer_config(tokenizer_broadcast.value)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _get_token_counter(tokenizer_broadcast.value).count(texts.to_pylist())
        )

    return docs.withColumn(
        "n_tokens", map_texts(docs.sparkSession, count_batch, "long", _BATCH_BYTES)
    )


class TokenCounter:
    """Counts tokens in batches of texts, caching compiled transitions across batches."""

    def __init__(self, tokenizer_file: str):
        vocabulary = WordVocabulary(tokenizer_file)
        self._added_tokens = vocabulary.added_tokens
        self._machine = WordBpe(vocabulary)
        self._transducer = Transducer(self._machine.start, self._machine.step)

    def count(self, texts: list[str]) -> np.ndarray:
        if self._transducer.transition_count > MAX_TRANSITIONS:
            self._transducer = Transducer(self._machine.start, self._machine.step)
        texts, added_token_counts = zip(
            *[self._added_tokens.subn(" ", text) for text in texts]
        )
        # The trailing space terminates each text's last word.
        texts = [composed(text) + " " for text in texts]
        symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        chunk_offsets = np.union1d(_chunk_starts(symbols), text_offsets)
        totals = running_counts(
            self._transducer,
            symbols,
            chunk_offsets,
            np.searchsorted(text_offsets, chunk_offsets[:-1], "right") - 1,
        )
        return (
            totals[np.searchsorted(chunk_offsets, text_offsets[1:]) - 1]
            + added_token_counts
        )


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def _chunk_starts(symbols: np.ndarray) -> np.ndarray:
    """Return evenly spaced chunk offsets, shifted to just after a nearby space where possible.

    A chunk that starts after a space has only one possible entry state.
    """
    lookahead = max(1, CHUNK_SYMBOLS // 8)
    positions = np.arange(0, len(symbols) - lookahead, CHUNK_SYMBOLS)
    return (
        positions
        + (symbols[positions[:, None] + np.arange(lookahead)] == 0x20).argmax(axis=1)
        + 1
    )
