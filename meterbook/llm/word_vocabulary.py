"""A lowercasing, byte-level BPE tokenizer with end-of-word markers, loaded from a ``tokenizers`` JSON config."""

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from meterbook.llm.vocabulary import ID
from meterbook.llm.workers import binary_array

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
# Character classes distinguished by the split pattern.
SPACE, LETTER, DIGIT, OTHER = " ", "a", "0", "!"
# Words never contain a space, so that byte can serve as the end-of-word marker.
WORD_END = 0x20
NO_TOKEN = (1 << 24) - 1

_LONG_WORD_THRESHOLD = 256


class WordVocabulary:
    """The tokens that BPE can produce, indexed by rank: single bytes first, then merged tokens in merge order.

    ``spellings`` holds each token's bytes, and ``ids`` its token ID from the tokenizer config.
    """

    def __init__(self, tokenizer_json: str):
        config = parse_tokenizer_config(tokenizer_json)
        model = config["model"]
        alphabet = _byte_alphabet()
        base_tokens = [
            *alphabet.values(),
            *[letter + model["end_of_word_suffix"] for letter in alphabet.values()],
        ]
        ranks = {token: rank for rank, token in enumerate(base_tokens)}
        self.spellings = [bytes([byte]) for byte in alphabet] + [
            bytes([byte, WORD_END]) for byte in alphabet
        ]
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in model["merges"]:
            pair = ranks.get(left), ranks.get(right)
            if None not in pair and self.stay_apart(*pair):
                ranks[left + right] = self._merged[pair] = len(self.spellings)
                self._parts[len(self.spellings)] = pair
                self.spellings.append(self.spellings[pair[0]] + self.spellings[pair[1]])
        self.ids = [model["vocab"][token] for token in ranks]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.added_tokens = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as exactly that pair.

        Undoes their merges in reverse order to check whether a merge across the token boundary would apply first.
        """
        rank_limit = NO_TOKEN
        while self._merged.get((left, right), NO_TOKEN) >= rank_limit:
            if max(left, right) not in self._parts:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class WordEncoder:
    """Batch-encodes words in one tiktoken call, producing the same IDs as ``tokenizers`` at a fraction of the cost.

    Falls back to ``tokenizers`` for the rare words that are very long or contain an added token.
    """

    def __init__(self, tokenizer_json: str):
        vocabulary = WordVocabulary(tokenizer_json)
        ranks = {
            token_bytes: rank
            for rank, token_bytes in enumerate(
                [*vocabulary.spellings, bytes([WORD_END])]
            )
        }
        self._merger = tiktoken.Encoding(
            "word ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        )
        self._line_break = ranks[b"\n "]
        self._ids = np.array(vocabulary.ids, ID)
        self._added_tokens = vocabulary.added_tokens
        self._tokenizer_file = tokenizer_json

    def __call__(self, word_lists: Iterable[list[str]]) -> pa.Array:
        return pa.concat_arrays([self._encode_words(words) for words in word_lists])

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: list[str]) -> pa.Array:
        fallback_indices = [
            i
            for i, word in enumerate(words)
            if len(word) > _LONG_WORD_THRESHOLD or self._added_tokens.search(word)
        ]
        fallback_ids = [
            np.array(self._library.encode(words[i], add_special_tokens=False).ids, ID)
            for i in fallback_indices
        ]
        lines = [word.replace("\n", " ") for word in words]
        for i in fallback_indices:
            lines[i] = ""
        indices = np.arange(len(words))
        indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays(
            [self._encode_lines(lines), pa.array(map(bytes, fallback_ids), pa.binary())]
        ).take(indices)

    def _encode_lines(self, lines: list[str]) -> pa.Array:
        text = "\n".join([*map(composed, lines), ""])
        lowercase_table = {
            ord(character): lowered(character) for character in set(text)
        }
        charset = set("".join(lowercase_table.values())) | {LETTER, DIGIT, OTHER}
        letters, digits, others = [
            re.escape(
                "".join(
                    sorted(
                        character
                        for character in charset
                        if kind_of(character) == char_class
                    )
                )
            )
            for char_class in (LETTER, DIGIT, OTHER)
        ]
        pattern = "|".join(
            [f"[{letters}]+", "\n", *CONTRACTIONS, f"[{digits}]", f"[{others}]+"]
        )
        pretokens = re.findall(pattern, text.translate(lowercase_table))
        ranks = np.array(
            self._merger.encode_ordinary(" ".join([*pretokens, ""])), np.intp
        )
        line_ends = np.flatnonzero(ranks == self._line_break)
        return binary_array(
            self._ids[np.delete(ranks, line_ends)],
            np.append(0, line_ends - np.arange(len(line_ends))),
        )


def parse_tokenizer_config(tokenizer_json: str) -> dict:
    """Parse a tokenizer's JSON config, raising ``ValueError`` if the tokenizer type is unsupported."""
    config = json.loads(tokenizer_json)
    split = {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    }
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    model = config["model"]
    if not (
        (config["normalizer"] or {}).get("normalizers")
        == [{"type": "NFC"}, collapse_spaces, {"type": "Lowercase"}]
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == [split, byte_level]
        and model.get("end_of_word_suffix")
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only a lower-casing, byte-level BPE tokenizer with word ends is supported"
        )
    return config


# Unicode tables differ between versions, so these three functions delegate to the tokenizers library.
def composed(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


@cache
def lowered(character: str) -> str:
    return normalizers.Lowercase().normalize_str(character)


@cache
def kind_of(character: str) -> str:
    return next(
        (
            char_class
            for char_class, splitter in _char_class_splitters().items()
            if not splitter.pre_tokenize_str(character)
        ),
        OTHER,
    )


@cache
def _char_class_splitters() -> dict[str, pre_tokenizers.Split]:
    patterns = {LETTER: r"\p{L}", DIGIT: r"\p{N}", SPACE: r"\s"}
    return {
        char_class: pre_tokenizers.Split(Regex(pattern), "removed")
        for char_class, pattern in patterns.items()
    }


def _byte_alphabet() -> dict[int, str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next free code point from 256."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        byte: chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
        if byte != WORD_END
    }
