"""The `word_vocabulary` tokenizer as a deterministic finite automaton (DFA) over code points.

The DFA is the product of two automata. The first pre-tokenizes text into words using the split pattern.
The second counts a word's tokens: a token sequence is the BPE tokenization if and only if BPE
encodes each adjacent pair of its tokens as that same pair (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). Its state is therefore a short list of *candidates*,
one for each position where the current token may have started.
"""

from array import array
from functools import lru_cache

from meterbook.llm.word_vocabulary import (
    CONTRACTIONS,
    DIGIT,
    NO_TOKEN,
    OTHER,
    SPACE,
    WORD_END,
    WordVocabulary,
    kind_of,
    lowered,
)

_CONTRACTION_PREFIXES = {
    word[:size] for word in CONTRACTIONS for size in range(1, len(word))
}
# Each candidate is bit-packed into one integer: its node in the token trie, the previous token, and
# the number of preceding tokens not yet emitted.
_NODE_SHIFT, _TOKEN_SHIFT = 36, 12
_TOKEN_MASK = (1 << 24) - 1
_COUNT_MASK = (1 << 12) - 1
_WORD_START = [NO_TOKEN << _TOKEN_SHIFT]


class WordBpe:
    """Token-counting DFA for a vocabulary. Input must be NFC-normalized and contain no added tokens.

    A state consists of two bytes for the current word's character class, or for the prefix of a possible
    contraction, followed by the candidates.
    """

    def __init__(self, vocabulary: WordVocabulary):
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token, token_bytes in enumerate(vocabulary.spellings):
            node = 0
            for symbol in token_bytes:
                node = self._children.setdefault(
                    256 * node + symbol, len(self._children) + 1
                )
            self._token_at[node] = token
        self._may_follow = lru_cache(maxsize=1 << 16)(vocabulary.stay_apart)
        self.start = _pack_state(SPACE, _WORD_START)

    def step(self, state: bytes, code_point: int) -> tuple[bytes, int]:
        """Consume one code point and return the next state and the number of newly finalized tokens."""
        mode = state[:2].decode().rstrip("\0")
        candidates = array("q", state[2:])
        emitted = 0
        symbols = []
        for character in lowered(chr(code_point)):
            mode = _pretokenize_step(mode, character, symbols)
        for symbol in symbols:
            candidates, count = self._read(candidates, symbol)
            emitted += count
        return _pack_state(mode, candidates), emitted

    def _read(self, candidates: list[int], symbol: int) -> tuple[list[int], int]:
        """Extend each candidate by ``symbol``. Exactly one completes a token that can follow its previous token."""
        extended = []
        for candidate in candidates:
            if node := self._children.get(256 * (candidate >> _NODE_SHIFT) + symbol):
                extended.append((node << _NODE_SHIFT) + candidate % (1 << _NODE_SHIFT))
                token = self._token_at.get(node)
                prev_token = (candidate >> _TOKEN_SHIFT) & _TOKEN_MASK
                if token is not None and (
                    prev_token == NO_TOKEN or self._may_follow(prev_token, token)
                ):
                    new_candidate = (
                        (token << _TOKEN_SHIFT) + (candidate & _COUNT_MASK) + 1
                    )
        if symbol == WORD_END:
            return _WORD_START, new_candidate & _COUNT_MASK
        extended.append(new_candidate)
        num_finalized = min([candidate & _COUNT_MASK for candidate in extended])
        return [candidate - num_finalized for candidate in extended], num_finalized


def _pretokenize_step(mode: str, character: str, symbols: list[int]) -> str:
    """Consume one character, append finalized bytes and end-of-word markers to ``symbols``, and return the new mode."""
    if mode in _CONTRACTION_PREFIXES:
        pending = mode + character
        if pending in _CONTRACTION_PREFIXES:
            return pending
        if pending in CONTRACTIONS:
            symbols += [*pending.encode(), WORD_END]
            return SPACE
        mode = OTHER
        symbols += b"'"
        for character in pending[1:]:
            mode = _pretokenize_step(mode, character, symbols)
        return mode

    char_class = kind_of(character)
    if char_class != mode and mode != SPACE:
        symbols.append(WORD_END)
    if char_class != mode and character in _CONTRACTION_PREFIXES:
        return character
    if char_class != SPACE:
        symbols += character.encode()
    if char_class == DIGIT:
        symbols.append(WORD_END)
        return SPACE
    return char_class


def _pack_state(mode: str, candidates: list[int]) -> bytes:
    return mode.encode().ljust(2, b"\0") + array("q", candidates).tobytes()
