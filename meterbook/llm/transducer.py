"""Run a deterministic counting transducer over a batch of texts split into chunks.

All chunks are processed in lockstep, so a chunk's entry state is not known in advance.
Each chunk is therefore summarised as a map from entry state to exit state and count, and a parallel
prefix scan composes the maps of each text.
"""

from collections.abc import Callable, Hashable

import numpy as np

from meterbook.llm.workers import enumerate_parts, sizes_to_offsets, is_run_start

START_STATE = 0
_SYMBOL_BITS = 21
_HASH_MULTIPLIER = 0x1E37_79B9_7F4A_7C15
_EMPTY_SLOT = -1


class Transducer:
    """Lazily built transition table for ``step``, which maps (state, symbol) to (next state, emitted count).

    A tokenizer has far too many states to enumerate, and real text reaches few of them. Each transition
    is therefore compiled on first use and cached in an open-addressing hash table.
    """

    def __init__(
        self, start: Hashable, step: Callable[[Hashable, int], tuple[Hashable, int]]
    ):
        self._step = step
        self._states = [start]
        self._numbers = {start: START_STATE}
        self._keys = np.full(1 << 16, _EMPTY_SLOT)
        self._arcs = np.zeros(1 << 16, np.int64)
        self.transition_count = 0

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted count for each (state, symbol) pair."""
        keys = (states << _SYMBOL_BITS) | symbols
        slots, missing_indices = self._find(keys)
        arcs = self._arcs[slots]
        if len(missing_indices):
            new_keys, inverse = np.unique(keys[missing_indices], return_inverse=True)
            new_arcs = np.array([self._compile(key) for key in new_keys.tolist()])
            self._store(new_keys, new_arcs)
            arcs[missing_indices] = new_arcs[inverse]
        return _unpack_pairs(arcs)

    def _compile(self, key: int) -> int:
        source_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        state, count = self._step(self._states[source_id], symbol)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return _pack_pair(state_id, count)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's existing or insertion slot, found by linear probing, and the indices of missing keys."""
        mask = len(self._keys) - 1
        slots = ((keys * _HASH_MULTIPLIER) >> (64 - mask.bit_length())) & mask
        probing = initial_misses = np.flatnonzero(self._keys[slots] != keys)
        while len(probing := probing[self._keys[slots[probing]] != _EMPTY_SLOT]):
            slots[probing] = (slots[probing] + 1) & mask
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots, initial_misses[self._keys[slots[initial_misses]] == _EMPTY_SLOT]

    def _store(self, keys: np.ndarray, arcs: np.ndarray) -> None:
        self.transition_count += len(keys)
        if 2 * self.transition_count > len(self._keys):
            is_occupied = self._keys != _EMPTY_SLOT
            capacity = 2 << self.transition_count.bit_length()
            keys = np.append(self._keys[is_occupied], keys)
            arcs = np.append(self._arcs[is_occupied], arcs)
            self._keys, self._arcs = np.full(capacity, _EMPTY_SLOT), np.zeros(
                capacity, np.int64
            )
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            is_inserted = self._keys[slots] == keys
            self._arcs[slots[is_inserted]] = arcs[is_inserted]
            keys = keys[~is_inserted]
            arcs = arcs[~is_inserted]


def running_counts(
    transducer: Transducer,
    symbols: np.ndarray,
    chunk_offsets: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    """Return the cumulative emitted count at the end of each chunk, measured from the start of its text."""
    chunk_ids, counts, successor = _build_state_maps(
        transducer, symbols, chunk_offsets, text_ids
    )
    # The entry state of each text's first chunk is known. Each pass composes every map with its successor
    # (pointer jumping), doubling both the chunks a map covers and the prefix with resolved entry states.
    sentinel = len(chunk_ids)
    resolved = np.flatnonzero(is_run_start(text_ids)[chunk_ids])
    prefix_counts = np.zeros(len(resolved), np.int64)
    jump_counts = np.append(counts, 0)
    successor = np.append(successor, sentinel)
    while (has_successor := successor[resolved] < sentinel).any():
        prefix_counts = np.append(
            prefix_counts,
            prefix_counts[has_successor] + jump_counts[resolved[has_successor]],
        )
        resolved = np.append(resolved, successor[resolved[has_successor]])
        jump_counts = jump_counts + jump_counts[successor]
        successor = successor[successor]
    totals = np.empty(len(text_ids), np.int64)
    totals[chunk_ids[resolved]] = prefix_counts + counts[resolved]
    return totals


def _build_state_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    chunk_offsets: np.ndarray,
    text_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk ID, emitted count and successor entry in the next chunk for every state map entry.

    Each chunk is evaluated from the start state and from every possible exit state of the previous chunk.
    A state that a chunk leaves unchanged, as in a long run of one letter, is speculatively propagated
    to later chunks with an exponentially growing lookahead.
    """
    remaining_chunks = (
        sizes_to_offsets(np.bincount(text_ids))[text_ids + 1]
        - np.arange(len(text_ids))
        - 1
    )
    entries = exit_states = counts = np.empty(0, np.int64)
    pending_entries = _pack_pair(np.arange(len(text_ids)), START_STATE)
    lookahead = np.ones(len(text_ids), np.int64)
    while len(pending_entries):
        chunk_ids, states = _unpack_pairs(pending_entries)
        new_exit_states, new_counts = _run_chunks(
            transducer, symbols, chunk_offsets, chunk_ids, states
        )
        entries = np.append(entries, pending_entries)
        exit_states = np.append(exit_states, new_exit_states)
        counts = np.append(counts, new_counts)
        next_entries = _pack_pair(chunk_ids + 1, new_exit_states)
        next_lookahead = np.where(
            new_exit_states == states, 2 * lookahead[chunk_ids], 1
        ) * ~np.isin(next_entries, entries)
        source_indices, skips = enumerate_parts(
            np.minimum(next_lookahead, remaining_chunks[chunk_ids])
        )
        lookahead[chunk_ids[source_indices] + 1 + skips] = next_lookahead[
            source_indices
        ]
        pending_entries = np.setdiff1d(
            next_entries[source_indices] + _pack_pair(skips, 0), entries
        )

    (chunk_ids, _), order = _unpack_pairs(entries), np.argsort(entries)
    successor = np.append(order, 0)[
        np.searchsorted(entries[order], _pack_pair(chunk_ids + 1, exit_states))
    ]
    return (
        chunk_ids,
        counts,
        np.where(remaining_chunks[chunk_ids] > 0, successor, len(chunk_ids)),
    )


def _run_chunks(
    transducer: Transducer,
    symbols: np.ndarray,
    chunk_offsets: np.ndarray,
    chunk_ids: np.ndarray,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run chunks from their entry ``states`` and return their exit states and emitted counts.

    Chunks are sorted by descending length internally, so the active ones always form a prefix.
    """
    sizes = chunk_offsets[chunk_ids + 1] - chunk_offsets[chunk_ids]
    order = np.argsort(-sizes, kind="stable")
    starts = chunk_offsets[chunk_ids[order]]
    states = states[order]
    counts = np.zeros(len(chunk_ids), np.int64)
    for step, finished_count in enumerate(np.bincount(sizes).cumsum()[:-1]):
        active = slice(len(chunk_ids) - finished_count)
        states[active], emitted = transducer.advance(
            states[active], symbols[starts[active] + step]
        )
        counts[active] += emitted
    inverse_order = np.argsort(order)
    return states[inverse_order], counts[inverse_order]


def _pack_pair(high, low):
    """Pack two 32-bit integers into one 64-bit integer that sorts by ``high`` first."""
    return (high << 32) | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFF_FFFF
