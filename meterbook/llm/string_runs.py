"""Front coding and loser-tree merging for sorted runs of byte strings with longest common prefix (LCP) arrays.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Strings are
fixed-width and stored as the rows of a byte matrix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterbook.llm.workers import sizes_to_offsets, is_run_start

FAN_IN = 16
# Every eighth string is sampled and every eighth sample is a splitter, so each tree merges about 64 strings.
_SAMPLE_STEP = 8
_EXHAUSTED = -1


class Run(NamedTuple):
    """A run of ascending ``strings``, each one's LCP length with its predecessor (``shared``), and their ``tags``."""

    strings: np.ndarray
    shared: np.ndarray
    tags: np.ndarray

    @classmethod
    def sort(cls, strings: np.ndarray, tags: np.ndarray) -> "Run":
        order = np.argsort(sort_keys(strings))
        strings = strings[order]
        return cls(strings, common_prefix_lengths(strings), tags[order])


def sort_keys(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def encode_sortable_bytes(numbers: np.ndarray) -> np.ndarray:
    """Encode each number as four big-endian bytes, so that lexicographic order matches numeric order."""
    return numbers.astype(">u4").view(np.uint8).reshape(-1, 4)


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each string shares with its predecessor."""
    lcp = np.zeros(len(strings), np.int16)
    lcp[1:] = _first_difference(strings[1:], strings[:-1])
    return lcp


def front_code(strings: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Concatenate the strings, omitting the prefix each one shares with its predecessor."""
    return strings[np.arange(strings.shape[1], dtype=np.int16) >= lcp[:, None]]


def front_decode(suffixes: np.ndarray, lcp: np.ndarray, width: int) -> np.ndarray:
    strings = np.empty((len(lcp), width), np.uint8)
    strings[np.arange(width, dtype=np.int16) >= lcp[:, None]] = suffixes
    target_rows = np.arange(len(lcp))
    for column in range(lcp.max(initial=0)):
        target_rows = target_rows[lcp[target_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(target_rows, prepend=-1) > 1, target_rows - 1, 0)
        )
        strings[target_rows, column] = strings[source_rows, column]
    return strings


def merge(runs: Run, sizes: Sequence[int]) -> Run:
    """Merge the sorted runs concatenated in ``runs``, whose lengths are ``sizes``, `FAN_IN` at a time."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    while run_ids.any():
        order, lcp = _LoserTrees(runs, run_ids).drain()
        runs = Run(runs.strings[order], lcp, runs.tags[order])
        run_ids = run_ids // FAN_IN
    return runs


class _LoserTrees:
    """Vectorized LCP-aware loser trees that advance in lockstep, each merging a narrow key range of `FAN_IN` runs.

    Each node stores the loser of its comparison and that loser's LCP with the winner. A new candidate and
    every loser on its path to the root carry their LCP with the last emitted string. The longer LCP wins
    without a string comparison. Bytes are read only on a tie, starting after the common prefix.
    """

    def __init__(self, runs: Run, run_ids: np.ndarray):
        self.strings = runs.strings
        self.group = run_ids // FAN_IN
        self.leaf = run_ids % FAN_IN
        self.width = runs.strings.shape[1]
        self.bytes_from = sliding_window_view(
            np.append(runs.strings, np.zeros(self.width, np.uint8)), self.width
        )

        tree_ids = self._key_ranges()
        sizes = np.bincount(tree_ids)
        # Sort trees by descending size so that the active ones always form a leading slice.
        size_order = np.argsort(-sizes)
        self.sizes = sizes[size_order]
        self.output_starts = sizes_to_offsets(sizes)[size_order]
        is_head = is_run_start(tree_ids * FAN_IN + self.leaf)
        self.shared_by_next = np.append(
            np.where(is_head, _EXHAUSTED, runs.shared)[1:], _EXHAUSTED
        )

        heads = np.flatnonzero(is_head)
        candidates, lcp = np.zeros((FAN_IN, len(sizes)), np.int64), np.full(
            (FAN_IN, len(sizes)), _EXHAUSTED
        )
        leaf_idx = self.leaf[heads], np.argsort(size_order)[tree_ids[heads]]
        candidates[leaf_idx], lcp[leaf_idx] = heads, 0
        self.losers = np.zeros_like(candidates)
        self.losers_shared = np.zeros_like(lcp)
        while (num_pairs := len(candidates) // 2) > 0:
            operands = [
                array.ravel()
                for array in (candidates[::2], lcp[::2], candidates[1::2], lcp[1::2])
            ]
            candidates, lcp, *loser_state = [
                array.reshape(num_pairs, -1) for array in self._play(*operands)
            ]
            (
                self.losers[num_pairs : 2 * num_pairs],
                self.losers_shared[num_pairs : 2 * num_pairs],
            ) = loser_state
        self.winners = candidates[0]
        self.winners_shared = lcp[0]

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge each group of runs and return the sorted indices and their LCP array."""
        order = np.empty(len(self.strings), np.int64)
        lcp = np.empty(len(self.strings), np.int16)
        losers = self.losers.ravel()
        losers_lcp = self.losers_shared.ravel()
        num_trees = len(self.sizes)
        winner = self.winners
        winner_lcp = self.winners_shared
        for step in range(self.sizes[0]):
            num_active = np.count_nonzero(self.sizes > step)
            winner = winner[:num_active]
            output_idx = self.output_starts[:num_active] + step
            order[output_idx], lcp[output_idx] = winner, winner_lcp[:num_active]
            node = FAN_IN + self.leaf[winner]
            winner, winner_lcp = winner + 1, self.shared_by_next[winner]
            while (node := node >> 1)[0]:
                flat_idx = node * num_trees + np.arange(num_active)
                result = self._play(
                    winner, winner_lcp, losers[flat_idx], losers_lcp[flat_idx]
                )
                winner, winner_lcp, losers[flat_idx], losers_lcp[flat_idx] = result

        boundaries = self.output_starts[(self.sizes > 0) & (self.output_starts > 0)]
        boundaries = boundaries[self.group[boundaries] == self.group[boundaries - 1]]
        lcp[boundaries] = _first_difference(
            self.strings[order[boundaries]], self.strings[order[boundaries - 1]]
        )
        return order, lcp

    def _key_ranges(self) -> np.ndarray:
        """Return each string's tree id by range partitioning. Ties are broken by position to avoid skew."""
        keys = sort_keys(
            np.hstack(
                [
                    encode_sortable_bytes(self.group),
                    self.strings,
                    encode_sortable_bytes(np.arange(len(self.group))),
                ]
            )
        )
        return (
            np.searchsorted(np.sort(keys[::_SAMPLE_STEP])[::_SAMPLE_STEP], keys)
            + self.group
        )

    def _play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ):
        """Compare pairs and return the winners, their unchanged LCPs, the losers, and their LCPs with the winners."""
        left_wins = left_lcp > right_lcp
        loser_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero(
            (left_lcp == right_lcp) & (left_lcp != _EXHAUSTED) & (left_lcp < self.width)
        )
        known_lcp = left_lcp[tied]
        left_pos = left[tied] * self.width + known_lcp
        right_pos = right[tied] * self.width + known_lcp
        extra_lcp = np.minimum(
            _first_difference(self.bytes_from[left_pos], self.bytes_from[right_pos]),
            self.width - known_lcp,
        )
        left_wins[tied] = (
            self.bytes_from[left_pos + extra_lcp, 0]
            < self.bytes_from[right_pos + extra_lcp, 0]
        )
        loser_lcp[tied] = known_lcp + extra_lcp
        winner = np.where(left_wins, left, right)
        return winner, np.maximum(left_lcp, right_lcp), left + right - winner, loser_lcp


def _first_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    first_mismatch = differs.argmax(axis=1)
    return np.where((first_mismatch > 0) | differs[:, 0], first_mismatch, left.shape[1])
