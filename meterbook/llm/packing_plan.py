"""Plan how to pack items into windows using only their length histogram.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without Cross-contamination"
(2021). The cost depends on the window size, not on the number of items.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A combination of item ``lengths`` packed into one window, used ``repeats`` times."""

    lengths: tuple[int, ...]
    repeats: int


class Layout(NamedTuple):
    """A packing plan: the ``parts`` each item length is split into, and the ``patterns`` over length buckets."""

    parts: dict[int, list[int]]
    patterns: list[Pattern]


def plan_layout(
    counts: Mapping[int, int],
    window: int,
    classes: int,
    depth: int,
    max_padding: float | None,
) -> Layout:
    """Pack ``counts[n]`` items of each length n, rounded up into ``classes`` buckets, splitting only when needed.

    Some lengths have no complement, for example when all items fill just over half a window. While the window
    count exceeds the minimum by more than the ``max_padding`` ratio, a prefix (1/2, 1/4, 1/8, ... of a window) is
    split off the items in the buckets that cause the most padding, and the packing is solved again.
    ``max_padding=None`` disables splitting.
    """
    prefix_lengths = [
        (classes >> shift) * window // classes
        for shift in range(1, classes.bit_length())
    ]

    def get_bucket(length: int) -> int:
        return -(-length * classes // window)

    def solve(parts: dict[int, list[int]]) -> Layout:
        histogram = np.zeros(classes + 1, np.int64)
        for length, count in counts.items():
            np.add.at(histogram, list(map(get_bucket, parts[length])), count)
        return Layout(parts, plan_packing(histogram, depth))

    def split_prefixes(lengths: list[int], buckets: set[int]) -> Iterator[int]:
        for length in lengths:
            prefix = (
                next((prefix for prefix in prefix_lengths if prefix < length), 0)
                if get_bucket(length) in buckets
                else 0
            )
            yield from filter(None, [prefix, length - prefix])

    layout = solve({length: [length] for length in counts})
    for _ in prefix_lengths:
        if max_padding is None or not (
            buckets_to_split := _find_lengths_to_split(
                layout.patterns, classes, max_padding
            )
        ):
            break
        layout = solve(
            {
                length: list(split_prefixes(lengths, buckets_to_split))
                for length, lengths in layout.parts.items()
            }
        )
    return layout


def resolve_exact_patterns(
    counts: Mapping[int, int], layout: Layout, window: int, classes: int, depth: int
) -> list[Pattern]:
    """Convert the bucketed patterns of ``layout`` to exact lengths.

    Each combination that fills the window takes the longest items that fit its buckets. Remaining items are packed
    greedily by exact length, because rounding error would accumulate in a window with many short items.
    """
    remaining, patterns = [0] * (window + 1), []
    for original_length, count in counts.items():
        for length in layout.parts[original_length]:
            remaining[length] += count
    for buckets, repeats in layout.patterns:
        while repeats and len(buckets) <= depth and sum(buckets) == classes:
            lengths = []
            for bucket in buckets:
                candidates = range(bucket * window // classes, 0, -1)
                lengths.append(
                    next(
                        length
                        for length in candidates
                        if remaining[length] > lengths.count(length)
                    )
                )
            patterns.append(_allocate_pattern(remaining, tuple(lengths), repeats))
            repeats -= patterns[-1].repeats
    return [*patterns, *_pack_greedily(remaining)]


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[Pattern]:
    """Return patterns that use exactly ``histogram[n]`` items of each length n >= 1.

    The last histogram index is the window size. Repeat counts are fitted to the histogram for combinations of
    up to ``depth`` lengths that fill the window, then rounded and capped by the available items. Remaining
    items are packed greedily.
    """
    window = len(histogram) - 1
    combinations = np.array(
        [
            lengths + (0,) * (depth - len(lengths))
            for lengths in integer_partitions(window, depth, window)
        ]
    )
    repeats = non_negative_least_squares(combinations, histogram)
    remaining, patterns = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        patterns.append(
            _allocate_pattern(
                remaining,
                tuple(filter(None, combinations[index].tolist())),
                round(repeats[index]),
            )
        )
    return [
        pattern
        for pattern in [*patterns, *_pack_greedily(remaining)]
        if pattern.repeats
    ]


def integer_partitions(
    total: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of at most ``depth`` lengths, each up to ``max_length``, summing to ``total``."""
    if total == 0:
        yield ()
    elif depth:
        for length in range(min(total, max_length), (total - 1) // depth, -1):
            yield from (
                (length, *rest)
                for rest in integer_partitions(total - length, depth - 1, length)
            )


def non_negative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the repeat counts of the zero-padded ``combinations`` that best fit ``histogram``.

    Uses the Lawson-Hanson active-set method. The solution has no more nonzero coefficients than there are
    lengths, so rounding introduces little error.
    """
    scale = max(1, histogram.max())
    target = histogram[1:] / scale
    passive_set = np.empty(0, np.intp)
    columns = np.empty((0, len(target)))
    coeffs = np.empty(0)
    for _ in range(10 * len(target)):
        neg_gradient = np.append(0, target - coeffs @ columns)[combinations].sum(axis=1)
        neg_gradient[passive_set] = 0
        best_idx = neg_gradient.argmax()
        if neg_gradient[best_idx] < 1e-9:
            break
        column = np.bincount(combinations[best_idx], minlength=len(histogram))[1:]
        passive_set = np.append(passive_set, best_idx)
        columns = np.vstack([columns, column])
        coeffs = np.append(coeffs, 0)
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ target))
            <= 0
        ).any():
            # Step towards the unconstrained solution until a coefficient hits zero, then drop it from the passive set.
            blocking = np.flatnonzero(unconstrained <= 0)
            steps = coeffs[blocking] / np.maximum(
                coeffs[blocking] - unconstrained[blocking], 1e-300
            )
            keep_mask = np.arange(len(passive_set)) != blocking[steps.argmin()]
            passive_set = passive_set[keep_mask]
            columns = columns[keep_mask]
            coeffs = (coeffs + steps.min() * (unconstrained - coeffs))[keep_mask]
        coeffs = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[passive_set] = coeffs * scale
    return repeats


def _find_lengths_to_split(
    patterns: Sequence[Pattern], window: int, max_padding: float
) -> set[int]:
    """Find the fewest lengths that explain the excess padding, attributing a window's padding to its longest item."""
    padding_by_length = Counter()
    for lengths, repeats in patterns:
        padding_by_length[max(lengths)] += (window - sum(lengths)) * repeats
    capacity = window * sum(repeats for _, repeats in patterns)
    excess = capacity - window * math.ceil(
        (capacity - padding_by_length.total()) * (1 + max_padding) / window
    )
    lengths_to_split = set()
    for length, padding in padding_by_length.most_common():
        if excess > 0:
            lengths_to_split.add(length)
            excess -= padding
    return lengths_to_split


def _pack_greedily(remaining: list[int]) -> Iterator[Pattern]:
    """Fill each window with the longest items that fit, repeating the pattern while enough items remain."""
    available_lengths = range(1, len(remaining))
    while available_lengths := [
        length for length in available_lengths if remaining[length]
    ]:
        lengths = []
        capacity = len(remaining) - 1
        index = len(available_lengths)
        while (index := bisect_right(available_lengths, capacity, hi=index) - 1) >= 0:
            length = available_lengths[index]
            count = min(remaining[length], capacity // length)
            lengths += [length] * count
            capacity -= length * count
        yield _allocate_pattern(remaining, tuple(lengths), remaining[lengths[0]])


def _allocate_pattern(
    remaining: list[int], lengths: tuple[int, ...], max_repeats: int
) -> Pattern:
    """Allocate up to ``max_repeats`` windows with these ``lengths``, decrementing ``remaining`` in place."""
    length_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *[remaining[length] // count for length, count in length_counts.items()],
    )
    for length, count in length_counts.items():
        remaining[length] -= count * repeats
    return Pattern(lengths, repeats)
