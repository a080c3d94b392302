"""Sample suffixes from a block of texts and find repeated substrings from their sorted order.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the substring
of about half that length with the smallest hash. Equal windows therefore have equal anchors at equal
offsets, and about a dozen adjacent windows share one anchor. Only suffixes that start at anchors
are sorted. Each is truncated at the end of its last window and followed by its left context: the
bytes back to the start of its first window, in reverse order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from meterbook.llm.string_runs import Run, encode_sortable_bytes
from meterbook.llm.workers import enumerate_parts, flat_bytes, is_run_start

# Separates documents and pads short strings. This byte never occurs in valid UTF-8.
SEPARATOR_BYTE = 0xFF
# A suffix starts at `position` in its block; its windows extend `before` bytes left and `after` bytes right of that.
# In a periodic region it also represents identical suffixes up to `extent` bytes later. `bucket` is its destination.
ORIGIN_DTYPE = np.dtype(
    {
        "names": ["doc_id", "block", "position", "before", "after", "extent", "bucket"],
        "formats": ["<i8", "<i4", "<i4", "<i2", "<i2", "<i4", "<i4"],
    }
)
SPAN_DTYPE = np.dtype([("block", "<i4"), ("start", "<i4"), ("end", "<i4")])

_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class WindowShape:
    """Lengths in bytes derived from the window size."""

    window: int

    def __post_init__(self):
        if not 8 <= self.window <= 4096:
            raise ValueError("the shortest repeat must have between 8 and 4096 bytes")

    @property
    def anchor(self) -> int:
        return max(8, self.window // 16 * 8)

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.window - self.anchor

    @property
    def width(self) -> int:
        """Length in bytes of a suffix and its left context, padded to whole machine words."""
        return (self.window + self.reach) // 8 * 8 + 8


class Block:
    """Concatenated texts, each followed by `SEPARATOR_BYTE`. Text i occupies ``starts[i]`` to ``ends[i]``."""

    def __init__(
        self, number: int, doc_ids: np.ndarray, texts: pa.Array, shape: WindowShape
    ):
        self.number = number
        self.doc_ids = doc_ids
        self.shape = shape
        data, offsets = flat_bytes(texts)
        self.data = np.pad(
            np.insert(data, offsets[1:], SEPARATOR_BYTE),
            shape.width,
            constant_values=SEPARATOR_BYTE,
        )
        self.starts = offsets[:-1] + np.arange(len(texts)) + shape.width
        self.ends = self.starts + np.diff(offsets)

    def anchored_suffixes(self) -> np.ndarray:
        """Return the origins of suffixes that together cover every window of every text exactly once."""
        window_size = self.shape.window
        anchors = np.concatenate(
            [
                self._anchors(start)
                for start in range(
                    0, len(self.data) - window_size + 1, _WINDOWS_PER_BATCH
                )
            ]
        )
        is_group_start = is_run_start(anchors)
        is_group_start[self.starts] = is_group_start[
            np.maximum(self.ends - window_size + 1, self.starts)
        ] = True
        offsets = np.flatnonzero(is_group_start)
        offsets = offsets[offsets >= self.starts[0]]
        text_indices = np.searchsorted(self.starts, offsets[:-1], "right") - 1
        is_in_text = offsets[:-1] + window_size <= self.ends[text_indices]
        first_starts = offsets[:-1][is_in_text]
        last_starts = offsets[1:][is_in_text] - 1

        origins = np.empty(len(first_starts), ORIGIN_DTYPE)
        origins["doc_id"], origins["block"] = (
            self.doc_ids[text_indices[is_in_text]],
            self.number,
        )
        origins["position"] = positions = anchors[first_starts]
        origins["before"], origins["after"] = (
            positions - first_starts,
            last_starts + window_size - positions,
        )
        return self._fold_periods(origins)

    def anchors_at(self, origins: np.ndarray) -> np.ndarray:
        return sliding_window_view(self.data, self.shape.anchor)[origins["position"]]

    def sorted_run(self, origins: np.ndarray) -> Run:
        return Run.sort(self._strings(origins), origins)

    def _fold_periods(self, origins: np.ndarray) -> np.ndarray:
        """Collapse consecutive identical suffixes into one. Periodic text like "-----" produces one per byte."""
        is_adjacent = (
            np.diff(origins["position"]) == _window_counts(origins, self.shape)[1:]
        )
        candidates = np.flatnonzero(is_adjacent & (np.diff(origins["before"]) == 0)) + 1
        is_new = np.ones(len(origins), bool)
        for batch in np.array_split(
            candidates, 1 + len(candidates) // _WINDOWS_PER_BATCH
        ):
            is_new[batch] = (
                self._strings(origins[batch]) != self._strings(origins[batch - 1])
            ).any(axis=1)
        collapsed = origins[is_new]
        collapsed["extent"] = (
            origins["position"][np.roll(is_new, -1)] - collapsed["position"]
        )
        return collapsed

    def _strings(self, origins: np.ndarray) -> np.ndarray:
        window_size = self.shape.window
        context_size = self.shape.width - self.shape.window
        suffix_bytes = sliding_window_view(self.data, window_size)[origins["position"]]
        left_context = sliding_window_view(self.data, context_size)[
            origins["position"] - context_size
        ][:, ::-1]
        suffix_bytes[
            np.arange(window_size, dtype=np.int16) >= origins["after"][:, None]
        ] = SEPARATOR_BYTE
        left_context[
            np.arange(context_size, dtype=np.int16) >= origins["before"][:, None]
        ] = SEPARATOR_BYTE
        return np.hstack([suffix_bytes, left_context])

    def _anchors(self, start: int) -> np.ndarray:
        """Return the anchor position of each window in the batch at ``start``, taking the leftmost on hash ties."""
        data = self.data[start : start + _WINDOWS_PER_BATCH + self.shape.window - 1]
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        position_count = len(data) - self.shape.anchor + 1
        hashes = np.zeros(position_count, np.uint64)
        for offset in range(0, self.shape.anchor, 8):
            hashes += words[offset : offset + position_count]
            hashes *= _HASH_MULTIPLIER
        # Pack the hash into the high 16 bits and the position into the low 16, so a sliding minimum finds both.
        minima = ((hashes >> 32).astype(np.uint32) & 0xFFFF_0000) | np.arange(
            position_count, dtype=np.uint32
        )
        covered = 1
        while step := min(covered, self.shape.reach + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & 0xFFFF).astype(np.int32) + start


def expand_to_windows(origins: np.ndarray, shape: WindowShape) -> np.ndarray:
    """Expand each suffix into one suffix per window that it covers."""
    origin_indices, window_offsets = enumerate_parts(_window_counts(origins, shape))
    windows = origins[origin_indices]
    windows["position"] += (window_offsets - windows["before"]).astype(np.int32)
    windows["before"], windows["after"] = 0, shape.window
    return windows


def hash_strings(strings: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(strings), np.uint64)
    for word in np.ascontiguousarray(strings).view("<u8").T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes * _HASH_MULTIPLIER


def deduplicate_run(run: Run) -> tuple[Run, np.ndarray]:
    """Among equal strings, keep those of the earliest document and return the others' windows as spans to remove."""
    is_duplicate = _has_earlier_document(
        run.shared < run.strings.shape[1], run.tags["doc_id"]
    )
    keep_indices = np.flatnonzero(~is_duplicate)
    duplicates = run.tags[is_duplicate]
    # The common prefix length of two retained strings is the minimum over the adjacent pairs between them.
    prefix_lengths = np.minimum.reduceat(
        run.shared[: keep_indices.max(initial=-1) + 1],
        np.append(0, keep_indices + 1)[:-1],
    )
    return Run(
        run.strings[keep_indices], prefix_lengths, run.tags[keep_indices]
    ), _build_spans(duplicates, duplicates["before"], duplicates["after"])


def find_repeated_spans(run: Run, shape: WindowShape) -> np.ndarray:
    """Return the spans of the windows in ``run`` that also occur in an earlier document in the run.

    Two windows that start ``lookback`` bytes before their suffixes are equal if those bytes of left
    context match and the suffixes share the remaining bytes, as given by the run's common prefix lengths.
    """
    origins, size = run.tags, len(run.tags)
    doc_ids, before, after = [
        origins[field].copy() for field in ("doc_id", "before", "after")
    ]
    anchor_keys = encode_sortable_bytes(np.cumsum(run.shared < shape.anchor))
    context_run = Run.sort(
        np.hstack([anchor_keys, run.strings[:, shape.window :]]), np.arange(size)
    )
    context_ranks = np.argsort(context_run.tags)

    max_lookback = np.full(size, -1)
    min_lookback = np.full(size, shape.reach)
    for lookback in range(shape.reach + 1):
        candidates = np.flatnonzero(
            (before >= lookback) & (after >= shape.window - lookback)
        )
        suffix_groups = np.cumsum(run.shared < shape.window - lookback)[candidates]
        context_groups = np.cumsum(
            context_run.shared < anchor_keys.shape[1] + lookback
        )[context_ranks[candidates]]
        window_keys = suffix_groups * (size + 1) + context_groups
        order = np.argsort(window_keys, kind="stable")
        candidates = candidates[order]
        repeats = candidates[
            _has_earlier_document(is_run_start(window_keys[order]), doc_ids[candidates])
        ]
        max_lookback[repeats], min_lookback[repeats] = lookback, np.minimum(
            min_lookback[repeats], lookback
        )
    has_repeat = max_lookback >= 0
    return _build_spans(
        origins[has_repeat],
        max_lookback[has_repeat],
        shape.window - min_lookback[has_repeat],
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by block and start."""
    block_keys = spans["block"].astype(np.int64) << 32
    order = np.argsort(block_keys + spans["start"])
    spans = spans[order]
    block_keys = block_keys[order]
    running_max_end = np.maximum.accumulate(block_keys + spans["end"])
    is_group_start = block_keys + spans["start"] > np.append(-1, running_max_end[:-1])
    merged = spans[is_group_start]
    merged["end"] = (running_max_end - block_keys)[np.roll(is_group_start, -1)]
    return merged


def _window_counts(origins: np.ndarray, shape: WindowShape) -> np.ndarray:
    return origins["before"] + origins["after"] - (shape.window - 1)


def _has_earlier_document(
    is_group_start: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return whether each element's contiguous group contains a smaller document ID."""
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _build_spans(
    origins: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(origins), SPAN_DTYPE)
    spans["block"] = origins["block"]
    spans["start"], spans["end"] = (
        origins["position"] - before,
        origins["position"] + origins["extent"] + after,
    )
    return merge_spans(spans)
