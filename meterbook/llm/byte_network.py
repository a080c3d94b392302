"""A byte-level convolutional text classifier and its training loop, implemented in NumPy.

Text is split into chunks that overlap just enough for the filters to be applied once at each position.
Filter outputs are max-pooled per chunk, averaged over all chunks and fed to a logistic output unit.
The filters are too narrow to detect repeated words, so bytes that repeat a recent sequence in the
same chunk are replaced with a dedicated repeat marker.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from meterbook.llm.workers import enumerate_parts, flat_bytes, sizes_to_offsets

EMBEDDING_SIZE = 12
FILTERS = 32
FILTER_WIDTH = 6
CHUNK_STRIDE = 64
# Neither byte occurs in valid UTF-8. `PAD_BYTE` pads a text's last chunk. `REPEAT_MARKER` replaces the last
# byte of any `REPEAT_MATCH_BYTES`-byte sequence that also occurs up to `MAX_REPEAT_DISTANCE` positions earlier.
PAD_BYTE = 0xFF
REPEAT_MARKER = 0xFE
REPEAT_MATCH_BYTES = 16
MAX_REPEAT_DISTANCE = 32

BATCH_TEXTS = 32
# Each training step samples a random span of chunks per text, so long texts do not dominate.
TRAINING_CHUNKS = 16
WEIGHT_DECAY = 0.05
_CHUNKS_PER_BATCH = 1024


class Chunks(NamedTuple):
    """Chunked texts, with one chunk per column of ``data``. Text i spans columns ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks and mark repeats. An empty text yields a single chunk of padding."""
        data, offsets = flat_bytes(texts)
        counts = np.maximum(1, -(-np.diff(offsets) // CHUNK_STRIDE))
        text_idx, chunk_idx = enumerate_parts(counts)
        starts = offsets[text_idx] + chunk_idx * CHUNK_STRIDE
        chunk_size = CHUNK_STRIDE + FILTER_WIDTH - 1
        windows = sliding_window_view(np.pad(data, (0, chunk_size)), chunk_size)[starts]
        windows[np.arange(chunk_size) >= (offsets[text_idx + 1] - starts)[:, None]] = (
            PAD_BYTE
        )
        batches = np.array_split(windows, 1 + len(windows) // _CHUNKS_PER_BATCH)
        return cls(
            np.hstack(
                [_mark_repeats(np.ascontiguousarray(batch.T)) for batch in batches]
            ),
            sizes_to_offsets(counts),
        )

    def stretches(self, text_indices: np.ndarray, rng: np.random.Generator) -> "Chunks":
        chunk_counts = np.diff(self.bounds)[text_indices]
        span_lengths = np.minimum(chunk_counts, TRAINING_CHUNKS)
        starts = self.bounds[text_indices] + rng.integers(
            chunk_counts - span_lengths + 1
        )
        span_idx, chunk_idx = enumerate_parts(span_lengths)
        return Chunks(
            self.data[:, starts[span_idx] + chunk_idx], sizes_to_offsets(span_lengths)
        )


class ByteNetwork(NamedTuple):
    """A byte-level CNN. ``filters[k]`` maps the byte embedding at window offset k to its contribution to each filter."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that scores every text 0.5.

        Bytes in the same character class start with similar embeddings, so learning generalizes across the class.
        """
        is_pad = bytes([PAD_BYTE]).__eq__
        is_repeat = bytes([REPEAT_MARKER]).__eq__
        class_checks = [
            bytes.islower,
            bytes.isupper,
            bytes.isdigit,
            bytes.isspace,
            bytes.isascii,
            is_pad,
            is_repeat,
            bool,
        ]
        embedding = rng.normal(0, 0.5, (256, EMBEDDING_SIZE))
        for byte in range(256):
            embedding[
                byte, [check(bytes([byte])) for check in class_checks].index(True)
            ] += 1
        # Scale up the repeat marker, or the model would memorize the words of a few repetitive examples instead.
        embedding[REPEAT_MARKER] *= 3
        filters = rng.normal(0, 0.3, (FILTER_WIDTH, EMBEDDING_SIZE, FILTERS))
        return cls(
            *map(
                np.float32,
                [embedding, filters, np.zeros(FILTERS), np.zeros(FILTERS), [0]],
            )
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
    ) -> "ByteNetwork":
        """Minimize the cross-entropy against ``labels`` with Adam, using class-balanced sampling."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        if not len(texts):
            return network
        chunks = Chunks.of(texts)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(texts), (steps, BATCH_TEXTS), p=sample_weights / sample_weights.sum()
        )
        # Initialize the biases so that each filter just clears the ReLU threshold on nearly all chunks.
        pooled = network._responses(chunks.stretches(batches[0], rng)).max(axis=1)
        network.filter_bias[:] = -np.quantile(pooled, 0.05, axis=0)

        exp_avg = [0] * len(network)
        exp_avg_sq = [0] * len(network)
        for step, batch in enumerate(batches, 1):
            gradients = network.gradients(chunks.stretches(batch, rng), labels[batch])
            for index, (param, gradient, lr) in enumerate(
                zip(network, gradients, _LEARNING_RATES)
            ):
                exp_avg[index] = 0.9 * exp_avg[index] + 0.1 * gradient
                exp_avg_sq[index] = 0.99 * exp_avg_sq[index] + 0.01 * gradient**2
                update = (
                    exp_avg[index]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[index] / (1 - 0.99**step)) + 1e-4)
                )
                param -= (
                    lr
                    * min(1, 2 - 2 * (step - 1) / steps)
                    * (update + WEIGHT_DECAY * param)
                )
        return network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks.of(texts)
        byte_tables = self.embedding @ self.filters
        # Precompute byte-pair tables to halve the number of lookups.
        pair_tables = (byte_tables[::2, :, None] + byte_tables[1::2, None, :]).reshape(
            -1, 256 * 256, FILTERS
        )
        pooled = np.full((chunks.data.shape[1], FILTERS), -np.inf, np.float32)
        for start in range(0, len(pooled), _CHUNKS_PER_BATCH):
            data = chunks.data[:, start : start + _CHUNKS_PER_BATCH].astype(np.intp)
            pairs = data[:-1] << 8 | data[1:]
            running_max = pooled[start : start + _CHUNKS_PER_BATCH]
            for position in range(CHUNK_STRIDE):
                np.maximum(
                    running_max,
                    _sum_lookups(pair_tables, pairs[position::2]),
                    out=running_max,
                )
        return self._combine(pooled, chunks.bounds)[-1]

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of the mean cross-entropy for each parameter, as a `ByteNetwork`."""
        responses = self._responses(chunks)
        max_positions = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, max_positions[:, None], axis=1)[:, 0]
        activations, features, scores = self._combine(pooled, chunks.bounds)

        counts = np.diff(chunks.bounds)
        grad_logits = (scores - labels) / len(labels)
        grad_pooled = (
            np.repeat(grad_logits / counts, counts)[:, None]
            * self.weights
            * (activations > 0)
        )
        chunk_idx = np.arange(len(pooled))[:, None]
        grad_tables = np.empty((FILTER_WIDTH, 256, FILTERS))
        for k in range(FILTER_WIDTH):
            flat_indices = chunks.data[max_positions + k, chunk_idx].astype(
                np.intp
            ) * FILTERS + np.arange(FILTERS)
            grad_tables[k].flat = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), 256 * FILTERS
            )
        return ByteNetwork(
            embedding=(grad_tables @ self.filters.mT).sum(axis=0),
            filters=self.embedding.T @ grad_tables,
            filter_bias=grad_pooled.sum(axis=0),
            weights=grad_logits @ features,
            bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks) -> np.ndarray:
        """Return the filter responses, indexed by chunk, position and filter."""
        return _sum_lookups(
            self.embedding @ self.filters,
            sliding_window_view(chunks.data, CHUNK_STRIDE, axis=0),
        )

    def _combine(
        self, pooled: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-chunk activations and the per-text features and scores."""
        activations = np.maximum(pooled + self.filter_bias, 0)
        features = (
            np.add.reduceat(activations, bounds[:-1], dtype=np.float64)
            / np.diff(bounds)[:, None]
        )
        return (
            activations,
            features,
            0.5
            + 0.5 * np.tanh(((features * self.weights).sum(axis=1) + self.bias) / 2),
        )


_LEARNING_RATES = ByteNetwork(
    embedding=0.01, filters=0.01, filter_bias=0.01, weights=0.05, bias=0.05
)


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Replace repeats in each chunk (one per column) with `REPEAT_MARKER`. Matches are found by length doubling."""
    is_repeat = np.zeros(chunks.shape, bool)
    for distance in range(1, MAX_REPEAT_DISTANCE + 1):
        matches = chunks[distance:] == chunks[:-distance]
        length = 1
        while step := min(length, REPEAT_MATCH_BYTES - length):
            matches = matches[step:] & matches[:-step]
            length = length + step
        is_repeat[distance + length - 1 :] |= matches
    return np.where(is_repeat & (chunks != PAD_BYTE), np.uint8(REPEAT_MARKER), chunks)


def _sum_lookups(tables: np.ndarray, indices: np.ndarray) -> np.ndarray:
    total = tables[0].take(indices[0], axis=0)
    for table, index in zip(tables[1:], indices[1:]):
        total += table.take(index, axis=0)
    return total
