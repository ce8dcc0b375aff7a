"""A byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks, so that every window of ``FILTER_WIDTH`` bytes is fully
contained in one of them. Learned filters are convolved with each chunk and max-pooled over each
half of it. A hidden layer maps the maximum and the absolute difference of the two pooled values to
the chunk's features; the difference is what detects repetitive text. The features are mean- and
max-pooled over all chunks to predict the probability.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from opstally.llm.batches import lengths_to_offsets, concat_ranges
from opstally.llm.optimizing import Adam
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 256
CHUNK_STRIDE = 248
FILTER_WIDTH = 5
NUM_FILTERS = 32
NUM_FEATURES = 16
_POOL_WIDTH = (CHUNK_BYTES - FILTER_WIDTH + 1) // 2
# This byte never occurs in valid UTF-8, so it is safe to use as padding.
_PADDING = b"\xff"
# Small enough for the activations to fit in the CPU cache.
_CHUNKS_PER_TILE = 8
_TRAIN_BATCH_SIZE = 24


@dataclass(frozen=True)
class Chunks:
    """A batch of chunked texts: one row of bytes per chunk, and the chunk count of each text."""

    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def covering(cls, texts: Sequence[bytes]) -> Chunks:
        """Chunk each text, right-aligning the last chunk so only very short texts need padding."""
        padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
        offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
        counts = -((CHUNK_BYTES - np.diff(offsets)) // CHUNK_STRIDE) + 1
        starts = np.minimum(
            np.repeat(offsets[:-1], counts) + CHUNK_STRIDE * concat_ranges(0, counts),
            np.repeat(offsets[1:], counts) - CHUNK_BYTES,
        )
        data = np.frombuffer(b"".join(padded), np.uint8)
        return cls(sliding_window_view(data, CHUNK_BYTES)[starts], counts)


@dataclass(frozen=True)
class ByteCNN:
    """Model weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteCNN:
        """Initialize a network that predicts 0.5 for every text."""
        return cls(
            # The negative mean keeps the max-pooled activations of typical text near zero.
            filters=rng.normal(-1, 1, (FILTER_WIDTH, 256, NUM_FILTERS)).astype(
                np.float32
            ),
            hidden=rng.normal(
                0, NUM_FILTERS**-0.5, (2 * NUM_FILTERS, NUM_FEATURES)
            ).astype(np.float32),
            hidden_bias=np.zeros(NUM_FEATURES, np.float32),
            output=np.zeros(2 * NUM_FEATURES, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text in a non-empty batch."""
        chunks = Chunks.covering(texts)
        pooled = np.hstack(
            [
                self._convolve(tile).max(axis=1)
                for tile in _split_into_tiles(chunks.rows)
            ]
        )
        return self._combine(_max_and_diff_features(pooled), chunks.counts)[2]

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        chunks = Chunks.covering(texts)
        max_positions = np.hstack(
            [
                self._convolve(tile).argmax(axis=1)
                for tile in _split_into_tiles(chunks.rows)
            ]
        )
        max_positions[1] += _POOL_WIDTH
        max_positions += CHUNK_BYTES * np.arange(len(chunks.rows))[:, None]
        # Only the bytes in the window selected by max pooling affect the output.
        weight_indices = [
            chunks.rows.take(max_positions + k).astype(int) * NUM_FILTERS
            + np.arange(NUM_FILTERS)
            for k in range(FILTER_WIDTH)
        ]
        pooled = sum(
            weights.take(indices)
            for weights, indices in zip(self.filters, weight_indices)
        )
        features = _max_and_diff_features(pooled)
        chunk_features, text_features, probability = self._combine(
            features, chunks.counts
        )

        grad_logit = (probability - labels) / len(labels)
        text_idx = np.repeat(np.arange(len(labels)), chunks.counts)
        is_max = chunk_features == text_features[text_idx, NUM_FEATURES:]
        tie_counts = np.add.reduceat(is_max, lengths_to_offsets(chunks.counts)[:-1])
        grad_chunk_features = grad_logit[text_idx, None] * (
            self.output[:NUM_FEATURES] / chunks.counts[text_idx, None]
            + self.output[NUM_FEATURES:] * is_max / tie_counts[text_idx]
        )
        grad_preactivation = grad_chunk_features * (1 - chunk_features**2)
        grad_max, grad_diff = np.hsplit(grad_preactivation @ self.hidden.T, 2)
        diff_sign = np.sign(pooled - pooled[::-1])
        grad_pooled = (grad_max * (1 + diff_sign) / 2 + grad_diff * diff_sign).ravel()
        grad_filters = [
            np.bincount(indices.ravel(), grad_pooled, 256 * NUM_FILTERS)
            for indices in weight_indices
        ]
        return {
            "filters": np.reshape(grad_filters, self.filters.shape),
            "hidden": features.T @ grad_preactivation,
            "hidden_bias": grad_preactivation.sum(axis=0),
            "output": grad_logit @ text_features,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _convolve(self, rows: np.ndarray) -> np.ndarray:
        """Return activations with axes (half, position, chunk, filter).

        The input bytes are treated as one-hot, so the multiplications reduce to table lookups.
        """
        columns = rows.T.astype(np.intp, order="C")
        activations = self.filters[0].take(columns[: 2 * _POOL_WIDTH], axis=0)
        for k in range(1, FILTER_WIDTH):
            activations += self.filters[k].take(
                columns[k : k + 2 * _POOL_WIDTH], axis=0
            )
        return activations.reshape(2, _POOL_WIDTH, len(rows), NUM_FILTERS)

    def _combine(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the chunk features, their mean and max per text, and each text's probability."""
        chunk_features = np.tanh(features @ self.hidden + self.hidden_bias)
        starts = lengths_to_offsets(counts)[:-1]
        text_features = np.hstack(
            [
                np.add.reduceat(chunk_features, starts) / counts[:, None],
                np.maximum.reduceat(chunk_features, starts),
            ]
        )
        logit = text_features @ self.output + self.output_bias
        return chunk_features, text_features, 0.5 + 0.5 * np.tanh(logit / 2)


def train_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    scramble_prob: float,
    seed: int,
) -> ByteCNN:
    """Train a network on full texts with binary labels. Empty input returns an untrained network.

    As data augmentation, each sampled text has its alphabet permuted with probability
    ``scramble_prob``. This preserves its structure but hides its words, so the network cannot
    simply memorize a training set of a few hundred examples.
    """
    rng = np.random.default_rng(seed)
    network = ByteCNN.untrained(rng)
    optimizer = Adam(vars(network), rate=0.02, steps=steps)
    for _ in range(steps if len(texts) else 0):
        batch_indices = rng.choice(
            len(texts), min(_TRAIN_BATCH_SIZE, len(texts)), replace=False
        )
        batch_texts = [
            (
                _scramble_letters(texts[i], rng)
                if rng.random() < scramble_prob
                else texts[i]
            )
            for i in batch_indices
        ]
        optimizer.step(**network.gradients(batch_texts, labels[batch_indices]))
    return network


def _scramble_letters(text: bytes, rng: np.random.Generator) -> bytes:
    letters = "".join(rng.permutation(list(string.ascii_lowercase))).encode()
    return text.translate(
        bytes.maketrans(string.ascii_letters.encode(), letters + letters.upper())
    )


def _max_and_diff_features(pooled: np.ndarray) -> np.ndarray:
    return np.hstack(
        [pooled.max(axis=0), np.abs(pooled[0] - pooled[1])], dtype=np.float64
    )


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _CHUNKS_PER_TILE]
        for start in range(0, len(rows), _CHUNKS_PER_TILE)
    ]
