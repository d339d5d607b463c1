"""A byte-level convolutional classifier (based on Kim 2014), implemented in NumPy.

The layers are a byte embedding, convolution filters of several widths, global max pooling, and a
softmax output that produces class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class ByteNetwork(NamedTuple):
    """Network weights. Filters of all widths share one matrix, and ``mask`` keeps the narrower ones zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    mask: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_dim: int,
        rng,
    ) -> ByteNetwork:
        fan_in = np.repeat(widths, filters_per_width) * embedding_dim
        mask = np.arange(fan_in.max())[:, None] < fan_in
        embedding = rng.normal(size=(256, embedding_dim))
        filters = rng.normal(size=mask.shape) * mask / np.sqrt(fan_in)
        output = rng.normal(size=(len(fan_in), num_classes)) / len(fan_in)
        weights = (
            embedding,
            filters,
            np.zeros(len(fan_in)),
            output,
            np.zeros(num_classes),
            mask,
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def width(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each byte window."""
        return self._classify(self._pool(self._convolve(windows)[2]))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for every field except ``mask``."""
        ngrams, patches, feature_maps = self._convolve(windows)
        pooled = self._pool(feature_maps)
        d_logits = self._classify(pooled)
        d_logits[np.arange(len(windows)), labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (pooled > 0)
        # Max pooling propagates the gradient only to each filter's argmax position.
        max_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        d_filters = np.einsum("wfp,wf->pf", patches[max_indices], d_pooled) * self.mask
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        d_embedding = np.stack(
            [
                np.bincount(ngrams[max_indices].ravel(), column, 256)
                for column in d_patches.T
            ],
            axis=1,
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Run ``steps`` Adam updates in place, decaying the learning rate linearly to 0."""
        first_moments = [np.zeros_like(weights) for weights in self]
        second_moments = [np.zeros_like(weights) for weights in self]
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, m, v in zip(
                self, self.gradients(*batch), first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, self.width, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return ngrams, patches, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _pool(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
