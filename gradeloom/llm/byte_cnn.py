"""A small CNN classifier for byte windows, based on Kim, "Convolutional Neural Networks for
Sentence Classification" (2014): embedding, filters of several widths, max pooling and softmax.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in UTF-8, so it is safe to use for padding.
PADDING = 0xFF
WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the network architecture and for training with Adam."""

    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. Filters are stored as columns of one matrix, zero-padded to the widest filter."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def trained(
        cls, windows: np.ndarray, labels: np.ndarray, settings: NetworkSettings
    ) -> ByteNetwork:
        """Train a network on byte windows and zero-based class labels, using class-balanced sampling."""
        rng = np.random.default_rng(settings.seed)
        widths = (
            np.repeat(settings.filter_widths, settings.filters_per_width)
            * settings.embedding_size
        )
        filter_mask = np.arange(widths.max())[:, None] < widths
        class_counts = np.bincount(labels)
        initial_weights = (
            rng.standard_normal((256, settings.embedding_size)),
            rng.standard_normal(filter_mask.shape) * filter_mask / np.sqrt(widths),
            np.zeros(len(widths)),
            np.zeros((len(widths), len(class_counts))),
            np.zeros(len(class_counts)),
        )
        weights = [param.astype(np.float32) for param in initial_weights]
        network = cls(*weights)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        sample_probs = 1 / (class_counts[labels] * len(class_counts))
        for step, batch in enumerate(
            rng.choice(
                len(windows), (settings.steps, settings.batch_size), p=sample_probs
            ),
            1,
        ):
            gradients = network.gradients(
                _randomly_truncate(windows[batch], rng), labels[batch]
            )
            gradients[1] *= filter_mask
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for param, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )
        return network

    @property
    def reach(self) -> int:
        """The width of the widest filter in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, convolving in small batches that fit in CPU cache."""
        offsets = range(0, len(windows), WINDOW_BATCH_SIZE)
        pooled = [
            self._convolved(self._patches(windows[i : i + WINDOW_BATCH_SIZE])).max(
                axis=0
            )
            for i in offsets
        ]
        return self._classified(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array, in field order."""
        row_indices = np.arange(len(windows))[:, None]
        patches = self._patches(windows)
        feature_maps = self._convolved(patches)
        max_positions = feature_maps.argmax(axis=0)
        activations, logit_grad = self._classified(feature_maps.max(axis=0))
        logit_grad[row_indices[:, 0], labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ self.output.T) * (activations > 0)
        # Max pooling backpropagates only to the bytes at each filter's argmax position.
        max_bytes = sliding_window_view(windows, self.reach, axis=1)[
            row_indices, max_positions
        ].ravel()
        byte_grads = (pooled_grad[:, :, None] * self.filters.T).reshape(
            len(max_bytes), -1
        )
        embedding_grad = np.stack(
            [np.bincount(max_bytes, column, 256) for column in byte_grads.T], axis=1
        )
        filter_grad = np.einsum(
            "wfp,wf->pf", patches[max_positions, row_indices], pooled_grad
        )
        return [
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=0),
            activations.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches the size of the widest filter, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.embedding.shape[1]
        ]
        return np.ascontiguousarray(patches.transpose(1, 0, 2))

    def _convolved(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classified(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.filter_bias, 0)
        logits = activations @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return activations, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def pad_windows(chunks: Sequence[bytes], length: int) -> np.ndarray:
    """Right-pad chunks of at most ``length`` bytes into equal-length rows and lowercase ASCII letters."""
    pad_byte = bytes([PADDING])
    padded = b"".join([chunk.ljust(length, pad_byte) for chunk in chunks])
    return np.frombuffer(padded.lower(), np.uint8).reshape(len(chunks), length)


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Truncate about two thirds of the windows to a random length, so the model also learns short texts."""
    length = windows.shape[1]
    cutoffs = np.exp(rng.uniform(np.log(6), np.log(4 * length), (len(windows), 1)))
    return np.where(np.arange(length) < cutoffs, windows, np.uint8(PADDING))
