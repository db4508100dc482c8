"""A convolutional classifier for byte windows: multiple kernel widths, max pooling and softmax."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PAD_ID = 256
KERNEL_WIDTHS = (2, 3, 5)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

_FILTERS_PER_WIDTH = 16
_CHANNELS = 8
_WINDOW_BATCH_SIZE = 16
_TRAINING_BATCH_SIZE = 96


class ByteNetwork(NamedTuple):
    """Model weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape ``(positions, windows, filters)``."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_CHANNELS
        ]
        flat = np.ascontiguousarray(patches.swapaxes(0, 1)).reshape(
            -1, len(self.filters)
        )
        return (flat @ self.filters).reshape(-1, len(windows), len(self.thresholds))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of byte values."""
        pooled = np.empty((len(windows), len(self.thresholds)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            row_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            self._responses(windows[row_slice]).max(axis=0, out=pooled[row_slice])
        return self._softmax(np.maximum(pooled - self.thresholds, 0))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the mean cross-entropy gradient, which flows only through max-pooled positions."""
        feature_maps = self._responses(windows)
        features = np.maximum(feature_maps.max(axis=0) - self.thresholds, 0)
        rows = np.arange(len(windows))
        grad_logits = self._softmax(features)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        argmax_bytes = windows[
            rows[:, None, None],
            feature_maps.argmax(axis=0)[..., None] + range(MAX_KERNEL_WIDTH),
        ]
        patches = self.embedding[argmax_bytes].reshape(*grad_pooled.shape, -1)
        grad_per_byte = (grad_pooled[..., None] * self.filters.T).reshape(-1, _CHANNELS)
        grad_embedding = [
            np.bincount(argmax_bytes.ravel(), channel, PAD_ID + 1)
            for channel in grad_per_byte.T
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            np.einsum("wfp,wf->pf", patches, grad_pooled) * _build_filter_mask(),
            -grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def _build_filter_mask() -> np.ndarray:
    return np.arange(MAX_KERNEL_WIDTH).repeat(_CHANNELS)[:, None] < np.repeat(
        KERNEL_WIDTHS, _FILTERS_PER_WIDTH
    )


def train(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train a network with Adam using class-balanced sampling. Some windows are randomly truncated
    so that the model also learns to classify short texts."""
    rng = np.random.default_rng(seed)
    mask = _build_filter_mask()
    class_counts = np.bincount(labels)
    by_class = np.argsort(labels, kind="stable")
    weights = (
        rng.normal(0, 0.5, (PAD_ID + 1, _CHANNELS)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.05, (mask.shape[1], len(class_counts))),
        np.zeros(len(class_counts)),
    )
    network = ByteNetwork(*(weight.astype(np.float32) for weight in weights))
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    width = windows.shape[1]
    for step in range(1, steps + 1):
        batch_labels = rng.integers(len(class_counts), size=_TRAINING_BATCH_SIZE)
        batch = windows[
            by_class[
                class_counts.cumsum()[batch_labels]
                - 1
                - rng.integers(class_counts[batch_labels])
            ]
        ]
        batch[
            np.arange(width)
            >= rng.integers(2 * MAX_KERNEL_WIDTH, 3 * width, (len(batch), 1))
        ] = PAD_ID
        step_size = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        grads = network.gradient(batch, batch_labels)
        for weight, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network
