"""A convolutional network over UTF-8 bytes: embeddings, filters of several widths, max pooling and a softmax."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import lengths_to_offsets, from_binary, ranges
from riskloom.llm.kernels.learning import Adam, softmax

WINDOW = 96
WIDTHS = (2, 3, 4)
DIMENSIONS = 8
BATCH_WINDOWS = 64
# This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Windows overlap so that every filter sees every byte n-gram.
_POSITIONS = WINDOW - max(WIDTHS) + 1
_LEARNING_RATE = 0.02
_MIN_CROP_LENGTH = 12


@dataclass
class ByteNetwork:
    """Byte-level CNN text classifier.

    Weight shapes: ``embeddings`` is (bytes, dimensions), ``filters`` has one (filters, width * dimensions) array per
    width, and ``output`` is (features, classes).
    """

    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, num_filters: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        def init_weights(num_rows: int, num_columns: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (num_rows, num_columns)).astype(
                np.float32
            )

        num_features = num_filters * len(WIDTHS)
        return cls(
            init_weights(256, DIMENSIONS, DIMENSIONS),
            [
                init_weights(num_filters, width * DIMENSIONS, width * DIMENSIONS)
                for width in WIDTHS
            ],
            np.zeros(num_features, np.float32),
            init_weights(num_features, num_classes, num_features),
            np.zeros(num_classes, np.float32),
        )

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        num_filters: int,
        steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train on random text windows with class-balanced sampling. ``labels`` must ascend from 0 without gaps.

        Some windows are randomly truncated to mimic the last window of a text.
        """
        rng = np.random.default_rng(seed)
        data, offsets = from_binary(texts)
        class_offsets = lengths_to_offsets(np.bincount(labels))
        network = cls.untrained(len(class_offsets) - 1, num_filters, rng)
        optimizer = Adam(network.parameters, _LEARNING_RATE, steps)
        for _ in range(steps):
            batch_labels = rng.integers(len(class_offsets) - 1, size=BATCH_WINDOWS)
            text_indices = rng.integers(
                class_offsets[batch_labels], class_offsets[batch_labels + 1]
            )
            crop_lengths = np.minimum(
                rng.integers(_MIN_CROP_LENGTH, 2 * WINDOW, BATCH_WINDOWS), WINDOW
            )
            lengths = np.minimum(
                crop_lengths, offsets[text_indices + 1] - offsets[text_indices]
            )
            starts = rng.integers(
                offsets[text_indices], offsets[text_indices + 1] - lengths + 1
            )
            optimizer.step(
                network.gradients(
                    extract_windows(data, starts, starts + lengths), batch_labels
                )
            )
        return network

    @classmethod
    def from_parameters(cls, parameters: list[np.ndarray]) -> "ByteNetwork":
        embeddings, *filters, filter_bias, output, output_bias = parameters
        return cls(embeddings, filters, filter_bias, output, output_bias)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            *self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def classify_texts(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities per text, averaged over its windows and weighted by their letter counts."""
        data, offsets = from_binary(texts)
        window_counts = -(-np.diff(offsets) // _POSITIONS)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + ranges(0, window_counts) * _POSITIONS
        totals = np.zeros((len(texts), len(self.output_bias)))
        for batch_start in range(0, len(starts), 16 * BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + 16 * BATCH_WINDOWS)
            windows = extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            letter_counts = (
                ((windows | 0x20) - ord("a") < 26)
                | ((windows >= 0x80) & (windows != PADDING))
            ).sum(axis=0)
            np.add.at(
                totals,
                text_indices[batch],
                self.classify_windows(windows) * letter_counts[:, None],
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-30)

    def classify_windows(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window, using small batches so that activations stay in the CPU cache."""
        batches = (
            windows[:, start : start + 32] for start in range(0, windows.shape[1], 32)
        )
        pooled = np.concatenate(
            [
                np.hstack([m.max(axis=0) for m in self._convolve(batch)[1]])
                for batch in batches
            ]
        )
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of :attr:`parameters`."""
        patches, feature_maps = self._convolve(windows)
        features = np.maximum(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps]) + self.filter_bias, 0
        )
        d_logits = softmax(features @ self.output + self.output_bias)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_features = (d_logits @ self.output.T) * (features > 0)

        d_patches, d_filters = np.zeros_like(patches), []
        for weights, fmap, d_pooled in zip(
            self.filters, feature_maps, np.hsplit(d_features, len(WIDTHS)), strict=True
        ):
            d_fmap = np.zeros_like(fmap)
            np.put_along_axis(d_fmap, fmap.argmax(axis=0)[None], d_pooled[None], axis=0)
            d_fmap = d_fmap.reshape(len(patches), -1)
            d_filters.append(d_fmap.T @ patches[:, : weights.shape[1]])
            d_patches[:, : weights.shape[1]] += d_fmap @ weights
        input_bytes = _extract_patches(windows).ravel()
        d_embeddings = np.stack(
            [
                np.bincount(input_bytes, grad, 256)
                for grad in d_patches.reshape(-1, DIMENSIONS).T
            ],
            1,
        )
        return [
            d_embeddings,
            *d_filters,
            d_features.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedded byte patches and one feature map of shape (positions, windows, filters) per width."""
        patches = self.embeddings.take(_extract_patches(windows), axis=0).reshape(
            -1, max(WIDTHS) * DIMENSIONS
        )
        feature_maps = (
            patches[:, : weights.shape[1]] @ weights.T for weights in self.filters
        )
        return patches, [
            fmap.reshape(_POSITIONS, windows.shape[1], -1) for fmap in feature_maps
        ]


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of ``WINDOW`` bytes per start offset, padded from the corresponding end offset onwards."""
    indices = starts + np.arange(WINDOW)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), PADDING)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    return np.stack(
        [windows[shift : shift + _POSITIONS] for shift in range(max(WIDTHS))], axis=-1
    )
