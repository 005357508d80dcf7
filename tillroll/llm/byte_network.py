"""A small byte-level convolutional neural network in NumPy.

Each text is split into overlapping chunks, and every filter is convolved with each chunk and max-pooled. Mean and max
pooling across chunks then capture how much of the text has a feature and whether any part of it does.
A single logistic unit maps the pooled features to a probability.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.batches import counts_to_offsets

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
PADDING = 256

# Sized so that a batch's feature maps fit in the CPU cache.
_CHUNKS_PER_BATCH = 24


def chunk_text(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks, one per row, padding the last. Empty text gives one all-padding chunk."""
    n_chunks = 1 + -(-max(len(text) - CHUNK_BYTES, 0) // CHUNK_STRIDE)
    tokens = np.full((n_chunks - 1) * CHUNK_STRIDE + CHUNK_BYTES, PADDING, np.uint16)
    tokens[: len(text)] = np.frombuffer(text, np.uint8)
    return sliding_window_view(tokens, CHUNK_BYTES)[::CHUNK_STRIDE]


class ByteNetwork:
    """Binary classifier for texts chunked by `chunk_text`. Predicts 0.5 for every text until trained."""

    def __init__(self, n_filters: int = 24, width: int = 5, seed: int = 0):
        if not 1 <= width <= CHUNK_BYTES - CHUNK_STRIDE + 1:
            raise ValueError("a filter must fit the overlap of two chunks")
        self._random = np.random.default_rng(seed)
        # A filter over one-hot bytes is a lookup table with one weight per kernel position and byte value.
        self.filters = self._random.normal(
            0, 0.05, (width, PADDING + 1, n_filters)
        ).astype(np.float32)
        self.filter_bias = np.zeros(n_filters, np.float32)
        self.output = np.zeros(2 * n_filters, np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        pooled = np.concatenate(
            [
                conv_out.max(axis=0)
                for conv_out in self._responses(np.concatenate(texts))
            ]
        )
        return self._combine(pooled, np.array([len(text) for text in texts]))[-1]

    def train(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int,
        batch_size: int = 32,
        lr: float = 0.02,
    ) -> None:
        """Minimize log loss with Adam (Kingma and Ba, 2015), using weight decay and linear learning rate decay to 0."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = self._random.integers(len(texts), size=batch_size)
            gradients = self.gradients(
                [texts[index] for index in batch_indices], labels[batch_indices]
            )
            for param, gradient, m, v in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-3)
                param -= lr * (1 - (step - 1) / steps) * (update + 0.02 * param)

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in the same order as `parameters`."""
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        pooled_batches = [
            (conv_out.max(axis=0), conv_out.argmax(axis=0))
            for conv_out in self._responses(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*pooled_batches))
        activations, features, probabilities = self._combine(pooled, chunk_counts)
        grad_logits = (probabilities - labels) / len(texts)

        text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        n_filters = len(self.filter_bias)
        is_max = activations == features[text_idx, n_filters:]
        tie_counts = np.add.reduceat(
            is_max, counts_to_offsets(chunk_counts)[:-1], dtype=np.int64
        )
        chunk_weights = (
            self.output[:n_filters] / chunk_counts[text_idx, None]
            + self.output[n_filters:] * is_max / tie_counts[text_idx]
        )
        grad_pooled = grad_logits[text_idx, None] * chunk_weights * (activations > 0)

        grad_filters = np.zeros_like(self.filters)
        for offset, grad_table in enumerate(grad_filters):
            np.add.at(
                grad_table,
                (
                    np.take_along_axis(chunks, max_positions + offset, axis=1),
                    np.arange(n_filters),
                ),
                grad_pooled,
            )
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for each batch of chunks, indexed by (position, chunk, filter)."""
        n_positions = CHUNK_BYTES - len(self.filters) + 1
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            tokens = np.ascontiguousarray(
                chunks[start : start + _CHUNKS_PER_BATCH].T, dtype=np.intp
            )
            conv_out = self.filters[0].take(tokens[:n_positions], axis=0)
            for offset in range(1, len(self.filters)):
                conv_out += self.filters[offset].take(
                    tokens[offset : offset + n_positions], axis=0
                )
            yield conv_out

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-chunk ReLU activations, per-text features and per-text probabilities."""
        activations = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        starts = counts_to_offsets(chunk_counts)[:-1]
        features = np.hstack(
            [
                np.add.reduceat(activations, starts) / chunk_counts[:, None],
                np.maximum.reduceat(activations, starts),
            ]
        )
        logits = (features * self.output).sum(axis=1) + self.output_bias
        return activations, features, 0.5 + 0.5 * np.tanh(logits / 2)
