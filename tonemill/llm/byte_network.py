"""A small byte-level convolutional network for scoring whole documents.

Each document is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer. The document's logit is computed from the mean and max of the hidden activations across chunks:
the mean captures the overall content, while the max captures any single outlier passage. The max features can only
lower the score; otherwise a clean opening could mask any amount of low-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tonemill.llm.batches import sizes_to_offsets, byte_view, segment_ids

_PADDING = 256
_VOCAB_SIZE = 257
_CHUNKS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkShape:
    chunk_bytes: int = 256
    overlap_bytes: int = 16
    embedding: int = 6
    filter_width: int = 6
    filters: int = 32
    hidden: int = 16

    def __post_init__(self):
        if not self.filter_width - 1 <= self.overlap_bytes < self.chunk_bytes:
            raise ValueError(
                "chunks must overlap by less than their length, and by enough to hold every filter window"
            )


class _ForwardCache(NamedTuple):
    """Intermediate values from a forward pass, cached for backpropagation."""

    chunk_bounds: np.ndarray
    strongest_bytes: np.ndarray | None
    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    logits: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class ByteNetwork:
    """Byte-level CNN with randomly initialized weights and explicit forward and backward passes."""

    def __init__(self, shape: NetworkShape, rng: np.random.Generator):
        def init_dense(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        self.shape = shape
        self.weights = {
            "embedding": rng.normal(0, 1, (_VOCAB_SIZE, shape.embedding)),
            "filters": init_dense(shape.filter_width * shape.embedding, shape.filters),
            # The max of a few hundred unit-variance activations is about 2.
            "filter_bias": np.full(shape.filters, -2.0),
            "hidden": init_dense(shape.filters, shape.hidden),
            "hidden_bias": np.zeros(shape.hidden),
            "output": np.zeros(2 * shape.hidden),
            "output_bias": np.zeros(1),
        }

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's byte ids and each text's chunk offsets. A text's last chunk is aligned to its end."""
        data, offsets = byte_view(texts)
        length = self.shape.chunk_bytes
        stride = self.shape.chunk_bytes - self.shape.overlap_bytes
        sizes = np.diff(offsets)
        last_start = np.maximum(sizes - length, 0)
        chunk_offsets = sizes_to_offsets(-(-last_start // stride) + 1)
        doc_ids = segment_ids(chunk_offsets)
        starts = offsets[doc_ids] + np.minimum(
            (np.arange(len(doc_ids)) - chunk_offsets[doc_ids]) * stride,
            last_start[doc_ids],
        )
        byte_ids = sliding_window_view(np.pad(data, (0, length)), length)[
            starts
        ].astype(np.int16)
        byte_ids[np.arange(length) >= sizes[doc_ids, None]] = _PADDING
        return byte_ids, chunk_offsets

    def _pool(
        self, byte_ids: np.ndarray, trace: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Convolve and max-pool each chunk. With `trace`, also return the byte ids of each filter's argmax window."""
        shape = self.shape
        embedding, filters = (
            self.weights[name].astype(np.float32) for name in ("embedding", "filters")
        )
        pooled = np.empty((len(byte_ids), shape.filters))
        max_indices = []
        for start in range(0, len(byte_ids), _CHUNKS_PER_BATCH):
            batch = byte_ids[start : start + _CHUNKS_PER_BATCH]
            embedded = embedding.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embedded, len(filters), axis=1)[
                :, :: shape.embedding
            ].swapaxes(0, 1)
            activations = (
                np.ascontiguousarray(windows).reshape(-1, len(filters)) @ filters
            ).reshape(len(windows), -1)
            pooled[start : start + len(batch)] = activations.max(axis=0).reshape(
                len(batch), -1
            )
            if trace:
                max_indices.append(activations.argmax(axis=0).reshape(len(batch), -1))
        if not trace:
            return pooled, None
        byte_windows = sliding_window_view(byte_ids, shape.filter_width, axis=1)
        return (
            pooled,
            byte_windows[
                np.arange(len(byte_ids))[:, None], np.concatenate(max_indices)
            ],
        )

    def _forward(self, texts: pa.Array, trace: bool) -> _ForwardCache:
        weights = self.weights
        byte_ids, offsets = self.chunks(texts)
        pooled, max_windows = self._pool(byte_ids, trace)
        pooled += weights["filter_bias"]
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        features = np.hstack([means, np.maximum.reduceat(hidden, offsets[:-1])])
        return _ForwardCache(
            offsets,
            max_windows,
            pooled,
            hidden,
            features,
            features @ weights["output"] + weights["output_bias"],
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        return self._forward(texts, trace=False).logits

    def move(self, updates: dict[str, np.ndarray]) -> None:
        """Add `updates` to the weights, then clip the output weights of the max features to at most 0."""
        for name, update in updates.items():
            self.weights[name] += update
        max_feature_weights = self.weights["output"][self.shape.hidden :]
        np.minimum(max_feature_weights, 0, out=max_feature_weights)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss."""
        shape = self.shape
        weights = self.weights
        cache = self._forward(texts, trace=True)
        starts = cache.chunk_bounds[:-1]
        doc_ids = segment_ids(cache.chunk_bounds)
        grad_logits = (sigmoid(cache.logits) - labels) / len(labels)
        grad_mean, grad_max = np.hsplit(np.outer(grad_logits, weights["output"]), 2)
        is_max = cache.hidden == cache.summary[doc_ids, shape.hidden :]
        grad_hidden = (grad_mean / np.diff(cache.chunk_bounds)[:, None])[doc_ids]
        grad_hidden += (
            is_max
            * (grad_max / np.add.reduceat(is_max, starts, dtype=np.int64))[doc_ids]
        )
        grad_hidden *= cache.hidden > 0
        grad_pooled = grad_hidden @ weights["hidden"].T

        # Only a filter's argmax window receives a gradient, so accumulate by filter, position and byte id.
        taps = np.arange(shape.filters * shape.filter_width).reshape(shape.filters, -1)
        flat_indices = (taps * _VOCAB_SIZE + cache.strongest_bytes).ravel()
        grad_sums = np.bincount(
            flat_indices,
            np.repeat(grad_pooled, shape.filter_width),
            taps.size * _VOCAB_SIZE,
        )
        grad_sums = grad_sums.reshape(taps.size, _VOCAB_SIZE)
        return {
            "embedding": grad_sums.T @ weights["filters"].T.reshape(taps.size, -1),
            "filters": (grad_sums @ weights["embedding"]).reshape(shape.filters, -1).T,
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": cache.pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": cache.summary.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
