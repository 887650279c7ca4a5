"""Text quality scoring with a byte-level convolutional neural network.

Each text is split into overlapping chunks that cover it completely. A chunk's byte embeddings are convolved,
max-pooled and passed through a dense layer to produce chunk features. Mean and max pooling over all chunks then feed
a single probability: the mean captures how much of the text is low quality, and the max how bad its worst part is.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges
from tallyhouse.llm.texts import to_byte_buffers
from tallyhouse.llm.training import (
    Examples,
    Optimiser,
    Weights,
    init_weights,
    score_texts,
    sigmoid,
)

FILTER_BYTES, STRIDE_BYTES = 8, 128
CHUNK_BYTES = STRIDE_BYTES + FILTER_BYTES - 1
PADDING = 256
_EMBEDDING, _FILTERS, _UNITS = 4, 32, 32
_CHUNKS_PER_PASS = 32


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks that cover every filter position, and the chunk count per text (at least one)."""
    data, offsets = to_byte_buffers(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_start // STRIDE_BYTES) + 1
    text_idx = lengths_to_segment_ids(chunk_counts)
    starts = offsets[text_idx] + np.minimum(
        ranges(0, chunk_counts) * STRIDE_BYTES, last_start[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING
    return chunks, chunk_counts


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        patch_size = FILTER_BYTES * _EMBEDDING
        return cls(
            {
                "bytes": init_weights(rng, _EMBEDDING, PADDING + 1, _EMBEDDING),
                "filters": init_weights(rng, patch_size, _FILTERS, patch_size),
                "filter_bias": np.full(_FILTERS, -1, np.float32),
                "dense": init_weights(rng, _FILTERS, _FILTERS, _UNITS),
                "dense_bias": np.zeros(_UNITS, np.float32),
                "output": np.zeros(2 * _UNITS, np.float32),
                "bias": np.zeros(1, np.float32),
            }
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activation and its position for each chunk and filter."""
        pooled = np.empty((_FILTERS, len(chunks), 1), self.weights["filters"].dtype)
        max_idx = np.empty(pooled.shape, np.uint8)
        for start in range(0, len(chunks), _CHUNKS_PER_PASS):
            batch = slice(start, start + _CHUNKS_PER_PASS)
            embedded = (
                self.weights["bytes"]
                .take(chunks[batch], axis=0)
                .reshape(-1, CHUNK_BYTES * _EMBEDDING)
            )
            patches = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
                :, ::_EMBEDDING
            ]
            patches = np.ascontiguousarray(patches).reshape(
                -1, FILTER_BYTES * _EMBEDDING
            )
            activations = (self.weights["filters"] @ patches.T).reshape(
                _FILTERS, -1, STRIDE_BYTES
            )
            max_idx[:, batch] = activations.argmax(axis=2, keepdims=True)
            pooled[:, batch] = np.take_along_axis(
                activations, max_idx[:, batch], axis=2
            )
        return pooled[..., 0].T + self.weights["filter_bias"], max_idx[..., 0].T

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden features per chunk, the mean- and max-pooled features per text, and the logit per text."""
        hidden = np.maximum(
            pooled @ self.weights["dense"] + self.weights["dense_bias"], 0
        )
        starts = lengths_to_offsets(chunk_counts)[:-1]
        means = np.add.reduceat(hidden, starts) / chunk_counts[:, None].astype(
            hidden.dtype
        )
        text_features = np.hstack([means, np.maximum.reduceat(hidden, starts)])
        return (
            hidden,
            text_features,
            text_features @ self.weights["output"] + self.weights["bias"],
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        chunks, chunk_counts = split_into_chunks(texts)
        return self._combine(self._convolve(chunks)[0], chunk_counts)[-1]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss with respect to the weights."""
        chunks, chunk_counts = split_into_chunks(texts)
        pooled, max_idx = self._convolve(chunks)
        hidden, text_features, logits = self._combine(pooled, chunk_counts)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        text_idx = lengths_to_segment_ids(chunk_counts)

        max_mask = (hidden == text_features[text_idx, _UNITS:]).astype(hidden.dtype)
        max_mask /= np.add.reduceat(max_mask, lengths_to_offsets(chunk_counts)[:-1])[
            text_idx
        ]
        mean_weights, max_weights = np.split(self.weights["output"], 2)
        d_hidden = d_logits[text_idx, None] * (
            mean_weights / chunk_counts[text_idx, None] + max_weights * max_mask
        )
        d_dense = (d_hidden * (hidden > 0)).astype(hidden.dtype)
        d_pooled = d_dense @ self.weights["dense"].T

        # Max pooling backpropagates only through each filter's argmax patch. Axes: filter, chunk, byte in the patch.
        max_patches = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks)), max_idx.T
        ]
        taps = np.arange(_FILTERS * FILTER_BYTES).reshape(_FILTERS, 1, FILTER_BYTES)
        d_taps = np.bincount(
            (taps * (PADDING + 1) + max_patches).ravel(),
            np.repeat(d_pooled.T, FILTER_BYTES),
            taps.size * (PADDING + 1),
        ).reshape(taps.size, PADDING + 1)
        return {
            "bytes": d_taps.T @ self.weights["filters"].reshape(taps.size, _EMBEDDING),
            "filters": (d_taps @ self.weights["bytes"]).reshape(_FILTERS, -1),
            "filter_bias": d_pooled.sum(axis=0),
            "dense": pooled.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "output": d_logits @ text_features,
            "bias": d_logits.sum(keepdims=True),
        }


def train_quality_model(
    examples: Examples, steps: int = 500, batch_size: int = 32, seed: int = 0
) -> QualityModel:
    """Train the network on class-balanced batches. With no training examples, every text scores 0.5."""
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    optimiser = Optimiser(model.weights, 0.01, steps)
    for batch in examples.balanced_batches(steps, batch_size, rng):
        optimiser.update(
            model.gradients(examples.texts.take(batch), examples.labels[batch])
        )
    return model


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of good quality) and ``predicted`` for each input row.

    Scores at or above the threshold predict 1. Null text is scored as empty text (a single chunk of padding), and
    long text is not truncated. A row's score depends only on its text, not its id. Empty input produces an empty
    result, and other columns are ignored.
    """
    return score_texts(
        documents, model.logits, threshold, id_col=id_col, text_col=text_col
    )
