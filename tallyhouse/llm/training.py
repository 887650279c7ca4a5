"""Shared utilities for the two text classifiers: bounded sampling, an optimiser and distributed scoring."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.texts import (
    select_id_and_text,
    limit_arrow_batch_size,
    map_texts,
    release_memory,
    repartition_texts,
)

Weights = dict[str, np.ndarray]
T = TypeVar("T")


@dataclass(frozen=True)
class SampleBounds:
    """Per-class size limits for the training sample. They do not apply to scoring."""

    rows_per_class: int = 3000
    bytes_per_class: int = 12 * 1024 * 1024


@dataclass(frozen=True)
class Examples:
    texts: pa.Array
    labels: np.ndarray

    def balanced_batches(
        self, steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Return class-balanced batches of example indices, cycling through each class in shuffled epochs."""
        classes = [
            np.flatnonzero(self.labels == label) for label in np.unique(self.labels)
        ]
        class_batches = []
        for indices in classes:
            n_samples = steps * (batch_size // len(classes))
            epochs = [
                rng.permutation(indices) for _ in range(n_samples // len(indices) + 1)
            ]
            class_batches.append(
                np.concatenate(epochs)[:n_samples].reshape(
                    steps, batch_size // len(classes)
                )
            )
        return map(np.concatenate, zip(*class_batches))


def sample_labelled_rows(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleBounds = SampleBounds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample untruncated texts from both classes, using a hash of the id so the sample is deterministic.

    Labels other than 0 and 1, null ids and labels with no matching document are dropped. Identical texts are
    deduplicated. Conflicting labels resolve to 1.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    valid_labels = (
        labels.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(label_col).cast("int").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == n)
        .orderBy("draw")
        .limit(bounds.rows_per_class)
        for n in (0, 1)
    )
    text_bytes = F.octet_length("text")
    return (
        texts.join(F.broadcast(negatives.union(positives)), "doc_id")
        .filter(text_bytes <= bounds.bytes_per_class)
        .groupBy("text")
        .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
        .withColumn(
            "bytes", F.sum(text_bytes).over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("bytes") <= bounds.bytes_per_class)
        .drop("bytes")
    )


def _to_examples(sample: pa.Table) -> Examples:
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return Examples(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float32)
    )


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleBounds = SampleBounds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Examples:
    """Collect the output of ``sample_labelled_rows`` to the driver."""
    return _to_examples(
        sample_labelled_rows(
            documents, labels, label_col, bounds, id_col=id_col, text_col=text_col
        ).toArrow()
    )


def fit_on_executor(sample: DataFrame, train_fn: Callable[[Examples], T]) -> T:
    """Run ``train_fn`` over the output of ``sample_labelled_rows`` on an executor and collect only its result.

    The result must be plain data. Training uses ten times the memory of the bounded sample, which the worker
    releases before its next task.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            examples = _to_examples(pa.Table.from_batches(buffered_batches))
            buffered_batches.clear()
            pa.default_memory_pool().release_unused()
            result = pickle.dumps(train_fn(examples))
            del examples
            release_memory()
            yield pa.record_batch({"fitted": [result]})

    limit_arrow_batch_size(sample.sparkSession)
    if (
        result_rows := sample.repartition(1)
        .mapInArrow(fit_partition, "fitted binary")
        .collect()
    ):
        return pickle.loads(result_rows[0].fitted)
    return train_fn(Examples(pa.array([], pa.string()), np.zeros(0, np.float32)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def init_weights(rng: np.random.Generator, fan_in: int, *shape: int) -> np.ndarray:
    """Initialise layer weights from a normal distribution with variance ``1 / fan_in``."""
    return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)


class Optimiser:
    """Adam with a learning rate that decays to zero, and plain SGD for the embedding tables named in ``sgd_rates``.

    Adam updates an embedding row as much for one example as for many, so it overfits rare words.
    """

    def __init__(
        self,
        weights: Weights,
        learning_rate: float,
        steps: int,
        sgd_rates: Mapping[str, float] | None = None,
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._plain_rates = sgd_rates or {}
        self._moments = dict.fromkeys(weights, (0.0, 0.0))
        self._step = 0

    def update(self, gradients: Weights) -> None:
        self._step += 1
        lr_scale = min(1.0, 2 * (self._steps - self._step + 1) / self._steps)
        for name, gradient in gradients.items():
            if name in self._plain_rates:
                delta = (
                    self._plain_rates[name]
                    * gradient
                    / max(1.0, float(np.abs(gradient).max(initial=0)) * 10)
                )
            else:
                mean, mean_sq = self._moments[name]
                mean, mean_sq = self._moments[name] = (
                    0.9 * mean + 0.1 * gradient,
                    0.99 * mean_sq + 0.01 * gradient**2,
                )
                rms = np.sqrt(mean_sq / (1 - 0.99**self._step)) + 1e-6
                delta = self._rate * mean / (1 - 0.9**self._step) / rms
            self._weights[name] -= lr_scale * delta


def score_texts(
    documents: DataFrame,
    logits_fn: Callable[[pa.Array], np.ndarray],
    threshold: float,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the model's probability) and ``predicted`` (0 or 1) for each input row."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(logits_fn(batch["text"]).astype(np.float64)),
        }

    scores = map_texts(
        repartition_texts(documents, id_col, text_col),
        score_batch,
        "doc_id long, score double",
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
