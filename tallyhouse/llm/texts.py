"""Utilities for passing text to NumPy in size-bounded Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.execution import checkpoint, prepare_lookup, ensure_parallelism
from tallyhouse.llm.arrays import lengths_to_offsets

BATCH_BYTES = 512 * 1024
ARROW_BATCH_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ID_ROW_BYTES = 32


def select_id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def repartition_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Apply ``select_id_and_text`` and ensure there are enough partitions to use every core."""
    return ensure_parallelism(select_id_and_text(documents, id_col, text_col), "doc_id")


def exclude_ids(
    documents: DataFrame, rejected: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id matches a ``doc_id`` in ``rejected``, keeping all columns and rows with null ids."""
    ids = prepare_lookup(rejected.select(F.col("doc_id").alias(id_col)), _ID_ROW_BYTES)
    return documents.join(ids, documents[id_col] == ids[id_col], "left_anti")


def deduplicate_by_id(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Deduplicate by id, keeping the row whose JSON representation sorts last. All rows with null ids are kept.

    Only rows with duplicate ids go through the full-row aggregation.
    """
    ids = documents.select(F.col(id_col).alias("doc_id")).dropna()
    duplicate_ids = checkpoint(
        ids.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    rows = documents.select(
        F.col(id_col).alias("doc_id"), F.struct("*").alias("row")
    ).join(duplicate_ids, "doc_id")
    deduplicated = (
        rows.groupBy("doc_id")
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return exclude_ids(documents, duplicate_ids, id_col).union(deduplicated)


def iter_text_slices(
    batch: pa.RecordBatch, limit_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``limit_bytes`` of text. An oversized text gets its own slice, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + limit_bytes, "right") - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a low size limit for Arrow batches sent to Python, unless the session already configures one.

    By default Spark sends up to 64 MB per batch, and both the JVM and Python hold off-heap copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc would otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def map_texts(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict[str, Any]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches containing at most ``batch_bytes`` of text, or a single oversized text."""
    limit_arrow_batch_size(texts.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_text_slices(batch, batch_bytes):
                yield pa.RecordBatch.from_pydict(batch_fn(batch_slice), arrow_schema)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(process_partition, schema)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the distinct words, plus the word index and text index of each occurrence."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
