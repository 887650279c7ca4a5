"""Find the keys that occur in multiple documents, and the earliest document containing each.

There are about as many keys as words in the corpus, and most occur only once. With one row per occurrence they would
go through an aggregation and both sides of a sort-merge join only to be dropped, so occurrences are instead packed
into binary blocks and shuffled into buckets by key hash. A hot key would skew its bucket, so only a few of its
occurrences are packed. The overflow is resolved by a join that Spark can split across tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import splitmix64, lengths_to_segment_ids, ranges
from tallyhouse.llm.texts import (
    from_byte_buffers,
    to_byte_buffers,
    limit_arrow_batch_size,
    release_memory,
)
from tallyhouse.llm.workspace import Materializer, workspace

# Extracts occurrences from a batch in bounded-size blocks, each with one int64 array per column.
OccurrenceExtractor = Callable[[pa.RecordBatch], Iterator[list[np.ndarray]]]

_PACK_SIZE = 128
# Approximate number of occurrences a task packs at a time, with at most ``_HOT_KEY_THRESHOLD`` per key.
_CHUNK_SIZE = 2**18
_HOT_KEY_THRESHOLD = 32


def _find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


def _iter_chunks(blocks: Iterator[list[np.ndarray]]) -> Iterator[np.ndarray]:
    buffer, row_count = [], 0
    for columns in blocks:
        buffer.append(np.stack(columns, axis=1))
        if (row_count := row_count + len(columns[0])) >= _CHUNK_SIZE:
            chunk = np.concatenate(buffer)
            buffer = []
            row_count = 0
            yield chunk
    if row_count:
        yield np.concatenate(buffer)


def _pack_occurrences(
    batches: Iterator[pa.RecordBatch],
    occurrences: OccurrenceExtractor,
    names: list[str],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield packed rows with ``bucket`` and ``pack`` set, and unpacked hot-key overflow rows with both null."""
    for chunk in _iter_chunks(chain.from_iterable(map(occurrences, batches))):
        key_hashes = splitmix64(chunk[:, 0])
        order = np.argsort(key_hashes)
        starts, lengths = _find_equal_runs(key_hashes[order])
        if len(hot_runs := np.flatnonzero(lengths > _HOT_KEY_THRESHOLD)):
            hot_positions = ranges(starts[hot_runs], lengths[hot_runs])
            hot_rows = order[hot_positions]
            order[hot_positions] = hot_rows[
                np.lexsort(
                    [chunk[hot_rows, 2], chunk[hot_rows, 1], key_hashes[hot_rows]]
                )
            ]
            # Always pack the first and last occurrence, so the bucket can find the source and tell if a key is shared.
            overflow = ranges(
                starts[hot_runs] + _HOT_KEY_THRESHOLD - 1,
                lengths[hot_runs] - _HOT_KEY_THRESHOLD,
            )
            null_columns = [
                pa.nulls(len(overflow), dtype) for dtype in (pa.int64(), pa.binary())
            ]
            yield pa.record_batch(
                [*null_columns, *chunk[order[overflow]].T.copy()],
                ["bucket", "pack", *names],
            )
            order = np.delete(order, overflow)
        bucket_ids = ((key_hashes[order] >> 32) * np.uint64(buckets) >> 32).view(
            np.int64
        )
        starts = np.flatnonzero(
            ranges(0, _find_equal_runs(bucket_ids)[1]) % _PACK_SIZE == 0
        )
        packs = from_byte_buffers(
            chunk.take(order, axis=0).ravel(),
            np.append(starts, len(order)) * chunk[0].nbytes,
        )
        null_columns = [pa.nulls(len(starts), pa.int64())] * len(names)
        yield pa.record_batch(
            [bucket_ids[starts], packs.cast(pa.binary()), *null_columns],
            ["bucket", "pack", *names],
        )
    release_memory()


def _resolve_bucket(bucket: pa.Table, names: list[str]) -> pa.Table:
    """Return the occurrences of a bucket's shared keys, with their source columns.

    For each key that may have overflow rows, ``answers`` flags one occurrence as the lookup row for the overflow join.
    """
    rows = (
        to_byte_buffers(bucket["pack"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, len(names))
    )
    order = np.argsort(rows[:, 0])
    starts, lengths = _find_equal_runs(rows[order, 0])
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]
    rows = rows.take(order[ranges(starts, lengths)], axis=0)
    key_indices = lengths_to_segment_ids(lengths)
    starts = np.cumsum(lengths) - lengths
    doc_ids = rows[:, 1]
    source_ids = np.minimum.reduceat(doc_ids, starts)
    source_values = np.minimum.reduceat(
        np.where(
            doc_ids == source_ids[key_indices], rows[:, 2], np.iinfo(np.int64).max
        ),
        starts,
    )
    shared_rows = np.flatnonzero(
        (source_ids < np.maximum.reduceat(doc_ids, starts))[key_indices]
    )
    key_indices = key_indices[shared_rows]
    is_lookup = (shared_rows == starts[key_indices]) & (
        lengths[key_indices] >= _HOT_KEY_THRESHOLD
    )
    columns = [
        *rows.take(shared_rows, axis=0).T.copy(),
        source_ids[key_indices],
        source_values[key_indices],
        is_lookup,
    ]
    return pa.table(columns, [*names, "source_id", f"source_{names[2]}", "answers"])


def find_shared_occurrences(
    df: DataFrame,
    occurrences: OccurrenceExtractor,
    names: list[str],
    buckets: int,
    materialize: Materializer,
    filter_expr: str = "true",
) -> DataFrame:
    """Return the occurrences in ``df`` whose key appears in multiple documents and that match ``filter_expr``.

    ``names`` lists the columns in order: the key, ``doc_id``, a value column and any extra columns. Each occurrence
    gets ``source_id``, the earliest document containing its key, and ``source_<value column>``, the key's minimum
    value in that document. ``buckets`` affects performance only, not the result.
    """
    limit_arrow_batch_size(df.sparkSession)
    source_cols = ["source_id", f"source_{names[2]}"]
    occurrence_schema, source_schema = (
        ", ".join(f"{name} long" for name in cols) for cols in (names, source_cols)
    )
    pack_fn = partial(
        _pack_occurrences, occurrences=occurrences, names=names, buckets=buckets
    )
    with workspace(df.sparkSession) as materialize_temp:
        packed_df = materialize_temp(
            df.mapInArrow(pack_fn, f"bucket long, pack binary, {occurrence_schema}")
        )
        by_bucket = (
            packed_df.filter("bucket IS NOT NULL")
            .select("bucket", "pack")
            .groupBy("bucket")
        )
        resolved_df = by_bucket.applyInArrow(
            lambda bucket: _resolve_bucket(bucket, names),
            f"{occurrence_schema}, {source_schema}, answers boolean",
        )
        resolved_df = materialize(
            resolved_df.filter(F.col("answers") | F.expr(filter_expr))
        )
        lookup_df = resolved_df.filter("answers").select(names[0], *source_cols)
        overflow_df = materialize(
            packed_df.filter("bucket IS NULL")
            .select(names)
            .join(lookup_df, names[0])
            .filter(filter_expr)
        )
    return resolved_df.drop("answers").filter(filter_expr).unionByName(overflow_df)
