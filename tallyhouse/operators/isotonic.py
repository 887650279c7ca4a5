"""Isotonic regression: fit a non-decreasing series to each line of cumulative totals by least squares."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.execution import pickle_module_by_value

pickle_module_by_value(__name__)

TOLERANCE = 1e-6


def compute_isotonic_adjustments(lines: DataFrame) -> DataFrame:
    """Return the totals changed by the fit, with their ``fitted_total``. Already sorted lines stay in the JVM."""
    unsorted_lines = lines.filter("totals != sort_array(totals)").select(
        "row_id", "totals"
    )
    return unsorted_lines.mapInArrow(
        _fit_batches, "row_id bigint, column_no int, total bigint, fitted_total double"
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["totals"].flatten()
        lengths = batch["totals"].value_lengths().to_numpy()
        non_null_idx = np.flatnonzero(cells.is_valid().to_numpy(zero_copy_only=False))
        line_idx = np.repeat(np.arange(len(batch)), lengths)[non_null_idx]
        column_no = non_null_idx - (np.cumsum(lengths) - lengths)[line_idx] + 1
        totals = cells.drop_null().to_numpy()
        fitted = _pool_adjacent_violators(line_idx, totals.astype(float))
        is_adjusted = np.abs(fitted - totals) > TOLERANCE
        columns = {
            "row_id": batch["row_id"].to_numpy()[line_idx],
            "column_no": column_no.astype(np.int32),
            "total": totals,
            "fitted_total": fitted,
        }
        yield pa.record_batch(
            {name: values[is_adjusted] for name, values in columns.items()}
        )


def _pool_adjacent_violators(line_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Merge adjacent blocks until their means strictly increase, vectorized over all lines in a batch.

    Merge order does not affect the result, so each pass pools all current violations. Most lines converge
    within a few passes and are excluded from later ones.
    """
    is_block_start = np.ones(len(values), dtype=bool)
    offsets = np.arange(len(values))
    sums = values
    sizes = np.ones(len(values))
    while len(offsets):
        means = sums / sizes
        should_merge = np.append(
            False, (line_idx[1:] == line_idx[:-1]) & (means[1:] <= means[:-1])
        )
        is_block_start[offsets[should_merge]] = False
        starts = np.flatnonzero(~should_merge)
        is_active = np.isin(line_idx[starts], line_idx[should_merge])
        blocks = (
            line_idx[starts],
            offsets[starts],
            np.add.reduceat(sums, starts),
            np.add.reduceat(sizes, starts),
        )
        line_idx, offsets, sums, sizes = (column[is_active] for column in blocks)
    block_idx = np.cumsum(is_block_start) - 1
    # Average the deltas from each block's first value so constant blocks stay exact at any magnitude.
    base = values[is_block_start][block_idx]
    return (
        base
        + (np.bincount(block_idx, values - base) / np.bincount(block_idx))[block_idx]
    )
