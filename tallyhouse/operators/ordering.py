"""Order-dependent calculations over groups that are too large for one task.

A standard window sends a whole group to a single task. Here rows are first range-partitioned into slices of
similar size. Windows run within each slice, and one summary row per slice propagates values across boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows and add ``slice_no``, non-decreasing in each group's sort order. Keys must not be null.

    Partition boundaries are sampled, so the result is checkpointed to keep them stable across later scans.
    """
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )


def with_preceding_sum(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` within each group, excluding the current row."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced_df.groupBy(*keys, "slice_no")
        .agg(F.sum(value_col).alias("carried"))
        .withColumn("carried", F.sum("carried").over(preceding_slices))
    )
    return (
        sliced_df.withColumn(output_col, F.sum(value_col).over(preceding_rows))
        .join(slice_offsets, [*keys, "slice_no"])
        .withColumn(output_col, F.zeroifnull(output_col) + F.zeroifnull("carried"))
        .drop("carried")
    )


def with_adjacent_value(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the lag of ``value_col`` within each group, or its lead if ``following``. Values must not be null."""
    offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    boundary_values = (
        sliced_df.groupBy(*keys, "slice_no")
        .agg(boundary_agg(value_col, F.struct(*order_by)).alias("carried"))
        .withColumn(
            "carried",
            offset_fn("carried").over(Window.partitionBy(*keys).orderBy("slice_no")),
        )
    )
    return (
        sliced_df.withColumn(
            output_col,
            offset_fn(value_col).over(
                Window.partitionBy(*keys, "slice_no").orderBy(*order_by)
            ),
        )
        .join(boundary_values, [*keys, "slice_no"])
        .withColumn(output_col, F.coalesce(output_col, "carried"))
        .drop("carried")
    )


def with_previous_non_null(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows in each group."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_values = (
        sliced_df.groupBy(*keys, "slice_no")
        .agg(
            F.max_by(
                value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
            ).alias("carried")
        )
        .withColumn(
            "carried", F.last("carried", ignorenulls=True).over(preceding_slices)
        )
    )
    return (
        sliced_df.withColumn(
            output_col, F.last(value_col, ignorenulls=True).over(preceding_rows)
        )
        .join(boundary_values, [*keys, "slice_no"])
        .withColumn(output_col, F.coalesce(output_col, "carried"))
        .drop("carried")
    )


def rank_values_descending(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with ``rank``: 1 plus the number of its rows with a greater value."""
    order_by = [F.desc(value_col)]
    value_counts = assign_range_slices(
        df.groupBy(*keys, value_col).count(), keys, order_by
    )
    ranked_df = with_preceding_sum(value_counts, keys, order_by, "count", "ahead")
    return ranked_df.select(*keys, value_col, (F.col("ahead") + 1).alias("rank"))
