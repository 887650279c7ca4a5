"""Calendar operations on long-format time series.

Input must have at most one row per key and ``reportdate``. Each window partition is then bounded by the date
range rather than data volume, so it fits in one task. Operations on the same keys share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def key_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``. Pass them coarse to fine; they are reversed for a faster sort."""
    return Window.partitionBy(*reversed(keys))


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window ordered by date, with a frame from the first row to the current row."""
    return key_window(keys).orderBy("reportdate")


def with_day_number(df: DataFrame) -> DataFrame:
    """Add ``day_no`` (days since the epoch), which ``calendar_window`` requires for its range frame."""
    return df.withColumn("day_no", F.unix_date("reportdate"))


def calendar_window(
    keys: Sequence[str], start: int = Window.unboundedPreceding, end: int = 0
) -> WindowSpec:
    """Return a per-key range window from ``start`` to ``end`` days after the current row, regardless of gaps."""
    return key_window(keys).orderBy("day_no").rangeBetween(start, end)


def date_of_min(value: Column) -> Column:
    """Aggregate to the ``reportdate`` of the minimum non-null integer value, breaking ties by earliest date.

    The date is added as a fraction because a (value, date) struct would force a sort-based aggregation.
    """
    return F.min_by("reportdate", value + F.expr("unix_date(reportdate) * 0.0000001"))


def cumulative_to_daily(total_col: str, keys: Sequence[str]) -> Column:
    """Convert cumulative totals to deltas per key. The first row keeps its total; decreases give negative counts."""
    return F.col(total_col) - F.lag(total_col, 1, 0).over(date_ordered_window(keys))


def fill_missing_dates(
    counts: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps between each key's first and last date. Added rows have ``quantity`` 0 and ``reported`` false."""
    gap_end = F.coalesce(
        F.date_sub(F.lead("reportdate").over(date_ordered_window(keys)), 1),
        "reportdate",
    )
    return (
        counts.withColumn("silent_days", F.datediff(gap_end, "reportdate"))
        .withColumn("offset", F.expr("explode(sequence(0, silent_days))"))
        .selectExpr(
            *keys,
            *passthrough_cols,
            "reportdate + offset AS reportdate",
            "offset = 0 AS reported",
            "IF(offset = 0, quantity, 0) AS quantity",
        )
    )
