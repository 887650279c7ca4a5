"""Compare successive releases of a cumulative feed. Each release restates the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import get_shuffle_partitions
from tallyhouse.model import COUNTY, SERIES_KEY, SERIES_DAY_KEY
from tallyhouse.operators.feed import RELEASE_ORDER, Feed
from tallyhouse.operators.ordering import with_adjacent_value, assign_range_slices
from tallyhouse.operators.series import cumulative_to_daily, key_window
from tallyhouse.operators.wide import (
    latest_line_per_county,
    find_shared_dates,
    unpivot_series,
)
from tallyhouse.sources.inputs import read_input


def with_previous_file(files: DataFrame) -> DataFrame:
    """Add ``previous_id``, the ID of the preceding file with the same label in release order."""
    sliced = assign_range_slices(files, ["file_label"], RELEASE_ORDER)
    return with_adjacent_value(
        sliced, ["file_label"], RELEASE_ORDER, "file_id", "previous_id"
    ).drop("slice_no")


def find_restatements(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize, per file and county, how totals differ from the previous file's on their shared dates.

    Lines are joined and compared as arrays, without being exploded into daily rows.
    """
    feed = Feed.of(with_previous_file(files), lines)
    county_lines = latest_line_per_county(feed.complete_lines())
    previous_lines = county_lines.selectExpr(
        "file_id AS previous_id", *COUNTY, "totals AS previous_totals"
    )
    changes = F.expr("""filter(
        transform(shared, cell -> named_struct(
            'reportdate', cell.reportdate,
            'change', totals[cell.column_no - 1] - previous_totals[cell.previous_column_no - 1])),
        cell -> cell.change != 0)""")
    largest_change_sql = "array_min(transform(changes, cell -> struct(-abs(cell.change), cell.reportdate, cell.change AS change)))"
    return (
        county_lines.join(feed.accepted().select("file_id", "previous_id"), "file_id")
        .join(previous_lines, ["previous_id", *COUNTY])
        .join(find_shared_dates(feed.accepted()), ["file_id", "previous_id"])
        .withColumn("changes", changes)
        .filter("size(changes) > 0")
        .selectExpr(
            "file_id",
            *COUNTY,
            "bigint(size(shared)) AS dates_compared",
            "bigint(size(changes)) AS dates_changed",
            "array_min(changes.reportdate) AS first_changed",
            f"{largest_change_sql}.change AS largest_change",
        )
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which counties had their history restated from one release to the next, and by how much."""
    return find_restatements(
        read_input(spark, data_dir, "feed_files"),
        read_input(spark, data_dir, "feed_rows"),
    )


def as_first_published(feed: Feed) -> DataFrame:
    """Return each day's total from the earliest release containing it, and daily counts derived from those totals.

    A county has one line per release. Lines are repartitioned by county in wide format, before being unpivoted.
    """
    lines = latest_line_per_county(feed.complete_lines())
    lines = lines.repartition(get_shuffle_partitions(lines.sparkSession), *COUNTY).join(
        feed.accepted(), "file_id"
    )
    unpivoted = unpivot_series(lines, [*SERIES_KEY, *RELEASE_ORDER]).filter(
        "NOT repeated"
    )
    previous_date = F.lag("reportdate").over(
        key_window(SERIES_KEY).orderBy("reportdate", *RELEASE_ORDER)
    )
    first_reported = unpivoted.withColumn("day_before", previous_date).filter(
        "day_before IS DISTINCT FROM reportdate"
    )
    return first_reported.select(
        *SERIES_DAY_KEY,
        "file_id",
        "total",
        cumulative_to_daily("total", SERIES_KEY).alias("quantity"),
    )


def first_reported_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily series as it was first published, before later releases revised it."""
    files = read_input(spark, data_dir, "feed_files")
    lines = read_input(spark, data_dir, "feed_rows")
    return as_first_published(Feed.of(files, lines))
