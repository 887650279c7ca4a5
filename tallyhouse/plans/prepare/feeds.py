"""Stage daily cases and deaths from wide-format files of cumulative counts."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import choose_bucket_count, run_concurrently
from tallyhouse.functions.codes import type_code_to_measure, label_to_type_code
from tallyhouse.operators.feed import DAILY_COLUMNS, Feed, build_daily_rows
from tallyhouse.operators.wide import drop_incomplete_rows
from tallyhouse.sources.catalog import publish
from tallyhouse.sources.csv_files import read_feed
from tallyhouse.sources.inputs import read_input, read_landings
from tallyhouse.sources.landing import Landings
from tallyhouse.sources.staging import read_staged, write_staged
from tallyhouse.sources.store import Draft, Store

# Source position of a staged daily row in the landed files. Deduplication keeps the row with the highest key.
LANDED_CELL_KEY = ("landing_id", "line_no", "column_no")

# Target number of daily rows for each task to sort and stage.
ROWS_PER_TASK = 1_000_000


def read_landed_feed(landings: Landings) -> Feed:
    """Read a feed from landed files; ``file_id`` identifies the landing and ``row_id`` the line."""
    return Feed.of(*read_feed(landings))


def _in_staging_order(
    feed: Feed, lines: DataFrame, partition_col: str, partition_expr: Column
) -> DataFrame:
    """Return daily rows sorted by output partition, file, line and column, since loads keep the last duplicate.

    Only the wide rows are shuffled. Unpivoting preserves their order, and the second sort declares it to the writer,
    whose own sort on the partition column might not be stable. Each wide row expands to hundreds of daily rows, so
    the task count is based on the number of output rows.
    """
    sort_cols = [partition_col, "file_id", "row_id"]
    complete_lines = drop_incomplete_rows(
        lines, feed.accepted().withColumn(partition_col, partition_expr)
    )
    cell_count = lines.agg(F.sum(F.array_size("totals"))).first()[0] or 0
    num_partitions = max(
        choose_bucket_count(lines), math.ceil(cell_count / ROWS_PER_TASK)
    )
    partitioned = complete_lines.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(sort_cols)
    return build_daily_rows(partitioned, partition_col).sortWithinPartitions(
        *sort_cols, "column_no"
    )


def _release_sort_key() -> Column:
    """Build a string key that sorts by publication time, then file ID."""
    padded_time = F.rpad(
        F.regexp_replace(F.col("published_at").cast("string"), r"\D", ""), 20, "0"
    )
    padded_id = F.lpad(F.col("file_id").bitwiseAND(2**63 - 1).cast("string"), 19, "0")
    return F.concat(
        padded_time, F.when(F.col("file_id") < 0, "-").otherwise("_"), padded_id
    )


def stage_landed_feed(draft: Draft, landings: Landings) -> None:
    """Stage daily rows from landed files, partitioned by measure (cases or deaths), and report rejected files."""
    files, lines = read_feed(landings)
    feed = Feed.of(files, lines)
    daily = _in_staging_order(feed, lines, "measure", type_code_to_measure()).toDF(
        *LANDED_CELL_KEY, *DAILY_COLUMNS, "measure"
    )
    run_concurrently(
        draft.spark,
        [
            lambda: write_staged(
                draft, "daily", daily, trailing=LANDED_CELL_KEY, split_by="measure"
            ),
            lambda: draft.report("refused_files", feed.refused()),
        ],
    )


def prepare_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert cumulative files to daily rows tagged as cases or deaths, and stage one partition per file.

    Partition directories sort by publication time. Rejected files and files with unknown measure labels are reported.
    """
    files = read_input(spark, data_dir, "feed_files")
    lines = read_input(spark, data_dir, "feed_rows")
    feed = Feed.of(files, lines)
    daily = _in_staging_order(feed, lines, "release", _release_sort_key())
    unknown_labels = files.filter(label_to_type_code("file_label").isNull()).select(
        "file_id", "file_label"
    )
    draft = Store(spark, out_dir).draft()
    run_concurrently(
        spark,
        [
            lambda: write_staged(draft, "daily", daily, split_by="release"),
            lambda: draft.report("refused_files", feed.refused()),
            lambda: draft.report("unknown_labels", unknown_labels),
        ],
    )
    publish(draft)
    return feed.daily()


def prepare_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the latest landing of each cumulative CSV file, and read cases and deaths back as one table."""
    draft = Store(spark, out_dir).draft()
    stage_landed_feed(draft, read_landings(spark, data_dir).current())
    return read_staged(publish(draft), "daily").select("landing_id", *DAILY_COLUMNS)
