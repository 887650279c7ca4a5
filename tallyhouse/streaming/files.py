"""Streaming ingestion of raw inputs: staging lines and landed cumulative files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.codes import type_code_to_measure
from tallyhouse.model import COUNTY_DAY_KEY
from tallyhouse.operators.feed import DAILY_COLUMNS
from tallyhouse.operators.line_rules import classify_lines, with_typed_columns
from tallyhouse.operators.relational import latest_per_key
from tallyhouse.plans.prepare.feeds import read_landed_feed
from tallyhouse.sources.inputs import read_input_stream
from tallyhouse.sources.landing import LANDING_ORDER, Landings, latest_landing_per_name
from tallyhouse.sources.months import compact
from tallyhouse.sources.store import Draft, Release, Store
from tallyhouse.streaming.batches import BATCH_BYTES, process_micro_batches


def route_lines(lines: DataFrame) -> DataFrame:
    """Assign a ``route`` to each daily line. Valid lines get typed columns; rejected ones keep their text and reason."""
    classified = classify_lines(
        lines.filter("file_layout = 'daily' AND line_no != 1"), ["daily"]
    )
    is_valid = F.col("reason").isNull()
    columns = {
        "route": F.when(
            is_valid, F.coalesce(type_code_to_measure(), F.lit("unrouted"))
        ).otherwise("rejected"),
        "line_text": F.when(~is_valid, F.col("line_text")),
    }
    typed = with_typed_columns(
        classified.withColumn("good_text", F.when(is_valid, F.col("line_text"))),
        "daily",
        "good_text",
    )
    return typed.withColumns(columns).drop("good_text", "file_layout")


def stream_staged_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Parse staged daily lines as they arrive and append each to cases, deaths, unrouted or rejected.

    ``routed_lines`` is partitioned by route. Spark's file sink commits every batch exactly once.
    """
    root = Store(spark, out_dir).root
    routed = route_lines(
        read_input_stream(spark, data_dir, "staged_lines", batch_bytes)
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .trigger(availableNow=True)
    )
    writer.start(
        f"{root}/routed_lines", checkpointLocation=f"{root}/streams/staged_ingest"
    ).awaitTermination()
    ingested = spark.read.schema(routed.schema).parquet(f"{root}/routed_lines")
    return ingested.select("line_id", "route", *COUNTY_DAY_KEY, "quantity")


def read_landed_daily(release: Release) -> DataFrame:
    """Read the daily rows from the latest landing of each file."""
    return release.read("landed_rows").join(
        release.read("landings"), "landing_id", "left_semi"
    )


def apply_landings(draft: Draft, landed: DataFrame) -> None:
    """Append the daily rows of each new landing that is the latest for its file name.

    The ``landings`` table tracks the latest landing per file, so replacing a file rewrites no rows. Rows from
    superseded landings are filtered out on read and dropped when their layer is next compacted.
    """
    release_no = F.lit(draft.number)
    landings = Landings.of(landed)
    compact(
        draft,
        "landed_rows",
        thin=lambda df: df.join(draft.read("landings"), "landing_id", "left_semi"),
    )
    compact(draft, "refused_files")
    incoming = latest_landing_per_name(landings.files).withColumn(
        "release_no", release_no
    )
    existing = draft.read("landings") if "landings" in draft else incoming.limit(0)
    candidates = existing.unionByName(
        incoming.join(existing, "landing_id", "left_anti")
    )
    draft.replace(
        "landings",
        latest_per_key(candidates, ["file_name"], LANDING_ORDER, ["release_no"]),
    )
    new_landings = draft.read("landings").filter(F.col("release_no") == release_no)

    feed = read_landed_feed(landings.only(new_landings))
    daily_rows = feed.daily().select(
        F.col("file_id").alias("landing_id"), *DAILY_COLUMNS
    )
    run_concurrently(
        draft.spark,
        [
            lambda: draft.append("landed_rows", daily_rows),
            lambda: draft.report("refused_files", feed.refused(), keep_earlier=True),
        ],
    )


def stream_landed_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest cumulative CSV files as daily rows as they land, and return totals per file and day."""
    landed = read_input_stream(spark, data_dir, "landed_files", batch_bytes)
    release = process_micro_batches(
        landed, Store(spark, out_dir), "landed_feeds", apply_landings
    )
    return (
        read_landed_daily(release)
        .groupBy("landing_id", "type_code", "reportdate")
        .agg(F.count("*").alias("row_count"), F.sum("quantity").alias("quantity_total"))
        .join(release.read("landings"), "landing_id")
        .select(
            "file_name",
            "type_code",
            "reportdate",
            "landing_id",
            "row_count",
            "quantity_total",
        )
    )
