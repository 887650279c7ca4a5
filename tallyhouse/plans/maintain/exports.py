"""Export counts in the formats required by downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import run_concurrently, prepare_lookup, materialize
from tallyhouse.functions.codes import type_code_to_measure
from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.model import COUNTY, SERIES_KEY, TYPE_CODES
from tallyhouse.operators.counts import current_counts, usable_records
from tallyhouse.plans.load.facts import (
    attach_geography,
    preview_geography_tables,
    preview_counties,
    preview_paired_days,
)
from tallyhouse.plans.load.screens import filter_known_counties
from tallyhouse.sources.catalog import publish
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.staging import write_csv
from tallyhouse.sources.store import Draft, Store, schema_to_ddl


def write_month_partitions(draft: Draft, facts: DataFrame) -> DataFrame:
    """Overwrite ``fact_months``, partitioned as ``report_month=<first day>``, and read it back."""
    facts_with_month = facts.withColumn("report_month", month_start())
    folder = draft.new_folder(
        "fact_months", schema_to_ddl(facts_with_month), partitioned_by="report_month"
    )
    facts_with_month.write.partitionBy("report_month").parquet(folder)
    return draft.read("fact_months")


def publish_fact_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fact view partitioned by month and return control totals computed from the written files."""
    draft = Store(spark, out_dir).draft()
    facts = attach_geography(
        preview_paired_days(spark, data_dir), preview_geography_tables(spark, data_dir)
    )
    written = write_month_partitions(draft, facts)
    publish(draft)
    return written.groupBy("report_month", "statefips").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("countyfips").alias("counties"),
        F.min("reportdate").alias("first_date"),
        F.max("reportdate").alias("last_date"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    )


def index_measure_dates(records: DataFrame) -> DataFrame:
    """Return each measure's distinct dates with a zero-based index (``place``) and the date count (``places``)."""
    window = Window.partitionBy("type_code")
    index_columns = {
        "place": F.row_number().over(window.orderBy("reportdate")) - 1,
        "places": F.count("*").over(window),
    }
    return prepare_lookup(
        records.select("type_code", "reportdate").distinct().withColumns(index_columns),
        48,
    )


def compute_dense_running_totals(counts: DataFrame, date_index: DataFrame) -> DataFrame:
    """Compute each series' running total on all dates of its measure, starting at 0 and forward-filling gaps."""
    window = Window.partitionBy(SERIES_KEY).orderBy("place")
    run_length_entry = F.struct(
        "place",
        F.sum("quantity").over(window).alias("total"),
        (F.coalesce(F.lead("place").over(window), "places") - F.col("place"))
        .cast("int")
        .alias("length"),
    )
    totals_expr = """array_repeat(0L, stretches[0].place)
        || flatten(transform(stretches, stretch -> array_repeat(stretch.total, stretch.length)))"""
    return (
        counts.join(date_index, ["type_code", "reportdate"])
        .withColumn("stretch", run_length_entry)
        .groupBy(SERIES_KEY)
        .agg(F.sort_array(F.collect_list("stretch")).alias("stretches"))
        .selectExpr(*SERIES_KEY, f"{totals_expr} AS totals")
    )


def export_wide_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish corrected cumulative counts as wide CSV files with one column per date, matching the source feeds."""
    records = usable_records(read_input(spark, data_dir, "staged_daily"))
    date_index = index_measure_dates(records)
    totals = materialize(
        compute_dense_running_totals(current_counts(records), date_index)
    )
    draft = Store(spark, out_dir).draft()

    def export_measure(measure: str) -> None:
        measure_filter = F.col("type_code") == TYPE_CODES[measure]
        date_headers = sorted(
            date_index.filter(measure_filter)
            .selectExpr("place", "string(reportdate)")
            .collect()
        )
        date_columns = [
            f"totals[{index}] AS `{header}`" for index, header in date_headers
        ]
        wide_totals = totals.filter(measure_filter).selectExpr(*COUNTY, *date_columns)
        write_csv(
            wide_totals,
            draft.new_folder(f"wide_{measure}", schema_to_ddl(wide_totals), "csv"),
        )

    run_concurrently(
        spark, [partial(export_measure, measure) for measure in TYPE_CODES]
    )
    publish(draft)
    return totals


def suppress_small_counts(counts: DataFrame, threshold: int) -> DataFrame:
    """Compute weekly county and state (county ``all``) totals, suppressing positive values below ``threshold``.

    A single suppressed value could be derived from the others in its state and week. In that case, complementary
    suppression also hides the smallest county value at or above the threshold, or the state total if there is none.
    """
    group_keys = ["table_name", "statefips", "week_start"]
    labelled = counts.withColumns(
        {"table_name": type_code_to_measure(), "week_start": week_start()}
    )
    weekly = materialize(
        labelled.groupBy(*group_keys, "countyfips").agg(
            F.sum("quantity").alias("value")
        )
    )
    is_small = F.col("value").between(1, threshold - 1)
    state_stats = weekly.groupBy(group_keys).agg(
        F.sum("value").alias("value"),
        F.count_if(is_small).alias("small_counties"),
        F.min(
            F.when(F.col("value") >= threshold, F.struct("value", "countyfips"))
        ).alias("least"),
    )
    state_stats = state_stats.withColumn(
        "lone", F.col("small_counties") + is_small.cast("int") == 1
    )
    is_complementary = F.col("lone") & F.col("countyfips").eqNullSafe(
        F.col("least.countyfips")
    )
    county_totals = weekly.join(state_stats.drop("value"), group_keys).withColumn(
        "withheld", is_small | is_complementary
    )
    state_totals = state_stats.withColumns(
        {
            "countyfips": F.lit("all"),
            "withheld": is_small | F.expr("lone AND least IS NULL"),
        }
    )
    quantity = F.when(~F.col("withheld"), F.col("value")).alias("quantity")
    return county_totals.unionByName(state_totals).select(
        "table_name", *COUNTY, "week_start", "withheld", quantity
    )


def publish_suppressed_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: int = 10
) -> DataFrame:
    """Publish weekly county and state totals as ``public_counts``, suppressing values that could identify people.

    The output is sorted by key so that row order does not reveal why a value was suppressed.
    """
    counties = prepare_lookup(preview_counties(spark, data_dir).select(COUNTY), 48)
    counts = filter_known_counties(
        current_counts(read_input(spark, data_dir, "staged_daily")), counties
    )
    public_counts = suppress_small_counts(counts, threshold)
    draft = Store(spark, out_dir).draft()
    draft.replace(
        "public_counts", public_counts.orderBy("table_name", *COUNTY, "week_start")
    )
    return publish(draft).read("public_counts")
