"""Report load outcomes, missing data and reporting delays for the staged daily records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import received_date
from tallyhouse.model import COUNTY, COUNTY_DAY_KEY, SERIES_KEY, TYPE_CODES
from tallyhouse.operators.counts import (
    COUNT_KEY,
    PAIR_KEY,
    with_arrival_position,
    pivot_measures,
    usable_records,
)
from tallyhouse.operators.series import date_ordered_window
from tallyhouse.plans.load.facts import preview_counties
from tallyhouse.plans.load.staged import staged_daily, read_staged_population
from tallyhouse.sources.inputs import read_input


def aggregate_outcomes(deduplicated: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum row counts and quantities by ``group_cols`` and load outcome.

    Each input row summarizes one key: its row count (``records``), sum (``total``) and latest ``quantity``.
    If ``outcome`` is null, one row counts as loaded and the rest as superseded, which avoids ranking rows.
    """
    outcome_breakdown = F.expr("""inline(IF(
        outcome IS NULL,
        array(
            named_struct('outcome', 'loaded', 'records', 1L, 'total', quantity),
            named_struct('outcome', 'superseded', 'records', records - 1, 'total', total - quantity)),
        array(struct(outcome, records, total))))""")
    outcomes = (
        deduplicated.select(*group_cols, outcome_breakdown)
        .filter("records > 0")
        .groupBy(*group_cols, "outcome")
    )
    return outcomes.agg(
        F.sum("records").alias("row_count"), F.sum("total").alias("quantity_total")
    )


def record_outcomes(records: DataFrame, counties: DataFrame) -> DataFrame:
    """Count records and sum their quantities by state, type code and load outcome."""
    is_complete = F.expr("reportdate IS NOT NULL AND quantity IS NOT NULL").alias(
        "complete"
    )
    deduplicated = (
        with_arrival_position(records)
        .groupBy(*COUNT_KEY, is_complete)
        .agg(
            F.max_by("quantity", "position").alias("quantity"),
            F.count("*").alias("records"),
            F.zeroifnull(F.sum("quantity")).alias("total"),
        )
    )
    outcome = (
        F.when(
            ~F.coalesce(F.col("type_code").isin(*TYPE_CODES.values()), F.lit(False)),
            "unrouted",
        )
        .when(F.col("countyname").isNull(), "unknown_county")
        .when(~F.col("complete"), "incomplete")
    )
    classified = deduplicated.join(counties, COUNTY, "left").withColumn(
        "outcome", outcome
    )
    return aggregate_outcomes(
        classified.fillna("", ["statefips", "type_code"]), ["statefips", "type_code"]
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every staged daily record to show why loaded totals differ from source totals."""
    return record_outcomes(
        read_input(spark, data_dir, "staged_daily"), preview_counties(spark, data_dir)
    )


def unmatched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the county days that have only one of the two measures, and so are not in the fact view."""
    unmatched = pivot_measures(staged_daily(spark, data_dir)).filter(
        "cases IS NULL OR deaths IS NULL"
    )
    present_type = F.when(F.col("cases").isNull(), TYPE_CODES["deaths"]).otherwise(
        TYPE_CODES["cases"]
    )
    return unmatched.select(
        *COUNTY_DAY_KEY,
        present_type.alias("present_type"),
        F.coalesce("cases", "deaths").alias("quantity"),
    )


def find_date_gaps(records: DataFrame) -> DataFrame:
    """Find missing date ranges in each series, between its first date and the latest date across all series."""
    valid_records = usable_records(records)
    max_date = valid_records.agg(F.max("reportdate")).scalar()
    next_date = F.lead("reportdate").over(date_ordered_window(SERIES_KEY))
    return (
        valid_records.select(COUNT_KEY)
        .distinct()
        .withColumn("following", next_date)
        .withColumn("gap_end", F.coalesce(F.date_sub("following", 1), max_date))
        .filter("gap_end > reportdate")
        .selectExpr(
            *SERIES_KEY,
            "reportdate + 1 AS gap_start",
            "gap_end",
            "datediff(gap_end, reportdate) AS gap_days",
            "following IS NULL AS still_open",
        )
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each county's series and flag those that are still open."""
    return find_date_gaps(read_input(spark, data_dir, "staged_daily"))


def coverage(
    counties: DataFrame, population: DataFrame, mortality: DataFrame, records: DataFrame
) -> DataFrame:
    """Summarize each county's data coverage by source. Each source is aggregated before the join."""
    population_flags = population.dropna(subset=["pop2010", "pop2019"]).selectExpr(
        *COUNTY, "true AS has_population"
    )
    mortality_years = mortality.filter("deaths IS NOT NULL").groupBy(COUNTY)
    mortality_years = mortality_years.agg(
        F.count_distinct("data_year").alias("mortality_years")
    )
    day_counts = (
        usable_records(records)
        .groupBy(PAIR_KEY)
        .agg(
            *(
                F.bool_or(F.col("type_code") == code).alias(name)
                for name, code in TYPE_CODES.items()
            )
        )
        .groupBy(COUNTY)
        .agg(
            F.expr("count_if(cases) AS case_days"),
            F.expr("count_if(deaths) AS death_days"),
            F.expr("count_if(cases AND deaths) AS paired_days"),
            F.expr("max(reportdate) AS last_reportdate"),
        )
    )
    result = counties.select(COUNTY)
    for summary in (population_flags.distinct(), mortality_years, day_counts):
        result = result.join(summary, COUNTY, "left")
    return result.fillna(False).fillna(0)


def county_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse's coverage of population, mortality, cases and deaths for each known county."""
    return coverage(
        preview_counties(spark, data_dir),
        read_staged_population(spark, data_dir),
        read_input(spark, data_dir, "mortality"),
        read_input(spark, data_dir, "staged_daily"),
    )


def compute_delay_statistics(records: DataFrame) -> DataFrame:
    """Compute first-arrival delay statistics, in days, and the number of corrected counts per state and measure.

    Exact percentiles are computed from a histogram with one row per delay, to avoid sorting each state's reports.
    """
    group_cols = ["statefips", "type_code"]
    reports = (
        usable_records(records)
        .groupBy(COUNT_KEY)
        .agg(
            F.datediff(F.min(received_date()), "reportdate").alias("delay"),
            F.expr("min(quantity) != max(quantity) AS changed"),
        )
    )
    histogram = (
        reports.groupBy(*group_cols, "delay")
        .agg(F.count("*").alias("reports"), F.count_if("changed").alias("corrected"))
        .withColumn(
            "up_to",
            F.sum("reports").over(Window.partitionBy(group_cols).orderBy("delay")),
        )
        .withColumn("overall", F.sum("reports").over(Window.partitionBy(group_cols)))
    )

    def percentile(percent: int) -> Column:
        return F.expr(f"min(delay) FILTER (WHERE 100 * up_to >= {percent} * overall)")

    return histogram.groupBy(group_cols).agg(
        F.expr("sum(reports) AS reports"),
        F.expr("sum(delay * reports) / sum(reports) AS mean_delay"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.expr("max(delay) AS max_delay"),
        F.expr("sum(corrected) AS corrected"),
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per state how late daily counts first arrive and how often they are corrected."""
    return compute_delay_statistics(read_input(spark, data_dir, "staged_daily"))
