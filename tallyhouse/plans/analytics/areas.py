"""Reports on states and larger areas. County data is first aggregated to one row per state and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide, sum_measure
from tallyhouse.model import TYPE_CODES
from tallyhouse.operators.series import calendar_window, with_day_number
from tallyhouse.plans.analytics.basis import read_counts
from tallyhouse.plans.load.facts import (
    TableReader,
    preview_geography_tables,
    preview_paired_days,
    join_state_geography,
)
from tallyhouse.plans.load.screens import filter_known_counties


def aggregate_state_daily(counts: DataFrame) -> DataFrame:
    """Sum ``cases`` and ``deaths`` by state and day. A measure with no counts for a day is null."""
    totals = [sum_measure(code).alias(name) for name, code in TYPE_CODES.items()]
    return with_day_number(counts.groupBy("statefips", "reportdate").agg(*totals))


def roll_up_geography(county_daily: DataFrame, read_table: TableReader) -> DataFrame:
    """Aggregate daily totals at the state, division, region and national levels.

    ``rollup`` would double-count a state that belongs to two divisions in the regional and national totals.
    Joining each state to its distinct areas counts it once per area.
    """
    state_areas = join_state_geography(read_table).selectExpr(
        "statefips",
        """stack(4,
            'nation', 'all', 'all',
            'region', string(regionid), regionname,
            'division', string(divisionid), divisionname,
            'state', statefips, statecode
        ) AS (area_level, area_code, area_name)""",
    )
    sums = [F.sum(name).alias(name) for name in TYPE_CODES]
    return (
        filter_known_counties(county_daily, read_table("counties"))
        .groupBy("statefips", "reportdate")
        .agg(F.count("*").alias("counties"), *sums)
        .join(state_areas.distinct(), "statefips")
        .groupBy("area_level", "area_code", "area_name", "reportdate")
        .agg(F.sum("counties").alias("counties"), *sums)
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fact view's daily cases and deaths to the state, division, region and national levels."""
    return roll_up_geography(
        preview_paired_days(spark, data_dir), preview_geography_tables(spark, data_dir)
    )


def compute_fatality_ratios(
    counts: DataFrame, window_days: int = 28, lag_days: int = 14
) -> DataFrame:
    """Compute case fatality ratios per state: cumulative, and over ``window_days`` with cases lagged by ``lag_days``."""

    def sum_over_window(
        measure: str, start: int = Window.unboundedPreceding, end: int = 0
    ) -> Column:
        return F.zeroifnull(
            F.sum(measure).over(calendar_window(["statefips"], start, end))
        )

    sums = aggregate_state_daily(counts).select(
        "statefips",
        "reportdate",
        sum_over_window("cases").alias("total_cases"),
        sum_over_window("deaths").alias("total_deaths"),
        sum_over_window("deaths", 1 - window_days).alias("recent_deaths"),
        sum_over_window("cases", 1 - window_days - lag_days, -lag_days).alias(
            "earlier_cases"
        ),
    )
    return sums.withColumns(
        {
            "crude_ratio": safe_divide(sums.total_deaths, sums.total_cases),
            "lagged_ratio": safe_divide(sums.recent_deaths, sums.earlier_cases),
        }
    )


def case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's case fatality ratio, both cumulative and with cases lagged by two weeks."""
    return compute_fatality_ratios(read_counts(spark, data_dir))


def compute_lag_correlations(
    counts: DataFrame, max_lag: int = 28, min_pairs: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between daily cases and deaths ``lag_days`` later, per state and lag."""
    lookahead_window = calendar_window(["statefips"], 0, max_lag)
    # ``corr`` raises an error on a constant series in ANSI mode.
    correlation_sql = """IF(
        min(cases) < max(cases) AND min(deaths) < max(deaths),
        try_divide(covar_pop(cases, deaths), sqrt(var_pop(cases) * var_pop(deaths))),
        NULL)"""
    return (
        aggregate_state_daily(counts)
        .withColumn(
            "later",
            F.collect_list(F.expr("struct(day_no AS death_day, deaths)")).over(
                lookahead_window
            ),
        )
        .select("statefips", "day_no", "cases", F.inline("later"))
        .filter("cases IS NOT NULL AND deaths IS NOT NULL")
        .groupBy("statefips", F.expr("death_day - day_no AS lag_days"))
        .agg(
            F.count("*").alias("pair_count"),
            F.expr(correlation_sql).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's correlation between cases and subsequent deaths at lags of up to four weeks."""
    return compute_lag_correlations(read_counts(spark, data_dir))
