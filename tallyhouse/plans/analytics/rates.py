"""Population-normalized county metrics.

Counts are pre-aggregated as far as each report allows before the join with population data.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint
from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.functions.numbers import RATE_BASE, rate_per_100k, sum_measure
from tallyhouse.model import COUNTY, SERIES_KEY, TYPE_CODES
from tallyhouse.operators.ordering import rank_values_descending
from tallyhouse.operators.series import (
    date_ordered_window,
    date_of_min,
    fill_missing_dates,
)
from tallyhouse.plans.analytics.basis import read_counts, read_county_population
from tallyhouse.plans.load.screens import AVG_DEATHS_COLUMN, compute_average_deaths
from tallyhouse.sources.inputs import read_input

# Placeholder county FIPS code for counts that a state has not assigned to a county.
UNASSIGNED_FIPS = "00000"

# Exclusive upper population bounds for the small and medium county size bands.
SMALL_BELOW, MEDIUM_BELOW = 10_000, 100_000


def _measure_total_exprs() -> list[Column]:
    return [
        F.zeroifnull(sum_measure(code)).alias(name) for name, code in TYPE_CODES.items()
    ]


def _with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"case_rate": rate_per_100k("cases"), "death_rate": rate_per_100k("deaths")}
    )


def rank_county_rates(counts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each county's totals and rates, with its state and national rank by case rate."""
    totals = counts.groupBy(COUNTY).agg(*_measure_total_exprs())
    rates = checkpoint(_with_rates(population.drop("pop2010").join(totals, COUNTY)))
    scopes = {
        "state_rank": F.concat(F.lit("state "), "statefips"),
        "nation_rank": F.lit("nation"),
    }
    scoped_rates = rates.select(
        F.explode(F.array(*scopes.values())).alias("scope"), "case_rate"
    )
    ranks = checkpoint(rank_values_descending(scoped_rates, ["scope"], "case_rate"))
    ranked = rates
    for name, scope in scopes.items():
        ranked = ranked.withColumn("scope", scope).join(
            ranks.withColumnRenamed("rank", name), ["scope", "case_rate"]
        )
    return ranked.select(*rates.columns, *scopes)


def county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's cases and deaths per 100,000 residents, with state and national ranks."""
    return rank_county_rates(
        read_counts(spark, data_dir), read_county_population(spark, data_dir)
    )


def find_hotspots(
    cases: DataFrame,
    population: DataFrame,
    places: int = 10,
    min_population: int = 10_000,
) -> DataFrame:
    """Return each week's top counties by case rate. Each task applies the ``places`` limit before the shuffle."""
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("case_rate"), *COUNTY)
    return (
        cases.groupBy(*COUNTY, week_start().alias("week_start"))
        .agg(F.sum("quantity").alias("cases"))
        .filter("cases > 0")
        .join(population.filter(F.col("population") >= min_population), COUNTY)
        .withColumn("case_rate", rate_per_100k("cases"))
        .withColumn("place_no", F.row_number().over(rank_window))
        .filter(F.col("place_no") <= places)
        .select("week_start", "place_no", *COUNTY, "population", "cases", "case_rate")
    )


def weekly_hotspots(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """List each week's top counties by cases per capita, among those with at least 10,000 residents."""
    return find_hotspots(
        read_counts(spark, data_dir, "cases"),
        read_county_population(spark, data_dir),
        places,
    )


def find_high_incidence_episodes(
    cases: DataFrame,
    population: DataFrame,
    min_weekly_rate: int = 200,
    min_days: int = 7,
) -> DataFrame:
    """Find runs of consecutive days with a county's 7-day incidence at or above ``min_weekly_rate`` per 100,000."""
    window = date_ordered_window(COUNTY)
    rolling_cases = fill_missing_dates(cases, COUNTY).withColumn(
        "week_cases", F.sum("quantity").over(window.rowsBetween(-6, 0))
    )
    high_incidence = rolling_cases.join(population, COUNTY).filter(
        f"week_cases * {RATE_BASE}BD >= population * {min_weekly_rate}BD"
    )
    return (
        high_incidence.withColumn(
            "run_no", F.unix_date("reportdate") - F.row_number().over(window)
        )
        .groupBy(*COUNTY, "run_no")
        .agg(
            F.expr("min(reportdate) AS start_date"),
            F.expr("max(reportdate) AS end_date"),
            F.expr("int(count(*)) AS episode_days"),
            date_of_min(-F.col("week_cases")).alias("peak_date"),
            F.expr("max(week_cases) AS peak_cases"),
        )
        .filter(F.col("episode_days") >= min_days)
        .drop("run_no")
    )


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's high-incidence episodes, with their duration and peak."""
    return find_high_incidence_episodes(
        read_counts(spark, data_dir, "cases"), read_county_population(spark, data_dir)
    )


def allocate_unassigned_counts(counts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each county's population-weighted share of its state's unassigned total per measure and month."""
    monthly = counts.groupBy(*SERIES_KEY, month_start().alias("report_month")).agg(
        F.sum("quantity").alias("total")
    )
    unassigned = monthly.filter(
        (F.col("countyfips") == UNASSIGNED_FIPS) & (F.col("total") != 0)
    )
    state_population = population.groupBy("statefips").agg(
        F.sum("population").alias("state_population")
    )
    state_unassigned = (
        unassigned.drop("countyfips")
        .withColumnRenamed("total", "pool")
        .join(state_population, "statefips")
    )
    return (
        population.join(state_unassigned, "statefips")
        .join(monthly, [*SERIES_KEY, "report_month"], "left")
        .selectExpr(
            *SERIES_KEY,
            "report_month",
            "coalesce(total, 0) AS own_total",
            "double(pool) * population / state_population AS allocated",
        )
    )


def allocate_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each state's unassigned counts, which a load drops, to its counties in proportion to population."""
    return allocate_unassigned_counts(
        read_counts(spark, data_dir), read_county_population(spark, data_dir)
    )


def compute_incidence_by_size(counts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute monthly totals and rates by county size band and population trend."""
    size_band = f"""CASE
        WHEN population < {SMALL_BELOW} THEN 'small' WHEN population < {MEDIUM_BELOW} THEN 'medium' ELSE 'large'
    END AS size_band"""
    trend = """CASE
        WHEN pop2010 IS NULL THEN 'unknown' WHEN population > pop2010 THEN 'growing' ELSE 'not_growing'
    END AS trend"""
    return _with_rates(
        counts.groupBy(*COUNTY, month_start().alias("report_month"))
        .agg(*_measure_total_exprs())
        .join(population, COUNTY)
        .groupBy(F.expr(size_band), F.expr(trend), "report_month")
        .agg(
            F.count("*").alias("counties"),
            *(F.sum(name).alias(name) for name in ("population", *TYPE_CODES)),
        )
    )


def size_band_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly case and death rates across county size bands and population trends."""
    return compute_incidence_by_size(
        read_counts(spark, data_dir), read_county_population(spark, data_dir)
    )


def compute_mortality_burden(deaths: DataFrame, mortality: DataFrame) -> DataFrame:
    """Compute each county's ratio of monthly epidemic deaths to baseline deaths, prorated by month length."""
    return (
        deaths.groupBy(*COUNTY, month_start().alias("report_month"))
        .agg(F.sum("quantity").alias("deaths"), F.count("*").alias("days_reported"))
        .join(
            compute_average_deaths(mortality).filter(F.col(AVG_DEATHS_COLUMN) > 0),
            COUNTY,
        )
        .withColumn(
            "usual_deaths",
            F.col(AVG_DEATHS_COLUMN) * F.dayofmonth(F.last_day("report_month")) / 365,
        )
        .withColumn("burden", F.col("deaths") / F.col("usual_deaths"))
        .drop(AVG_DEATHS_COLUMN)
    )


def mortality_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's monthly epidemic deaths with its baseline all-cause mortality."""
    return compute_mortality_burden(
        read_counts(spark, data_dir, "deaths"), read_input(spark, data_dir, "mortality")
    )
