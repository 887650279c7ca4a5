"""County-level epidemic trends over time."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.model import COUNTY, COUNTY_DAY_KEY, SERIES_KEY, SERIES_DAY_KEY
from tallyhouse.operators.series import (
    date_ordered_window,
    calendar_window,
    date_of_min,
    fill_missing_dates,
    with_day_number,
)
from tallyhouse.plans.analytics.basis import read_counts

# Relative probability that a case causes a secondary infection 1, 2, ... 9 days later.
SERIAL_INTERVAL_WEIGHTS = (1, 2, 3, 4, 5, 4, 3, 2, 1)

# Shape and rate of the gamma prior on the reproduction number, and the minimum weekly cases for an
# estimate precise enough to report (Cori, Ferguson, Fraser and Cauchemez, Am. J. Epidemiol. 2013).
PRIOR_SHAPE = 1.0
PRIOR_RATE = 0.2
MIN_WEEK_CASES = 12


def compute_running_totals(counts: DataFrame) -> DataFrame:
    """Fill missing dates within each series' date range and add a ``running_total`` column."""
    return fill_missing_dates(counts, SERIES_KEY).withColumn(
        "running_total", F.sum("quantity").over(date_ordered_window(SERIES_KEY))
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily counts back to cumulative series with a row for every calendar day."""
    return compute_running_totals(read_counts(spark, data_dir))


def compute_rolling_week(counts: DataFrame) -> DataFrame:
    """Compute trailing seven-day totals and averages. The average divides by seven even if days are missing."""
    week_window = calendar_window(SERIES_KEY, -6)
    return (
        with_day_number(counts)
        .select(
            *SERIES_DAY_KEY,
            F.count("*").over(week_window).cast("int").alias("days_reported"),
            F.sum("quantity").over(week_window).alias("week_total"),
        )
        .withColumn("daily_average", F.col("week_total") / 7)
    )


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each county's daily cases and deaths with a trailing seven-day average."""
    return compute_rolling_week(read_counts(spark, data_dir))


def compute_week_over_week(cases: DataFrame) -> DataFrame:
    """Compare each county's weekly cases with the previous calendar week, if that week has data."""
    previous_week_window = (
        Window.partitionBy(COUNTY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        cases.groupBy(*COUNTY, week_start().alias("week_start"))
        .agg(F.sum("quantity").alias("cases"))
        .withColumn("previous_cases", F.sum("cases").over(previous_week_window))
        .withColumn("growth", safe_divide(F.col("cases"), F.col("previous_cases")))
        .withColumn(
            "doubling_days", safe_divide(F.lit(7 * math.log(2)), F.ln("growth"))
        )
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's weekly cases, week-over-week growth and doubling time."""
    return compute_week_over_week(read_counts(spark, data_dir, "cases"))


def compute_milestones(counts: DataFrame) -> DataFrame:
    """Find when each county's running totals first reached each threshold, and its peak seven-day case total."""

    def first_date_reaching(type_code: str, threshold: int) -> Column:
        return F.expr(
            f"min(reportdate) FILTER (WHERE type_code = '{type_code}' AND so_far >= {threshold})"
        )

    window_sums = {
        "so_far": F.sum("quantity").over(calendar_window(SERIES_KEY)),
        "week_total": F.sum("quantity").over(calendar_window(SERIES_KEY, -6)),
    }
    # Repartition by county so the per-series windows and the per-county aggregation share one shuffle.
    return (
        with_day_number(counts.repartition(*COUNTY))
        .withColumns(window_sums)
        .groupBy(COUNTY)
        .agg(
            first_date_reaching("c", 1).alias("first_case"),
            first_date_reaching("c", 100).alias("hundredth_case"),
            first_date_reaching("d", 1).alias("first_death"),
            date_of_min(F.expr("IF(type_code = 'c', -week_total, NULL)")).alias(
                "peak_date"
            ),
            F.expr("max(week_total) FILTER (WHERE type_code = 'c') AS peak_cases"),
        )
    )


def county_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of each county's first case, hundredth case, first death and peak week."""
    return compute_milestones(read_counts(spark, data_dir))


def estimate_reproduction_number(cases: DataFrame) -> DataFrame:
    """Estimate Rt from the ratio of trailing seven-day cases to the infection pressure from earlier cases."""
    county_window = date_ordered_window(COUNTY)
    week_window = county_window.rowsBetween(-6, 0)
    infection_pressure = sum(
        weight * F.lag("quantity", lag).over(county_window)
        for lag, weight in enumerate(SERIAL_INTERVAL_WEIGHTS, 1)
    )
    return (
        fill_missing_dates(
            cases.withColumn("quantity", F.greatest("quantity", F.lit(0))), COUNTY
        )
        .withColumns(
            {
                "pressure": infection_pressure,
                "days_before": F.row_number().over(county_window) - 1,
            }
        )
        .withColumns(
            {
                "week_cases": F.sum("quantity").over(week_window),
                "week_pressure": F.sum("pressure").over(week_window)
                / sum(SERIAL_INTERVAL_WEIGHTS),
            }
        )
        .filter(
            f"reported AND days_before >= {len(SERIAL_INTERVAL_WEIGHTS) + 6} AND week_cases >= {MIN_WEEK_CASES}"
        )
        .select(*COUNTY_DAY_KEY, "week_cases", "week_pressure")
        .withColumn(
            "reproduction",
            (PRIOR_SHAPE + F.col("week_cases")) / (PRIOR_RATE + F.col("week_pressure")),
        )
    )


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number (secondary cases per case) for each county and day."""
    return estimate_reproduction_number(read_counts(spark, data_dir, "cases"))
