"""Nowcast the final values of recent daily totals, accounting for late reports and corrections.

Two adjustments are made at the cutoff. Counts already received are scaled by the state's historical revision
rate for counts of the same age. Counties that have not reported yet are estimated from their nearby days. The
probability that a missing count is late, rather than never reported, is derived with Bayes' rule from the
county's reporting rate and the state's reporting delay distribution.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, materialize
from tallyhouse.functions.dates import received_date
from tallyhouse.model import COUNTY, TYPE_CODES
from tallyhouse.operators.counts import ARRIVAL_ORDER, PAIR_KEY, usable_records
from tallyhouse.sources.inputs import read_input

# Days older than this are treated as final and used for training; more recent days give a county's current level.
SETTLED_AFTER_DAYS = 28

# A county's reporting rate excludes this many recent days, since most of their reports have not arrived yet.
IN_FLIGHT_DAYS = 7

# Exponential decay, per day of distance, of a reported day's weight when estimating a missing day.
DAILY_DECAY = 0.7


def _reports_as_of_cutoff(records: DataFrame, cutoff: date) -> DataFrame:
    """Return each county-day's ``final`` count, plus the ``first`` and latest (``seen``) received before the cutoff.

    ``age`` is the number of days from the report date to the cutoff. A record is visible at the cutoff if its
    delay is less than its age.
    """
    delay = F.datediff(received_date(), "reportdate").alias("delay")
    record = F.struct(*ARRIVAL_ORDER, "quantity", delay)
    observed_record = F.when(received_date() < cutoff, record)
    return (
        usable_records(records, TYPE_CODES["cases"])
        .groupBy(PAIR_KEY)
        .agg(
            F.max(record).alias("final"),
            F.min(observed_record).alias("first"),
            F.max(observed_record).alias("seen"),
        )
        .withColumn("age", F.datediff(F.lit(cutoff), "reportdate"))
        .selectExpr(
            *COUNTY,
            "age",
            "final.quantity AS final",
            "first.quantity AS first",
            "first.delay AS first_delay",
            "seen.quantity AS seen",
            "seen.delay AS seen_delay",
        )
    )


def _explode_ages(lookback_days: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(lookback_days)))


def _estimate_state_delay_profiles(
    settled_reports: DataFrame, lookback_days: int
) -> DataFrame:
    """Estimate the revision factor (``growth``) and share of reports yet to arrive (``later``) per state and age."""
    totals = [
        F.expr(f"sum(greatest({name}, 0)) AS {name}") for name in ("first", "seen")
    ]
    # Additive smoothing shrinks states with little history toward a revision factor of 1 and a late share of 0.5.
    revision_factor = """(100 + sum(IF(first_delay < age, seen, 0)))
        / (100 + sum(IF(first_delay < age, IF(seen_delay < age, seen, first), 0)))"""
    late_share = "(0.5D + sum(IF(first_delay >= age, reports, 0))) / (1 + sum(reports))"
    return (
        settled_reports.groupBy("statefips", "first_delay", "seen_delay")
        .agg(F.count("*").alias("reports"), *totals)
        .withColumn("age", _explode_ages(lookback_days))
        .groupBy("statefips", "age")
        .agg(F.expr(revision_factor).alias("growth"), F.expr(late_share).alias("later"))
    )


def _find_missing_days(observed_reports: DataFrame, lookback_days: int) -> DataFrame:
    """Return recently active counties' missing days, with ``expected`` cases and reporting rate (``regularity``)."""
    county_window = Window.partitionBy(COUNTY)
    weekday_window = Window.partitionBy(*COUNTY, F.pmod("age", F.lit(7)))
    expected_report_count = (
        F.greatest(F.max("age").over(county_window), F.lit(SETTLED_AFTER_DAYS))
        - IN_FLIGHT_DAYS
    )
    reporting_stats = {
        "rhythm": (F.avg("cases").over(weekday_window) + 0.1)
        / (F.avg("cases").over(county_window) + 0.1),
        "regularity": (
            F.count_if(F.col("age") > IN_FLIGHT_DAYS).over(county_window) + 0.5
        )
        / (expected_report_count + 1),
    }
    return (
        observed_reports.selectExpr(*COUNTY, "age", "greatest(seen, 0) AS cases")
        .repartition(*COUNTY)
        .withColumns(reporting_stats)
        .filter(F.col("age").between(1, max(lookback_days, SETTLED_AFTER_DAYS)))
        .withColumn("wanted", _explode_ages(lookback_days))
        .withColumn("weight", F.expr(f"pow({DAILY_DECAY}, abs(age - wanted))"))
        .groupBy(*COUNTY, "regularity", "wanted")
        .agg(
            F.expr("bool_or(age = wanted) AS reported"),
            F.expr("sum(weight * cases) / sum(weight * rhythm) AS level"),
            F.expr(
                "coalesce(avg(rhythm) FILTER (WHERE (age - wanted) % 7 = 0), 1) AS rhythm"
            ),
        )
        .filter("NOT reported")
        .selectExpr(
            *COUNTY, "wanted AS age", "level * rhythm AS expected", "regularity"
        )
    )


def _estimate_unreported_cases(missing_days: DataFrame) -> DataFrame:
    """Estimate the cases yet to be reported per state and age."""
    arrival_probability = "regularity * later / (regularity * later + 1 - regularity)"
    return missing_days.groupBy("statefips", "age").agg(
        F.expr(f"sum(expected * {arrival_probability}) AS outstanding")
    )


def nowcast(records: DataFrame, cutoff: date, lookback_days: int = 14) -> DataFrame:
    """Return each state's observed, nowcast and final daily cases for the ``lookback_days`` before ``cutoff``.

    Observed and nowcast values are as of midnight at the start of the cutoff date.
    """
    state_day_key = ["statefips", "age"]
    reports = materialize(_reports_as_of_cutoff(records, cutoff))
    observed_reports = reports.filter("seen IS NOT NULL").drop("final")
    state_days = (
        observed_reports.select("statefips")
        .distinct()
        .withColumn("age", _explode_ages(lookback_days))
    )
    delay_profiles = state_days.join(
        _estimate_state_delay_profiles(
            observed_reports.filter(F.col("age") > SETTLED_AFTER_DAYS), lookback_days
        ),
        state_day_key,
        "left",
    )
    delay_profiles = checkpoint(delay_profiles.fillna({"growth": 1.0, "later": 0.5}))
    unreported_cases = _estimate_unreported_cases(
        _find_missing_days(observed_reports, lookback_days).join(
            delay_profiles, state_day_key
        )
    )
    totals = reports.filter(F.col("age").between(1, lookback_days)).groupBy(
        state_day_key
    )
    totals = totals.agg(
        F.sum("seen").alias("seen_cases"), F.sum("final").alias("final_cases")
    )
    return (
        delay_profiles.join(totals, state_day_key, "left")
        .join(unreported_cases, state_day_key, "left")
        .fillna(0)
        .select(
            "statefips",
            F.date_sub(F.lit(cutoff), "age").alias("reportdate"),
            "seen_cases",
            "final_cases",
            F.expr("seen_cases * growth + outstanding AS nowcast"),
        )
    )


def nowcast_late_reports(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 3, 1)
) -> DataFrame:
    """Estimate, as of a cutoff, each state's final daily case counts for the preceding two weeks."""
    return nowcast(read_input(spark, data_dir, "staged_daily"), cutoff)
