"""Reporting artifacts in the daily counts: downward revisions, backlogs and day-of-week effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.model import COUNTY, COUNTY_DAY_KEY, SERIES_KEY
from tallyhouse.operators.series import (
    date_ordered_window,
    calendar_window,
    date_of_min,
    key_window,
    with_day_number,
)
from tallyhouse.plans.analytics.basis import read_counts


def summarize_negative_counts(counts: DataFrame) -> DataFrame:
    """Summarize negative counts per affected series: frequency, minimum and ratio to the sum of positive counts."""
    summary = counts.groupBy(SERIES_KEY).agg(
        F.expr("count_if(quantity < 0) AS negative_days"),
        F.expr("sum(least(quantity, 0)) AS negative_total"),
        F.expr("min(quantity) AS worst_quantity"),
        date_of_min(F.expr("IF(quantity < 0, quantity, NULL)")).alias("worst_date"),
        F.expr(
            "try_divide(-sum(least(quantity, 0)), sum(greatest(quantity, 0))) AS share_taken_back"
        ),
    )
    return summary.filter("negative_days > 0")


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each county's negative daily counts caused by downward revisions."""
    return summarize_negative_counts(read_counts(spark, data_dir))


def detect_spikes(
    cases: DataFrame,
    lookback_days: int = 14,
    min_days: int = 7,
    min_cases: int = 20,
    factor: float = 5,
) -> DataFrame:
    """Find days when a county's cases exceed ``factor`` times its median over the preceding ``lookback_days``."""
    median_expr = "(get(history, (size(history) - 1) DIV 2) + get(history, size(history) DIV 2)) / 2"
    return (
        with_day_number(cases)
        .withColumn(
            "history",
            F.collect_list("quantity").over(
                calendar_window(COUNTY, -lookback_days, -1)
            ),
        )
        .filter((F.col("quantity") >= min_cases) & (F.size("history") >= min_days))
        .withColumn("history", F.sort_array("history"))
        .selectExpr(
            *COUNTY_DAY_KEY,
            "quantity AS cases",
            "size(history) AS history_days",
            f"{median_expr} AS usual_cases",
        )
        .filter(F.col("cases") > factor * F.col("usual_cases"))
    )


def backlog_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a county's daily cases, such as those caused by a reporting backlog."""
    return detect_spikes(read_counts(spark, data_dir, "cases"))


def redistribute_over_zero_days(cases: DataFrame) -> DataFrame:
    """Split each positive count evenly over its day and the preceding run of zeros. The latest days get the remainder."""
    preceding_window = date_ordered_window(COUNTY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    descending_window = key_window(["run_no", *COUNTY]).orderBy(F.desc("reportdate"))
    run_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_columns = {
        "released": F.sum("quantity").over(run_window),
        "run_days": F.count("*").over(run_window),
        "from_end": F.row_number().over(descending_window),
    }
    return (
        cases.withColumn(
            "run_no", F.count_if(F.col("quantity") != 0).over(preceding_window)
        )
        .withColumns(run_columns)
        .selectExpr(
            *COUNTY_DAY_KEY,
            "quantity AS cases",
            "IF(released > 0, released DIV run_days + int(from_end <= released % run_days), quantity) AS spread_cases",
        )
    )


def spread_backlogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute backlogged cases evenly over the preceding zero-count days, preserving each county's total."""
    return redistribute_over_zero_days(read_counts(spark, data_dir, "cases"))


def compute_weekday_factors(counts: DataFrame) -> DataFrame:
    """Compute the ratio of each weekday's mean count (Monday is 1) to the overall mean, per state and measure."""
    state_measure_window = Window.partitionBy("statefips", "type_code")
    overall_mean = F.sum("total").over(state_measure_window) / F.sum(
        "county_days"
    ).over(state_measure_window)
    return (
        counts.groupBy(
            "statefips", "type_code", (F.weekday("reportdate") + 1).alias("weekday_no")
        )
        .agg(
            F.expr("count(*) AS county_days"),
            F.expr("count_if(quantity = 0) AS zero_days"),
            F.expr("sum(quantity) AS total"),
        )
        .withColumn(
            "weekday_factor",
            safe_divide(F.col("total") / F.col("county_days"), overall_mean),
        )
    )


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each state's reporting depends on the day of the week."""
    return compute_weekday_factors(read_counts(spark, data_dir))
