"""Weekly metrics for the concentration of cases across the population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup
from tallyhouse.functions.dates import week_start
from tallyhouse.model import COUNTY
from tallyhouse.operators.ordering import assign_range_slices, with_preceding_sum
from tallyhouse.plans.analytics.basis import read_counts, read_county_population

_AREA_WEEK_KEY = ["area_level", "area_code", "week_start"]


def compute_concentration(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the population-weighted Gini index of county case rates and ``half_share``, the smallest population
    share that accounts for half the cases, per week at the state and national levels.

    Sorting counties by descending rate reduces the pairwise sum to a sum over running totals. These are computed
    in range slices, so no single task has to process a whole week of national data.
    """
    areas_sql = (
        "stack(2, 'state', statefips, 'nation', 'all') AS (area_level, area_code)"
    )
    weekly_rates = (
        cases.groupBy(*COUNTY, week_start().alias("week_start"))
        .agg(F.greatest(F.sum("quantity"), F.lit(0)).alias("value"))
        .join(population, COUNTY)
        .selectExpr(
            areas_sql,
            "week_start",
            *COUNTY,
            "value",
            "population AS people",
            "value / population AS rate",
        )
    )
    order_by = [F.desc("rate"), *COUNTY]
    ranked_df = assign_range_slices(weekly_rates, _AREA_WEEK_KEY, order_by)
    totals = ranked_df.groupBy(_AREA_WEEK_KEY).agg(
        F.count("*").alias("counties"),
        F.sum("people").alias("population"),
        F.sum("value").alias("cases"),
    )
    for value_col in ("value", "people"):
        ranked_df = with_preceding_sum(
            ranked_df, _AREA_WEEK_KEY, order_by, value_col, f"{value_col}_before"
        )
    gini_term_sql = "CAST(people AS DECIMAL(19)) * value_before - CAST(value AS DECIMAL(19)) * people_before"
    half_share_term_sql = "IF(value > 0, people * least(1, greatest(0, (cases / 2 - value_before) / value)), 0)"
    return (
        ranked_df.join(
            prepare_lookup(totals, 96 + F.octet_length("area_code")), _AREA_WEEK_KEY
        )
        .groupBy(totals.columns)
        .agg(
            F.expr(f"double(sum({gini_term_sql})) AS gaps"),
            F.expr(f"sum({half_share_term_sql}) AS needed"),
        )
        .selectExpr(
            *totals.columns,
            "IF(cases > 0, gaps / cases / population, NULL) AS gini",
            "IF(cases > 0, needed / population, NULL) AS half_share",
        )
    )


def case_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly case concentration across the population at the state and national levels."""
    return compute_concentration(
        read_counts(spark, data_dir, "cases"),
        prepare_lookup(read_county_population(spark, data_dir), 64),
    )
