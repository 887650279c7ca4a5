"""Impute unreported days as a county's level times its state's daily factor.

Levels and factors are fitted alternately (iterative proportional fitting). A state's data is never collected in
one task: counties stay distributed, and only each state's array of daily factors is exchanged. Nearly all days
are reported, so each sum over reported days is computed as the total minus the missing part. The cost of an
iteration therefore scales with the number of missing days rather than the size of the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, choose_join_hint, materialize
from tallyhouse.model import COUNTY
from tallyhouse.plans.analytics.basis import read_counts

# ``place`` is a day's 1-based index in the state's calendar. Index 0 is a sentinel for the total over all counties.
_ALL = 0


def _collect_days_per_state(df: DataFrame, *fields: str) -> DataFrame:
    """Collect ``fields`` into one ``days`` array of structs per state, sorted by the first field."""
    return df.groupBy("statefips").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("days")
    )


def _with_county_levels(counties: DataFrame, factors: DataFrame) -> DataFrame:
    reported_factor_sum = (
        "factor_sum - aggregate(missing, 0D, (sum, place) -> sum + factors[place - 1])"
    )
    joined = counties.join(factors, "statefips")
    return joined.selectExpr(
        *COUNTY,
        "missing",
        f"coalesce(try_divide(cases, {reported_factor_sum}), 0) AS level",
    )


def _with_factor_sum(factors: DataFrame) -> DataFrame:
    return factors.withColumn(
        "factor_sum", F.expr("aggregate(factors, 0D, (sum, factor) -> sum + factor)")
    )


def _fit_factors(levels: DataFrame, state_days: DataFrame) -> DataFrame:
    missing_levels = levels.select(
        "statefips", F.explode(F.array_append("missing", _ALL)).alias("place"), "level"
    )
    daily_totals = missing_levels.unionByName(
        state_days, allowMissingColumns=True
    ).groupBy("statefips", "place")
    daily_totals = daily_totals.agg(
        F.zeroifnull(F.sum("level")).alias("level"), F.sum("cases").alias("cases")
    )
    factor_expr = f"coalesce(try_divide(day.cases, days[{_ALL}].level - day.level), 0)"
    factor_array_expr = (
        f"transform(slice(days, 2, size(days)), day -> {factor_expr}) AS factors"
    )
    return _collect_days_per_state(daily_totals, "place", "level", "cases").selectExpr(
        "statefips", factor_array_expr
    )


def impute(cases: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return an ``estimate`` for each day on which a county has no count but another county in its state does."""
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    daily_count = F.struct(
        "reportdate", F.greatest("quantity", F.lit(0)).alias("cases")
    )
    county_series = materialize(
        cases.groupBy(COUNTY).agg(F.collect_list(daily_count).alias("own"))
    )
    by_state_day = county_series.select("statefips", F.inline("own")).groupBy(
        "statefips", "reportdate"
    )
    calendars = _collect_days_per_state(
        by_state_day.agg(F.sum("cases").alias("cases")), "reportdate", "cases"
    )
    calendars = checkpoint(
        calendars.selectExpr(
            "statefips", "days.reportdate AS dates", "days.cases AS day_cases"
        )
    )
    # The factors are never larger than the calendars, so one size estimate determines the hint for every join on state.
    join_hint = choose_join_hint(calendars, 48 + 12 * F.size("dates"))
    state_days = calendars.selectExpr(
        "statefips", "posexplode(day_cases) AS (place, cases)"
    )
    state_days = state_days.withColumn("place", F.col("place") + 1)
    counties = checkpoint(
        county_series.join(calendars.hint(join_hint), "statefips").selectExpr(
            *COUNTY,
            "aggregate(own.cases, 0L, (sum, cases) -> sum + cases) AS cases",
            "transform(array_except(dates, own.reportdate), day -> int(array_position(dates, day))) AS missing",
        )
    )

    factors = calendars.selectExpr(
        "statefips", "array_repeat(1D, size(dates)) AS factors"
    )
    for _ in range(num_iterations):
        levels = _with_county_levels(
            counties, _with_factor_sum(factors).hint(join_hint)
        )
        factors = checkpoint(_fit_factors(levels, state_days))

    missing_days = levels.join(factors.hint(join_hint), "statefips").join(
        calendars.hint(join_hint), "statefips"
    )
    missing_days = missing_days.withColumn("place", F.explode("missing"))
    return missing_days.selectExpr(
        *COUNTY,
        "dates[place - 1] AS reportdate",
        "level * factors[place - 1] AS estimate",
    )


def impute_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute cases for each county's unreported days from its level and its state's daily trend."""
    return impute(read_counts(spark, data_dir, "cases"))
