"""Approximate aggregations using sketches. Each task builds fixed-size sketches that merge without loss of
accuracy, so shuffle size does not grow with the number of counties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import received_date, week_start
from tallyhouse.functions.numbers import rate_per_100k
from tallyhouse.model import COUNTY, TYPE_CODES
from tallyhouse.operators.counts import usable_records
from tallyhouse.operators.series import calendar_window, with_day_number
from tallyhouse.plans.analytics.basis import read_counts, read_county_population
from tallyhouse.sources.inputs import read_input

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
HLL_BITS = 14

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A frequent-items sketch of this size has a maximum count error of 3.5 / 4096 of all rows (under 0.1%).
MAX_TRACKED_SENDERS = 3_000


def estimate_active_counties(records: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct counties with new cases in the trailing ``window_days``, using one sketch per state and day."""
    area_key = ["area_level", "area_code"]
    daily_sketches = (
        usable_records(records, TYPE_CODES["cases"])
        .filter("quantity > 0")
        .groupBy("statefips", "reportdate")
        .agg(F.hll_sketch_agg(F.xxhash64(*COUNTY), HLL_BITS).alias("sketch"))
        .selectExpr(
            "stack(2, 'state', statefips, 'nation', 'all') AS (area_level, area_code)",
            "reportdate",
            "sketch",
        )
        .groupBy(*area_key, "reportdate")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    trailing_sketch = F.hll_union_agg("sketch").over(
        calendar_window(area_key, 1 - window_days)
    )
    return with_day_number(daily_sketches).select(
        *area_key,
        "reportdate",
        F.hll_sketch_estimate(trailing_sketch).alias("active_counties"),
    )


def approx_active_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per state, and for the country, how many counties sent new cases in the trailing four weeks."""
    return estimate_active_counties(read_input(spark, data_dir, "staged_daily"))


def estimate_rate_percentiles(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Return each day's county count and approximate ``PERCENTILES`` of cases per 100,000 residents."""
    estimates = F.percentile_approx(
        rate_per_100k("quantity"), [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        cases.join(population, COUNTY)
        .groupBy("reportdate")
        .agg(F.count("*").alias("counties"), estimates.alias("estimates"))
        .selectExpr(
            "reportdate",
            "counties",
            *(f"estimates[{i}] AS p{pct}" for i, pct in enumerate(PERCENTILES)),
        )
    )


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of case rates across counties."""
    return estimate_rate_percentiles(
        read_counts(spark, data_dir, "cases"), read_county_population(spark, data_dir)
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find counties estimated to account for at least ``min_share`` of a week's records.

    The default lies between 0.5% and 1% with a margin larger than the sketch's error bound, so there are no
    false negatives above 1% and no false positives below 0.5%.
    """
    county_expr = "to_json(struct(statefips, countyfips))"
    return (
        records.filter("statefips IS NOT NULL AND countyfips IS NOT NULL")
        .groupBy(week_start(received_date()).alias("week_start"))
        .agg(
            F.count("*").alias("week_rows"),
            F.expr(
                f"approx_top_k({county_expr}, {int(2 / min_share)}, {MAX_TRACKED_SENDERS}) AS senders"
            ),
        )
        .selectExpr(
            "week_start", "week_rows", "inline(senders) AS (county, estimated_rows)"
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("week_rows"))
        .withColumn(
            "county", F.from_json("county", "statefips string, countyfips string")
        )
        .select("week_start", "county.*", "estimated_rows", "week_rows")
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counties that account for a disproportionate share of staged records in any week."""
    return find_heavy_hitters(read_input(spark, data_dir, "staged_daily"))
