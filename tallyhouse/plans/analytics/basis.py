"""Readers for the shared report inputs: daily counts and county population."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import COUNTY, SERIES_DAY_KEY, TYPE_CODES
from tallyhouse.operators.counts import current_counts
from tallyhouse.operators.relational import latest_per_key
from tallyhouse.plans.load.staged import read_staged_population
from tallyhouse.sources.inputs import read_input


def read_counts(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the current ``quantity`` per county and day for ``cases``, ``deaths`` or both (the default)."""
    staged_df = read_input(spark, data_dir, "staged_daily")
    return current_counts(staged_df, *(TYPE_CODES[name] for name in measures)).select(
        *SERIES_DAY_KEY, "quantity"
    )


def read_county_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``population`` and ``pop2010`` from each county's latest record, if its 2019 population is positive."""
    latest_df = latest_per_key(
        read_staged_population(spark, data_dir),
        COUNTY,
        ["position"],
        ["pop2010", "pop2019"],
    )
    populated_counties = latest_df.filter("countyfips IS NOT NULL AND pop2019 > 0")
    return populated_counties.selectExpr(*COUNTY, "pop2019 AS population", "pop2010")
