"""Read load sources directly from a data directory, without intermediate staging files.

Sources are looked up by name: the four staging layouts and ``mortality``. County, population and
daily rows include a ``position`` column; deduplication keeps the row with the highest position per key.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.counts import with_arrival_position
from tallyhouse.plans.prepare.geography import (
    extract_counties,
    extract_county_population,
    read_hierarchy,
)
from tallyhouse.sources.inputs import has_table, read_input

log = logging.getLogger(__name__)


def read_staged_counties(
    spark: SparkSession, data_dir: str, listing: str = "area_geocodes"
) -> DataFrame:
    """Read county rows from the given version of the area listing."""
    return extract_counties(
        read_input(spark, data_dir, listing), "row_id"
    ).withColumnRenamed("row_id", "position")


def read_staged_population(spark: SparkSession, data_dir: str) -> DataFrame:
    estimates = read_input(spark, data_dir, "population_estimates")
    return extract_county_population(estimates, "row_id").withColumnRenamed(
        "row_id", "position"
    )


def staged_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_arrival_position(read_input(spark, data_dir, "staged_daily"))


def _read_mortality(spark: SparkSession, data_dir: str) -> DataFrame | None:
    if has_table(spark, data_dir, "mortality"):
        return read_input(spark, data_dir, "mortality")
    log.warning(
        "%s has no mortality table; the annual averages of deaths stay as they were",
        data_dir,
    )
    return None


_READERS = {
    "hierarchy": read_hierarchy,
    "counties": read_staged_counties,
    "population": read_staged_population,
    "daily": staged_daily,
    "mortality": _read_mortality,
}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a load source by name. Only ``mortality`` is optional, returning ``None`` if missing."""
    return _READERS[name](spark, data_dir)
