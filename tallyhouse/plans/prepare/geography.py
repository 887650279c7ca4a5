"""Stage the geographic hierarchy, counties and county populations.

The jobs read their sources from tables, or from workbooks and Latin-1 CSV files in the data directory's inbox.
Each run overwrites the previous run's staging files and lookups.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.codes import build_county_key, zero_pad
from tallyhouse.functions.text import clean_county_name, strip_label
from tallyhouse.model import LAYOUTS
from tallyhouse.operators.relational import build_lookup
from tallyhouse.sources.catalog import publish
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.staging import write_staged
from tallyhouse.sources.store import Store

# Census summary level for counties: numeric in the area listing, a string in the population file.
COUNTY_SUMLEV = 50
COUNTY_SUMLEV_TEXT = "050"

# Puerto Rico has counties in the area listing but is not part of the hierarchy.
EXCLUDED_STATES = ("72",)


class UnknownStateError(ValueError):
    """Raised when the listing contains states with no matching postal code."""


class GeographyLevels(NamedTuple):
    regions: DataFrame
    divisions: DataFrame
    states: DataFrame


def split_levels(listing: DataFrame) -> GeographyLevels:
    """Split a listing into regions (division 0), divisions (state ``00``) and states."""
    areas = (
        listing.filter("statefips IS NOT NULL AND area_name IS NOT NULL")
        .withColumn("statefips", zero_pad("statefips", 2))
        .withColumnsRenamed({"region_no": "regionid", "division_no": "divisionid"})
    )
    return GeographyLevels(
        areas.filter("divisionid = 0").select(
            "regionid", strip_label("area_name", "Region").alias("regionname")
        ),
        areas.filter("divisionid > 0 AND statefips = '00'").select(
            "regionid",
            "divisionid",
            strip_label("area_name", "Division").alias("divisionname"),
        ),
        areas.filter("divisionid > 0 AND statefips != '00'").withColumnRenamed(
            "area_name", "statename"
        ),
    )


def lookup_state_code(states: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Add ``statecode`` by exact match on state name, dropping unmatched states."""
    return states.join(postal_codes, "statename")


def unknown_states(states: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Return the states with no matching postal code, which ``lookup_state_code`` drops."""
    return states.join(postal_codes, "statename", "left_anti")


def flatten_hierarchy(levels: GeographyLevels, postal_codes: DataFrame) -> DataFrame:
    """Join each state to its division and region, dropping unmatched rows at every level."""
    states = lookup_state_code(levels.states, postal_codes)
    hierarchy = states.join(levels.divisions, ["regionid", "divisionid"]).join(
        levels.regions, "regionid"
    )
    return hierarchy.select(LAYOUTS["hierarchy"].columns)


def extract_counties(
    areas: DataFrame,
    *extra_cols: str,
    excluded_states: Collection[str] = EXCLUDED_STATES,
) -> DataFrame:
    """Extract counties from an area listing, returning ``extra_cols``, then full FIPS codes and cleaned names."""
    statefips = zero_pad("state_code", 2)
    counties = areas.filter(F.col("sumlev") == COUNTY_SUMLEV).select(
        *extra_cols,
        statefips.alias("statefips"),
        build_county_key(statefips, zero_pad("county_code", 3)).alias("countyfips"),
        clean_county_name("area_name").alias("countyname"),
    )
    return counties.filter(~F.col("statefips").isin(*excluded_states))


def extract_county_population(estimates: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract county-level population estimates, with ``extra_cols`` first. Codes are not normalized."""
    return estimates.filter(F.col("sumlev") == COUNTY_SUMLEV_TEXT).select(
        *extra_cols,
        F.col("state_code").alias("statefips"),
        build_county_key("state_code", "county_code").alias("countyfips"),
        F.col("census2010pop").alias("pop2010"),
        F.col("popestimate2019").alias("pop2019"),
    )


def read_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flattened hierarchy from the inputs in ``data_dir``."""
    levels = split_levels(read_input(spark, data_dir, "state_geocodes"))
    return flatten_hierarchy(levels, read_input(spark, data_dir, "state_postal_codes"))


def prepare_hierarchy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage one row per state with its region, division and postal code, and save the state lookup.

    States with no matching postal code are reported. In strict mode they fail the run and nothing is published.
    """
    levels = split_levels(read_input(spark, data_dir, "state_geocodes"))
    postal_codes = read_input(spark, data_dir, "state_postal_codes")
    hierarchy = flatten_hierarchy(levels, postal_codes)
    lookup = build_lookup(
        lookup_state_code(levels.states, postal_codes), "statefips", "statecode"
    )
    draft = Store(spark, out_dir).draft()
    unmatched_count, *_ = run_concurrently(
        spark,
        [
            lambda: draft.report(
                "unknown_states", unknown_states(levels.states, postal_codes)
            ),
            lambda: write_staged(draft, "hierarchy", hierarchy),
            lambda: draft.replace("state_lookup", lookup),
        ],
    )
    if strict and unmatched_count:
        raise UnknownStateError(
            f"{unmatched_count} states have no postal code, see {draft.folders('unknown_states')[0]}"
        )
    publish(draft)
    return hierarchy


def prepare_counties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the counties of the area listing, in listing order, and save the county lookup."""
    counties = extract_counties(read_input(spark, data_dir, "area_geocodes"), "row_id")
    draft = Store(spark, out_dir).draft()
    run_concurrently(
        spark,
        [
            lambda: write_staged(draft, "counties", counties.orderBy("row_id")),
            lambda: draft.replace(
                "county_lookup", build_lookup(counties, "countyfips", "countyname")
            ),
        ],
    )
    publish(draft)
    return counties


def prepare_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the 2010 and 2019 population of each county row, in file order."""
    population = extract_county_population(
        read_input(spark, data_dir, "population_estimates"), "row_id"
    )
    draft = Store(spark, out_dir).draft()
    write_staged(draft, "population", population.orderBy("row_id"))
    publish(draft)
    return population


def build_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the state (FIPS to postal code) and county (FIPS to name) lookups, and return their union."""
    states = split_levels(read_input(spark, data_dir, "state_geocodes")).states
    states = lookup_state_code(
        states, read_input(spark, data_dir, "state_postal_codes")
    )
    counties = extract_counties(read_input(spark, data_dir, "area_geocodes"), "row_id")
    draft = Store(spark, out_dir).draft()
    run_concurrently(
        spark,
        [
            lambda: draft.replace(
                "state_lookup", build_lookup(states, "statefips", "statecode")
            ),
            lambda: draft.replace(
                "county_lookup", build_lookup(counties, "countyfips", "countyname")
            ),
        ],
    )
    release = draft.publish()

    def read_lookup(name: str) -> DataFrame:
        lookup = release.read(f"{name}_lookup").toDF("lookup_key", "lookup_value")
        return lookup.select(F.lit(name).alias("lookup_name"), "*")

    return read_lookup("state").union(read_lookup("county"))
