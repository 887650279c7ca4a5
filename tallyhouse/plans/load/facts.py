"""The geography dimension and the fact view over the warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import checkpoint
from tallyhouse.model import COUNTY, DIVISIONS, FACT_TABLES, REGIONS, STATES
from tallyhouse.operators.counts import PAIR_KEY, pivot_measures
from tallyhouse.plans.load.screens import (
    validate_bridge,
    screen_counties,
    screen_dimension,
)
from tallyhouse.plans.load.staged import read_staged_counties, staged_daily
from tallyhouse.plans.prepare.geography import read_hierarchy
from tallyhouse.sources.catalog import FACT_VIEW
from tallyhouse.sources.store import Release

FACT_GEOGRAPHY = (
    "regionname",
    "divisionname",
    "statefips",
    "statecode",
    "countyfips",
    "countyname",
)

# A callable that reads a warehouse table by name, such as ``Release.read``.
TableReader = Callable[[str], DataFrame]


def join_state_geography(read_table: TableReader) -> DataFrame:
    """Return each state with its postal code and every division and region it belongs to."""
    state_geography = (
        read_table("bridge")
        .join(read_table("regions"), "regionid")
        .join(read_table("divisions"), "divisionid")
        .join(read_table("states"), "statefips")
    )
    return state_geography.select(
        "regionid", "regionname", "divisionid", "divisionname", "statefips", "statecode"
    )


def join_county_geography(read_table: TableReader) -> DataFrame:
    """Join each county to its state, division and region. A county appears twice if its state is in two divisions."""
    state_geography = join_state_geography(read_table)
    return (
        read_table("counties")
        .join(state_geography, "statefips")
        .select(*state_geography.columns, "countyfips", "countyname")
    )


def align_measures(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Inner join cases and deaths on county and date. Days missing from either side are dropped, not zero-filled."""
    cases = cases.selectExpr(*PAIR_KEY, "quantity AS cases")
    deaths = deaths.selectExpr(*PAIR_KEY, "quantity AS deaths")
    return cases.join(deaths.hint("merge"), PAIR_KEY)


def attach_geography(county_days: DataFrame, read_table: TableReader) -> DataFrame:
    """Build fact rows by joining daily ``cases`` and ``deaths`` to the geography tables. Unmatched counties are dropped.

    The tables are joined one at a time because Spark has file-based size statistics for each, but not for their join.
    """
    return (
        county_days.join(read_table("counties"), COUNTY)
        .join(read_table("states"), "statefips")
        .join(read_table("bridge"), "statefips")
        .join(read_table("divisions"), "divisionid")
        .join(read_table("regions"), "regionid")
        .select(*FACT_GEOGRAPHY, "reportdate", "cases", "deaths")
    )


def county_facts(read_table: TableReader) -> DataFrame:
    """Return daily cases and deaths per county, with its region, division and state."""
    return attach_geography(
        align_measures(read_table("cases"), read_table("deaths")), read_table
    )


def register_fact_view(release: Release) -> None:
    """Register a release's facts as the ``county_facts`` temp view. Called again after every warehouse change."""
    if all(name in release for name in FACT_TABLES):
        county_facts(release.read).createOrReplaceTempView(FACT_VIEW)


def preview_counties(
    spark: SparkSession, data_dir: str, input_name: str = "area_geocodes"
) -> DataFrame:
    """Return the counties that loading ``data_dir`` would produce, without writing anything."""
    states = screen_dimension(read_hierarchy(spark, data_dir), STATES).rows
    return screen_counties(
        read_staged_counties(spark, data_dir, input_name), states
    ).rows


def preview_geography_tables(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for the five geography tables that loading ``data_dir`` would produce, without writing them."""
    hierarchy = checkpoint(read_hierarchy(spark, data_dir))
    tables = {
        table.name: screen_dimension(hierarchy, table).rows
        for table in (REGIONS, DIVISIONS, STATES)
    }
    tables["bridge"] = validate_bridge(hierarchy, **tables).rows
    tables["counties"] = screen_counties(
        read_staged_counties(spark, data_dir), tables["states"]
    ).rows
    return tables.__getitem__


def preview_paired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county-day rows in ``data_dir`` that have both ``cases`` and ``deaths``, without writing anything."""
    return pivot_measures(staged_daily(spark, data_dir)).filter(
        "cases IS NOT NULL AND deaths IS NOT NULL"
    )


def geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized geography dimension: each county with its state, division and region."""
    return join_county_geography(preview_geography_tables(spark, data_dir))
