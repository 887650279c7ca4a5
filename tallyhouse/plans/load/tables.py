"""Jobs that reload individual warehouse tables and return the stored result.

Each job uses the parent tables in ``out_dir``, loading any that are missing. Rejected rows are written to
``<table>_set_aside`` and existing rows whose parent was removed are reported in ``orphaned_keys``. Failures are
logged and leave the warehouse unchanged.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import CASES, COUNTY, DEATHS
from tallyhouse.operators.integrity import with_table_name
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.load import steps
from tallyhouse.plans.load.runner import Load
from tallyhouse.plans.load.staged import read_source, read_staged_counties
from tallyhouse.sources.inputs import has_table
from tallyhouse.sources.store import Release, Store


def load_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *selected_steps: steps.Step,
    at: datetime | None = None,
) -> Release:
    """Run the selected steps on the inputs in ``data_dir`` and publish their tables in one release.

    When only one step is selected, it may overwrite its table with an empty result.
    """
    load = Load(Store(spark, out_dir), at).run(
        selected_steps, partial(read_source, spark, data_dir)
    )
    return load.publish(allow_empty=len(selected_steps) == 1)


def build_regions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the regions that have at least one state and exactly one name."""
    return load_steps(spark, data_dir, out_dir, steps.REGIONS_STEP).read("regions")


def build_divisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the divisions that have at least one state and exactly one name."""
    return load_steps(spark, data_dir, out_dir, steps.DIVISIONS_STEP).read("divisions")


def build_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load one row per state, with its name and postal code."""
    return load_steps(spark, data_dir, out_dir, steps.STATES_STEP).read("states")


def build_counties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the counties of known states, keeping the latest valid name for each."""
    return load_steps(spark, data_dir, out_dir, steps.COUNTIES_STEP).read("counties")


def build_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the bridge table that links each state to its region and division."""
    return load_steps(spark, data_dir, out_dir, steps.BRIDGE_STEP).read("bridge")


def build_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Load the latest case and death records per known county and day, stamped with the load time.

    The load time ``at`` defaults to now. Superseded records are counted in ``measures_set_aside``.
    """
    release = load_steps(spark, data_dir, out_dir, steps.MEASURES_STEP, at=at)
    measures = union_all(
        with_table_name(release.read(table.name), table) for table in (CASES, DEATHS)
    )
    return measures.select("table_name", *CASES.columns)


def build_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the populations of known counties. Average deaths are populated separately by ``enrich_census``."""
    return load_steps(spark, data_dir, out_dir, steps.CENSUS_STEP).read("census")


def enrich_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set average annual all-cause deaths on every census row. Fails if the mortality table is missing."""
    with Load(Store(spark, out_dir)).logging_failures(steps.AVERAGES_STEP.name):
        if not has_table(spark, data_dir, "mortality"):
            raise FileNotFoundError(f"{data_dir} has no mortality table")
    return load_steps(spark, data_dir, out_dir, steps.AVERAGES_STEP).read("census")


def revalidate_children(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload counties from the revised listing and return the orphaned county keys in child tables.

    Census, cases and deaths are left unchanged. If missing, they are first loaded using the original listing.
    """
    store = Store(spark, out_dir)
    published = store.current()
    if missing := [
        step
        for step in (steps.MEASURES_STEP, steps.CENSUS_STEP)
        if step.tables[0] not in published
    ]:
        load_steps(spark, data_dir, store.root, *missing)
    revised_counties = read_staged_counties(spark, data_dir, "revised_geocodes")
    release = (
        Load(store)
        .run([steps.COUNTIES_STEP], lambda _: revised_counties)
        .publish(allow_empty=True)
    )
    return release.read("orphaned_keys").selectExpr(
        "table_name AS child_table", *COUNTY, "row_count"
    )
