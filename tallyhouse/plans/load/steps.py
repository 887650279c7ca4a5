"""The eight load steps. Each reads one source and its parent tables, and writes to a draft release."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import choose_bucket_count
from tallyhouse.functions.codes import label_to_type_code
from tallyhouse.functions.dates import time_literal
from tallyhouse.model import (
    BRIDGE,
    CENSUS,
    COUNTIES,
    COUNTY,
    COUNTY_DAY_KEY,
    DIVISIONS,
    REGIONS,
    SERIES_DAY_KEY,
    STATES,
    TYPE_CODES,
    Table,
)
from tallyhouse.operators.counts import ARRIVAL_ORDER, PAIR_KEY, pivot_measures
from tallyhouse.operators.relational import union_all, update_from_aggregate
from tallyhouse.plans.load import screens
from tallyhouse.sources.measures import overwrite_measures
from tallyhouse.sources.store import Draft, Release, Store


@dataclass(frozen=True)
class Step:
    """A load step: its source, its output tables and the upstream steps that build its parent tables.

    ``store`` takes the draft, source and load time, writes the tables, and returns any rejected rows.
    A step that only populates a nullable column cannot violate a constraint, so it sets ``checked=False``.
    """

    name: str
    source: str
    tables: tuple[str, ...]
    store: Callable[[Draft, DataFrame, datetime], DataFrame | None]
    after: tuple["Step", ...] = ()
    checked: bool = True

    @property
    def set_aside(self) -> str:
        """Name of the dataset that holds this step's rejected rows."""
        return f"{self.name.removeprefix('build_')}_set_aside"


def _write_valid_rows(
    draft: Draft, table: Table, result: screens.ValidationResult
) -> DataFrame:
    draft.replace(table.name, result.rows.orderBy(*table.key))
    return result.set_aside


def _write_dimension(
    table: Table, draft: Draft, hierarchy: DataFrame, _: datetime
) -> DataFrame:
    return _write_valid_rows(draft, table, screens.screen_dimension(hierarchy, table))


def _write_counties(draft: Draft, staged: DataFrame, _: datetime) -> DataFrame:
    return _write_valid_rows(
        draft, COUNTIES, screens.screen_counties(staged, draft.read("states"))
    )


def _write_bridge(draft: Draft, hierarchy: DataFrame, _: datetime) -> DataFrame:
    parents = {parent.name: draft.read(parent.name) for parent in BRIDGE.parents}
    return _write_valid_rows(
        draft, BRIDGE, screens.validate_bridge(hierarchy, **parents)
    )


def _write_census(draft: Draft, staged: DataFrame, _: datetime) -> DataFrame:
    return _write_valid_rows(
        draft, CENSUS, screens.validate_census(staged, draft.read("counties"))
    )


def _write_averages(draft: Draft, mortality: DataFrame | None, _: datetime) -> None:
    """Update average deaths in the census, reusing the last published values if ``mortality`` is missing."""
    if mortality is not None:
        draft.replace(
            "census", screens.with_average_deaths(draft.read("census"), mortality)
        )
    elif "census" in (published := Store(draft.spark, draft.root).current()):
        census = update_from_aggregate(
            draft.read("census"),
            published.read("census"),
            COUNTY,
            screens.AVG_DEATHS_COLUMN,
        )
        draft.replace("census", census)


def _write_measures(draft: Draft, daily: DataFrame, at: datetime) -> DataFrame:
    """Write the cases and deaths tables with a single scan and a single shuffle.

    The deduplication shuffle also buckets the rows, so the key check and later queries on the fact view
    need no additional shuffle. Superseded records are only counted per key, in a column that is stored in the
    data files but not exposed in the table schemas.
    """
    counties = draft.read("counties")
    num_buckets = choose_bucket_count(daily)
    pivoted = screens.filter_known_counties(
        pivot_measures(daily), counties
    ).repartition(num_buckets, *PAIR_KEY)
    arrival_columns = [column for column in ARRIVAL_ORDER if column in daily.columns]
    stack_rows = [
        [
            f"'{name}'",
            name,
            f"{name}_records - 1",
            *(f"{name}_{column}" for column in arrival_columns),
        ]
        for name in TYPE_CODES
    ]
    aliases = ", ".join(["table_name", "quantity", "superseded", *arrival_columns])
    unpivoted = (
        pivoted.selectExpr(
            *COUNTY_DAY_KEY,
            f"stack({len(stack_rows)}, {', '.join(map(', '.join, stack_rows))}) AS ({aliases})",
        )
        .filter("quantity IS NOT NULL")
        .withColumn("loaddate", time_literal(at))
    )
    written = overwrite_measures(draft, unpivoted, num_buckets)
    superseded = written.filter("superseded > 0").withColumn(
        "type_code", label_to_type_code("table_name")
    )
    superseded = superseded.selectExpr(
        *SERIES_DAY_KEY, "'superseded' AS reason", "superseded AS records"
    )
    return union_all(
        [
            screens.incomplete_records(daily, counties).withColumn("records", F.lit(1)),
            superseded,
        ]
    )


REGIONS_STEP = Step(
    "build_regions", "hierarchy", ("regions",), partial(_write_dimension, REGIONS)
)
DIVISIONS_STEP = Step(
    "build_divisions", "hierarchy", ("divisions",), partial(_write_dimension, DIVISIONS)
)
STATES_STEP = Step(
    "build_states", "hierarchy", ("states",), partial(_write_dimension, STATES)
)
COUNTIES_STEP = Step(
    "build_counties", "counties", ("counties",), _write_counties, (STATES_STEP,)
)
BRIDGE_STEP = Step(
    "build_bridge",
    "hierarchy",
    ("bridge",),
    _write_bridge,
    (REGIONS_STEP, DIVISIONS_STEP, STATES_STEP),
)
MEASURES_STEP = Step(
    "build_measures", "daily", ("cases", "deaths"), _write_measures, (COUNTIES_STEP,)
)
CENSUS_STEP = Step(
    "build_census", "population", ("census",), _write_census, (COUNTIES_STEP,)
)
AVERAGES_STEP = Step(
    "enrich_census",
    "mortality",
    ("census",),
    _write_averages,
    (CENSUS_STEP,),
    checked=False,
)

# Listed in dependency order: parents before children.
GEOGRAPHY_STEPS = (
    REGIONS_STEP,
    DIVISIONS_STEP,
    STATES_STEP,
    COUNTIES_STEP,
    BRIDGE_STEP,
)
FACT_STEPS = (*GEOGRAPHY_STEPS, MEASURES_STEP)
ALL_STEPS = (*FACT_STEPS, CENSUS_STEP, AVERAGES_STEP)

# The name of the step that builds each table.
STEP_NAME_BY_TABLE = {
    table: step.name for step in reversed(ALL_STEPS) for table in step.tables
}


def with_missing_dependencies(steps: Collection[Step], release: Release) -> set[Step]:
    """Return ``steps`` plus the upstream steps needed to build parent tables missing from the release."""
    missing = {
        parent
        for step in steps
        for parent in step.after
        if parent.tables[0] not in release
    } - set(steps)
    return (
        set(steps) | with_missing_dependencies(missing, release)
        if missing
        else set(steps)
    )
