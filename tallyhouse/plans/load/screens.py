"""Validate staged rows for each warehouse table. Invalid rows are rejected, never truncated to fit."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    BRIDGE,
    CENSUS,
    COUNTIES,
    COUNTY,
    LAYOUTS,
    TYPE_CODES,
    Table,
)
from tallyhouse.operators.integrity import column_violation
from tallyhouse.operators.relational import (
    latest_per_key,
    period_average,
    superseded_rows,
    union_all,
    update_from_aggregate,
)

# Number of years covered by the mortality table, even if a county has no data for some of them.
MORTALITY_YEARS = 4
AVG_DEATHS_COLUMN = "annual_avg_all_deaths"


class ValidationResult(NamedTuple):
    """Valid rows to load, and rejected rows with a ``reason`` column."""

    rows: DataFrame
    set_aside: DataFrame


def _with_reject_reason(df: DataFrame, reason: str | Column) -> DataFrame:
    return df.withColumn("reason", F.lit(reason))


def _validate_columns(df: DataFrame, table: Table) -> ValidationResult:
    flagged = _with_reject_reason(df, column_violation(table))
    return ValidationResult(
        flagged.filter("reason IS NULL").drop("reason"),
        flagged.filter("reason IS NOT NULL"),
    )


def filter_known_counties(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Keep rows with a known county. Others are dropped silently because feeds include unassigned counts."""
    return df.join(counties.select(COUNTY), COUNTY, "left_semi")


def screen_dimension(hierarchy: DataFrame, table: Table) -> ValidationResult:
    """Extract the distinct valid regions, divisions or states from the hierarchy.

    If a key has conflicting rows, all of them are rejected, since there is no way to tell which is correct.
    """
    valid, invalid = _validate_columns(hierarchy, LAYOUTS["hierarchy"])
    row_struct = F.struct(*table.columns)
    bounds_by_key = valid.groupBy(*table.key).agg(
        F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest")
    )
    conflicting = valid.join(
        bounds_by_key.filter("least != greatest"), list(table.key), "left_semi"
    )
    consistent = bounds_by_key.filter("least = greatest").select("least.*")
    return ValidationResult(
        consistent,
        union_all([invalid, _with_reject_reason(conflicting, "primary_key")]),
    )


def validate_bridge(
    hierarchy: DataFrame, regions: DataFrame, divisions: DataFrame, states: DataFrame
) -> ValidationResult:
    """Validate bridge rows against the loaded regions, divisions and states. A state may have multiple rows."""
    valid, invalid = _validate_columns(hierarchy, LAYOUTS["hierarchy"])
    links = valid.select(BRIDGE.columns).distinct()
    matched = (
        links.join(regions, "regionid", "left_semi")
        .join(divisions, "divisionid", "left_semi")
        .join(states, "statefips", "left_semi")
        .select(BRIDGE.columns)
    )
    orphans = links.join(matched, BRIDGE.columns, "left_anti")
    return ValidationResult(
        matched, union_all([invalid, _with_reject_reason(orphans, "foreign_key")])
    )


def screen_counties(staged: DataFrame, states: DataFrame) -> ValidationResult:
    """Keep the latest valid row for each county in a loaded state, and reject the rest."""
    valid, invalid = _validate_columns(staged, COUNTIES)
    matched = valid.join(states, "statefips", "left_semi")
    rejected = [
        invalid,
        _with_reject_reason(
            valid.join(states, "statefips", "left_anti"), "foreign_key"
        ),
        _with_reject_reason(superseded_rows(matched, COUNTY, "position"), "superseded"),
    ]
    return ValidationResult(
        latest_per_key(matched, COUNTY, ["position"], ["countyname"]).drop("position"),
        union_all(rejected),
    )


def validate_census(staged: DataFrame, counties: DataFrame) -> ValidationResult:
    """Keep the latest valid population row for each known county, leaving average deaths null."""
    valid, invalid = _validate_columns(
        filter_known_counties(staged, counties), LAYOUTS["population"]
    )
    latest = latest_per_key(valid, COUNTY, ["position"], ["pop2010", "pop2019"])
    superseded = _with_reject_reason(
        superseded_rows(valid, COUNTY, "position"), "superseded"
    )
    census = latest.withColumn(AVG_DEATHS_COLUMN, F.lit(None).cast("double")).select(
        CENSUS.columns
    )
    return ValidationResult(census, union_all([invalid, superseded]))


def incomplete_records(daily: DataFrame, counties: DataFrame) -> DataFrame:
    """Return case and death records for known counties that have a null date or quantity."""
    measures = daily.filter(F.col("type_code").isin(*TYPE_CODES.values()))
    return _with_reject_reason(
        filter_known_counties(
            measures.filter("reportdate IS NULL OR quantity IS NULL"), counties
        ),
        "not_null",
    )


def compute_average_deaths(
    mortality: DataFrame, years: int = MORTALITY_YEARS
) -> DataFrame:
    """Compute average annual all-cause deaths per county; null if all of its values are suppressed."""
    return period_average(mortality, COUNTY, "deaths", years, AVG_DEATHS_COLUMN)


def with_average_deaths(census: DataFrame, mortality: DataFrame) -> DataFrame:
    """Overwrite average deaths on every census row. Counties without mortality data get null, not zero."""
    return update_from_aggregate(
        census, compute_average_deaths(mortality), COUNTY, AVG_DEATHS_COLUMN
    )
