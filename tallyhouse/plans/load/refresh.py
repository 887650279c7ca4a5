"""Full warehouse refresh jobs that load from input tables, staging files, feeds or raw files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import (
    checkpoint,
    run_concurrently,
    prepare_lookup,
    background_actions,
)
from tallyhouse.functions.codes import map_column_values
from tallyhouse.model import COUNTY, WAREHOUSE
from tallyhouse.operators.feed import Feed, build_daily_rows
from tallyhouse.operators.line_rules import get_accepted_rows, build_load_log
from tallyhouse.operators.relational import superseded_rows, union_all
from tallyhouse.plans.load.facts import county_facts
from tallyhouse.plans.load.runner import Load
from tallyhouse.plans.load.screens import AVG_DEATHS_COLUMN
from tallyhouse.plans.load.staged import read_source
from tallyhouse.plans.load.steps import ALL_STEPS, FACT_STEPS, GEOGRAPHY_STEPS
from tallyhouse.plans.load.tables import load_steps
from tallyhouse.plans.prepare import geography
from tallyhouse.plans.prepare.feeds import LANDED_CELL_KEY, stage_landed_feed
from tallyhouse.plans.scans.staged import quarantine_lines
from tallyhouse.sources import staging, workbooks
from tallyhouse.sources.csv_files import read_population
from tallyhouse.sources.inputs import read_input, read_landings
from tallyhouse.sources.landing import (
    Landings,
    Patterns,
    current_landing_ids,
    has_known_kind,
    warn_of_missing_kinds,
)
from tallyhouse.sources.store import Draft, Release, Store

_CONTROL_COLUMNS = {"cases": "quantity", "deaths": "quantity", "census": "pop2019"}

# Lineage columns appended to each layout to trace a staged row back to its position in the landed files.
_LINEAGE_COLUMNS = {
    "counties": ("landing_id", "row_no"),
    "population": ("landing_id", "line_no"),
    "daily": LANDED_CELL_KEY,
}


def summarize_tables(release: Release) -> DataFrame:
    """Compute each warehouse table's row count, control total and count of non-null averages from its files."""
    return union_all(
        release.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({_CONTROL_COLUMNS.get(name, 0)}), 0) AS control_total",
            f"count({AVG_DEATHS_COLUMN if AVG_DEATHS_COLUMN in table.columns else 'NULL'}) AS averages_filled",
        )
        for name, table in WAREHOUSE.items()
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime | None = None,
    run_id: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Run all eight load steps, publish the tables in one release and return a per-table summary.

    Rerunning an interrupted run with the same ``run_id`` skips its completed steps.
    """
    load = Load(Store(spark, out_dir), at, run_id)
    return summarize_tables(
        load.run(ALL_STEPS, partial(read_source, spark, data_dir)).publish(allow_empty)
    )


def refresh_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str = "refresh",
) -> DataFrame:
    """Stop a refresh after the geography steps, resume it, and report which attempt wrote each table.

    The two attempts share only the store, so this exercises the crash recovery path.
    """
    store = Store(spark, out_dir)
    source_reader = partial(read_source, spark, data_dir)
    Load(store, run_id=run_id).run(GEOGRAPHY_STEPS, source_reader)
    release = Load(store, run_id=run_id).run(ALL_STEPS, source_reader).publish()
    attempt = map_column_values("table_name", release.notes["attempts"]).alias(
        "attempt"
    )
    return summarize_tables(release).select(
        "table_name", attempt, "row_count", "control_total"
    )


def fact_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the geography, cases and deaths tables, then register and return the ``county_facts`` view."""
    return county_facts(load_steps(spark, data_dir, out_dir, *FACT_STEPS).read)


def refresh_from_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    staging_dir: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Load all eight tables from staging CSV files, quarantining invalid lines, and return a per-table summary.

    Lines are read from ``staging_dir`` if given, otherwise from ``data_dir``. Deduplication keeps the last line per key.
    """
    load = Load(Store(spark, out_dir))
    with load.logging_failures("scan_staging"):
        if staging_dir:
            lines = staging.read_lines(
                spark, staging.find_staging_folders(spark, staging_dir)
            )
        else:
            lines = read_input(spark, data_dir, "staged_lines")
        run_concurrently(
            spark,
            [
                lambda: quarantine_lines(load.draft, lines),
                lambda: load.draft.replace("load_log", build_load_log(lines)),
            ],
        )

    def read_step_source(name: str) -> DataFrame | None:
        if name == "mortality":
            return read_source(spark, data_dir, name)
        accepted_rows = get_accepted_rows(lines, name)
        return (
            accepted_rows.drop("line_id")
            if name == "hierarchy"
            else accepted_rows.withColumnRenamed("line_id", "position")
        )

    return summarize_tables(load.run(ALL_STEPS, read_step_source).publish(allow_empty))


def _find_superseded_daily_rows(feed: Feed) -> DataFrame:
    """Return daily rows superseded by a later line for the same county or a later column for the same date."""
    lines = feed.complete_lines()
    dedup_key = ["file_id", *COUNTY]
    superseded_lines = superseded_rows(
        checkpoint(lines.select(*dedup_key, "row_id")), dedup_key, "row_id"
    )
    superseded_lines = prepare_lookup(
        superseded_lines.selectExpr("file_id", "row_id", "true AS loses"), 32
    )
    superseded_columns = F.expr("filter(columns, column -> loses OR column.repeated)")
    return build_daily_rows(
        lines.join(superseded_lines, ["file_id", "row_id"], "left").withColumn(
            "columns", superseded_columns
        )
    )


def feeds_to_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Build daily cases and deaths per county from the latest cumulative feeds and raw geography data.

    Prepares, loads, validates and publishes the geography, cases and deaths tables, and returns ``county_facts``.
    """
    load = Load(Store(spark, out_dir))

    def report_dropped_data(feed: Feed) -> None:
        with load.logging_failures("prepare_daily"):
            load.draft.report("refused_files", feed.refused())
            load.draft.report("superseded_cells", _find_superseded_daily_rows(feed))

    with background_actions(spark) as submit:

        def read_step_source(name: str) -> DataFrame | None:
            if name != "daily":
                return read_source(spark, data_dir, name)
            feed = Feed.newest(
                read_input(spark, data_dir, "feed_files"),
                read_input(spark, data_dir, "feed_rows"),
            )
            submit(report_dropped_data, feed)
            return feed.values().withColumn("position", F.lit(0))

        load.run(FACT_STEPS, read_step_source)
    return county_facts(load.publish(allow_empty).read)


def stage_landed_files(
    draft: Draft, landings: Landings, postal_codes: DataFrame
) -> None:
    """Write staging files for all four layouts from the latest readable landing of each file."""
    landed_files = landings.files
    workbook_data = workbooks.read_workbooks(landed_files)
    unreadable_ids = prepare_lookup(workbook_data.unreadable.select("landing_id"), 16)
    current_ids = current_landing_ids(
        landed_files.join(unreadable_ids, "landing_id", "left_anti")
    )
    current_landings = landings.only(current_ids)
    sheet_rows = workbook_data.rows.join(current_ids, "landing_id", "left_semi")

    # Deduplicate rows repeated across workbooks to avoid fan-out in the hierarchy joins.
    levels = geography.split_levels(
        workbooks.parse_state_listing(sheet_rows)
        .drop("landing_id", "row_no")
        .distinct()
    )
    counties = geography.extract_counties(
        workbooks.parse_area_listing(sheet_rows), *_LINEAGE_COLUMNS["counties"]
    )
    population = geography.extract_county_population(
        read_population(current_landings), *_LINEAGE_COLUMNS["population"]
    )
    empty_files = landed_files.filter(
        ~F.col("file_kind").isin(*workbooks.SHEET_LAYOUTS)
    ).filter("byte_count = 0")
    empty_files = empty_files.select(
        "landing_id", "file_name", F.lit("the file is empty").alias("error")
    )
    run_concurrently(
        draft.spark,
        [
            lambda: stage_landed_feed(draft, current_landings),
            lambda: staging.write_staged(
                draft, "hierarchy", geography.flatten_hierarchy(levels, postal_codes)
            ),
            lambda: staging.write_staged(
                draft, "counties", counties, _LINEAGE_COLUMNS["counties"]
            ),
            lambda: staging.write_staged(
                draft, "population", population, _LINEAGE_COLUMNS["population"]
            ),
            lambda: draft.report(
                "unreadable_files", workbook_data.unreadable.union(empty_files)
            ),
            lambda: draft.report(
                "unmatched_files",
                landed_files.filter(~has_known_kind()).select(
                    "landing_id", "file_name"
                ),
            ),
            lambda: warn_of_missing_kinds(current_landings.files),
            lambda: draft.report(
                "unknown_states", geography.unknown_states(levels.states, postal_codes)
            ),
        ],
    )


def files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patterns: Patterns | None = None,
    collected_dir: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Build the full warehouse from landed workbooks and CSV files, and return ``county_facts``.

    The staging files, the eight tables and the reports on excluded data are published in one release.
    ``patterns`` classifies raw files by kind; ``collected_dir`` is a store written by ``collect_named_sources``.
    """
    load = Load(Store(spark, out_dir))
    with load.logging_failures("stage_landed_files"):
        postal_codes = read_input(spark, data_dir, "state_postal_codes")
        stage_landed_files(
            load.draft,
            read_landings(spark, collected_dir or data_dir, patterns),
            postal_codes,
        )

    def read_step_source(name: str) -> DataFrame | None:
        if name == "mortality":
            return read_source(spark, data_dir, name)
        staged_rows = staging.read_staged(load.draft, name)
        if lineage_columns := _LINEAGE_COLUMNS.get(name):
            return staged_rows.withColumn("position", F.struct(*lineage_columns)).drop(
                *lineage_columns
            )
        return staged_rows

    return county_facts(load.run(ALL_STEPS, read_step_source).publish(allow_empty).read)
