"""Strict loading: any constraint violation aborts the load and leaves the warehouse unchanged."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, run_concurrently
from tallyhouse.functions.dates import received_between
from tallyhouse.model import (
    BRIDGE,
    CASES,
    COUNTIES,
    DIVISIONS,
    LOAD_ERRORS,
    REGIONS,
    STATES,
    Table,
)
from tallyhouse.operators.integrity import count_violations, key_profile
from tallyhouse.operators.relational import empty_frame
from tallyhouse.plans.load import errors
from tallyhouse.plans.load.candidates import build_candidate_tables
from tallyhouse.plans.load.runner import Load
from tallyhouse.plans.load.screens import filter_known_counties
from tallyhouse.plans.load.staged import read_source
from tallyhouse.plans.load.steps import CENSUS_STEP, MEASURES_STEP, STEP_NAME_BY_TABLE
from tallyhouse.sources.catalog import register_error_log
from tallyhouse.sources.store import Release, Store

log = logging.getLogger(__name__)


def validate_and_load(
    store: Store,
    data_dir: str,
    at: datetime | None = None,
    before: datetime | None = None,
) -> Release:
    """Validate and publish all tables, or log each violated constraint type and raise ``LoadError``.

    As in any load, population and count rows for unknown counties are dropped first. If ``before`` is set,
    only daily records received before that time are loaded.
    """
    spark, load = store.spark, Load(store, at)
    with load.logging_failures("read_candidates"):
        candidates = build_candidate_tables(spark, data_dir)
        candidates[CASES] = candidates[CASES].filter(received_between(None, before))

    def read_filtered_source(name: str) -> DataFrame:
        df = read_source(spark, data_dir, name)
        return df.filter(received_between(None, before)) if name == "daily" else df

    def check_constraints(table: Table) -> DataFrame:
        with load.logging_failures(STEP_NAME_BY_TABLE[table.name]):
            profile = key_profile(candidates[table], table)
            if COUNTIES in table.parents:
                profile = filter_known_counties(profile, candidates[COUNTIES])
            parents = {parent.name: candidates[parent] for parent in table.parents}
            return checkpoint(count_violations(profile, table, parents))

    def write_table(table: Table) -> None:
        with load.logging_failures(STEP_NAME_BY_TABLE[table.name]):
            load.draft.replace(
                table.name, candidates[table].select(table.columns).orderBy(*table.key)
            )

    load.refuse(
        run_concurrently(
            spark, [partial(check_constraints, table) for table in candidates]
        )
    )
    run_concurrently(
        spark,
        [
            partial(write_table, table)
            for table in (REGIONS, DIVISIONS, STATES, COUNTIES, BRIDGE)
        ],
    )
    return load.run([MEASURES_STEP, CENSUS_STEP], read_filtered_source).publish()


def strict_load_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Run a strict load and return the error log entries it added. A non-empty result means the load failed."""
    try:
        validate_and_load(Store(spark, out_dir), data_dir, at)
    except errors.ConstraintError as error:
        log.error("nothing was published: %s", error)
        return error.entries
    return empty_frame(spark, LOAD_ERRORS.schema)


def report_load_errors(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the warehouse error log in ``data_dir`` with each error's first occurrence and change in bad rows.

    Does not run a load. Registers the log as the temp view ``load_errors``, and also in ``database`` if given.
    """
    store = Store(spark, data_dir)
    entries = errors.read_load_errors(store)
    entries.createOrReplaceTempView(LOAD_ERRORS.name)
    if database:
        register_error_log(store, database)
    error_window = Window.partitionBy("progname", "errcode").orderBy(
        "progtime", "bad_rows"
    )
    return entries.select(
        "progtime",
        "progname",
        "errcode",
        "bad_rows",
        "errmesg",
        F.min("progtime").over(error_window).alias("first_seen"),
        (F.col("bad_rows") - F.lag("bad_rows").over(error_window)).alias(
            "bad_rows_change"
        ),
    )


def load_error_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_times: Sequence[datetime] = (),
) -> DataFrame:
    """Replay strict loads at ``run_times`` (default: a single run now) and return the error history.

    Each run reads only the daily records received before its run time, except the last, which reads all of them.
    """
    store = Store(spark, out_dir)
    *earlier_times, last_time = sorted(run_times) or [None]
    for run_time, cutoff in [*zip(earlier_times, earlier_times), (last_time, None)]:
        try:
            validate_and_load(store, data_dir, run_time, cutoff)
        except errors.LoadError as error:
            log.error("nothing was published: %s", error)
    return report_load_errors(spark, store.root)
