"""Incrementally load late-arriving reports and corrections into the warehouse, and publish a change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import choose_bucket_count, prepare_lookup, background_actions
from tallyhouse.functions.dates import received_between, utc_time
from tallyhouse.model import COUNTY_DAY_KEY, FACT_TABLES
from tallyhouse.operators.counts import get_latest_counts
from tallyhouse.plans.load.facts import register_fact_view, join_state_geography
from tallyhouse.plans.load.runner import Load
from tallyhouse.plans.load.screens import incomplete_records
from tallyhouse.plans.load.staged import read_source
from tallyhouse.plans.load.steps import FACT_STEPS
from tallyhouse.sources import catalog
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.measures import upsert_measures
from tallyhouse.sources.months import compact
from tallyhouse.sources.store import Draft, Release, Store


def upsert_into_warehouse(
    draft: Draft,
    counts: DataFrame,
    at: datetime | None = None,
    overrule: bool = False,
    buckets: int | None = None,
) -> None:
    """Upsert cases and deaths, and append the resulting fact view changes to ``fact_changes``.

    This is a no-op if the store has no warehouse. See ``upsert_measures`` for details on ``counts``.
    """
    if "counties" not in draft:
        return
    update_no = draft.notes["update_no"] = draft.notes.get("update_no", 0) + 1
    old_values, new_values = (
        F.expr(
            f"IF({prefix}_cases IS NULL OR {prefix}_deaths IS NULL, NULL, struct({prefix}_cases, {prefix}_deaths))"
        )
        for prefix in ("old", "new")
    )
    changes = (
        upsert_measures(draft, counts, utc_time(at), overrule, buckets)
        .withColumns({"old": old_values, "new": new_values})
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            f"{update_no} AS update_no",
            *COUNTY_DAY_KEY,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind",
            "old.*",
            "new.*",
        )
    )
    if all(name in draft for name in FACT_TABLES):
        # States missing from the geography hierarchy have counts but no rows in the fact view.
        mapped_states = prepare_lookup(
            join_state_geography(draft.read).select("statefips"), 32
        )
        changes = changes.join(mapped_states, "statefips", "left_semi").select(
            changes.columns
        )
    compact(draft, "fact_changes")
    draft.append("fact_changes", changes)


def ingest_records(
    draft: Draft, records: DataFrame, at: datetime | None = None
) -> None:
    """Upsert staged daily records, and quarantine incomplete ones in ``updates_set_aside`` without duplicates."""
    incomplete = incomplete_records(records, draft.read("counties")).distinct()
    if "updates_set_aside" in draft:
        compact(draft, "updates_set_aside")
        incomplete = incomplete.join(
            draft.read("updates_set_aside"), "record_id", "left_anti"
        )
    with background_actions(draft.spark) as submit:
        submit(draft.report, "updates_set_aside", incomplete, True)
        upsert_into_warehouse(
            draft, get_latest_counts(records), at, buckets=choose_bucket_count(records)
        )


def publish_update(draft: Draft) -> Release:
    """Publish a draft and refresh the fact view to reflect any warehouse changes."""
    release = catalog.publish(draft)
    register_fact_view(release)
    return release


def update_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Ingest records received in a time range into the warehouse at ``out_dir`` and return the fact view changes.

    Already ingested or superseded records have no effect, so time ranges may overlap.
    """
    load = Load(Store(spark, out_dir), at)
    with load.logging_failures("update_facts"):
        if "counties" not in load.draft:
            raise FileNotFoundError(f"{out_dir} holds no loaded warehouse")
        records = read_input(spark, data_dir, "staged_daily").filter(
            received_between(since, before)
        )
        ingest_records(load.draft, records, load.at)
        release = publish_update(load.draft)
    return release.read("fact_changes").filter(
        F.col("update_no") == release.notes["update_no"]
    )


def publish_fact_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Run an incremental update for each interval between cutoffs and return the fact view's change log.

    Records received before the first cutoff form the initial load if the store has no facts; otherwise they are
    included in the first update. The last update ingests all remaining records.
    """
    store, (first_cutoff, *later_cutoffs) = Store(spark, out_dir), sorted(cutoffs) or [
        None
    ]
    is_loaded = "cases" in store.current()

    def read_initial_source(name: str) -> DataFrame | None:
        df = read_source(spark, data_dir, name)
        return (
            df.filter(received_between(None, first_cutoff)) if name == "daily" else df
        )

    if not is_loaded:
        Load(store).run(FACT_STEPS, read_initial_source).publish()
    for since, before in zip(
        [None if is_loaded else first_cutoff, *later_cutoffs], [*later_cutoffs, None]
    ):
        update_facts(spark, data_dir, store.root, since, before)
    return store.current().read("fact_changes")
