"""Incremental upserts, backfills and revision history for daily counts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import materialize
from tallyhouse.functions.dates import month_start, received_date, time_literal
from tallyhouse.model import SERIES_DAY_KEY
from tallyhouse.operators.changes import build_version_history
from tallyhouse.operators.counts import (
    ARRIVAL_ORDER,
    COUNT_KEY,
    get_latest_counts,
    get_latest_records,
    usable_records,
)
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.maintain.updates import upsert_into_warehouse, publish_update
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.months import KeyedTable, overwrite_month_partitions
from tallyhouse.sources.store import Draft, Store

_OUTCOME_CONDITIONS = {
    "inserted": "replaced IS NULL",
    "updated": "replaced != quantity",
    "unchanged": "replaced = quantity",
}


def _latest_per_batch(records: DataFrame) -> DataFrame:
    return get_latest_records(records, "batch_month")


# Keep the latest record per key and batch, so batch metrics can be corrected if a batch later gains records.
DAILY_COUNTS = KeyedTable(
    "daily_counts", COUNT_KEY, _latest_per_batch, get_latest_records
)


def _compute_upsert_effects(
    latest_records: DataFrame, sign: int, new_keys: bool = False
) -> DataFrame:
    """Compute upsert metrics per key and batch, multiplied by ``sign``. ``new_keys=True`` avoids the shuffle."""
    previous_quantity = F.lag("quantity").over(
        Window.partitionBy(COUNT_KEY).orderBy("batch_month")
    )
    return latest_records.withColumn(
        "replaced", F.lit(None).cast("bigint") if new_keys else previous_quantity
    ).selectExpr(
        "batch_month",
        "type_code",
        *(
            f"IF({condition}, {sign}L, 0) AS {name}"
            for name, condition in _OUTCOME_CONDITIONS.items()
        ),
        f"{sign} * (quantity - coalesce(replaced, 0)) AS added",
    )


def upsert_batch(draft: Draft, latest_records: DataFrame) -> None:
    """Upsert a batch's latest records and apply the resulting metric deltas to ``batch_effects``.

    Supports reprocessing a batch that has gained records, even after later batches have been applied.
    """
    upsert = DAILY_COUNTS.upsert(
        draft, latest_records, bulk=month_start() == F.col("batch_month")
    )
    effects = [
        _compute_upsert_effects(upsert.uncontested(), 1, new_keys=True),
        _compute_upsert_effects(upsert.contested(), 1),
        _compute_upsert_effects(upsert.before(), -1),
    ]
    if "batch_effects" in draft:
        effects.append(draft.read("batch_effects"))
    sums = [F.sum(name).alias(name) for name in (*_OUTCOME_CONDITIONS, "added")]
    draft.replace(
        "batch_effects",
        union_all(effects).groupBy("batch_month", "type_code").agg(*sums),
    )
    upsert_into_warehouse(draft, latest_records)


def incremental_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Upsert records in batches by arrival month and return the change metrics for each batch.

    Each month is published with a fingerprint of its records. Reruns process only months with a new or changed
    fingerprint, which resumes interrupted runs and picks up newly arrived records. A warehouse in the same store
    is also updated. If ``before`` is set, its month and all later months are excluded.
    """
    store = Store(spark, out_dir)
    records = usable_records(read_input(spark, data_dir, "staged_daily"))
    records = records.withColumn("batch_month", month_start(received_date()))
    if before:
        records = records.filter(F.col("batch_month") < before.replace(day=1))
    fingerprint = F.concat_ws(
        "/", F.count("*"), F.sum(F.xxhash64(*records.columns).cast("decimal(28)"))
    )
    source_fingerprints = dict(
        records.groupBy(F.col("batch_month").cast("string")).agg(fingerprint).collect()
    )
    stored_fingerprints = store.current().notes.get("upserted_months", {})
    pending_months = sorted(
        month
        for month in source_fingerprints
        if source_fingerprints[month] != stored_fingerprints.get(month)
    )
    latest_records = materialize(
        get_latest_counts(
            records.filter(F.col("batch_month").isin(pending_months)), "batch_month"
        ),
        "batch_month",
    )
    for month in pending_months:
        draft = store.draft()
        upsert_batch(draft, latest_records.filter(F.col("batch_month") == month))
        draft.notes.setdefault("upserted_months", {})[month] = source_fingerprints[
            month
        ]
        publish_update(draft)

    release = store.current()
    cumulative_window = Window.partitionBy("type_code").orderBy("batch_month")
    effects = (
        release.read("batch_effects")
        if "batch_effects" in release
        else _compute_upsert_effects(latest_records, 1)
    )
    running_totals = {
        "stored_rows": F.sum("inserted").over(cumulative_window),
        "stored_total": F.sum("added").over(cumulative_window),
    }
    return effects.withColumns(running_totals).drop("added")


def backfill_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = date(2021, 1, 1),
    cutoff: datetime = datetime(2021, 2, 5),
) -> DataFrame:
    """Overwrite a single month partition of ``daily_records`` to include late-arriving records.

    If the table is missing, it is first initialized with the counts as of ``cutoff``. The month's records are also
    upserted into any warehouse in the same store.
    """
    store = Store(spark, out_dir)
    records = usable_records(read_input(spark, data_dir, "staged_daily"))
    columns = [*SERIES_DAY_KEY, "quantity", "record_id"]
    if "daily_records" not in store.current():
        snapshot = get_latest_records(
            records.filter(F.col("received_at") < time_literal(cutoff))
        )
        draft = store.draft()
        draft.replace("daily_records", snapshot.select(columns), month_start())
        draft.publish()
    first_day = month.replace(day=1)
    month_records = get_latest_records(
        records.filter(
            F.col("reportdate").between(first_day, F.last_day(F.lit(first_day)))
        )
    )
    draft = store.draft()
    overwrite_month_partitions(
        draft, "daily_records", month_records.select(columns), [first_day.isoformat()]
    )
    upsert_into_warehouse(draft, month_records)
    return publish_update(draft).read("daily_records")


def fact_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every version of each daily count with its validity interval (SCD Type 2) for point-in-time queries."""
    history = build_version_history(
        usable_records(read_input(spark, data_dir, "staged_daily")),
        COUNT_KEY,
        ARRIVAL_ORDER,
        "quantity",
    )
    draft = Store(spark, out_dir).draft()
    draft.replace(
        "count_history",
        history.select(
            *SERIES_DAY_KEY, "version_no", "quantity", "valid_from", "valid_to"
        ),
    )
    return draft.publish().read("count_history")
