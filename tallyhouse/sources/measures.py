"""Storage for the warehouse's cases and deaths: bucketed base tables, plus patches for incremental changes.

Hidden columns track each row's source record, so that an older record never overwrites a newer one. They are
null for rows loaded from files, which any record can overwrite.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.execution import (
    choose_bucket_count,
    run_concurrently,
    materialize,
    get_shuffle_partitions,
)
from tallyhouse.functions.codes import type_code_to_measure
from tallyhouse.functions.dates import time_literal
from tallyhouse.model import CASES, COUNTY, TYPE_CODES
from tallyhouse.operators.counts import ARRIVAL_ORDER, PAIR_KEY
from tallyhouse.operators.relational import union_all
from tallyhouse.sources import files, months
from tallyhouse.sources.store import Draft, Release

ARRIVAL_SCHEMA = "received_at timestamp_ntz, record_id bigint"
_KEY = [*PAIR_KEY, "table_name"]
_COLUMNS = [*CASES.columns, *ARRIVAL_ORDER]

# Patches are compacted into the base tables once they exceed this fraction of the base size.
MAX_PATCH_SHARE = 0.25
# Batches with at most this many counties push down a county filter, so the scan skips the rest of each sorted bucket.
_SMALL_BATCH_MAX_COUNTIES = 100


def overwrite_measures(draft: Draft, df: DataFrame, buckets: int) -> DataFrame:
    """Overwrite cases and deaths. ``df`` must have ``table_name`` and be partitioned by ``PAIR_KEY`` into ``buckets``."""
    return draft.replace_bucketed(
        dict.fromkeys(TYPE_CODES, CASES.schema), df, PAIR_KEY, buckets, ARRIVAL_SCHEMA
    )


def read_measures(release: Release) -> DataFrame:
    """Read the union of cases and deaths, including ``table_name`` and the hidden columns."""
    return union_all(
        release.read(name, hidden=True).withColumn("table_name", F.lit(name))
        for name in TYPE_CODES
    )


def _rewrite_measures(draft: Draft, df: DataFrame, buckets: int) -> None:
    overwrite_measures(
        draft,
        df.select(*_COLUMNS, "table_name").repartition(buckets, *PAIR_KEY),
        buckets,
    )


def _read_existing_days(release: Release, incoming: DataFrame) -> DataFrame:
    """Read the existing rows of both measures for the county days in a batch."""
    min_date, max_date = incoming.selectExpr(
        "min(reportdate)", "max(reportdate)"
    ).first()
    existing = read_measures(release).filter(
        F.col("reportdate").between(min_date, max_date)
    )
    counties = [
        county
        for (county,) in incoming.select("countyfips")
        .distinct()
        .take(_SMALL_BATCH_MAX_COUNTIES + 1)
    ]
    if len(counties) <= _SMALL_BATCH_MAX_COUNTIES:
        existing = existing.filter(F.col("countyfips").isin(counties))
    return existing.join(incoming, PAIR_KEY, "left_semi")


def _write_patches(draft: Draft, changes: DataFrame) -> None:
    def write_patch(name: str) -> None:
        patch_rows = changes.filter(F.col("table_name") == name).selectExpr(
            *_COLUMNS, "quantity IS NULL AS removed"
        )
        draft.patch(
            name, patch_rows, merge=len(draft.patches(name)) >= months.MAX_LAYERS
        )

    run_concurrently(draft.spark, [partial(write_patch, name) for name in TYPE_CODES])
    patch_paths, base_paths = (
        [path for name in TYPE_CODES for path in get_paths(name)]
        for get_paths in (draft.patches, draft.folders)
    )
    patch_bytes, base_bytes = (
        sum(files.get_size_bytes(draft.spark, path) for path in paths)
        for paths in (patch_paths, base_paths)
    )
    if patch_bytes > MAX_PATCH_SHARE * base_bytes:
        scan = draft.spark.read.schema(CASES.schema).parquet(*base_paths, *patch_paths)
        _rewrite_measures(draft, read_measures(draft), choose_bucket_count(scan))


def _merge_into_base(draft: Draft, changes: DataFrame, buckets: int) -> None:
    """Merge a large batch by rewriting the base tables. Only keys flagged ``replaces`` take part in the anti join."""

    def read_unchanged_rows(name: str) -> DataFrame:
        replaced = changes.filter(F.col("replaces") & (F.col("table_name") == name))
        return (
            draft.read(name, hidden=True)
            .join(replaced, PAIR_KEY, "left_anti")
            .withColumn("table_name", F.lit(name))
        )

    _rewrite_measures(
        draft,
        union_all(
            [
                *map(read_unchanged_rows, TYPE_CODES),
                changes.filter("quantity IS NOT NULL"),
            ]
        ),
        buckets,
    )


def _apply_changes(draft: Draft, changes: DataFrame) -> None:
    """Write a batch as patches, or merge it into the base tables if it is large enough to trigger compaction."""
    folders = [path for name in TYPE_CODES for path in draft.folders(name)]
    base_rows = draft.spark.read.schema(CASES.schema).parquet(*folders)
    change_count = changes.count()
    if change_count and change_count > MAX_PATCH_SHARE * base_rows.count():
        _merge_into_base(
            draft,
            changes,
            max(choose_bucket_count(base_rows), choose_bucket_count(changes)),
        )
    elif change_count:
        _write_patches(draft, changes)


def _create_measures(
    draft: Draft, incoming: DataFrame, at: datetime, buckets: int
) -> DataFrame:
    """Write the initial load directly to bucketed tables, so cases and deaths join without a shuffle."""
    _rewrite_measures(
        draft,
        incoming.filter("quantity IS NOT NULL").withColumn(
            "loaddate", time_literal(at)
        ),
        buckets,
    )
    cases, deaths = (
        draft.read(name).selectExpr(*PAIR_KEY, f"quantity AS new_{name}")
        for name in TYPE_CODES
    )
    county_days = cases.join(deaths, PAIR_KEY, "full")
    return county_days.withColumns(
        {f"old_{name}": F.lit(None).cast("bigint") for name in TYPE_CODES}
    )


def upsert_measures(
    draft: Draft,
    counts: DataFrame,
    at: datetime,
    overrule: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the counts of known counties into cases and deaths. New and changed rows get the load time ``at``.

    ``counts`` has one row per measure, county and day, with its arrival columns. Each row overwrites an existing
    row that arrived earlier, or ignores arrival order if ``overrule`` is set; a null quantity deletes the row it
    overwrites. Returns the batch's county days with ``old_cases``, ``old_deaths``, ``new_cases`` and
    ``new_deaths``. ``buckets`` sets the bucket count of newly created tables.
    """
    matched = counts.join(draft.read("counties"), COUNTY, "left_semi").withColumn(
        "table_name", type_code_to_measure()
    )
    missing_fields = [
        field
        for field in StructType.fromDDL(ARRIVAL_SCHEMA)
        if field.name not in matched.columns
    ]
    incoming = matched.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    incoming = incoming.select(*_KEY, "quantity", *ARRIVAL_ORDER)
    if not all("buckets" in draft.datasets.get(name, {}) for name in TYPE_CODES):
        return _create_measures(
            draft, incoming, at, buckets or get_shuffle_partitions(draft.spark)
        )
    incoming = materialize(incoming)
    existing = _read_existing_days(draft, incoming)

    def pack_version(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
        return df.select(
            *_KEY, F.struct(*ARRIVAL_ORDER, "quantity").alias(alias), *extra_columns
        )

    old, new = F.col("old"), F.col("new")
    same_value = new.quantity.eqNullSafe(old.quantity)
    should_apply = new.isNotNull() & (
        ~same_value if overrule else old.isNull() | (new > old)
    )
    compared = (
        pack_version(incoming, "new")
        .join(pack_version(existing, "old", "loaddate"), _KEY, "full")
        .withColumn("wins", should_apply)
    )
    compared = materialize(compared)
    loaddate = F.when(same_value, F.col("loaddate")).otherwise(time_literal(at))
    changes = compared.filter("wins")
    _apply_changes(
        draft,
        changes.select(
            *_KEY,
            "new.*",
            loaddate.alias("loaddate"),
            old.isNotNull().alias("replaces"),
        ),
    )
    quantities = {
        "old": old.quantity,
        "new": F.when(F.col("wins"), new.quantity).otherwise(old.quantity),
    }
    return compared.groupBy(PAIR_KEY).agg(
        *(
            F.max(F.when(F.col("table_name") == name, quantity)).alias(
                f"{prefix}_{name}"
            )
            for prefix, quantity in quantities.items()
            for name in TYPE_CODES
        )
    )
