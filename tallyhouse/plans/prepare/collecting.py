"""Ingest source files under their original names and store those with new or changed content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, run_concurrently, prepare_lookup
from tallyhouse.operators.ordering import assign_range_slices, with_previous_non_null
from tallyhouse.operators.relational import empty_frame
from tallyhouse.sources.inputs import has_table, open_inbox, read_input
from tallyhouse.sources.landing import (
    FILE_KINDS,
    LANDING_ORDER,
    Inbox,
    Landings,
    Patterns,
    infer_file_kind,
    warn_of_missing_kinds,
    with_default_patterns,
)
from tallyhouse.sources.store import Store

_DELIVERIES_SCHEMA = "landing_id bigint, file_name string, file_kind string, landed_at timestamp_ntz, byte_count bigint, digest string"


def _discover_deliveries(inbox: Inbox, history: DataFrame) -> DataFrame:
    """Read the inbox, reusing IDs of known files (matched by name and time) and numbering new files after them."""
    next_id = history.agg(F.coalesce(F.max("landing_id") + 1, F.lit(0))).first()[0]
    known_ids = history.selectExpr("file_name", "landed_at", "landing_id AS known_id")
    listing = inbox.listing().join(known_ids, ["file_name", "landed_at"], "left")
    numbered = listing.withColumn(
        "landing_id", F.coalesce("known_id", F.col("landing_id") + next_id)
    ).drop("known_id")
    return inbox.with_bytes(numbered, FILE_KINDS)


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add ``previous_id`` and ``outcome`` by comparing each delivery with the last non-empty one of the same name."""
    content = F.when(F.col("byte_count") > 0, F.struct("landing_id", "digest"))
    sliced = assign_range_slices(
        deliveries.withColumn("content", content), ["file_name"], LANDING_ORDER
    )
    outcome = F.expr("""CASE
        WHEN file_kind IS NULL THEN 'unmatched'
        WHEN byte_count = 0 THEN 'empty'
        WHEN previous IS NULL THEN 'new'
        WHEN digest = previous.digest THEN 'unchanged'
        ELSE 'changed'
    END""")
    with_previous = with_previous_non_null(
        sliced, ["file_name"], LANDING_ORDER, "content", "previous"
    )
    return with_previous.select(
        *deliveries.columns,
        F.expr("previous.landing_id AS previous_id"),
        outcome.alias("outcome")
    )


def collect_named_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Classify delivered files by name, store new or changed ones, and return each delivery's outcome.

    The store can then feed ``files_to_warehouse``. Files are compared by SHA-256, including against deliveries from
    earlier runs, so file contents are never shuffled and no delivery is stored twice.
    """
    draft = Store(spark, out_dir).draft()
    history = (
        draft.read("deliveries")
        if "deliveries" in draft
        else empty_frame(spark, _DELIVERIES_SCHEMA)
    )
    if has_table(spark, data_dir, "landed_files"):
        landed = Landings.of(read_input(spark, data_dir, "landed_files")).files
        landed = landed.withColumn(
            "file_kind",
            infer_file_kind(F.col("file_name"), with_default_patterns(patterns)),
        )
    else:
        landed = _discover_deliveries(open_inbox(spark, data_dir, patterns), history)
    incoming = checkpoint(
        landed.withColumn("digest", F.sha2("file_bytes", 256)).select(history.columns)
    )
    draft.replace(
        "deliveries",
        incoming.unionByName(history.join(incoming, "landing_id", "left_anti")),
    )
    outcomes = checkpoint(
        classify_deliveries(draft.read("deliveries")).join(
            incoming, "landing_id", "left_semi"
        )
    )

    ids_to_store = outcomes.filter("outcome IN ('new', 'changed')").select("landing_id")
    if "landed_files" in draft:
        ids_to_store = ids_to_store.join(
            draft.read("landed_files"), "landing_id", "left_anti"
        )
    files_to_store = landed.join(
        prepare_lookup(ids_to_store, 16), "landing_id", "left_semi"
    ).drop("byte_count")
    unmatched = outcomes.filter("file_kind IS NULL").select("landing_id", "file_name")
    run_concurrently(
        spark,
        [
            lambda: draft.append("landed_files", files_to_store),
            lambda: draft.report("unmatched_files", unmatched),
            lambda: warn_of_missing_kinds(
                draft.read("deliveries").filter("byte_count > 0")
            ),
        ],
    )
    draft.publish()
    return outcomes.selectExpr(
        "landing_id",
        "file_name",
        "file_kind AS source_kind",
        "byte_count",
        "previous_id",
        "outcome",
    )
