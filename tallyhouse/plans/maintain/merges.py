"""Merge a new feed release, or a new edition of the county listing, into the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.model import COUNTY, SERIES_DAY_KEY
from tallyhouse.operators.changes import diff_tables
from tallyhouse.operators.counts import COUNT_KEY
from tallyhouse.operators.feed import Feed, get_latest_files
from tallyhouse.plans.load.facts import preview_counties
from tallyhouse.plans.maintain.updates import upsert_into_warehouse, publish_update
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.months import list_month_partitions, overwrite_month_partitions
from tallyhouse.sources.store import Release, Store

HISTORY_COLUMNS = [*COUNTY, "valid_from", "valid_to", "countyname", "change_kind"]


def merge_release(store: Store, feed: Feed) -> Release:
    """Merge a feed release into ``feed_daily`` and write the row-level diff to ``feed_changes``.

    Only changed month partitions are rewritten, and measures with no file in the release are left unchanged.
    If the store contains a warehouse, the inserts, updates and deletes are applied to it as well.
    """
    draft = store.draft()
    in_release = F.col("type_code").isin(
        [code for (code,) in feed.layouts.select("type_code").distinct().collect()]
    )
    diff = diff_tables(
        draft.read("feed_daily").filter(in_release),
        feed.values(),
        COUNT_KEY,
        "quantity",
    )
    draft.replace(
        "feed_changes",
        diff.select(*SERIES_DAY_KEY, "old_quantity", "new_quantity", "merge_action"),
    )
    diff = draft.read("feed_changes")
    changed_rows = diff.filter("merge_action != 'keep'")
    if months := list_month_partitions(changed_rows):
        retained_rows = diff.filter("merge_action != 'delete'").filter(
            month_start().isin(months)
        )
        other_measures = draft.read("feed_daily", months).filter(~in_release)
        overwrite_month_partitions(
            draft,
            "feed_daily",
            other_measures.union(retained_rows.select(*SERIES_DAY_KEY, "new_quantity")),
            months,
        )
        upsert_into_warehouse(
            draft,
            changed_rows.selectExpr(*SERIES_DAY_KEY, "new_quantity AS quantity"),
            overrule=True,
        )
    return publish_update(draft)


def merge_feed_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest cumulative files into ``feed_daily`` and return each row's merge action.

    If the table does not exist yet, it is initialized from the previous release.
    """
    feed_files = read_input(spark, data_dir, "feed_files")
    feed_rows = read_input(spark, data_dir, "feed_rows")
    store = Store(spark, out_dir)
    if "feed_daily" not in store.current():
        older_files = feed_files.join(
            get_latest_files(feed_files), "file_id", "left_anti"
        )
        draft = store.draft()
        draft.replace(
            "feed_daily", Feed.newest(older_files, feed_rows).values(), month_start()
        )
        draft.publish()
    return merge_release(store, Feed.newest(feed_files, feed_rows)).read("feed_changes")


def apply_edition(
    history: DataFrame, counties: DataFrame, effective_date: date
) -> DataFrame:
    """Apply an edition of the county listing to the county history as an SCD Type 2 merge.

    ``effective_date`` must not precede any edition in the history. Changes from an edition with the same date
    are rolled back first, which makes the merge idempotent.
    """
    edition_date = F.lit(effective_date)
    null_date = F.lit(None).cast("date")
    expired_rows = history.filter(F.col("valid_to") < edition_date)
    active_rows = history.filter(
        (F.col("valid_from") < edition_date)
        & (F.coalesce("valid_to", edition_date) == edition_date)
    )
    change_kind = F.expr("""CASE
        WHEN countyname IS NULL THEN 'added'
        WHEN new_name IS NULL THEN 'retired'
        WHEN countyname != new_name THEN 'renamed'
        ELSE 'same'
    END""")
    is_changed = F.col("change_kind") != "same"
    old_version = F.struct(
        "valid_from", F.when(is_changed, edition_date).alias("valid_to"), "countyname"
    )
    new_name = F.when(is_changed, F.col("new_name")).alias("countyname")
    new_version = F.struct(
        edition_date.alias("valid_from"), null_date.alias("valid_to"), new_name
    )
    merged = (
        active_rows.join(
            counties.withColumnRenamed("countyname", "new_name"), COUNTY, "full"
        )
        .withColumn("change_kind", change_kind)
        .select(*COUNTY, F.inline(F.array(old_version, new_version)), "change_kind")
        .filter("countyname IS NOT NULL")
    )
    return merged.unionByName(expired_rows)


def merge_county_edition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_edition: date = date(2019, 1, 1),
    next_edition: date = date(2020, 1, 1),
) -> DataFrame:
    """Merge the revised county listing into ``county_history``, tracking added, retired and renamed counties.

    If the table does not exist yet, it is initialized from the older listing.
    """
    store = Store(spark, out_dir)
    if "county_history" not in store.current():
        initial_scd_columns = {
            "valid_from": F.lit(first_edition),
            "valid_to": F.lit(None).cast("date"),
            "change_kind": F.lit("added"),
        }
        draft = store.draft()
        draft.replace(
            "county_history",
            preview_counties(spark, data_dir)
            .withColumns(initial_scd_columns)
            .select(HISTORY_COLUMNS),
        )
        draft.notes["county_edition"] = first_edition.isoformat()
        draft.publish()
    draft = store.draft()
    if next_edition.isoformat() < draft.notes["county_edition"]:
        raise ValueError(
            f"the history already holds an edition of {draft.notes['county_edition']}"
        )
    revised_counties = preview_counties(spark, data_dir, "revised_geocodes")
    draft.replace(
        "county_history",
        apply_edition(draft.read("county_history"), revised_counties, next_edition),
    )
    draft.notes["county_edition"] = next_edition.isoformat()
    return draft.publish().read("county_history")
