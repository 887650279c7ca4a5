from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.relational import latest_per_key
from tallyhouse.sources import months
from tallyhouse.sources.store import Release, Store
from tests.support import assert_same_rows, create_df

PARITY_EXPR = "id % 2"
DAYS = (date(2021, 1, 1), date(2021, 1, 2), date(2021, 2, 1))
KEY_COLUMNS = ["reportdate", "countyfips"]
COUNTS_TABLE = months.KeyedTable(
    "counts", KEY_COLUMNS, lambda df: latest_per_key(df, KEY_COLUMNS, ["serial"])
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_draft_is_invisible_until_published_and_old_releases_stay_readable(
    spark, out_dir
):
    store = Store(spark, out_dir)
    draft = store.draft()
    draft.replace("numbers", spark.range(2))
    assert "numbers" not in store.current()
    first_release = draft.publish()

    draft = store.draft()
    draft.replace("numbers", spark.range(5, 7))
    assert ids(store.current().read("numbers")) == [0, 1]
    draft.publish()
    assert ids(store.current().read("numbers")) == [5, 6]
    assert ids(first_release.read("numbers")) == [0, 1]
    assert store.unused_folders() == first_release.folders("numbers")


def test_second_concurrent_draft_fails_to_publish(spark, out_dir):
    first_draft = Store(spark, out_dir).draft()
    second_draft = Store(spark, out_dir).draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_partitions_are_appended_overwritten_and_truncated_independently(
    spark, out_dir
):
    draft = Store(spark, out_dir).draft()
    draft.replace("numbers", spark.range(4), F.expr(PARITY_EXPR))
    even_dirs = draft.folders("numbers", ["0"])
    draft.append("numbers", spark.range(6, 8), F.expr(PARITY_EXPR), replacing=["1"])
    assert ids(draft.read("numbers")) == [0, 2, 6, 7]
    assert draft.folders("numbers", ["0"])[:1] == even_dirs
    draft.append("numbers", spark.range(0), F.expr(PARITY_EXPR), replacing=["0"])
    assert ids(draft.read("numbers")) == [7]
    assert ids(draft.read("numbers", ["0"])) == []


def test_reading_partitions_of_unpartitioned_table_raises(spark, out_dir):
    draft = Store(spark, out_dir).draft()
    draft.replace("numbers", spark.range(4))
    with pytest.raises(ValueError, match="not partitioned"):
        draft.read("numbers", ["0"])


def test_bucketed_tables_leave_no_catalog_entries(spark, tmp_path):
    initial_table_count = spark.sql("SHOW TABLES").count()
    draft = Store(spark, str(tmp_path / "it's a store")).draft()
    df = spark.range(20).withColumn("table_name", F.lit("full"))
    draft.replace_bucketed({"full": "id bigint", "bare": "id bigint"}, df, ["id"], 4)
    release = draft.publish()
    assert (ids(release.read("full")), ids(release.read("bare"))) == (
        list(range(20)),
        [],
    )
    assert ids(release.read("full").filter("id = 13")) == [13]
    assert spark.sql("SHOW TABLES").count() == initial_table_count
    assert [path.name for path in Path(tmp_path).iterdir()] == ["it's a store"]


@pytest.mark.parametrize("light_bytes", [0, 10**6])
def test_keyed_table_merges_and_compacts_layers(
    spark, out_dir, monkeypatch, light_bytes
):
    monkeypatch.setattr(months, "MAX_LAYERS", 2)
    monkeypatch.setattr(months, "LIGHT_PARTS_BYTES", light_bytes)
    draft, (jan_1, jan_2, feb_1) = Store(spark, out_dir).draft(), DAYS

    def upsert(*rows):
        updates_df = create_df(spark, "reportdate date, serial int", rows)
        return COUNTS_TABLE.upsert(
            draft, updates_df.withColumn("countyfips", F.lit("01001"))
        )

    upsert((jan_1, 1), (jan_2, 5), (feb_1, 1))
    updated_partition, unchanged_partition = sorted(draft.layers("counts"))
    unchanged_dirs = draft.folders("counts", [unchanged_partition])
    upsert((jan_1, 2))
    last_upsert = upsert((jan_1, 3), (jan_2, 4))
    assert_same_rows(last_upsert.before().drop("countyfips"), [(jan_1, 2), (jan_2, 5)])
    assert_same_rows(last_upsert.after().drop("countyfips"), [(jan_1, 3), (jan_2, 5)])
    assert_same_rows(
        COUNTS_TABLE.read(draft).drop("countyfips"),
        [(jan_1, 3), (jan_2, 5), (feb_1, 1)],
    )
    assert draft.layers("counts") == {updated_partition: 2, unchanged_partition: 1}
    assert draft.folders("counts", [unchanged_partition]) == unchanged_dirs


def test_single_county_upsert_prunes_buckets_and_does_not_rewrite_base_layers(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(months, "MAX_LAYERS", 3)
    draft = Store(spark, out_dir).draft()
    date_expr = "date_add(DATE'2021-01-30', int(id % 4)) AS reportdate"
    counts_df = spark.range(80_000).selectExpr(
        date_expr, "int(id) AS serial", "string(id div 4) AS countyfips"
    )
    COUNTS_TABLE.upsert(draft, counts_df)
    base_dirs = draft.folders("counts")
    for _ in range(4):
        last_upsert = COUNTS_TABLE.upsert(draft, counts_df.filter("countyfips = '7'"))
    assert (
        len(base_dirs) == 8
        and set(base_dirs) <= set(draft.folders("counts"))
        and max(draft.layers("counts").values()) <= 3
    )

    real_read, read_parts = Release.read, set()
    monkeypatch.setattr(
        Release,
        "read",
        lambda self, name, parts: read_parts.update(parts)
        or real_read(self, name, parts),
    )
    assert last_upsert.before().count() == 4 and len(read_parts) == 2
