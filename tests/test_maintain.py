"""Test that table maintenance jobs are idempotent and resumable, and rewrite only the affected data."""

from datetime import date, datetime

import pytest

from tallyhouse import jobs
from tallyhouse.plans.maintain.daily import DAILY_COUNTS
from tallyhouse.sources.store import Draft, Store
from tests import small_country
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    daily_records,
    connect_duckdb,
    run_reference_query,
    get_dataset_path,
    collect_rows,
    write_tables,
)

JANUARY = date(2021, 1, 30)
FEBRUARY = date(2021, 2, 2)
RECORDS = [
    (1, datetime(2021, 1, 31), "24", "24033", JANUARY, 5, "c"),
    (2, datetime(2021, 1, 31), "24", "24033", JANUARY, 1, "d"),
    (3, datetime(2021, 2, 3), "24", "24033", FEBRUARY, 6, "c"),
    (4, datetime(2021, 2, 3), "24", "24033", FEBRUARY, 0, "d"),
    (5, datetime(2021, 3, 1), "24", "24033", JANUARY, 7, "c"),
    (6, datetime(2021, 4, 1), "24", "24033", FEBRUARY, 9, "c"),
]


def raise_interrupted(*_, **__):
    raise InterruptedError


def test_feed_merge_is_idempotent_and_rewrites_only_changed_partitions(
    spark, tmp_path, out_dir, monkeypatch
):
    feed_files = [(1, "cases", datetime(2020, 5, 2), ["3/1/20", "4/1/20", "5/1/20"])]
    feed_files += [(2, "cases", datetime(2020, 6, 2), ["3/1/20", "4/1/20", "6/1/20"])]
    feed_rows = [
        (1, 1, "1001", "Elm", "AL", "1", [1, 3, 6]),
        (2, 2, "1001", "Elm", "AL", "1", [1, 4, 9]),
    ]
    data_dir = write_tables(tmp_path / "in", feed_files=feed_files, feed_rows=feed_rows)
    store = Store(spark, out_dir)

    def read_stored_quantities():
        rows = collect_rows(store.current().read("feed_daily"))
        return {
            (type_code, day.month): quantity for type_code, _, _, day, quantity in rows
        }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "append", raise_interrupted)
        jobs.merge_feed_release(spark, data_dir, out_dir)
    assert read_stored_quantities() == {("c", 3): 1, ("c", 4): 2, ("c", 5): 3}
    march_dirs = store.current().folders("feed_daily", ["2020-03-01"])

    actions_df = (
        jobs.merge_feed_release(spark, data_dir, out_dir)
        .orderBy("reportdate")
        .select("merge_action")
    )
    assert collect_rows(actions_df) == [
        ("keep",),
        ("update",),
        ("delete",),
        ("insert",),
    ]
    assert store.current().folders("feed_daily", ["2020-03-01"]) == march_dirs
    merged_dirs = store.current().folders("feed_daily")
    assert (
        collect_rows(
            jobs.merge_feed_release(spark, data_dir, out_dir).select("merge_action")
        )
        == [("keep",)] * 3
    )
    assert store.current().folders("feed_daily") == merged_dirs

    deaths_dir = write_tables(
        tmp_path / "deaths",
        feed_files=[(1, "deaths", feed_files[0][2], ["3/1/20"])],
        feed_rows=feed_rows,
    )
    jobs.merge_feed_release(spark, deaths_dir, out_dir)
    assert read_stored_quantities() == {
        ("c", 3): 1,
        ("c", 4): 3,
        ("c", 6): 5,
        ("d", 3): 1,
    }


def test_county_history_tracks_changes_across_editions(spark, tmp_path, out_dir):
    def merge_edition(year, *county_names):
        revised_geocodes = [
            (row_id, 50, "24", code, name)
            for row_id, (code, name) in enumerate(zip(["33", "510"], county_names))
        ]
        data_dir = small_country.write_input_tables(
            tmp_path / str(year), revised_geocodes=revised_geocodes
        )
        history_df = jobs.merge_county_edition(
            spark, data_dir, out_dir, next_edition=date(year, 1, 1)
        )
        columns = ["countyname", "year(valid_from)", "year(valid_to)", "change_kind"]
        return sorted(
            collect_rows(history_df.filter("statefips = '24'").selectExpr(*columns))
        )

    assert merge_edition(2020, "Elm") == merge_edition(2020, "Elm")
    assert merge_edition(2021, "Elm", "Baltimore city") == [
        ("Baltimore City", 2019, 2020, "retired"),
        ("Baltimore City", 2021, None, "added"),
        ("Elm", 2020, None, "same"),
        ("Prince George'S", 2019, 2020, "renamed"),
    ]
    with pytest.raises(ValueError, match="2021-01-01"):
        merge_edition(2020, "Elm")


def test_upsert_is_resumable_and_idempotent(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in", staged_daily=RECORDS)
    store = Store(spark, out_dir)
    expected = run_reference_query(connect_duckdb(data_dir), "incremental_fact_upsert")
    assert (
        jobs.incremental_fact_upsert(
            spark, data_dir, out_dir, before=date(2021, 4, 20)
        ).count()
        == 5
    )
    (january_partition,) = (
        partition
        for partition in store.current().layers("daily_counts")
        if partition.startswith("2021-01")
    )
    january_dirs = store.current().folders("daily_counts", [january_partition])
    for _ in range(2):
        assert_same_rows(
            jobs.incremental_fact_upsert(spark, data_dir, out_dir), expected
        )
    assert store.current().number == 4
    assert store.current().folders("daily_counts", [january_partition]) == january_dirs
    assert sorted(
        row.quantity for row in DAILY_COUNTS.read(store.current()).collect()
    ) == [0, 1, 7, 9]


def test_upsert_with_late_arriving_records_matches_single_run(spark, tmp_path, out_dir):
    correction = (7, datetime(2021, 1, 31, 9), "24", "24033", JANUARY, 8, "c")
    new_date_record = (
        8,
        datetime(2021, 1, 31, 9),
        "24",
        "24033",
        date(2021, 1, 31),
        2,
        "c",
    )
    late_record = (9, datetime(2021, 1, 31, 10), "24", "24033", JANUARY, 7, "c")
    records = []
    for batch_id, batch in enumerate(
        [RECORDS[:2], [correction, new_date_record, *RECORDS[2:]], [late_record]]
    ):
        records += batch
        data_dir = write_tables(tmp_path / str(batch_id), staged_daily=records)
        upsert_log_df = jobs.incremental_fact_upsert(spark, data_dir, out_dir)
        assert_same_rows(
            upsert_log_df,
            run_reference_query(connect_duckdb(data_dir), "incremental_fact_upsert"),
        )
    stored_df = DAILY_COUNTS.read(Store(spark, out_dir).current())
    assert sorted(row.quantity for row in stored_df.collect()) == [0, 1, 2, 7, 9]


def test_backfill_does_not_rewrite_other_partitions(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in", staged_daily=RECORDS)
    for _ in range(2):
        stored_rows = collect_rows(jobs.backfill_month(spark, data_dir, out_dir))
        assert sorted(record_id for *_, record_id in stored_rows) == [2, 3, 4, 5]
    (february_dir,) = (
        Store(spark, out_dir).current().folders("daily_records", ["2021-02-01"])
    )
    assert "/000001-" in february_dir


def test_publish_writes_self_contained_partitions_and_drops_stale_ones(
    spark, tmp_path, out_dir
):
    def publish_partitions(dir_name, records):
        jobs.publish_fact_folders(
            spark,
            small_country.write_input_tables(tmp_path / dir_name, staged_daily=records),
            out_dir,
        )
        return sorted(
            get_dataset_path(Store(spark, out_dir).current(), "fact_months").glob(
                "report_month=*"
            )
        )

    assert len(publish_partitions("both", RECORDS)) == 2
    (partition_dir,) = publish_partitions("one", RECORDS[:2])
    assert partition_dir.name == "report_month=2021-01-01"
    assert collect_rows(spark.read.parquet(str(partition_dir))) == [
        (*small_country.EXPECTED_FACTS[0][:6], JANUARY, 5, 1)
    ]


def test_wide_totals_have_one_column_per_date(spark, tmp_path, out_dir):
    records = daily_records({"01001": [2, None, None, -1], "01003": [None, 4]})
    jobs.export_wide_totals(
        spark, write_tables(tmp_path / "in", staged_daily=records), out_dir
    )
    header, rows = read_csv_lines(
        get_dataset_path(Store(spark, out_dir).current(), "wide_cases")
    )
    assert header == "statefips,countyfips,2021-01-04,2021-01-05,2021-01-07"
    assert sorted(rows) == [
        ["01", "01001", "2", "2", "1"],
        ["01", "01003", "0", "4", "4"],
    ]
