"""Corrections propagate to the warehouse tables and fact view at a cost proportional to the batch size."""

from datetime import date, datetime

import pytest

from tallyhouse import jobs
from tallyhouse.plans.load.errors import LoadError, read_load_errors
from tallyhouse.sources import measures, months
from tallyhouse.sources.store import Draft, Store
from tests import small_country
from tests.support import assert_same_rows, collect_rows
from tests.test_streaming import write_input_files

DAY = date(2021, 1, 4)
NEXT_DAY = date(2021, 1, 5)
LOADED = datetime(2021, 1, 7)


def make_record(record_id, received_day, quantity, type_code="c", day=DAY):
    return (
        record_id,
        datetime(2021, 1, received_day),
        "24",
        "24033",
        day,
        quantity,
        type_code,
    )


@pytest.fixture(params=["patched", "folded"])
def warehouse(request, spark, tmp_path, out_dir, monkeypatch):
    """Return a warehouse registered as ``live`` with one fact row (5 cases, 1 death).

    Updates are either stored as patches (``patched``) or compacted immediately (``folded``).
    """
    monkeypatch.setattr(
        measures, "MAX_PATCH_SHARE", 1000 if request.param == "patched" else 0
    )
    monkeypatch.setattr(months, "MAX_LAYERS", 2)
    data_dir = small_country.write_input_tables(
        tmp_path / "first",
        staged_daily=[make_record(1, 6, 5), make_record(2, 6, 1, "d")],
    )
    jobs.refresh_warehouse(spark, data_dir, out_dir, LOADED)
    jobs.open_warehouse(spark, out_dir, "live")
    return Store(spark, out_dir)


def facts(spark):
    session_rows, catalog_rows = (
        collect_rows(spark.sql(f"SELECT cases, deaths FROM {view} ORDER BY reportdate"))
        for view in ("county_facts", "live.county_facts")
    )
    assert session_rows == catalog_rows
    return session_rows


def test_update_returns_changes_and_sets_loaddate_only_on_changed_rows(
    spark, tmp_path, out_dir, warehouse
):
    def run_update(day, *records):
        data_dir = small_country.write_input_tables(
            tmp_path / str(day), staged_daily=records
        )
        changes_df = jobs.update_facts(
            spark, data_dir, out_dir, at=datetime(2021, 2, day)
        )
        return [change[3:] for change in collect_rows(changes_df)]

    base_dirs = warehouse.current().folders("cases")
    batch = [
        make_record(3, 9, 8),
        make_record(4, 9, 1, "d"),
        make_record(5, 9, 2, day=NEXT_DAY),
        make_record(6, 9, None),
    ]
    assert run_update(1, *batch) == [(DAY, "update", 5, 1, 8, 1)]
    assert run_update(2, *batch, make_record(7, 8, 99, "d")) == []
    assert run_update(3, make_record(8, 10, 0, "d", NEXT_DAY)) == [
        (NEXT_DAY, "insert", None, None, 2, 0)
    ]
    assert run_update(4, make_record(9, 11, 3, day=NEXT_DAY)) == [
        (NEXT_DAY, "update", 2, 0, 3, 0)
    ]
    assert facts(spark) == [(8, 1), (3, 0)]
    load_dates_df = measures.read_measures(warehouse.current()).select(
        "record_id", "loaddate"
    )
    updated_load_dates = {
        3: datetime(2021, 2, 1),
        8: datetime(2021, 2, 3),
        9: datetime(2021, 2, 4),
    }
    assert dict(collect_rows(load_dates_df)) == {4: LOADED} | updated_load_dates
    assert spark.table("live.fact_changes").count() == 3
    assert warehouse.current().read("updates_set_aside").count() == 1
    assert (warehouse.current().folders("cases") == base_dirs) == (
        measures.MAX_PATCH_SHARE > 0
    )


def test_all_maintenance_jobs_update_fact_view(spark, tmp_path, out_dir, warehouse):
    write_input_files(
        tmp_path / "stream",
        "staged_daily",
        [make_record(3, 9, 8), make_record(4, 5, 77, "d")],
    )
    jobs.stream_load_measures(spark, str(tmp_path / "stream"), out_dir)
    assert facts(spark) == [(8, 1)]
    assert collect_rows(warehouse.current().read("cases").select("quantity")) == [(8,)]
    for i, job in enumerate((jobs.incremental_fact_upsert, jobs.backfill_month), 10):
        correction = make_record(i, i, i)
        job(
            spark,
            small_country.write_input_tables(
                tmp_path / str(i), staged_daily=[correction]
            ),
            out_dir,
        )
        assert facts(spark) == [(i, 1)]

    def merge_feed(date_header, total):
        feed_tables = {
            "feed_files": [(1, "cases", datetime(2021, 3, 1), [date_header])],
            "feed_rows": [(1, 1, "24033", "PG", "MD", "24", [total])],
        }
        jobs.merge_feed_release(
            spark,
            small_country.write_input_tables(tmp_path / f"feed{total}", **feed_tables),
            out_dir,
        )

    merge_feed("1/4/21", 20)
    assert facts(spark) == [(20, 1)]
    merge_feed("1/5/21", 21)
    assert facts(spark) == []
    assert_same_rows(
        spark.sql("SELECT reportdate, quantity FROM live.cases"), [(NEXT_DAY, 21)]
    )


@pytest.mark.parametrize("warehouse", ["patched"], indirect=True)
def test_failed_update_is_logged_and_leaves_facts_unchanged(
    spark, tmp_path, out_dir, warehouse, monkeypatch
):
    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    monkeypatch.setattr(Draft, "patch", raise_disk_full)
    with pytest.raises(LoadError):
        jobs.update_facts(
            spark,
            small_country.write_input_tables(
                tmp_path / "next", staged_daily=[make_record(3, 9, 8)]
            ),
            out_dir,
        )
    assert collect_rows(read_load_errors(warehouse).select("progname", "errmesg")) == [
        ("update_facts", "disk full")
    ]
    assert spark.table("live.load_errors").count() == 1
    assert facts(spark) == [(5, 1)]
