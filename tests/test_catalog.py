"""Tests for the catalog tables and views that expose a store to SQL users."""

from datetime import date

import pytest
from pyspark.sql import SparkSession

from tallyhouse import jobs
from tallyhouse.model import WAREHOUSE
from tallyhouse.sources.store import Store
from tests import small_country
from tests.support import daily_records, collect_rows


def write_inputs_with_facts(data_dir, cases, deaths, report_date=date(2021, 1, 4)):
    records = daily_records({"24033": [cases]}, report_date) + daily_records(
        {"24033": [deaths]}, report_date, "d"
    )
    return small_country.write_input_tables(data_dir, staged_daily=records)


def test_fact_view_switches_between_loads_atomically(
    spark, tmp_path, out_dir, monkeypatch
):
    jobs.fact_view(spark, write_inputs_with_facts(tmp_path / "old", 5, 1), out_dir)
    jobs.open_warehouse(spark, out_dir, "watched")
    original_sql, snapshots = SparkSession.sql, []

    def run_sql_and_snapshot(session, statement):
        result = original_sql(session, statement)
        if "watched" in statement:
            snapshots.append(
                collect_rows(
                    original_sql(
                        spark, "SELECT cases, deaths FROM watched.county_facts"
                    )
                )
            )
            assert spark.catalog.tableExists("watched.cases")
        return result

    monkeypatch.setattr(SparkSession, "sql", run_sql_and_snapshot)
    jobs.build_measures(
        spark, write_inputs_with_facts(tmp_path / "new", 500, 100), out_dir
    )
    assert snapshots == sorted(snapshots) and set(map(tuple, snapshots)) == {
        ((5, 1),),
        ((500, 100),),
    }


def test_open_warehouse_registers_stable_names_for_tables_and_outputs(
    spark, tmp_path, out_dir
):
    def publish_outputs(data_dir):
        for job in (
            jobs.publish_fact_folders,
            jobs.export_wide_totals,
            jobs.prepare_counties,
        ):
            job(spark, data_dir, out_dir)

    with pytest.raises(FileNotFoundError, match="no published load"):
        jobs.open_warehouse(spark, out_dir, "opened")
    january_dir = write_inputs_with_facts(tmp_path / "january", 5, 1)
    jobs.refresh_warehouse(spark, january_dir, out_dir)
    publish_outputs(january_dir)
    initial_release = Store(spark, out_dir).current()
    table_names = {
        name for (name,) in collect_rows(jobs.open_warehouse(spark, out_dir, "opened"))
    }
    output_names = {"fact_months", "wide_cases", "wide_deaths", "stg_counties"}
    assert table_names == {*WAREHOUSE, "county_facts", "load_errors", *output_names}
    overview_df = jobs.attach_warehouse(
        spark, str(tmp_path / "vanished"), out_dir, database="opened"
    )
    assert collect_rows(
        overview_df.filter("fact_rows > 0").select("countyfips", "cases", "folder_rows")
    ) == [("24033", 5, 1)]
    assert (
        Store(spark, out_dir).current() == initial_release
        and spark.table("opened.load_errors").isEmpty()
    )

    publish_outputs(write_inputs_with_facts(tmp_path / "march", 7, 0, date(2021, 3, 1)))
    assert collect_rows(
        spark.sql("SELECT report_month, cases FROM opened.fact_months")
    ) == [(date(2021, 3, 1), 7)]
    assert collect_rows(
        spark.sql("SELECT countyfips, `2021-03-01` FROM opened.wide_cases")
    ) == [("24033", 7)]


def test_skips_csv_header_that_parses_as_valid_data(
    spark, tmp_path, out_dir, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    (counties_dir := tmp_path / "staging" / "counties").mkdir(parents=True)
    (counties_dir / "a.csv").write_text("st,fips,name\n" + "01,01001,Elm\n" * 200)
    (counties_dir / "b.csv").write_text("\n01,01003,Oak\n")
    jobs.create_tables(spark, str(tmp_path), out_dir, "headers")
    assert dict(
        collect_rows(spark.table("headers.stg_counties").groupBy("countyname").count())
    ) == {"Elm": 200, "Oak": 1}


def test_error_log_is_queryable_before_first_release(spark, tmp_path, out_dir):
    assert jobs.report_load_errors(spark, out_dir, "unloaded").isEmpty()
    data_dir = small_country.write_input_tables(
        tmp_path, areas=[(50, "99", "1", "Elm")], staged_daily=[]
    )
    assert jobs.load_error_history(spark, data_dir, out_dir).count() == 1
    for name in ("load_errors", "unloaded.load_errors"):
        assert collect_rows(spark.table(name).select("progname", "errcode")) == [
            ("build_counties", "foreign_key")
        ]
    assert Store(spark, out_dir).current().number == 0
