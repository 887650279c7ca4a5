"""End-to-end tests for warehouse loads and their failure guarantees."""

from datetime import date, datetime

import pytest

from tallyhouse import jobs
from tallyhouse.functions.dates import utc_time
from tallyhouse.model import WAREHOUSE
from tallyhouse.plans.load import screens
from tallyhouse.plans.load.errors import ConstraintError, LoadError, read_load_errors
from tallyhouse.plans.load.refresh import summarize_tables
from tallyhouse.plans.load.strict import validate_and_load
from tallyhouse.sources.store import Store
from tests import small_country
from tests.support import (
    assert_same_rows,
    daily_records,
    get_dataset_path,
    collect_rows,
)

RECORDS = [
    (1, datetime(2021, 1, 5), "24", "24033", date(2021, 1, 4), 5, "c"),
    (2, datetime(2021, 1, 5), "24", "24033", date(2021, 1, 4), 1, "d"),
    (3, datetime(2021, 1, 5), "24", "00000", None, 1, "d"),
]
CORRECTION = (4, datetime(2021, 1, 9), "24", "24033", date(2021, 1, 4), 8, "c")
INCOMPLETE_RECORD = (
    5,
    datetime(2021, 1, 9),
    "24",
    "24033",
    date(2021, 1, 5),
    None,
    "c",
)


def test_loads_warehouse_from_raw_files(spark, tmp_path, out_dir):
    assert_same_rows(
        jobs.files_to_warehouse(
            spark, small_country.write_source_files(tmp_path), out_dir
        ),
        small_country.EXPECTED_FACTS,
    )
    release = Store(spark, out_dir).current()
    assert_same_rows(summarize_tables(release), small_country.EXPECTED_SUMMARY)
    assert_same_rows(release.read("census"), small_country.EXPECTED_CENSUS)
    partition_dirs = get_dataset_path(release, "stg_daily").glob("measure=*")
    assert {path.name for path in partition_dirs} == {"measure=cases", "measure=deaths"}


def test_catalog_tables_reflect_staged_and_loaded_data(spark, tmp_path, out_dir):
    data_dir = small_country.write_source_files(tmp_path)
    assert {
        count
        for *_, count in collect_rows(
            jobs.create_tables(spark, data_dir, out_dir, "small")
        )
    } == {0}
    for prepare in (
        jobs.prepare_hierarchy,
        jobs.prepare_counties,
        jobs.prepare_population,
        jobs.prepare_daily,
    ):
        prepare(spark, data_dir, out_dir)
    assert_same_rows(
        jobs.refresh_from_staging(spark, data_dir, out_dir, staging_dir=out_dir),
        small_country.EXPECTED_SUMMARY,
    )
    assert_same_rows(
        spark.sql("SELECT * FROM small.county_facts"), small_country.EXPECTED_FACTS
    )
    assert_same_rows(
        spark.sql("SELECT * FROM small.census"), small_country.EXPECTED_CENSUS
    )

    versioned_table = max(
        table.tableName
        for table in spark.sql("SHOW TABLES IN small LIKE 'counties_*'").collect()
    )
    assert versioned_table in spark.sql("SHOW CREATE TABLE small.counties").first()[0]
    ddl = spark.sql(f"SHOW CREATE TABLE small.{versioned_table}").first()[0]
    assert "countyname VARCHAR(100)" in ddl
    assert "'primary_key' = 'statefips,countyfips'" in ddl
    assert "'foreign_key.states' = 'statefips'" in ddl

    spark.sql("DROP VIEW small.stg_daily")
    row_counts = {
        name: count
        for name, _, count in collect_rows(
            jobs.create_tables(spark, data_dir, out_dir, "small")
        )
    }
    staging_counts = {
        "stg_hierarchy": 4,
        "stg_counties": 5,
        "stg_population": 5,
        "stg_daily": 24,
    }
    assert row_counts == dict.fromkeys(WAREHOUSE, 0) | staging_counts


def test_staging_table_reads_files_in_place(spark, tmp_path, out_dir):
    counties_dir = tmp_path / "staging" / "counties"
    counties_dir.mkdir(parents=True)
    jobs.create_tables(spark, str(tmp_path), out_dir, "in_place")
    (counties_dir / "new.csv").write_text(
        'statefips,countyfips,countyname\n01,01001,"Elm, Upper"\n001,01002,Oak\n'
    )
    assert collect_rows(spark.table("in_place.stg_counties")) == [
        ("01", "01001", "Elm, Upper")
    ]


def test_refresh_updates_fact_view_and_quarantines_rejected_rows(
    spark, tmp_path, out_dir
):
    jobs.fact_view(
        spark,
        small_country.write_input_tables(tmp_path / "first", staged_daily=RECORDS),
        out_dir,
    )
    assert collect_rows(spark.sql("SELECT cases, deaths FROM county_facts")) == [(5, 1)]

    data_dir = small_country.write_input_tables(
        tmp_path / "second",
        states=[(4, 0, "00", "Far West Region"), (3, 7, "24", "Maryland")],
        areas=[
            (50, "24", "33", "Renamed County"),
            (50, "99", "1", "Stateless County"),
            (50, "24", "1", "x" * 101),
        ],
        staged_daily=[*RECORDS, CORRECTION, CORRECTION, INCOMPLETE_RECORD],
    )
    jobs.refresh_warehouse(spark, data_dir, out_dir)
    assert (
        collect_rows(spark.sql("SELECT countyname, cases, deaths FROM county_facts"))
        == [("Renamed", 8, 1)] * 2
    )
    release = Store(spark, out_dir).current()

    def read_rejected_rows(name, column):
        return set(
            collect_rows(release.read(f"{name}_set_aside").select(column, "reason"))
        )

    assert read_rejected_rows("regions", "regionname") == {
        ("West", "primary_key"),
        ("Far West", "primary_key"),
    }
    assert read_rejected_rows("bridge", "statefips") == {("35", "foreign_key")}
    rejected_counties = {
        ("24033", "superseded"),
        ("99001", "foreign_key"),
        ("24001", "too_long"),
    }
    assert read_rejected_rows("counties", "countyfips") == rejected_counties
    assert read_rejected_rows("measures", "record_id") == {
        (5, "not_null"),
        (None, "superseded"),
    }
    assert read_rejected_rows("measures", "records") == {
        (1, "not_null"),
        (2, "superseded"),
    }


def test_loads_latest_feeds_and_quarantines_superseded_cells(spark, tmp_path, out_dir):
    headers = ["3/1/20", "3/2/20", "3/1/20"]
    earlier = datetime(2020, 4, 1)
    later = datetime(2020, 4, 2)
    feed_files = [(1, "cases", later), (2, "cases", earlier), (3, "deaths", earlier)]
    feed_rows = [(1, [1, 2, 3]), (1, [10, 30, 70]), (2, [9, 9, 9]), (3, [1, 3, None])]
    data_dir = small_country.write_input_tables(
        tmp_path / "in",
        feed_files=[(*feed_file, headers) for feed_file in feed_files],
        feed_rows=[
            (row_id, file_id, "24033", "PG", "MD", "24", totals)
            for row_id, (file_id, totals) in enumerate(feed_rows)
        ],
    )
    facts_df = jobs.feeds_to_facts(spark, data_dir, out_dir).select(
        "reportdate", "cases", "deaths"
    )
    assert_same_rows(facts_df, [(date(2020, 3, 1), 40, 1), (date(2020, 3, 2), 20, 2)])
    superseded_df = (
        Store(spark, out_dir)
        .current()
        .read("superseded_cells")
        .select("row_id", "column_no")
    )
    assert_same_rows(superseded_df, [(0, 1), (0, 2), (0, 3), (1, 1)])


def test_failed_load_logs_error_preserves_tables_and_resumes(
    spark, tmp_path, out_dir, monkeypatch
):
    store = Store(spark, out_dir)
    started_at = datetime(2021, 2, 1)
    jobs.build_states(
        spark,
        small_country.write_input_tables(
            tmp_path / "old", states=[(4, 9, "06", "California")]
        ),
        out_dir,
    )
    data_dir = small_country.write_input_tables(tmp_path / "new", staged_daily=RECORDS)

    def raise_os_error(*_):
        raise OSError("x" * 300)

    with monkeypatch.context() as patch, pytest.raises(
        LoadError, match="build_measures"
    ):
        patch.setattr(screens, "incomplete_records", raise_os_error)
        jobs.refresh_warehouse(spark, data_dir, out_dir, started_at, run_id="nightly")
    assert collect_rows(read_load_errors(store)) == [
        ("build_measures", "OSError", None, started_at, "x" * 250)
    ]
    assert (
        store.current().read("states").count() == 5
        and "counties" not in store.current()
    )

    monkeypatch.setattr(screens, "screen_counties", raise_os_error)
    jobs.refresh_warehouse(spark, data_dir, out_dir, run_id="nightly")
    release = store.current()
    assert release.notes["attempts"] == dict.fromkeys(WAREHOUSE, 1) | {
        "cases": 2,
        "deaths": 2,
    }
    assert collect_rows(release.read("cases")) == [
        ("24", "24033", date(2021, 1, 4), 5, started_at)
    ]
    assert_same_rows(release.read("census"), small_country.EXPECTED_CENSUS[:2])
    assert release.read("states").count() == 4


def test_primary_key_violation_blocks_publishing(spark, tmp_path, out_dir, monkeypatch):
    original_screen_dimension = screens.screen_dimension

    def duplicate_valid_rows(hierarchy_df, table):
        valid_df, rejected_df = original_screen_dimension(hierarchy_df, table)
        return screens.ValidationResult(valid_df.union(valid_df), rejected_df)

    monkeypatch.setattr(screens, "screen_dimension", duplicate_valid_rows)
    with pytest.raises(
        ConstraintError, match="4 rows of regions break a primary_key constraint"
    ):
        jobs.build_regions(
            spark, small_country.write_input_tables(tmp_path / "in"), out_dir
        )
    assert Store(spark, out_dir).current().number == 0


def test_strict_load_publishes_only_valid_input(spark, tmp_path, out_dir):
    store = Store(spark, out_dir)
    valid_dir = small_country.write_input_tables(
        tmp_path / "clean", staged_daily=RECORDS
    )
    assert jobs.strict_load_errors(spark, valid_dir, out_dir).isEmpty()
    assert collect_rows(spark.sql("SELECT cases, deaths FROM county_facts")) == [(5, 1)]
    assert set(WAREHOUSE) <= set(store.current().datasets)

    orphan_counties = [(50, "99", "1", "Elm")]
    invalid_dir = small_country.write_input_tables(
        tmp_path / "dirty", areas=orphan_counties, staged_daily=[*RECORDS, CORRECTION]
    )
    errors_df = jobs.strict_load_errors(spark, invalid_dir, out_dir).select(
        "progname", "errcode", "bad_rows"
    )
    assert_same_rows(
        errors_df,
        [("build_counties", "foreign_key", 1), ("build_measures", "primary_key", 2)],
    )
    with pytest.raises(ConstraintError):
        validate_and_load(store, invalid_dir)
    assert read_load_errors(store).count() == 4
    assert store.current().number == 1


def test_parent_table_reload_reports_and_retains_orphan_rows(spark, tmp_path, out_dir):
    data_dir = small_country.write_input_tables(
        tmp_path / "in",
        staged_daily=daily_records({"24033": [1], "24510": [1, 2, 3]}),
        revised_geocodes=[(1, 50, "24", "33", "Renamed County")],
    )
    orphans_df = jobs.revalidate_children(spark, data_dir, out_dir)
    assert_same_rows(
        orphans_df, [("cases", "24", "24510", 3), ("census", "24", "24510", 1)]
    )
    release = Store(spark, out_dir).current()
    assert (release.read("counties").count(), release.read("cases").count()) == (1, 4)

    partial_mortality_dir = small_country.write_input_tables(
        tmp_path / "later", mortality=[("24", "24510", 2015, 8)]
    )
    jobs.enrich_census(spark, data_dir, out_dir)
    averages_df = jobs.enrich_census(spark, partial_mortality_dir, out_dir).select(
        "countyfips", "annual_avg_all_deaths"
    )
    assert dict(collect_rows(averages_df)) == {"24033": None, "24510": 2.0}


def test_missing_mortality_table_preserves_existing_averages(spark, tmp_path, out_dir):
    jobs.enrich_census(
        spark, small_country.write_input_tables(tmp_path / "with"), out_dir
    )
    no_mortality_dir = small_country.write_input_tables(
        tmp_path / "without", staged_daily=RECORDS, mortality=None
    )
    with pytest.raises(LoadError, match="no mortality table"):
        jobs.enrich_census(spark, no_mortality_dir, out_dir)
    started_at = utc_time()
    jobs.refresh_warehouse(spark, no_mortality_dir, out_dir)
    assert_same_rows(
        Store(spark, out_dir).current().read("census"),
        small_country.EXPECTED_CENSUS[:2],
    )
    assert (
        jobs.build_measures(spark, no_mortality_dir, out_dir).first().loaddate
        > started_at
    )
