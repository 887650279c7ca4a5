"""Tests for ingesting source files of any name or size from directories and reporting skipped files."""

import os

import pytest

from tallyhouse import jobs
from tallyhouse.plans.load.errors import LoadError
from tallyhouse.sources.store import Store
from tests import small_country
from tests.support import assert_same_rows, build_workbook


def _write(data_dir, files):
    for name, content in files.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(data_dir)


GEOGRAPHY_FILES = {
    "inbox/state-geocodes-v2019.xlsx": build_workbook(small_country.STATE_LISTING, 7),
    "inbox/all-geocodes-v2019.xlsx": build_workbook(small_country.AREA_LISTING, 6),
    "inbox/a b+c%/co-est2019.csv": small_country.POPULATION_CSV.encode("latin-1"),
}


def test_loads_custom_file_names_and_missing_feed_does_not_empty_tables(
    spark, tmp_path, out_dir
):
    feeds = {
        "inbox/infections.txt": small_country.CASES_CSV,
        "elsewhere/week 9/export": small_country.DEATHS_CSV,
    }
    data_dir = _write(
        tmp_path / "in", GEOGRAPHY_FILES | feeds | {"inbox/deaths.csv": ""}
    )
    store = Store(spark, out_dir)
    patterns = {"cases": ["infect*.txt"], "deaths": [f"{data_dir}/elsewhere"]}
    assert_same_rows(
        jobs.files_to_warehouse(spark, data_dir, out_dir, patterns),
        small_country.EXPECTED_FACTS,
    )
    assert store.current().read("census").count() == 4

    status_by_file = {
        os.path.basename(row.file_name): row.status
        for row in jobs.landing_audit(spark, data_dir).collect()
    }
    geography_statuses = dict.fromkeys(map(os.path.basename, GEOGRAPHY_FILES), "used")
    assert status_by_file == geography_statuses | {
        "infections.txt": "unknown_kind",
        "deaths.csv": "empty",
    }
    with pytest.raises(LoadError, match="would empty cases, deaths"):
        jobs.files_to_warehouse(spark, data_dir, out_dir)
    assert store.current().number == 1
    assert jobs.files_to_warehouse(spark, data_dir, out_dir, allow_empty=True).isEmpty()
    assert store.current().read("unmatched_files").count() == 1


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    lines = "".join(
        f"{line_no},Doña,NM,35,{line_no}\r\n" if line_no % 7 else "\n"
        for line_no in range(2, 900)
    )
    data_dir = _write(
        tmp_path,
        {"inbox/confirmed_cases.csv": "\N{BYTE ORDER MARK}a,b,c,d,3/1/20\r\n" + lines},
    )
    # Lower the size limits to prevent whole-file reads and force multiple input splits.
    size_limits = {
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    configure(size_limits | {"spark.sql.files.openCostInBytes": "10"})
    actual_df = jobs.scan_wide_series(spark, data_dir).select(
        "line_no", "countyname", "headings", "totals"
    )
    assert_same_rows(
        actual_df,
        [
            (line_no, "Doña", ["3/1/20"], [line_no])
            for line_no in range(2, 900)
            if line_no % 7
        ],
    )


def test_collected_sources_are_deduplicated_and_loadable(
    spark, tmp_path, out_dir, caplog
):
    collected_dir = str(tmp_path / "collected")

    def collect_sources(mtime, files):
        data_dir = _write(tmp_path, files)
        for name in files:
            os.utime(tmp_path / name, (mtime, mtime))
        rows = jobs.collect_named_sources(spark, data_dir, collected_dir).collect()
        stored_count = (
            Store(spark, collected_dir).current().read("landed_files").count()
        )
        return {os.path.basename(row.file_name): row.outcome for row in rows}[
            "us_confirmed.csv"
        ], stored_count

    assert collect_sources(
        1,
        GEOGRAPHY_FILES
        | {"inbox/us_confirmed.csv": small_country.DEATHS_CSV, "inbox/notes": "x"},
    ) == ("new", 4)
    assert "no file of these kinds: deaths" in caplog.text
    assert collect_sources(2, {"inbox/us_confirmed.csv": small_country.DEATHS_CSV}) == (
        "unchanged",
        4,
    )
    feeds = {
        "inbox/us_confirmed.csv": small_country.CASES_CSV,
        "inbox/us_deaths.csv": small_country.DEATHS_CSV,
    }
    assert collect_sources(3, feeds) == collect_sources(3, feeds) == ("changed", 6)
    facts_df = jobs.files_to_warehouse(
        spark, str(tmp_path / "none"), out_dir, collected_dir=collected_dir
    )
    assert_same_rows(facts_df, small_country.EXPECTED_FACTS)
