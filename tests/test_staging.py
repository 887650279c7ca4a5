"""Tests for preparation job output and for reading staging files."""

from datetime import date, datetime

import pytest

from tallyhouse import jobs
from tallyhouse.operators.feed import unpivot_to_daily
from tallyhouse.plans.prepare.geography import UnknownStateError
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import Store
from tests import small_country
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    get_dataset_path,
    collect_rows,
    write_tables,
)

PUBLISHED_AT = datetime(2020, 4, 1)


def test_county_names_round_trip_and_rerun_overwrites_staging_file(
    spark, tmp_path, out_dir
):
    jobs.prepare_counties(
        spark, small_country.write_input_tables(tmp_path / "old"), out_dir
    )
    areas = [
        (2, 50, "1", "1", 'Doña "Ana", Upper County'),
        (1, 50, "1", "1", "a\\b"),
        (3, 50, "1", "2", None),
    ]
    jobs.prepare_counties(
        spark, write_tables(tmp_path / "new", area_geocodes=areas), out_dir
    )
    release = Store(spark, out_dir).current()
    assert read_csv_lines(get_dataset_path(release, "stg_counties")) == (
        "statefips,countyfips,countyname",
        [
            ["01", "01001", "A\\B"],
            ["01", "01001", 'Doña "Ana", Upper'],
            ["01", "01002", ""],
        ],
    )
    assert_same_rows(
        release.read("county_lookup"), [("01001", 'Doña "Ana", Upper'), ("01002", None)]
    )


def test_unknown_state_is_reported_and_fails_in_strict_mode(spark, tmp_path, out_dir):
    data_dir = small_country.write_input_tables(
        tmp_path / "in", states=[(4, 9, "60", "Atlantis")]
    )
    with pytest.raises(UnknownStateError):
        jobs.prepare_hierarchy(spark, data_dir, out_dir, strict=True)
    assert Store(spark, out_dir).current().number == 0

    assert jobs.prepare_hierarchy(spark, data_dir, out_dir).count() == 4
    release = Store(spark, out_dir).current()
    assert collect_rows(release.read("unknown_states").select("statename")) == [
        ("Atlantis",)
    ]
    assert dict(collect_rows(release.read("state_lookup"))) == {
        "11": "DC",
        "24": "MD",
        "22": "LA",
        "35": "NM",
    }


def test_feed_files_are_staged_separately_and_invalid_files_are_reported(
    spark, tmp_path, out_dir
):
    file_specs = [
        ("cases", "3/2/20"),
        ("deaths", "3/2/20"),
        ("cases", "Latest"),
        ("tests", "3/2/20"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        feed_files=[
            (i, label, PUBLISHED_AT, ["3/1/20", header])
            for i, (label, header) in enumerate(file_specs)
        ],
        feed_rows=[(i, i, "1001", "Elm", "AL", "1", [4, 3]) for i in range(4)],
    )
    jobs.prepare_daily(spark, data_dir, out_dir)
    release = Store(spark, out_dir).current()
    daily_dir = get_dataset_path(release, "stg_daily")
    _, deaths_dir = sorted(daily_dir.glob("release=*"))
    assert read_csv_lines(deaths_dir) == (
        "statefips,countyfips,reportdate,quantity,type",
        [
            ["01", "01001", "2020-03-01", "4", "d"],
            ["01", "01001", "2020-03-02", "-1", "d"],
        ],
    )
    assert collect_rows(release.read("refused_files")) == [(2, "cases", ["Latest"])]
    assert collect_rows(release.read("unknown_labels")) == [(3, "tests")]


@pytest.mark.parametrize("split_bytes", ["128m", "200"])
def test_refresh_from_staging_keeps_last_line_of_latest_file(
    spark, tmp_path, out_dir, configure, split_bytes
):
    publish_times = {
        11: PUBLISHED_AT,
        9: datetime(2020, 5, 1),
        10: datetime(2020, 5, 1),
    }
    row_ids = [100 * file_id + i for file_id in publish_times for i in range(40)]
    feed_rows = [
        (row_id, row_id // 100, "24033", "PG", "MD", "24", [1, row_id])
        for row_id in row_ids
    ]
    feed_files = [
        (file_id, "cases", timestamp, ["3/1/20", "3/1/20"])
        for file_id, timestamp in publish_times.items()
    ]
    data_dir = small_country.write_input_tables(
        tmp_path / "in", feed_files=feed_files, feed_rows=feed_rows[::-1]
    )
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    jobs.prepare_daily(spark, data_dir, out_dir)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    for prepare_job in (jobs.prepare_hierarchy, jobs.prepare_counties):
        prepare_job(spark, data_dir, out_dir)
    _, staged_lines = read_csv_lines(
        get_dataset_path(Store(spark, out_dir).current(), "stg_daily")
    )
    assert [int(line[3]) + 1 for line in staged_lines[1::2]] == row_ids
    jobs.refresh_from_staging(spark, data_dir, out_dir, staging_dir=out_dir)
    assert collect_rows(
        Store(spark, out_dir).current().read("cases").select("quantity")
    ) == [(1038,)]


def test_unpivot_converts_date_columns_to_daily_rows(spark, tmp_path):
    (tmp_path / "cases.csv").write_text(small_country.CASES_CSV, encoding="utf-8")
    wide_df = spark.read.csv(str(tmp_path / "cases.csv"), header=True)
    quantities = {
        ("24", "00000"): [1, 0, 1],
        ("24", "24033"): [2, 3, -1],
        ("24", "24510"): [0, 0, 7],
        ("35", "35013"): [0, 1, 0],
    }
    expected = [
        (*county_key, date(2020, 3, day), quantity, "d")
        for county_key, values in quantities.items()
        for day, quantity in zip((1, 2, 4), values)
    ]
    assert_same_rows(unpivot_to_daily(wide_df, "deaths"), expected)
    with pytest.raises(ValueError, match="unknown label"):
        unpivot_to_daily(wide_df, "tests")
    with pytest.raises(ValueError, match="Latest"):
        unpivot_to_daily(wide_df.withColumnRenamed("3/4/20", "Latest"))


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "100",
        }
    )
    line_counts = {
        "counties/a.csv": 3,
        "daily/cases/a.csv": 900,
        "daily/deaths.csv": 200,
    }
    expected = []
    for name, line_count in line_counts.items():
        path = tmp_path / "staging" / name
        lines = ["" if i % 9 == 0 else f"line {i}" for i in range(line_count)]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\r\n" for line in lines).encode())
        expected += [
            (f"file:{path}", name.split("/")[0], line_no, line)
            for line_no, line in enumerate(lines, 1)
        ]
    lines = read_input(spark, str(tmp_path), "staged_lines")
    assert_same_rows(
        lines, [(line_id, *line) for line_id, line in enumerate(expected, 1)]
    )


def test_malformed_lines_are_quarantined_by_layout_and_logged(spark, tmp_path, out_dir):
    # The last five lines are malformed on purpose.
    reject_reasons = {
        "24,24033,2020-03-01,2,c": None,
        '"24","24033",2020-03-02,-1,d': None,
        "24,24033,2020-03-03": None,
        '" 4",24033,2020-03-04,1,c,surplus': None,
        '24,"24033': "quote",
        ",,,,": "all_null",
        "024,24033,2020-02-30,1,c": "width",
        "24,24033,2020-02-30,x,c": "date",
        "24,24033,2020-03-05,1.0,c": "number",
    }
    (tmp_path / "staging" / "daily").mkdir(parents=True)
    (tmp_path / "staging" / "daily" / "cases.csv").write_text(
        "\n".join(["header", *reject_reasons])
    )
    rejected_df = jobs.quarantine_rejects(spark, str(tmp_path), out_dir).select(
        "line_text", "reason"
    )
    assert dict(collect_rows(rejected_df)) == {
        line: reason for line, reason in reject_reasons.items() if reason
    }
    assert collect_rows(
        jobs.scan_audit(spark, str(tmp_path), out_dir).drop("file_name")
    ) == [("daily", 1, 9, 4, 5, 1)]
    assert (
        Store(spark, out_dir).current().read("rejected_lines", ["daily"]).count() == 5
    )
