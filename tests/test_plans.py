"""Test the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from tallyhouse import jobs
from tallyhouse.execution import materialize
from tallyhouse.model import CASES
from tallyhouse.operators import wide
from tallyhouse.operators.feed import Feed
from tallyhouse.operators.integrity import key_profile, with_table_name
from tallyhouse.sources import csv_files
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import Store
from tests import small_country
from tests.support import (
    assert_same_rows,
    daily_records,
    get_dataset_path,
    get_physical_plan,
    collect_rows,
)


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_physical_plan(df)))


@pytest.fixture
def sample(test_data):
    return str(test_data / "sf0.001")


def test_prepare_daily_does_not_shuffle_with_enough_input_splits(
    spark, sample, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(
                10_000 // spark.sparkContext.defaultParallelism
            )
        }
    )
    assert count_shuffles(jobs.prepare_daily(spark, sample)) == 0


@pytest.mark.parametrize("name", ["scan_staged_daily", "scan_staged_dimensions"])
def test_staging_scans_do_not_shuffle(spark, sample, name):
    assert count_shuffles(getattr(jobs, name)(spark, sample)) == 0


@pytest.mark.parametrize("name", ["scan_population_csv", "scan_wide_series"])
def test_csv_lines_are_repartitioned_without_shuffling_header(
    spark, sample, name, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        csv_files,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert count_shuffles(getattr(jobs, name)(spark, sample)) == 0
    (lines_df,) = materialized_dfs
    assert count_shuffles(lines_df) == 1
    shuffle_plan = re.search(
        r"hashpartitioning\(landing_id#\w+, line_no.*",
        get_physical_plan(lines_df),
        re.DOTALL,
    )[0]
    assert not re.search("headings|offsets|fields", shuffle_plan)


def test_latest_feed_release_filter_is_pushed_down(
    spark, sample, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    original_filled_cells = wide.filled_cells
    captured_dfs = []
    monkeypatch.setattr(
        wide,
        "filled_cells",
        lambda df: captured_dfs.append(df) or original_filled_cells(df),
    )
    feed = Feed.newest(
        read_input(spark, sample, "feed_files"), read_input(spark, sample, "feed_rows")
    )
    for lines_df in (*captured_dfs, feed.lines):
        assert re.search(
            r"PushedFilters: .*In\(file_id, \[\d+,\d+\]\)", get_physical_plan(lines_df)
        )
        assert lines_df.select("file_id").distinct().count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "running_totals",
        "rolling_average",
        "spread_backlogs",
        "reproduction_number",
        "county_milestones",
    ],
)
def test_records_are_partially_aggregated_before_county_shuffle(spark, sample, name):
    result = getattr(jobs, name)(spark, sample)
    assert count_shuffles(result) == 2
    assert re.search(
        r"HashAggregate.*partial_max_by",
        get_physical_plan(result).rpartition("Exchange ")[2],
    )


def test_load_reconciliation_uses_hash_aggregation(spark, sample):
    assert re.search(
        r" HashAggregate.*partial_max_by\(quantity",
        get_physical_plan(jobs.load_reconciliation(spark, sample)),
    )


def test_measure_filter_is_pushed_down(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(
        r"PushedFilters: .*EqualTo\(type_code,c\)",
        get_physical_plan(jobs.weekly_growth(spark, sample)),
    )


def test_weekly_hotspots_applies_partial_top_k_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(jobs.weekly_hotspots(spark, sample)),
    )


def test_stored_facts_need_no_shuffle_regardless_of_load_join_strategy(
    spark, tmp_path, out_dir, configure
):
    series = {"24033": list(range(40)), "99001": [1]}
    records = daily_records(series) + daily_records(series, type_code="d")
    data_dir = small_country.write_input_tables(tmp_path, staged_daily=records)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_without_broadcast = collect_rows(jobs.fact_view(spark, data_dir, out_dir))
    release = Store(spark, out_dir).current()
    assert len(rows_without_broadcast) == 40
    assert len(list(get_dataset_path(release, "cases").glob("*.parquet"))) <= 8

    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert count_shuffles(spark.table("county_facts")) == 0
    assert (
        count_shuffles(
            key_profile(with_table_name(release.read("cases"), CASES), CASES)
        )
        == 0
    )
    assert_same_rows(spark.table("county_facts"), rows_without_broadcast)
