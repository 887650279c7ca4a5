"""Task sizes and shuffle volumes stay bounded as the daily records grow. All records are synthetic."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import execution, jobs
from tallyhouse.model import LAYOUTS
from tallyhouse.plans.analytics import basis
from tallyhouse.plans.load import strict
from tallyhouse.plans.maintain import daily
from tallyhouse.plans.prepare import feeds
from tallyhouse.plans.quality import records as record_checks
from tallyhouse.sources import measures, months
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming import records as record_streams
from tests import small_country
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    daily_records,
    connect_duckdb,
    run_reference_query,
    create_input_table,
    get_dataset_path,
)
from tests.test_plans import count_shuffles
from tests.test_store import COUNTS_TABLE

PARTITION_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.shuffle.partitions",
)
SPLIT_ROWS, SPLITS_PER_CORE = 120, 4


@pytest.fixture
def dense_dir(spark, tmp_path, monkeypatch):
    """Yield a data directory whose daily records span several input splits per core."""
    num_splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    series = {
        f"{24033 + county}": [day % 3 * day for day in range(30)]
        for county in range(num_splits * SPLIT_ROWS // 30)
    }
    data_dir = small_country.write_input_tables(tmp_path)
    path = tmp_path / "staged_daily.parquet"
    pq.write_table(
        create_input_table("staged_daily", daily_records(series, date(2021, 1, 15))),
        path,
        SPLIT_ROWS // 4,
    )
    monkeypatch.setattr(
        execution, "DENSE_SPLIT_BYTES", path.stat().st_size // num_splits, raising=False
    )
    original_conf = {key: spark.conf.get(key, None) for key in PARTITION_CONF_KEYS}
    yield data_dir
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def run_in_small_tasks(spark, dense_dir, monkeypatch):
    """Return a job runner that asserts no input partition of a given step exceeds three splits' worth of rows."""

    def run_job(job_name, module, step_name, **options):
        max_partition_rows = []
        original_step = getattr(module, step_name)

        def step_spy(*args):
            df = next(arg for arg in args if isinstance(arg, DataFrame))
            if "received_at" in df.columns:
                max_partition_rows.append(
                    df.groupBy(F.spark_partition_id())
                    .count()
                    .agg(F.max("count"))
                    .first()[0]
                )
            return original_step(*args)

        monkeypatch.setattr(module, step_name, step_spy)
        result_df = getattr(jobs, job_name)(spark, dense_dir, **options)
        assert max(max_partition_rows) <= 3 * SPLIT_ROWS
        assert (
            execution.get_shuffle_partitions(spark)
            >= SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return result_df, run_reference_query(connect_duckdb(dense_dir), job_name)

    return run_job


def test_incremental_upsert_limits_partition_size(run_in_small_tasks):
    assert_same_rows(
        *run_in_small_tasks("incremental_fact_upsert", daily, "usable_records")
    )


def test_partition_tuning_skips_small_inputs_and_preserves_finer_settings(
    spark, dense_dir
):
    original_conf = [spark.conf.get(key, None) for key in PARTITION_CONF_KEYS]
    execution.tune_partition_sizes(spark, execution.DENSE_SPLIT_BYTES)
    assert [spark.conf.get(key, None) for key in PARTITION_CONF_KEYS] == original_conf
    finer_conf = dict(zip(PARTITION_CONF_KEYS, ("1KB", "512", "100000")))
    for key, value in finer_conf.items():
        spark.conf.set(key, value)
    execution.tune_partition_sizes(spark, 1000 * execution.DENSE_SPLIT_BYTES)
    assert {key: spark.conf.get(key) for key in PARTITION_CONF_KEYS} == finer_conf


def test_sparse_upsert_does_not_shuffle_target_table(
    spark, out_dir, monkeypatch, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(months, "LIGHT_PARTS_BYTES", 0)
    monkeypatch.setattr(months, "materialize", lambda df: df)
    draft = Store(spark, out_dir).draft()
    date_expr = "date_add(DATE'2021-01-01', int(id % 50)) AS reportdate"
    counts_df = spark.range(50_000).selectExpr(
        date_expr, "int(id) AS serial", "string(id div 50) AS countyfips"
    )
    COUNTS_TABLE.upsert(draft, counts_df)
    before_df = COUNTS_TABLE.upsert(
        draft, counts_df.filter("serial % 101 = 0")
    ).before()
    assert sorted(row.serial for row in before_df.collect()) == list(
        range(0, 50_000, 101)
    )
    before_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 1000


def test_arrival_windows_stream_limits_partition_size(run_in_small_tasks):
    assert_same_rows(
        *run_in_small_tasks("stream_arrival_windows", record_streams, "monitor_batch")
    )


def test_staging_tasks_scale_with_row_count_and_preserve_order(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(feeds, "ROWS_PER_TASK", 100, raising=False)
    days = range(1, 21)
    counties = [f"{24000 + i}" for i in range(200)]
    data_dir = small_country.write_input_tables(
        tmp_path,
        feed_files=[
            (1, "cases", datetime(2021, 3, 1), [f"1/{day}/21" for day in days])
        ],
        feed_rows=[
            (row_id, 1, county, "Elm", "MD", "24", list(days))
            for row_id, county in enumerate(counties)
        ][::-1],
    )
    jobs.prepare_daily(spark, data_dir, out_dir)
    daily_dir = get_dataset_path(Store(spark, out_dir).current(), LAYOUTS["daily"].name)
    assert read_csv_lines(daily_dir)[1] == [
        ["24", fips, f"2021-01-{day:02d}", "1", "c"]
        for fips in counties
        for day in days
    ]
    assert (
        max(len(path.read_text().splitlines()) for path in daily_dir.rglob("*.csv"))
        <= 200
    )


def test_backfill_month_limits_partition_size(run_in_small_tasks):
    assert_same_rows(*run_in_small_tasks("backfill_month", daily, "usable_records"))


def test_large_upsert_rewrites_buckets_and_compacts_existing_patches(
    spark, tmp_path, monkeypatch
):
    patch_calls, real_patch = [], Draft.patch
    monkeypatch.setattr(
        Draft,
        "patch",
        lambda *args, **kwargs: patch_calls.append(args[1])
        or real_patch(*args, **kwargs),
    )
    draft = Store(spark, str(tmp_path)).draft()
    draft.replace(
        "counties",
        spark.range(1).selectExpr("'24' AS statefips", "'24033' AS countyfips"),
    )

    def upsert_cases(start, end, quantity):
        date_expr = "date_add(DATE'2021-01-01', int(id)) AS reportdate"
        counts_df = spark.range(start, end).selectExpr(
            date_expr, f"bigint({quantity}) AS quantity", "'c' AS type_code"
        )
        measures.upsert_measures(
            draft,
            counts_df.crossJoin(draft.read("counties")),
            datetime(2021, 7, 1),
            overrule=True,
        )

    upsert_cases(0, 20_000, "id")
    upsert_cases(0, 2, -1)
    assert draft.patches("cases") and len(patch_calls) == 2
    upsert_cases(
        1,
        30_000,
        "CASE WHEN id = 5 THEN NULL WHEN id BETWEEN 10 AND 19 THEN id ELSE -2 END",
    )
    assert not draft.patches("cases") and len(patch_calls) == 2
    quantity_counts_df = draft.read("cases").groupBy("quantity").count()
    assert_same_rows(
        quantity_counts_df,
        [(-1, 1), (-2, 29_988), *((quantity, 1) for quantity in range(10, 20))],
    )


def test_state_totals_stream_limits_partition_size(run_in_small_tasks):
    assert_same_rows(
        *run_in_small_tasks("stream_state_totals", record_streams, "total_batch")
    )


def test_load_reconciliation_limits_partition_size(run_in_small_tasks):
    assert_same_rows(
        *run_in_small_tasks("load_reconciliation", record_checks, "record_outcomes")
    )


def test_spread_backlogs_limits_partition_size(run_in_small_tasks):
    assert_same_rows(*run_in_small_tasks("spread_backlogs", basis, "current_counts"))


def test_load_error_history_key_validation_limits_partition_size(run_in_small_tasks):
    run_at = datetime(2021, 7, 1)
    history_df, expected = run_in_small_tasks(
        "load_error_history", strict, "key_profile", run_times=[run_at]
    )
    assert_same_rows(
        history_df.select("progname", "errcode", "bad_rows"),
        [row[1:4] for row in expected if row[0] == run_at],
    )


def test_strict_load_key_validation_limits_partition_size(run_in_small_tasks):
    assert_same_rows(
        *run_in_small_tasks(
            "strict_load_errors", strict, "key_profile", at=datetime(2021, 7, 1)
        )
    )
