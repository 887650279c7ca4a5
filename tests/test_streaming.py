"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import jobs
from tallyhouse.sources import months
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming import files as file_streams
from tests import awkward
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    create_input_table,
    collect_rows,
)

DAY = date(2021, 1, 4)


def write_input_files(data_dir, table_name, *batches):
    """Append each batch of rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        pq.write_table(
            create_input_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


def make_shuffled_records():
    """Return shuffled records with timestamp ties, nulls and duplicates. Keys are few, so most are corrections."""
    rng = random.Random(6)
    records = [
        (
            record_id,
            datetime(2021, 2, 1) + timedelta(rng.choice([0, 0, 3, 40])),
            *rng.choice(
                [("24", "24033"), ("24", "24510"), ("22", "00000"), (None, "24033")]
            ),
            rng.choice([date(2021, 1, 30), date(2021, 1, 31), date(2021, 2, 1), None]),
            rng.choice([-1, 0, 2, 5, 9, None]),
            rng.choice("cccddr"),
        )
        for record_id in range(150)
    ]
    return rng.sample(records + records[::4], k=188)


def test_stream_join_waits_for_both_measures_and_writes_only_changes(
    spark, tmp_path, out_dir
):
    def make_batch(record_id, received_day, quantity, type_code):
        return [
            (
                record_id,
                datetime(2021, 1, received_day),
                "24",
                "24033",
                DAY,
                quantity,
                type_code,
            )
        ]

    write_input_files(tmp_path, "staged_daily", make_batch(1, 6, 5, "c"))
    assert jobs.stream_align_measures(spark, str(tmp_path), out_dir).isEmpty()
    for batch in (
        make_batch(2, 9, 1, "d"),
        make_batch(3, 5, 4, "c"),
        make_batch(4, 20, 8, "c"),
    ):
        write_input_files(tmp_path, "staged_daily", batch)
        jobs.stream_align_measures(spark, str(tmp_path), out_dir)
    changes_df = (
        Store(spark, out_dir)
        .current()
        .read("pair_changes")
        .select("release_no", "cases", "deaths", "paired_at")
    )
    assert_same_rows(
        changes_df, [(2, 5, 1, datetime(2021, 1, 9)), (4, 8, 1, datetime(2021, 1, 9))]
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_state_totals", "staged_daily"), ("stream_staged_ingest", "staged_lines")],
)
def test_stream_can_start_with_empty_source(spark, tmp_path, out_dir, name, table):
    job = getattr(jobs, name)
    rows = awkward.ROWS_BY_TABLE[table]
    write_input_files(tmp_path, table)
    assert job(spark, str(tmp_path), out_dir).isEmpty()
    write_input_files(tmp_path, table, rows[::2])
    job(spark, str(tmp_path), out_dir)
    write_input_files(tmp_path, table, rows[1::2])
    assert_same_rows(
        job(spark, str(tmp_path), out_dir),
        run_reference_query(connect_duckdb(tmp_path), name),
    )


def test_rejected_lines_keep_their_text_and_reason(spark, tmp_path, out_dir):
    write_input_files(
        tmp_path, "staged_lines", [(1, "a.csv", "daily", 2, "24,24033,soon,1,c")]
    )
    jobs.stream_staged_ingest(spark, str(tmp_path), out_dir)
    rejected_df = spark.read.parquet(f"{out_dir}/routed_lines").filter(
        "route = 'rejected'"
    )
    assert collect_rows(rejected_df.select("line_text", "reason")) == [
        ("24,24033,soon,1,c", "date")
    ]


def test_landed_file_replaces_only_older_versions_with_same_name(
    spark, tmp_path, out_dir
):
    def make_file(landing_id, file_name, landed_day, date_header="1/4/21"):
        content = (
            f"a,b,c,d,{date_header}\n1001,Elm,AL,1,{landing_id}\n".encode()
            if date_header
            else b""
        )
        return landing_id, file_name, "cases", datetime(2021, 2, landed_day), content

    def ingest(*landed_files):
        write_input_files(tmp_path, "landed_files", landed_files)
        totals_df = jobs.stream_landed_feeds(spark, str(tmp_path), out_dir)
        return sorted(collect_rows(totals_df.select("file_name", "quantity_total")))

    assert ingest(make_file(1, "a", 5), make_file(2, "b", 5), make_file(3, "c", 5)) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    newer_file = make_file(4, "a", 6)
    older_file = make_file(5, "b", 4)
    empty_file = make_file(6, "c", 6, None)
    assert ingest(newer_file, older_file, empty_file) == [("a", 4), ("b", 2), ("c", 3)]
    assert ingest(make_file(4, "a", 6), make_file(7, "b", 7, "Latest")) == [
        ("a", 4),
        ("c", 3),
    ]
    assert collect_rows(Store(spark, out_dir).current().read("refused_files")) == [
        (7, "cases", ["Latest"])
    ]


def test_landed_feeds_recover_from_mid_batch_failure_and_redelivery_preserves_base_layer(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_file(landing_id, file_name, num_rows):
        content = "a,b,c,d,1/4/21\n" + "".join(
            f"{county},Elm,AL,1,{county}\n" for county in range(num_rows)
        )
        return (
            landing_id,
            file_name,
            "cases",
            datetime(2021, 2, landing_id),
            content.encode(),
        )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(months, "MAX_LAYERS", 3)
    write_input_files(
        tmp_path,
        "landed_files",
        [make_file(1, "large", 5000), make_file(2, "small", 1)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Draft, "report", raise_interrupted)
        jobs.stream_landed_feeds(spark, str(tmp_path), out_dir)
    jobs.stream_landed_feeds(spark, str(tmp_path), out_dir)
    (base_dir,) = Store(spark, out_dir).current().folders("landed_rows")
    write_input_files(
        tmp_path, "landed_files", *([make_file(i, "small", i)] for i in (3, 4, 5))
    )
    totals_df = jobs.stream_landed_feeds(spark, str(tmp_path), out_dir, batch_bytes=1)
    assert dict(collect_rows(totals_df.select("file_name", "row_count"))) == {
        "large": 5000,
        "small": 5,
    }
    release = Store(spark, out_dir).current()
    assert release.folders("landed_rows")[0] == base_dir
    assert (
        len(release.folders("landed_rows")) == 3
        and len(release.folders("refused_files")) <= 3
    )


def test_staged_ingest_recovers_from_mid_batch_failure(
    spark, tmp_path, out_dir, monkeypatch
):
    lines = [
        (i, "a.csv", "daily", i, f"24,24033,2021-01-04,{i},c") for i in range(1, 60)
    ]
    write_input_files(tmp_path, "staged_lines", lines[:20], lines[20:40], lines[40:])
    real_route = file_streams.route_lines
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        error_expr = "IF(line_id = 50, raise_error('stopped'), line_id) AS line_id"
        patch.setattr(
            file_streams,
            "route_lines",
            lambda df: real_route(df).selectExpr(error_expr, "* EXCEPT (line_id)"),
        )
        jobs.stream_staged_ingest(spark, str(tmp_path), out_dir)
    recovered_df = jobs.stream_staged_ingest(spark, str(tmp_path), out_dir)
    assert_same_rows(
        recovered_df, [(i, "cases", "24", "24033", DAY, i) for i in range(2, 60)]
    )
