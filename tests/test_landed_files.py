"""Test the jobs that read whole landed files against the Python reference parsers."""

from collections import defaultdict
from datetime import datetime

import pytest

from tallyhouse import jobs
from tallyhouse.model import WAREHOUSE
from tallyhouse.sources.store import Store
from tests import awkward, by_hand
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    read_table,
    collect_rows,
    build_workbook,
    write_tables,
)

LANDED_AT = datetime(2021, 9, 1)


@pytest.fixture(scope="module")
def landed(data_dir):
    return read_table(data_dir, "landed_files")


def test_scan_workbooks_matches_reference(spark, data_dir, landed):
    assert_same_rows(
        jobs.scan_workbooks(spark, data_dir), by_hand.parse_workbook_rows(landed)
    )


def test_scan_population_csv_matches_reference(spark, data_dir, landed):
    assert_same_rows(
        jobs.scan_population_csv(spark, data_dir),
        by_hand.parse_population_lines(landed),
    )


def test_scan_wide_series_matches_reference(spark, data_dir, landed):
    assert_same_rows(
        jobs.scan_wide_series(spark, data_dir), by_hand.parse_wide_lines(landed)
    )


def test_prepare_measures_matches_reference(spark, data_dir, landed):
    assert_same_rows(
        jobs.prepare_measures(spark, data_dir), by_hand.compute_daily_rows(landed)
    )


def test_stream_landed_feeds_matches_reference(spark, data_dir, landed):
    file_names = {landing[0]: landing[1] for landing in landed}
    quantities = defaultdict(list)
    for landing_id, _, _, day, quantity, type_code in by_hand.compute_daily_rows(
        landed
    ):
        quantities[file_names[landing_id], type_code, day, landing_id].append(quantity)
    expected = [(*key, len(values), sum(values)) for key, values in quantities.items()]
    assert_same_rows(jobs.stream_landed_feeds(spark, data_dir), expected)


def test_files_to_warehouse_matches_reference_query_on_parsed_rows(
    spark, data_dir, landed, tmp_path, out_dir
):
    readable_files = by_hand.current(
        landing
        for landing in landed
        if "workbook" not in landing[2]
        or by_hand.read_first_sheet(landing[4]) is not None
    )

    def enumerate_sheet_rows(file_kind):
        return enumerate(
            row[2:]
            for row in by_hand.parse_workbook_rows(
                landing for landing in readable_files if landing[2] == file_kind
            )
        )

    tables_dir = write_tables(
        tmp_path / "tables",
        state_geocodes=[
            (
                row_id,
                by_hand.parse_integer(region),
                by_hand.parse_integer(division),
                state,
                name,
            )
            for row_id, (region, division, _, state, _, name) in enumerate_sheet_rows(
                "state_workbook"
            )
        ],
        area_geocodes=[
            (row_id, by_hand.parse_integer(level), state, county, name)
            for row_id, (_, _, level, state, county, name) in enumerate_sheet_rows(
                "area_workbook"
            )
        ],
        staged_daily=[
            (record_id, LANDED_AT, *row[1:])
            for record_id, row in enumerate(by_hand.compute_daily_rows(readable_files))
        ],
        state_postal_codes=read_table(data_dir, "state_postal_codes"),
        revised_geocodes=[],
        feed_rows=[],
    )
    expected = run_reference_query(connect_duckdb(tables_dir), "fact_view")
    assert_same_rows(jobs.files_to_warehouse(spark, data_dir, out_dir), expected)
    assert set(WAREHOUSE) <= set(Store(spark, out_dir).current().datasets)


def test_parses_edge_case_cells_and_reports_corrupt_workbooks(spark, tmp_path, out_dir):
    edge_case_xml = (
        '<row r="20"><c r="A20"><v>5.0E1</v></c><c r="B20"><v>1.5</v></c><c r="C20" s="1"/>'
        '<c r="G20" t="str"><f>A1</f><v> x </v></c><c r="AA20"><v>9</v></c></row>'
        '<row><c><v>40</v></c><c t="inlineStr"><is><t>7</t><rPh><t>guide</t></rPh></is></c></row>'
        '<row r="30"><c r="D30"><v>1</v></c></row>'
    )
    # The last three files are intentionally corrupt.
    contents = [
        build_workbook([], 6, edge_case_xml),
        build_workbook([(50, 1, 1)], 6, "<row>"),
        b"not a workbook",
        None,
    ]
    landed = [
        (landing_id, f"book{landing_id}", "area_workbook", LANDED_AT, content)
        for landing_id, content in enumerate(contents)
    ]
    actual_df = jobs.scan_workbooks(
        spark, write_tables(tmp_path / "in", landed_files=landed), out_dir
    )
    assert_same_rows(
        actual_df,
        [
            (0, 20, None, None, "50", "1.5", None, " x "),
            (0, 21, None, None, "40", "7", None, None),
        ],
    )
    unreadable_files = collect_rows(
        Store(spark, out_dir).current().read("unreadable_files")
    )
    assert sorted(name for _, name, _ in unreadable_files) == [
        "book1",
        "book2",
        "book3",
    ]


def test_landing_audit_reports_status_for_every_file(spark, tmp_path):
    audit_df = jobs.landing_audit(
        spark,
        write_tables(tmp_path, landed_files=awkward.ROWS_BY_TABLE["landed_files"]),
    )
    assert collect_rows(
        audit_df.orderBy("landing_id").select("file_name", "status")
    ) == [
        ("odd/states", "used"),
        ("odd/areas", "used"),
        ("odd/areas", "unreadable"),
        ("odd/cases", "used"),
        ("odd/cases", "replaced"),
        ("odd/cases", "empty"),
        ("odd/deaths", "used"),
        ("odd/cut", "used"),
        ("odd/refused", "refused"),
        ("odd/short", "used"),
        ("odd/retyped", "replaced"),
        ("odd/retyped", "unknown_kind"),
        ("odd/people", "used"),
    ]
