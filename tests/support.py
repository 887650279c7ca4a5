"""Helpers for building test inputs and comparing results."""

import csv
import io
import math
import zipfile
from datetime import date, datetime, time, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.definitions import build_definition_sql
from tallyhouse.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def _create_arrow_table(schema_ddl, rows):
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in map(str.split, schema_ddl.split(", "))
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    return spark.createDataFrame(_create_arrow_table(schema_ddl, rows), schema_ddl)


def create_input_table(name, rows):
    """Create an Arrow table from tuples using the named input table's schema."""
    return _create_arrow_table(SCHEMAS[name], rows)


def write_tables(data_dir, **tables):
    """Write lists of tuples to a data directory as Parquet tables, skipping tables passed as None."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        if rows is not None:
            pq.write_table(create_input_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_table(data_dir, name):
    """Read an input table from a data directory as a list of tuples."""
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=create_input_table(name, []).column_names
    )
    return list(zip(*table.to_pydict().values()))


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view per input table. Missing tables get empty views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        else:
            connection.register(name, create_input_table(name, []))
    return connection


def run_reference_query(connection, name):
    return connection.execute(build_definition_sql(name)).fetchall()


def collect_rows(df):
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order but counting duplicates. Only floats are compared with a tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _sort_key(row):
    return repr([value for value in row if type(value) is not float]), [
        value for value in row if type(value) is float
    ]


def _values_match(found, wanted):
    if type(found) is float and type(wanted) is float:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def daily_records(quantities_by_county, start_date=date(2021, 1, 4), type_code="c"):
    """Build staged records from daily quantities per county, each received the next morning. None skips a day."""
    daily_counts = [
        (county, start_date + timedelta(offset), int(quantity))
        for county, quantities in quantities_by_county.items()
        for offset, quantity in enumerate(quantities)
        if quantity is not None
    ]
    return [
        (
            record_id,
            datetime.combine(day + timedelta(1), time(6)),
            county[:2],
            county,
            day,
            quantity,
            type_code,
        )
        for record_id, (county, day, quantity) in enumerate(daily_counts)
    ]


def build_workbook(rows, first_row, sheet_xml=""):
    """Return .xlsx bytes whose first sheet contains ``rows`` starting at ``first_row``, followed by ``sheet_xml``.

    The first sheet is stored as sheet2.xml. Rows alternate between shared and inline strings.
    """
    schema_base_url = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{schema_base_url}/spreadsheetml/2006/main"'
    rels_ns = f"{schema_base_url}/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(address, value, inline):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{letter}{row_number}", value, row_number % 2)
            for letter, value in zip("ABCDEFGH", values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    numbered_rows = [
        (1, ["Listing"]),
        (first_row - 1, ["Heading"] * 7),
        *enumerate(rows, first_row),
    ]
    sheet_data = (
        "".join(render_row(row_number, values) for row_number, values in numbered_rows)
        + sheet_xml
    )
    members = {
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{render_row(9, [1, 2, 3])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Codes" sheetId="2" r:id="b"/><sheet name="About" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{schema_base_url}/package/2006/relationships">'
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def get_dataset_path(release, name):
    """Return the local path of a dataset, which must have exactly one directory."""
    (uri,) = release.folders(name)
    return Path(uri.removeprefix("file:"))


def read_csv_lines(directory):
    """Return the header shared by all CSV files under a directory and their data rows in order."""
    file_contents = [
        path.read_text(encoding="utf-8") for path in sorted(directory.rglob("*.csv"))
    ]
    parsed_files = [list(csv.reader(text.splitlines())) for text in file_contents]
    (header,) = {",".join(rows[0]) for rows in parsed_files}
    return header, [row for rows in parsed_files for row in rows[1:]]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
