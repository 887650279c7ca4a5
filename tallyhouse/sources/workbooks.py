"""Read geography listings from .xlsx workbooks. Spark has no .xlsx reader, so each task parses its own files."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import materialize, pickle_module_by_value, ensure_parallelism
from tallyhouse.functions.numbers import parse_integer

pickle_module_by_value(__name__)

# Per workbook kind: the first data row (after the preamble and header) and a mapping of column letters to names.
SHEET_LAYOUTS = {
    "state_workbook": (
        7,
        {"A": "region_no", "B": "division_no", "C": "state_code", "D": "area_name"},
    ),
    "area_workbook": (
        6,
        {"A": "sumlev", "B": "state_code", "C": "county_code", "G": "area_name"},
    ),
}
CELL_COLUMNS = [
    "region_no",
    "division_no",
    "sumlev",
    "state_code",
    "county_code",
    "area_name",
]
_TEXT_COLUMNS = ["file_kind", *CELL_COLUMNS, "file_name", "error"]


class ParsedWorkbooks(NamedTuple):
    """Data rows from the readable workbooks, plus the file name and error of each unreadable one."""

    rows: DataFrame
    unreadable: DataFrame


def read_workbooks(landed: DataFrame) -> ParsedWorkbooks:
    """Parse the first sheet of each landed workbook once. Corrupt files are reported without failing the job."""
    workbooks = landed.filter(F.col("file_kind").isin(*SHEET_LAYOUTS)).select(
        "landing_id", "file_name", "file_kind", "file_bytes"
    )
    schema = "landing_id bigint, row_no int, " + ", ".join(
        f"{name} string" for name in _TEXT_COLUMNS
    )
    parsed = materialize(
        ensure_parallelism(workbooks, "landing_id").mapInArrow(
            _parse_workbook_batches, schema
        )
    )
    return ParsedWorkbooks(
        parsed.filter("error IS NULL").select(
            "landing_id", "file_kind", "row_no", *CELL_COLUMNS
        ),
        parsed.filter("error IS NOT NULL").select("landing_id", "file_name", "error"),
    )


def parse_state_listing(workbook_rows: DataFrame) -> DataFrame:
    """Parse the region, division and state listings into typed rows."""
    return workbook_rows.filter("file_kind = 'state_workbook'").select(
        "landing_id",
        "row_no",
        parse_integer("region_no", "int").alias("region_no"),
        parse_integer("division_no", "int").alias("division_no"),
        F.col("state_code").alias("statefips"),
        "area_name",
    )


def parse_area_listing(workbook_rows: DataFrame) -> DataFrame:
    """Parse the area listings into typed rows."""
    summary_level = parse_integer("sumlev", "int").alias("sumlev")
    areas = workbook_rows.filter("file_kind = 'area_workbook'")
    return areas.select(
        "landing_id", "row_no", summary_level, "state_code", "county_code", "area_name"
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per workbook, buffering its rows until fully parsed. The format caps them at about a million."""
    schema = pa.schema(
        {
            "landing_id": pa.int64(),
            "row_no": pa.int32(),
            **dict.fromkeys(_TEXT_COLUMNS, pa.string()),
        }
    )
    for batch in batches:
        for workbook in batch.to_pylist():
            metadata = {
                "landing_id": workbook["landing_id"],
                "file_kind": workbook["file_kind"],
            }
            try:
                rows = [
                    metadata | row
                    for row in _iter_data_rows(
                        workbook["file_bytes"] or b"",
                        *SHEET_LAYOUTS[workbook["file_kind"]],
                    )
                ]
            except MemoryError:
                raise
            except Exception as error:
                rows = [
                    metadata
                    | {
                        "file_name": workbook["file_name"],
                        "error": f"{type(error).__name__}: {error}",
                    }
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_data_rows(
    content: bytes, first_row: int, columns: dict[str, str]
) -> Iterator[dict]:
    column_names = {_column_number(letters): name for letters, name in columns.items()}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _first_sheet_and_strings(archive)
        row_no = 0
        for row in _iter_xml_elements(archive, sheet_path, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"row number {row_no}")
            values, column_no = {}, 0
            for cell in row:
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if (
                    row_no >= first_row
                    and column_no in column_names
                    and (text := _cell_text(cell, shared_strings))
                ):
                    values[column_names[column_no]] = text
            if values:
                yield {"row_no": row_no, **values}


def _first_sheet_and_strings(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet (in tab order, not storage order) and the shared strings."""
    members_by_id, shared_strings = {}, []
    for relationship in _iter_xml_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members_by_id[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _rich_text(item) for item in _iter_xml_elements(archive, member, "si")
            ]
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    (relationship_id,) = [
        value for name, value in sheet.items() if name.endswith("}id")
    ]
    return members_by_id[relationship_id], shared_strings


def _iter_xml_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag from an XML archive member, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
    elements = [
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else [child])
    ]
    return "".join(
        element.text or "" for element in elements if element.tag.endswith("}t")
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _rich_text(child)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if (
                cell_type == "n"
                and (number := Decimal(child.text)) == number.to_integral_value()
            ):
                return str(int(number))
            return child.text
    return None
