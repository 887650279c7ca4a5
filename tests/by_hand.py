"""Pure-Python reference parsers that read landed files one at a time, used to verify the ingestion jobs."""

import csv
import io
import re
import zipfile
from datetime import date
from xml.dom import minidom


def parse_csv(content, encoding):
    """Return the header cells and a (line number, cells) pair for each non-empty data line."""
    lines = re.split(r"\r?\n", (content or b"").decode(encoding, errors="replace"))
    header, *body = [next(csv.reader([line])) for line in lines]
    return header, [(line_no, cells) for line_no, cells in enumerate(body, 2) if cells]


def parse_integer(text, pattern=r"[+-]?[0-9]+"):
    return int(text.partition(".")[0]) if re.fullmatch(pattern, text or "") else None


def parse_population_lines(landed_files):
    for landing_id, _, kind, _, content in landed_files:
        if kind == "population":
            header, lines = parse_csv(content, "latin-1")
            for line_no, cells in lines:
                row = {
                    column_name.upper(): cell or None
                    for column_name, cell in zip(header, cells)
                }
                texts = [
                    row.get(name)
                    for name in (
                        "SUMLEV",
                        "REGION",
                        "DIVISION",
                        "STATE",
                        "COUNTY",
                        "CTYNAME",
                    )
                ]
                populations = [
                    parse_integer(row.get(name))
                    for name in ("CENSUS2010POP", "POPESTIMATE2019")
                ]
                yield landing_id, line_no, *texts, *populations


def parse_wide_lines(landed_files):
    for landing_id, _, kind, _, content in landed_files:
        if kind in ("cases", "deaths"):
            header, lines = parse_csv(content, "utf-8-sig")
            for line_no, cells in lines:
                county, name, postal, state, *counts = cells + [""] * (len(header) + 4)
                totals = [
                    parse_integer(count, r"[+-]?[0-9]+(\.0*)?")
                    for count in counts[: len(header[4:])]
                ]
                id_fields = [
                    county.rjust(5, "0"),
                    name or None,
                    postal or None,
                    state.rjust(2, "0"),
                ]
                yield landing_id, line_no, *id_fields, header[4:], totals


def parse_header_date(column_name):
    try:
        if match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d\d|\d{4})", column_name):
            return date(int(("20" + match[3])[-4:]), int(match[1]), int(match[2]))
        return (
            date(*map(int, column_name.split("-")))
            if re.fullmatch(r"\d{4}-\d\d?-\d\d?", column_name)
            else None
        )
    except ValueError:
        return None


def current(landed_files):
    """Return the latest non-empty landed file for each file name."""
    sorted_files = sorted(
        (file for file in landed_files if file[4]), key=lambda file: (file[3], file[0])
    )
    return sorted({file[1]: file for file in sorted_files}.values())


def compute_daily_rows(landed_files):
    """Yield daily increments from the latest cumulative files, ordered by landing ID, line and column."""
    for file in current(landed_files):
        lines = list(parse_wide_lines([file]))
        populated_indices = sorted(
            {
                i
                for *_, totals in lines
                for i, total in enumerate(totals)
                if total is not None
            }
        )
        dates = [parse_header_date(lines[0][6][i]) for i in populated_indices]
        for landing_id, _, county, name, postal, state, _, totals in lines:
            selected_totals = [totals[i] for i in populated_indices]
            if None not in (name, postal, *selected_totals, *dates):
                for day, total, previous_total in zip(
                    dates, selected_totals, [0, *selected_totals]
                ):
                    yield landing_id, state, county, day, total - previous_total, file[
                        2
                    ][0]


def read_first_sheet(content):
    """Return the first sheet's cell text by row number and column letter, or None if the file is not a valid ZIP."""

    def read_elements(member, tag):
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    has_strings = "sharedStrings.xml" in targets.values()
    shared_strings = (
        [get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")]
        if has_strings
        else []
    )
    rows = {}
    for cell in read_elements(
        "xl/"
        + targets[read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "c",
    ):
        column, row_no = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        value = get_text(cell, "v") + get_text(cell, "t")
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        rows.setdefault(int(row_no), {})[column] = value or None
    return rows


def parse_workbook_rows(landed_files):
    sheet_layouts = {"state_workbook": (7, "AB-C-D"), "area_workbook": (6, "--ABCG")}
    for landing_id, _, kind, _, content in landed_files:
        if kind in sheet_layouts:
            first_row, columns = sheet_layouts[kind]
            for row_no, cells in sorted((read_first_sheet(content) or {}).items()):
                if row_no >= first_row and any(
                    values := [cells.get(column) for column in columns]
                ):
                    yield landing_id, row_no, *values
