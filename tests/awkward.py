"""Synthetic edge-case rows that are added to the sample tables for testing."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.inputs import SCHEMAS
from tests.support import daily_records, create_input_table, build_workbook

BASE_ID = 2**40


def _with_row_ids(rows):
    return [(BASE_ID + index, *row) for index, row in enumerate(rows)]


STATE_GEOCODES = [
    (70, 0, "0", " öSTER-o'land Region Region"),
    (70, 71, "", "3rd division Division"),
    (70, 71, "A1", "Ardent"),
    (70, 71, "A2", "Borrow"),
    (70, 71, "A2", "Cinder"),
    (70, 71, "A33", "Dapple"),
    (70, 71, "A4", "A state whose name is a good deal longer than fifty characters"),
    (70, 71, "A5", "ardent"),
    (70, 72, "00", "Division"),
    (70, 72, "A6", "Ember"),
    (70, 73, "00", "Second Division"),
    (70, 73, "A1", "Ardent"),
    (70, -1, "A7", "Ember"),
    (None, 71, "A8", "Ember"),
    (80, 0, None, "Nameless Region"),
]
POSTAL_CODES = [
    ("a1", "Ardent"),
    ("a2", "Borrow"),
    ("a3", "Cinder"),
    ("a4x", "Dapple"),
    ("a5", "A state whose name is a good deal longer than fifty characters"),
    ("a6", "Ember"),
]
AREAS = [
    (50, "A1", "1", "Alder County"),
    (50, "A1", "1", ""),
    (50, "A1", "2", "Parishville County"),
    (50, "A1", "3", ' mcBirch, "upper" Parish\t'),
    (50, "A1", "4", "\U0001d11e" * 100),
    (50, "A1", "5", "é" * 101),
    (50, "A1", "6", "County"),
    (50, "A1", "7777", "Wide County"),
    (50, "A1", None, "No Code County"),
    (50, "A1", " 8", "back\\slash city"),
    (50, None, None, None),
    (50, "72", "1", "Left Out Municipio"),
    (None, "A1", "9", "No Level County"),
]
REVISED_AREAS = [
    (50, "A1", "1", "ALDER Parish"),
    (50, "A1", "2", "Renamed County"),
    (50, "A1", "10", "New County"),
]
POPULATION = [
    ("050", "A1", "001", 9_000, 10_000),
    ("050", "A1", "002", 20_000, 20_000),
    ("050", "A1", "003", 5, 100_000),
    ("050", "A1", "003", None, 99_999),
    ("050", "A1", "004", 5, 7),
    ("050", "A1", "004", 5, 0),
    ("050", "A1", None, 5, 7),
    ("050", "", "", 5, 7),
    ("50", "A1", "000", 5, 7),
]
MORTALITY = [
    ("A1", "A1001", 2015, 7),
    ("A1", "A1001", 2015, 7),
    ("A1", "A1001", None, 1),
    ("A1", "A1002", 2016, None),
    ("A1", "A1003", 2016, 0),
    (None, "A1001", 2017, 9),
]

_LATE_TIMESTAMP = datetime(2020, 7, 15)
FEED_FILES = [
    (
        BASE_ID,
        "cases",
        _LATE_TIMESTAMP,
        ["3/2/20", "no date", "03/01/2020", "2020-3-3", "3/2/20", "1/1/99"],
    ),
    (BASE_ID + 1, "cases", _LATE_TIMESTAMP, ["3/1/20", "3/2/20", "3/3/20", None]),
    (BASE_ID + 2, "deaths", datetime(2020, 6, 15), ["3/1/20", "2/30/20"]),
    (
        BASE_ID + 3,
        "Cases",
        _LATE_TIMESTAMP,
        ["3/1/20", " 3/2/20", "3/3/20\n", "3/4/202", "2020-03-05 10:00", "13/1/20"],
    ),
    (BASE_ID + 4, "deaths", datetime(2020, 1, 1), []),
    (BASE_ID + 5, "deaths", datetime(2020, 1, 1), ["3/1/20"]),
    (BASE_ID + 6, "deaths", datetime(2020, 1, 1), ["3/1/20"]),
]
FEED_ROWS = [
    (BASE_ID, "A1001", "Alder", "a1", "A1", [1, None, 5, 4, 9, 9, 77]),
    (BASE_ID, "A1001", "Alder", "a1", "A1", [2, None, 6, 5, 10, 11]),
    (BASE_ID, "A1001", "Alder", "a1", "A1", [3, None, 7]),
    (BASE_ID, None, "", "", None, [0, None, 0, 0, 0, 2**53 + 1]),
    (BASE_ID, "1234567", "Alde County", None, "A1", None),
    (BASE_ID + 1, "A1001", "Alder", "a1", "A1", [9, 7, 5, None, 8]),
    (BASE_ID + 1, "", "Parishvile County", "a1", "A1", []),
    (BASE_ID + 2, "A1001", "Alder", "a1", "A1", [1, 2]),
    (BASE_ID + 3, "A1001", "Alder", "a1", "A1", [1, 2, 3, 4, 5, 6]),
    (BASE_ID + 3, "A1002", "Birch", "a1", "A1", [1, 2, None, 4, None]),
    (BASE_ID + 4, "A1001", None, "a1", "A1", [1]),
    (BASE_ID + 5, "A1001", None, None, "A1", [None]),
    (BASE_ID + 99, "A1001", None, "a1", "A1", [3, 2, 1]),
]

_MONTH_END = datetime(2021, 1, 31, 23, 59, 59, 999_999)
_DAY = date(2021, 1, 20)
_SERIES = {
    "A1001": [
        0,
        0,
        7,
        None,
        0,
        -2,
        0,
        0,
        None,
        0,
        5,
        1,
        1,
        1,
        90,
        3,
        *[None] * 20,
        40,
        0,
    ],
    "A1002": [
        0,
        0,
        14,
        None,
        0,
        -4,
        0,
        0,
        None,
        0,
        10,
        2,
        2,
        2,
        180,
        6,
        *[None] * 20,
        80,
        0,
    ],
    "A1003": [-3, -3, 0],
    "B1001": [5] * 12,
}
RECORDS = [
    *(record[1:] for record in daily_records(_SERIES, date(2020, 12, 25))),
    *(
        record[1:]
        for record in daily_records(
            {"A1001": [1, 0, 2] * 4, "B1001": [1, 2] * 5}, date(2020, 12, 25), "d"
        )
    ),
    (_MONTH_END, "A1", "A1004", _DAY, 1, "c"),
    (_MONTH_END, "A1", "A1004", _DAY, 2, "c"),
    (datetime(2021, 2, 1), "A1", "A1004", _DAY, 1, "c"),
    (datetime(2021, 2, 5), "A1", "A1004", date(2021, 2, 1), 8, "c"),
    (datetime(2021, 3, 14, 2, 30), "A1", "A1004", _DAY, 1, "d"),
    (datetime(2021, 3, 14, 3, 10), "A1", "A1004", _DAY, 3, "d"),
    (datetime(2021, 3, 15), "A1", "A1004", _DAY, None, "d"),
    (datetime(2020, 9, 30), "A1", "A1004", _DAY, 2**33, "d"),
    (_MONTH_END, "A1", "00000", _DAY, -7, "c"),
    (_MONTH_END, "A1", "00000", _DAY, 0, "d"),
    (_MONTH_END, "", "", _DAY, 4, "c"),
    (_MONTH_END, "A1", "A1001", _DAY, 4, ""),
    (_MONTH_END, None, None, None, None, None),
]

_LINES_BY_LAYOUT = {
    "daily": [
        "A1,A1001,2021-12-22,5,c",
        "A1,A1001,2021-12-22,+7,c,surplus",
        '"A1","A1001","2021-12-22","-0","d"',
        'A1,A1001,2021-12-23,1,c,"unclosed',
        'A1,"A1"001,2021-12-23,1,c',
        'A",A1"01,2021-12-23,1,"""',
        'A",A1"01,2021-12-23,1,""""',
        "A1,A1001,2021-12-24,123456789012345678,c",
        "A1,A1001,2021-12-25,1234567890123456789,c",
        "A1,A1001,2021-12-25,\N{ARABIC-INDIC DIGIT THREE},c",
        "A1,A1001,2021-1-5,x,cc",
        "A1,A1001,2021-1-5,x,c",
        "A1,A1001,2021-02-29,1,c",
        ",,,,,surplus",
        " ",
        '"',
    ],
    "hierarchy": [
        "",
        "70,North,71,East,A1,Ardent,a1",
        "70,North,,East,A2,Borrow,a2",
        "1234567890,North,71",
    ],
    "counties": [
        None,
        "A1,A1001,Alder",
        "A1,A1002," + "é" * 100,
        "A1,A1003," + "x" * 101,
        '"' + 'a""' * 20_000 + '"',
    ],
    "population": ["statefips", "A1,A1001,1,2", "A1,A1001,3,", "A1,A1002,1.0,2"],
    "notes/other": ["heading", "A1,A1001,2021-12-22,5,c", None],
    "": ["only a header"],
}
STAGED_LINES = [
    ("odd.csv", layout, line_no, text)
    for layout, lines in _LINES_BY_LAYOUT.items()
    for line_no, text in enumerate(lines, 1)
]

_WIDE_HEADER = "code,name,state,statecode,7/1/21,7/2/21,,2021-07-03,7/1/21\r\n"
_FIRST = datetime(2021, 9, 1)
_SECOND = datetime(2021, 9, 2)
_AREA_WORKBOOK = build_workbook(
    [(level, state, county, 0, 0, 0, name) for level, state, county, name in AREAS]
    + [
        ("fifty", "A1", "11", 0, 0, 0, "No Level"),
        ("050", "A1", 12, 0, 0, 0, "Two\nLines County"),
    ],
    6,
)
_STATE_WORKBOOK = build_workbook(
    [
        (region, division, code or "0", name)
        for region, division, code, name in STATE_GEOCODES
    ],
    7,
)
_CASES_CSV = (
    _WIDE_HEADER + 'A1001,"a, ""b""",a1,A1,1,3.0,,2,+8,9\r\n\r\nA1012,b,a1,A1,1,2,x,3,4'
)
_DEATHS_CSV = (
    _WIDE_HEADER
    + "A1001,a,a1,A1,1,1,,1,1\nA1001,a,a1,A1,0,1,,2,3\nA1012,b,a1,A1,1,2,,3,4\n,c,a1,,1,1.5\n \n"
)
_POPULATION_CSV = (
    'county,"State",SUMLEV,CtyName,popestimate2019\n\n001,A1,050," Doña, A",7.0\n002'
)
LANDED_FILES = [
    ("odd/states", "state_workbook", _FIRST, _STATE_WORKBOOK),
    ("odd/areas", "area_workbook", _FIRST, _AREA_WORKBOOK),
    ("odd/areas", "area_workbook", _SECOND, _AREA_WORKBOOK[:200]),
    ("odd/cases", "cases", _SECOND, _CASES_CSV.encode()),
    (
        "odd/cases",
        "cases",
        _FIRST,
        (_WIDE_HEADER + "A1001,old,a1,A1,9,9,,9,9").encode(),
    ),
    ("odd/cases", "cases", datetime(2021, 9, 3), b""),
    ("odd/deaths", "deaths", _FIRST, _DEATHS_CSV.encode("utf-8-sig")),
    (
        "odd/cut",
        "deaths",
        _FIRST,
        (_WIDE_HEADER + '3,a,a1,A1,1,1,,1,1\n4,"Doña, Ana').encode()[:-7],
    ),
    ("odd/refused", "cases", _FIRST, b"a,b,c,d,7/1/21,Latest\nA1003,c,a1,A1,1,1\n"),
    ("odd/short", "cases", _FIRST, b"a,b\n1,2,3,4,5\n"),
    ("odd/retyped", "cases", _FIRST, b"a,b,c,d,7/1/21\nA1003,c,a1,A1,1\n"),
    ("odd/retyped", "notes", _SECOND, b"no longer a feed"),
    ("odd/people", "population", _FIRST, _POPULATION_CSV.encode("latin-1")),
]

ROWS_BY_TABLE = {
    "state_geocodes": _with_row_ids(STATE_GEOCODES),
    "state_postal_codes": POSTAL_CODES,
    "area_geocodes": _with_row_ids(AREAS),
    "revised_geocodes": _with_row_ids(REVISED_AREAS),
    "population_estimates": _with_row_ids(POPULATION),
    "mortality": MORTALITY,
    "feed_files": FEED_FILES,
    "feed_rows": _with_row_ids(FEED_ROWS),
    "staged_daily": _with_row_ids(RECORDS) * 2,
    "staged_lines": _with_row_ids(STAGED_LINES),
    "landed_files": _with_row_ids(LANDED_FILES),
}


def extend(source_dir, target_dir):
    """Copy the input tables from ``source_dir`` to ``target_dir``, adding the edge-case rows."""
    for name in SCHEMAS:
        edge_cases = create_input_table(name, ROWS_BY_TABLE[name])
        sample = pq.read_table(
            source_dir / f"{name}.parquet", columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
