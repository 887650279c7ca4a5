"""Raw source test data for a few counties, small enough to verify results by hand. All counts are synthetic."""

from datetime import date

from tallyhouse.sources.postal_codes import US_POSTAL_CODES
from tests.support import build_workbook, write_tables

STATE_LISTING = [
    (3, 0, "00", "South Region"),
    (3, 5, "00", "South Atlantic Division"),
    (3, 5, "11", "District of Columbia"),
    (3, 5, "24", "Maryland"),
    (3, 7, "00", "West South Central Division"),
    (3, 7, "22", "Louisiana"),
    (4, 0, "00", "West Region"),
    (4, 8, "00", "Mountain Division"),
    (4, 8, "35", "New Mexico"),
    (4, 9, "00", "Pacific Division"),
]
AREA_LISTING = [
    (40, 24, 0, 0, 0, 0, "Maryland"),
    (50, 24, 33, 0, 0, 0, "Prince George's County"),
    (50, 24, 510, 0, 0, 0, "Baltimore city"),
    (50, 22, 71, 0, 0, 0, "Orleans Parish"),
    (50, 35, 13, 0, 0, 0, "Doña Ana County"),
    (50, 11, 1, 0, 0, 0, "District of Columbia"),
    (50, 72, 1, 0, 0, 0, "Adjuntas Municipio"),
    (162, 24, 0, 0, 4000, 0, "Baltimore city"),
]
POPULATION_CSV = """\
SUMLEV,REGION,DIVISION,STATE,COUNTY,CTYNAME,CENSUS2010POP,POPESTIMATE2019
040,3,5,24,000,Maryland,5000,6000
050,3,5,24,033,Prince George's County,800,900
050,3,5,24,510,Baltimore city,620,590
050,3,7,22,071,Orleans Parish,340,390
050,4,8,35,013,Doña Ana County,200,210
050,4,8,35,999,Nowhere County,1,1
"""
CASES_CSV = """\
countyFIPS,County Name,State,stateFIPS,3/1/20,3/2/20,3/3/20,3/4/20,
0,Unallocated,MD,24,1,1,,2,
24033,Prince George's County,MD,24,2,5,,4,
24510,Baltimore city,MD,24,0,0,,7,
22071,Orleans Parish,LA,22,1,,,9,
35013,Doña Ana County,NM,35,0,1,,1,
11001,,DC,11,3,4,,5,
"""
DEATHS_CSV = """\
countyFIPS,County Name,State,stateFIPS,3/1/20,3/2/20,3/3/20,3/4/20
24033,Prince George's County,MD,24,0,1,2,2
24510,Baltimore city,MD,24,0,0,0,1
22071,Orleans Parish,LA,22,0,0,1,1
"""
MORTALITY = [
    *(
        ("24", "24033", year, deaths)
        for year, deaths in enumerate([10, 11, 12, 14], 2015)
    ),
    ("24", "24510", 2015, 6),
    ("22", "22071", 2015, None),
]

EXPECTED_FACTS = [
    (
        "South",
        "South Atlantic",
        "24",
        "MD",
        county,
        name,
        date(2020, 3, day),
        cases,
        deaths,
    )
    for county, name, daily_counts in [
        ("24033", "Prince George'S", [(1, 2, 0), (2, 3, 1), (4, -1, 0)]),
        ("24510", "Baltimore City", [(1, 0, 0), (2, 0, 0), (4, 7, 1)]),
    ]
    for day, cases, deaths in daily_counts
]
EXPECTED_CENSUS = [
    ("24", "24033", 800, 900, 11.75),
    ("24", "24510", 620, 590, 1.5),
    ("22", "22071", 340, 390, None),
    ("35", "35013", 200, 210, None),
]
EXPECTED_SUMMARY = [
    ("regions", 2, 0, 0),
    ("divisions", 3, 0, 0),
    ("states", 4, 0, 0),
    ("counties", 5, 0, 0),
    ("bridge", 4, 0, 0),
    ("cases", 9, 12, 0),
    ("deaths", 12, 4, 0),
    ("census", 4, 2090, 2),
]


def write_source_files(data_dir):
    """Write the five source files to the inbox under `data_dir`, and the mortality table to `data_dir`."""
    inbox = data_dir / "inbox" / "march"
    inbox.mkdir(parents=True)
    (inbox / "state_workbook.xlsx").write_bytes(build_workbook(STATE_LISTING, 7))
    (inbox / "area_workbook_2019.xlsx").write_bytes(build_workbook(AREA_LISTING, 6))
    (inbox / "population.csv").write_text(POPULATION_CSV, encoding="latin-1")
    (inbox / "cases.csv").write_text(CASES_CSV, encoding="utf-8")
    (inbox / "deaths.csv").write_text(DEATHS_CSV, encoding="utf-8")
    (inbox / "notes.txt").write_text("not a source file")
    return write_tables(data_dir, mortality=MORTALITY)


def write_input_tables(data_dir, states=(), areas=(), **extra_tables):
    """Write the default input tables to `data_dir`.

    Rows in `states` and `areas` are appended to the geocode listings. `extra_tables` adds or overrides tables.
    """
    counties = [
        (level, str(state), str(county), name)
        for level, state, county, *_, name in AREA_LISTING
    ]
    tables = {
        "state_geocodes": [
            (row_number, *row)
            for row_number, row in enumerate([*STATE_LISTING, *states])
        ],
        "area_geocodes": [
            (row_number, *row) for row_number, row in enumerate([*counties, *areas])
        ],
        "population_estimates": [
            (1, "050", "24", "033", 800, 900),
            (2, "050", "24", "510", 620, 590),
        ],
        "state_postal_codes": [(code, name) for name, code in US_POSTAL_CODES.items()],
        "mortality": MORTALITY,
    }
    return write_tables(data_dir, **tables | extra_tables)
