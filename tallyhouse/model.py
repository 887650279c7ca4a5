"""Schemas and constraints for the warehouse tables and staging files."""

from dataclasses import dataclass

COUNTY = ["statefips", "countyfips"]
COUNTY_DAY_KEY = [*COUNTY, "reportdate"]
SERIES_KEY = ["type_code", *COUNTY]
SERIES_DAY_KEY = [*SERIES_KEY, "reportdate"]

# Maps each measure's table name, which is also its feed label, to the type code on its rows.
TYPE_CODES = {"cases": "c", "deaths": "d"}


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum string length, or the maximum digit count of a staged number."""

    name: str
    type: str
    width: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A table definition: its columns, primary key and the parent tables its foreign keys reference."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    parents: tuple["Table", ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_STATEFIPS = Field("statefips", "string", 2)
_STATECODE = Field("statecode", "string", 2)
_COUNTYFIPS = Field("countyfips", "string", 5)
_COUNTYNAME = Field("countyname", "string", 100)
_REGIONID = Field("regionid", "int", 9)
_DIVISIONID = Field("divisionid", "int", 9)
_POPULATIONS = (Field("pop2010", "bigint", 18), Field("pop2019", "bigint", 18))
_DAILY_COUNT = (
    _STATEFIPS,
    _COUNTYFIPS,
    Field("reportdate", "date"),
    Field("quantity", "bigint", 18),
)
_LOADDATE = Field("loaddate", "timestamp_ntz", required=False)

REGIONS = Table(
    "regions", (_REGIONID, Field("regionname", "string", 50)), key=("regionid",)
)
DIVISIONS = Table(
    "divisions", (_DIVISIONID, Field("divisionname", "string", 50)), key=("divisionid",)
)
STATES = Table(
    "states",
    (_STATEFIPS, _STATECODE, Field("statename", "string", 50)),
    key=("statefips",),
)
COUNTIES = Table(
    "counties",
    (_STATEFIPS, _COUNTYFIPS, _COUNTYNAME),
    key=tuple(COUNTY),
    parents=(STATES,),
)
BRIDGE = Table(
    "bridge",
    (_REGIONID, _DIVISIONID, _STATEFIPS),
    key=("regionid", "divisionid", "statefips"),
    parents=(REGIONS, DIVISIONS, STATES),
)
CASES = Table(
    "cases", (*_DAILY_COUNT, _LOADDATE), key=tuple(COUNTY_DAY_KEY), parents=(COUNTIES,)
)
DEATHS = Table(
    "deaths", (*_DAILY_COUNT, _LOADDATE), key=tuple(COUNTY_DAY_KEY), parents=(COUNTIES,)
)
CENSUS = Table(
    "census",
    (
        _STATEFIPS,
        _COUNTYFIPS,
        *_POPULATIONS,
        Field("annual_avg_all_deaths", "double", required=False),
    ),
    key=tuple(COUNTY),
    parents=(COUNTIES,),
)

WAREHOUSE = {
    table.name: table
    for table in (REGIONS, DIVISIONS, STATES, COUNTIES, BRIDGE, CASES, DEATHS, CENSUS)
}

FACT_TABLES = (
    "regions",
    "divisions",
    "states",
    "counties",
    "bridge",
    "cases",
    "deaths",
)

LOAD_ERRORS = Table(
    "load_errors",
    (
        Field("progname", "string"),
        Field("errcode", "string"),
        Field("bad_rows", "bigint", required=False),
        Field("progtime", "timestamp_ntz"),
        Field("errmesg", "string", 250),
    ),
)

# Staging columns are mapped by position, so the field order must match the file's column order.
LAYOUTS = {
    "hierarchy": Table(
        "stg_hierarchy",
        (
            _REGIONID,
            Field("regionname", "string", 30),
            _DIVISIONID,
            Field("divisionname", "string", 30),
            _STATEFIPS,
            Field("statename", "string", 30),
            _STATECODE,
        ),
    ),
    "counties": Table("stg_counties", COUNTIES.fields),
    "population": Table("stg_population", (_STATEFIPS, _COUNTYFIPS, *_POPULATIONS)),
    "daily": Table("stg_daily", (*_DAILY_COUNT, Field("type_code", "string", 1))),
}
