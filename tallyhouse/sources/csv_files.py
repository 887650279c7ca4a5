"""Read landed CSV files using each file's own header.

Spark's CSV source applies one header to all files and silently aligns the others by position. Here the
header is treated as data, so a single scan reads any mix of column orders and date ranges, all in the JVM.
Files are decoded and parsed once, and each header is joined to its lines only after they are repartitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup, materialize
from tallyhouse.functions.codes import padded_fips_columns
from tallyhouse.functions.delimited import split_fields_sql
from tallyhouse.functions.numbers import parse_integer, parse_whole_number
from tallyhouse.model import TYPE_CODES
from tallyhouse.operators.wide import LEADING_COLUMNS
from tallyhouse.sources.landing import Landings

# Columns selected from a population file, keyed by lowercase heading.
POPULATION_TEXT_COLUMNS = {
    "sumlev": "sumlev",
    "region": "region_code",
    "division": "division_code",
    "state": "state_code",
    "county": "county_code",
    "ctyname": "ctyname",
}
POPULATION_NUMERIC_COLUMNS = ["census2010pop", "popestimate2019"]


def _parse_csv_fields(lines: DataFrame) -> DataFrame:
    """Split headers and non-empty lines into fields, repartitioning first so one file is parsed in parallel."""
    repartitioned = lines.filter("line_no = 1 OR line != ''").repartition(
        "landing_id", "line_no"
    )
    return repartitioned.withColumn("fields", F.expr(split_fields_sql("line"))).drop(
        "line"
    )


def _field_at(offset: int | str) -> Column:
    return F.expr(f"nullif(get(fields, {offset}), '')")


def read_population(landings: Landings) -> DataFrame:
    """Read the landed Latin-1 population files. Headings are matched case-insensitively, in any order."""
    lines = landings.lines(["population"], "ISO-8859-1").select(
        "landing_id", "line_no", "line"
    )
    lines = materialize(_parse_csv_fields(lines))
    expected_headings = F.lit([*POPULATION_TEXT_COLUMNS, *POPULATION_NUMERIC_COLUMNS])
    header = F.expr("transform(fields, cell -> lower(cell))")
    offsets = F.transform(
        expected_headings,
        lambda heading: F.array_position(header, heading).cast("int") - 1,
    )
    headers = lines.filter("line_no = 1").select(
        "landing_id", F.map_from_arrays(expected_headings, offsets).alias("offsets")
    )
    return (
        lines.filter("line_no > 1")
        .join(prepare_lookup(headers, 320), "landing_id")
        .select(
            "landing_id",
            "line_no",
            *(
                _field_at(f"offsets['{heading}']").alias(name)
                for heading, name in POPULATION_TEXT_COLUMNS.items()
            ),
            *(
                parse_integer(_field_at(f"offsets['{heading}']")).alias(heading)
                for heading in POPULATION_NUMERIC_COLUMNS
            ),
        )
    )


def read_feed(landings: Landings) -> tuple[DataFrame, DataFrame]:
    """Read the landed cumulative files as a feed's ``(files, lines)``.

    ``file_id`` is the landing ID and ``row_id`` is the line number.
    """
    is_header = F.col("line_no") == 1
    series_fields = F.slice("fields", len(LEADING_COLUMNS) + 1, F.size("fields"))
    file_metadata = F.struct(
        F.expr("file_kind AS file_label"),
        F.expr("landed_at AS published_at"),
        series_fields.alias("headings"),
    )
    parsed = materialize(
        _parse_csv_fields(landings.lines(list(TYPE_CODES), "UTF-8")).select(
            F.col("landing_id").alias("file_id"),
            F.col("line_no").alias("row_id"),
            *(
                _field_at(offset).alias(name)
                for offset, name in enumerate(LEADING_COLUMNS)
            ),
            F.when(~is_header, F.transform(series_fields, parse_whole_number)).alias(
                "totals"
            ),
            F.when(is_header, file_metadata).alias("file"),
        )
    )
    return parsed.filter("row_id = 1").select("file_id", "file.*"), parsed.filter(
        "row_id > 1"
    ).drop("file")


def read_wide_series(landings: Landings) -> DataFrame:
    """Read the lines of the landed cumulative files, with padded FIPS codes and exactly one total per heading."""
    files, lines = read_feed(landings)
    header_bytes = (
        48 + 16 * F.size("headings") + F.octet_length(F.concat_ws("", "headings"))
    )
    return (
        lines.join(
            prepare_lookup(files.select("file_id", "headings"), header_bytes), "file_id"
        )
        .withColumns(padded_fips_columns())
        .selectExpr(
            "file_id AS landing_id",
            "row_id AS line_no",
            *LEADING_COLUMNS,
            "headings",
            "transform(headings, (heading, offset) -> get(totals, offset)) AS totals",
        )
    )
