"""Convert wide cumulative feeds to long-format daily rows.

A feed consists of two tables. ``files`` has ``file_id`` and the ``headings`` array. ``lines`` has ``file_id``,
``row_id``, the four leading columns and the ``totals`` array. Storing the date columns in arrays lets one
query plan handle any number of files with different headers.

Lines are filtered and deduplicated before they are unpivoted. This avoids shuffling the long-format rows
(hundreds per line) and prevents mixing values from two lines for the same county.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup
from tallyhouse.functions.codes import padded_fips_columns
from tallyhouse.functions.dates import parse_header_date
from tallyhouse.functions.numbers import parse_whole_number
from tallyhouse.model import COUNTY
from tallyhouse.operators.relational import latest_per_key

LEADING_COLUMNS = ["countyfips", "countyname", "state_abbr", "statefips"]


def pack_series(wide_df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Convert a DataFrame with four leading columns and one column per date into ``files`` and ``lines``."""
    headers = wide_df.columns[len(LEADING_COLUMNS) :]
    total_cols = [f"total_{i}" for i in range(len(headers))]
    files = wide_df.sparkSession.range(1).select(
        F.col("id").alias("file_id"),
        F.lit(label).alias("file_label"),
        F.lit(headers).cast("array<string>").alias("headings"),
    )
    lines = wide_df.toDF(*LEADING_COLUMNS, *total_cols).select(
        F.lit(0).cast("bigint").alias("file_id"),
        F.monotonically_increasing_id().alias("row_id"),
        *(F.col(name).cast("string") for name in LEADING_COLUMNS),
        F.transform(
            F.array(
                *(F.col(name).try_cast("decimal(25, 6)") for name in total_cols)
            ).cast("array<string>"),
            parse_whole_number,
        ).alias("totals"),
    )
    return files, lines


def filled_cells(lines: DataFrame) -> DataFrame:
    """Count non-null totals per file and ``column_no`` as ``filled_rows``, omitting all-null columns."""
    cells = lines.select(
        "file_id", F.posexplode("totals").alias("offset", "total")
    ).filter("total IS NOT NULL")
    return cells.groupBy("file_id", (F.col("offset") + 1).alias("column_no")).agg(
        F.count("*").alias("filled_rows")
    )


def drop_empty_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Build each file's layout by replacing ``headings`` with metadata for its non-empty date columns.

    ``columns`` lists them in file order, with ``column_no``, ``previous_no``, ``reportdate`` and
    ``repeated``, which is true if a later column has the same date. ``bad_headings`` lists any of their
    headers that do not parse as dates. The result is sized by ``prepare_lookup`` for joining to the lines.
    """
    non_empty_columns = (
        filled_cells(lines)
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list("column_no")).alias("live"))
    )
    layouts = (
        files.join(non_empty_columns, "file_id", "left")
        .withColumn(
            "live",
            F.expr(
                "filter(coalesce(live, array()), number -> number <= size(headings))"
            ),
        )
        .withColumn(
            "headings", F.expr("transform(live, number -> headings[number - 1])")
        )
        .withColumn("dates", F.transform("headings", parse_header_date))
        .selectExpr(
            "* EXCEPT (live, headings, dates)",
            """transform(live, (number, at) -> named_struct(
                'column_no', number,
                'previous_no', get(live, at - 1),
                'reportdate', dates[at],
                'repeated', array_contains(slice(dates, at + 2, size(dates)), dates[at]))) AS columns""",
            "filter(headings, (heading, at) -> dates[at] IS NULL) AS bad_headings",
        )
    )
    return prepare_lookup(
        layouts,
        128 + 48 * F.size("columns") + F.octet_length(F.concat_ws("", "bad_headings")),
    )


def missing_totals() -> Column:
    """Count a line's null totals in its file's non-empty columns. The line must be joined to its layout."""
    return F.expr(
        "size(filter(columns.column_no, number -> get(totals, number - 1) IS NULL))"
    )


def last_total() -> Column:
    """Return a line's last non-null total, or null if there is none. The line must be joined to its layout."""
    non_null_positions = (
        "filter(columns.column_no, number -> get(totals, number - 1) IS NOT NULL)"
    )
    return F.expr(f"get(totals, array_max({non_null_positions}) - 1)")


def drop_incomplete_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Drop lines missing a county name, postal code or any total in their layout; pad FIPS codes and join the layout.

    A single null total drops the whole line, because the adjacent daily counts cannot be derived.
    """
    named_lines = lines.filter(
        "countyname IS NOT NULL AND state_abbr IS NOT NULL"
    ).withColumns(padded_fips_columns())
    return named_lines.join(layouts, "file_id").filter(missing_totals() == 0)


def latest_line_per_county(complete_lines: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``totals`` from the last complete line per county and file.

    Complete lines in a file cover the same dates, so the last line supersedes the others on every date.
    """
    return latest_per_key(complete_lines, [*COUNTY, "file_id"], ["row_id"], ["totals"])


def unpivot_series(
    complete_lines: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per line and non-empty column, with the cumulative ``total`` and daily ``quantity``.

    Deltas follow column order, not date order. The first column keeps its total, so a line's quantities
    sum to its last total. A downward revision produces a negative quantity.
    """
    return complete_lines.select(
        *passthrough_cols, "totals", F.inline("columns")
    ).selectExpr(
        *passthrough_cols,
        "column_no",
        "reportdate",
        "repeated",
        "get(totals, column_no - 1) AS total",
        "get(totals, column_no - 1) - coalesce(get(totals, previous_no - 1), 0) AS quantity",
    )


def find_shared_dates(layouts: DataFrame) -> DataFrame:
    """Collect the dates common to each file and its ``previous_id`` as ``shared``, with their column positions in both."""
    current_columns = layouts.select(
        "file_id", "previous_id", F.inline("columns")
    ).filter("NOT repeated")
    previous_columns = current_columns.selectExpr(
        "file_id AS previous_id", "reportdate", "column_no AS previous_column_no"
    )
    shared_dates = (
        current_columns.join(previous_columns, ["previous_id", "reportdate"])
        .groupBy("file_id", "previous_id")
        .agg(
            F.collect_list(
                F.struct("reportdate", "column_no", "previous_column_no")
            ).alias("shared")
        )
    )
    return prepare_lookup(shared_dates, 48 + 40 * F.size("shared"))
