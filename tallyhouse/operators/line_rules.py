"""Validation rules and reject reasons for staging lines.

Fields are mapped by position and never trimmed. Empty or missing fields become null, and extra fields are
ignored. The rules are generated from the layouts as SQL, so batch scans, streams and the catalog's
staging views share the same validation.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import has_malformed_quotes_sql, split_fields_sql
from tallyhouse.model import LAYOUTS, Field

# In priority order: a line that fails several checks gets the first matching reason.
REJECT_REASONS = ("quote", "all_null", "width", "date", "number")


def _raw_fields_sql(layout: str) -> dict[Field, str]:
    return {
        field: f"nullif(get(fields, {offset}), '')"
        for offset, field in enumerate(LAYOUTS[layout].fields)
    }


def _field_check_sql(field: Field, field_sql: str) -> tuple[str, str]:
    if field.type == "string":
        return "width", f"char_length({field_sql}) > {field.width}"
    if field.type == "date":
        matches_format = rf"{field_sql} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d\z'"
        return (
            "date",
            f"({field_sql} IS NOT NULL AND NOT ({matches_format} AND try_cast({field_sql} AS DATE) IS NOT NULL))",
        )
    return "number", rf"{field_sql} NOT RLIKE r'\A[+-]?\d{{1,{field.width}}}\z'"


def _fast_path_pattern(field: Field) -> str:
    """Return a conservative regex for valid values. It excludes empty values, quoted values and 29 February."""
    if field.type == "string":
        return f'[^",]{{1,{field.width}}}'
    if field.type == "date":
        return r"[1-9]\d{3}-(?!02-29|02-3|(?:04|06|09|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
    return rf"[+-]?\d{{1,{field.width}}}"


def reject_reason_sql(layout: str) -> str:
    """Build SQL for the reject reason of ``line_text`` (null if valid). A regex fast path avoids splitting most lines."""
    raw_fields = _raw_fields_sql(layout)
    checks = [
        ("quote", has_malformed_quotes_sql("line_text")),
        ("all_null", f"coalesce({', '.join(raw_fields.values())}) IS NULL"),
        *(
            _field_check_sql(field, field_sql)
            for field, field_sql in raw_fields.items()
        ),
    ]
    checks.sort(key=lambda check: REJECT_REASONS.index(check[0]))
    reason_sql = (
        "CASE "
        + " ".join(f"WHEN {condition} THEN '{reason}'" for reason, condition in checks)
        + " END"
    )
    return rf"""IF(
        line_text RLIKE r'\A{",".join(map(_fast_path_pattern, raw_fields))}\z',
        NULL,
        transform(array({split_fields_sql("line_text")}), fields -> {reason_sql})[0])"""


def typed_values_sql(layout: str) -> dict[str, str]:
    """Map each layout column to the SQL that casts it from a line's ``fields``."""
    return {
        field.name: f"try_cast({field_sql} AS {field.type})"
        for field, field_sql in _raw_fields_sql(layout).items()
    }


def classify_lines(
    lines: DataFrame, layouts: Collection[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Add ``reason``: null if the line is accepted, ``header`` for a file's first line, ``layout`` if its
    layout is not in ``layouts``, or otherwise one of ``REJECT_REASONS``."""
    when_clauses = " ".join(
        f"WHEN file_layout = '{layout}' THEN {reject_reason_sql(layout)}"
        for layout in layouts
    )
    return lines.withColumn(
        "reason",
        F.expr(f"CASE WHEN line_no = 1 THEN 'header' {when_clauses} ELSE 'layout' END"),
    )


def with_typed_columns(
    lines: DataFrame, layout: str, text_col: str = "line_text"
) -> DataFrame:
    """Add the layout's typed columns, parsed from the valid lines in ``text_col``. Null input gives null columns."""
    typed_exprs = [
        f"{cast_sql} AS {name}" for name, cast_sql in typed_values_sql(layout).items()
    ]
    return lines.withColumn("fields", F.expr(split_fields_sql(text_col))).selectExpr(
        "* EXCEPT (fields)", *typed_exprs
    )


def get_accepted_rows(lines: DataFrame, layout: str) -> DataFrame:
    """Return one layout's valid lines as typed rows, each with its ``line_id``."""
    valid_lines = lines.filter(
        f"file_layout = '{layout}' AND line_no != 1 AND {reject_reason_sql(layout)} IS NULL"
    )
    return with_typed_columns(valid_lines, layout).select(
        "line_id", *LAYOUTS[layout].columns
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw rejected lines across all layouts, each with its ``reason``."""
    return classify_lines(lines).filter("reason != 'header'")


def build_load_log(lines: DataFrame) -> DataFrame:
    """Count the lines skipped as headers, read, accepted and rejected for each file."""
    return (
        classify_lines(lines)
        .groupBy("file_name", "file_layout")
        .agg(
            F.expr("count_if(line_no = 1) AS lines_skipped"),
            F.expr("count_if(line_no != 1) AS lines_read"),
            F.expr("count_if(reason IS NULL) AS lines_accepted"),
            F.expr("count_if(reason != 'header') AS lines_rejected"),
            F.expr("count_if(reason = 'all_null') AS lines_all_null"),
        )
    )
