"""Scan staging files: parse valid lines, quarantine malformed ones, and log the counts of both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.line_rules import (
    get_accepted_rows,
    build_load_log,
    rejected_lines,
)
from tallyhouse.operators.relational import union_all
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import Draft, Store


def quarantine_lines(draft: Draft, lines: DataFrame) -> None:
    """Write the rejected lines partitioned by layout, with a single partition for all unknown layouts."""
    layout = F.expr("IF(reason = 'layout', 'unknown', file_layout)")
    draft.replace("rejected_lines", rejected_lines(lines), partition_by=layout)


def scan_staged_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the staged cases and deaths files as one typed table."""
    return get_accepted_rows(read_input(spark, data_dir, "staged_lines"), "daily")


def scan_staged_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the staged hierarchy, county and population files as typed rows."""
    lines = read_input(spark, data_dir, "staged_lines")
    return union_all(
        get_accepted_rows(lines, layout).selectExpr(
            "line_id", f"'{layout}' AS file_layout", "* EXCEPT (line_id)"
        )
        for layout in ("hierarchy", "counties", "population")
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every malformed staging line, unchanged, with its source and rejection reason."""
    draft = Store(spark, out_dir).draft()
    quarantine_lines(draft, read_input(spark, data_dir, "staged_lines"))
    return (
        draft.publish()
        .read("rejected_lines")
        .select("line_id", "file_name", "line_no", "line_text", "reason")
    )


def scan_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the number of lines read, accepted and rejected for each staging file."""
    draft = Store(spark, out_dir).draft()
    draft.replace(
        "load_log", build_load_log(read_input(spark, data_dir, "staged_lines"))
    )
    return draft.publish().read("load_log")
