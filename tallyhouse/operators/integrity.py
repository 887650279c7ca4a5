"""Integrity checks. Parquet does not enforce constraints, so each check is a query that returns violations.

Input rows include ``table_name``, so tables with the same schema, such as cases and deaths, can be
validated in a single scan and results from multiple tables can be combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import Table

RULES = ("not_null", "too_long", "primary_key", "foreign_key")


def with_table_name(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``table_name`` column identifying the rows' table."""
    return df.withColumn("table_name", F.lit(table.name))


def _column_constraints(table: Table) -> list[tuple[str, str, str]]:
    """Return a (column, rule, violation condition) tuple per constraint. Empty strings count as missing."""
    constraints = []
    for field in table.fields:
        is_string = field.type == "string"
        if field.required:
            missing_sql = (
                f"coalesce({field.name}, '') = ''"
                if is_string
                else f"{field.name} IS NULL"
            )
            constraints.append((field.name, "not_null", missing_sql))
        if is_string:
            constraints.append(
                (field.name, "too_long", f"char_length({field.name}) > {field.width}")
            )
    return constraints


def _violation_sql(table: Table, rule: str) -> str:
    return (
        " OR ".join(
            condition
            for _, kind, condition in _column_constraints(table)
            if kind == rule
        )
        or "false"
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def column_violation(table: Table) -> Column:
    """Return the first column rule a row violates (``not_null`` or ``too_long``), or null if it is valid."""
    return F.expr(
        f"CASE WHEN {_violation_sql(table, 'not_null')} THEN 'not_null' "
        f"WHEN {_violation_sql(table, 'too_long')} THEN 'too_long' END"
    )


def find_column_violations(
    df: DataFrame, table: Table, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per value that is missing or too long, with ``column_name`` and ``rule_name``."""
    checks_sql = ", ".join(
        f"named_struct('column_name', '{column}', 'rule_name', '{rule}', 'broken', {condition})"
        for column, rule, condition in _column_constraints(table)
    )
    invalid_df = df.filter(column_violation(table).isNotNull())
    return (
        invalid_df.selectExpr(
            "table_name", *passthrough_cols, f"inline(array({checks_sql}))"
        )
        .filter("broken")
        .drop("broken")
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.filter(_all_not_null_sql(keys))
        .groupBy("table_name", *keys)
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    return _count_rows_per_key(df, keys).filter("row_count > 1")


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys with no matching parent, with their ``row_count``. Keys containing a null are ignored."""
    return _count_rows_per_key(child_df, keys).join(
        parent_df.select(*keys), list(keys), "left_anti"
    )


def key_profile(df: DataFrame, table: Table) -> DataFrame:
    """Count the total rows and the rows violating each column rule, per primary key."""
    return df.groupBy("table_name", *table.key).agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"count_if({_violation_sql(table, rule)}) AS {rule}")
            for rule in ("not_null", "too_long")
        ),
    )


def count_violations(
    profile: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate a ``key_profile`` into ``bad_rows`` per ``table_name`` and violated rule (``errcode``).

    Every foreign key in the model is part of its table's primary key, so the source rows are not needed.
    """
    foreign_key_cols = list(
        dict.fromkeys(name for parent in table.parents for name in parent.key)
    )
    counts = profile.groupBy("table_name", *foreign_key_cols).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("row_count", "not_null", "too_long")
        ),
        F.expr(
            f"sum(IF(row_count > 1 AND {_all_not_null_sql(table.key)}, row_count, 0)) AS primary_key"
        ),
    )
    is_orphan = F.lit(False)
    for parent in table.parents:
        parent_keys = (
            parents[parent.name]
            .selectExpr(*parent.key, f"true AS in_{parent.name}")
            .distinct()
        )
        counts = counts.join(parent_keys, list(parent.key), "left")
        is_orphan |= F.expr(
            f"in_{parent.name} IS NULL AND {_all_not_null_sql(parent.key)}"
        )
    return (
        counts.withColumn("foreign_key", F.when(is_orphan, F.col("row_count")))
        .unpivot("table_name", list(RULES), "errcode", "bad_rows")
        .filter("bad_rows > 0")
        .groupBy("table_name", "errcode")
        .agg(F.sum("bad_rows").alias("bad_rows"))
    )
