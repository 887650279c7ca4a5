"""Validate staged rows against the warehouse constraints, before any load-time cleanup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.integrity import (
    find_column_violations,
    find_orphan_keys,
    find_duplicate_keys,
)
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.load.candidates import build_candidate_tables


def _key_text(key_cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *key_cols).alias("key_text")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in required columns and values that exceed their column's maximum length."""
    candidates = build_candidate_tables(spark, data_dir)
    return union_all(
        find_column_violations(df, table, ["source_id"])
        for table, df in candidates.items()
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, whether the rows are identical or conflicting."""
    return union_all(
        find_duplicate_keys(df, table.key).select(
            "table_name", _key_text(table.key), "row_count"
        )
        for table, df in build_candidate_tables(spark, data_dir).items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that have no parent row, for all seven foreign keys."""
    candidates = build_candidate_tables(spark, data_dir)
    return union_all(
        find_orphan_keys(df, candidates[parent], parent.key).select(
            F.col("table_name").alias("child_table"),
            F.lit(parent.name).alias("parent_table"),
            _key_text(parent.key),
            "row_count",
        )
        for table, df in candidates.items()
        for parent in table.parents
    )
