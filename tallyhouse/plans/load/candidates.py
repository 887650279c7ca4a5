"""Candidate warehouse tables built from staged rows without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint
from tallyhouse.functions.codes import type_code_to_measure
from tallyhouse.model import (
    BRIDGE,
    CASES,
    CENSUS,
    COUNTIES,
    DIVISIONS,
    REGIONS,
    STATES,
    TYPE_CODES,
    Table,
)
from tallyhouse.operators.integrity import with_table_name
from tallyhouse.plans.prepare.geography import (
    extract_counties,
    extract_county_population,
    read_hierarchy,
)
from tallyhouse.sources.inputs import read_input


def build_candidate_tables(
    spark: SparkSession, data_dir: str
) -> dict[Table, DataFrame]:
    """Return each table's unvalidated rows, with ``table_name`` and the input row's ``source_id``, if any.

    Cases and deaths share the same constraints and source, so both are returned under the ``CASES`` key.
    """
    hierarchy = checkpoint(read_hierarchy(spark, data_dir)).withColumn(
        "source_id", F.lit(None).cast("bigint")
    )
    tables = {
        table: hierarchy.select(*table.columns, "source_id").distinct()
        for table in (REGIONS, DIVISIONS, STATES, BRIDGE)
    }
    tables[COUNTIES] = extract_counties(
        read_input(spark, data_dir, "area_geocodes"), "row_id"
    )
    tables[CENSUS] = extract_county_population(
        read_input(spark, data_dir, "population_estimates"), "row_id"
    )
    tables = {
        table: with_table_name(df, table).withColumnRenamed("row_id", "source_id")
        for table, df in tables.items()
    }
    records = read_input(spark, data_dir, "staged_daily").filter(
        F.col("type_code").isin(*TYPE_CODES.values())
    )
    tables[CASES] = records.withColumn(
        "table_name", type_code_to_measure()
    ).withColumnRenamed("record_id", "source_id")
    return tables
