"""Create an empty warehouse and its staging tables for SQL access."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import LAYOUTS, WAREHOUSE
from tallyhouse.operators.relational import union_all
from tallyhouse.sources import catalog, files, staging
from tallyhouse.sources.inputs import has_table, read_input
from tallyhouse.sources.store import Draft, Store, quote_identifier


def _resolve_staging_folders(draft: Draft, data_dir: str) -> dict[str, str]:
    """Map each layout to a staging folder, preferring ``data_dir``, then the store, then a new empty folder."""
    spark = draft.spark
    if has_table(spark, data_dir, "staged_lines"):
        return staging.restore_files(draft, read_input(spark, data_dir, "staged_lines"))
    folders = staging.find_staging_folders(
        spark, draft.root
    ) | staging.find_staging_folders(spark, f"{data_dir}/staging")
    for layout in LAYOUTS.keys() - folders.keys():
        folders[layout] = draft.new_folder(
            LAYOUTS[layout].name, LAYOUTS[layout].schema, "csv"
        )
        files.make_folder(spark, folders[layout])
    return folders


def create_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "tallyhouse",
) -> DataFrame:
    """Drop and recreate the eight warehouse tables (empty) and the four CSV-backed staging tables.

    Returns each table's column names and row count. Later jobs on ``out_dir`` keep the tables up to date.
    """
    draft = Store(spark, out_dir).draft()
    folders = _resolve_staging_folders(draft, data_dir)
    for table in WAREHOUSE.values():
        files.make_folder(spark, draft.new_folder(table.name, table.schema))
    catalog.register_store(catalog.publish(draft), database, folders)

    def describe_table(name: str) -> DataFrame:
        df = spark.table(f"{quote_identifier(database)}.{name}")
        column_names = F.lit(",".join(df.columns)).alias("column_names")
        return df.select(
            F.lit(name).alias("table_name"),
            column_names,
            F.count("*").alias("row_count"),
        )

    return union_all(
        describe_table(table.name) for table in (*WAREHOUSE.values(), *LAYOUTS.values())
    )
