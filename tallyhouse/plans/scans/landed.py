"""Scan the contents of landed files. Every landing is read, including superseded ones."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.csv_files import read_population, read_wide_series
from tallyhouse.sources.inputs import read_landings
from tallyhouse.sources.store import Store
from tallyhouse.sources.workbooks import read_workbooks


def scan_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the data rows of the geography workbooks as strings, and report unreadable files."""
    workbooks = read_workbooks(read_landings(spark, data_dir).files)
    draft = Store(spark, out_dir).draft()
    draft.report("unreadable_files", workbooks.unreadable)
    draft.publish()
    return workbooks.rows.drop("file_kind")


def scan_population_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Latin-1 population files by column name, with codes as strings and counts as integers."""
    lines = read_population(read_landings(spark, data_dir))
    return lines.withColumnsRenamed(
        {"census2010pop": "pop2010", "popestimate2019": "pop2019"}
    )


def scan_wide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the cumulative CSV files, with its file's headings and one total per heading."""
    return read_wide_series(read_landings(spark, data_dir))
