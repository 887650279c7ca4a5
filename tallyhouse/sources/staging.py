"""Staging CSV files: the interface between source preparation and the warehouse load.

External files are read as text lines and validated by ``operators.line_rules``, because Spark's CSV
source cannot distinguish a line with missing fields from a malformed one. Files that a job has just written
are read back with the CSV source.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import run_concurrently, prepare_lookup, materialize
from tallyhouse.model import LAYOUTS
from tallyhouse.operators.ordering import assign_range_slices, with_preceding_sum
from tallyhouse.operators.relational import union_all
from tallyhouse.sources import files
from tallyhouse.sources.store import Draft, Release, Store, schema_to_ddl

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_LINES_PER_FILE = 4_000_000


def write_csv(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write CSV files with a header to a new folder, optionally partitioned by ``partition_by``."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_LINES_PER_FILE)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(folder)


def write_staged(
    draft: Draft,
    layout: str,
    df: DataFrame,
    trailing: tuple[str, ...] = (),
    split_by: str = "",
) -> None:
    """Overwrite the staging files of a layout.

    ``trailing`` columns are written after the layout's columns, so positional readers ignore them. If
    ``split_by`` is set, the output is partitioned by that column.
    """
    table = LAYOUTS[layout]
    columns = [*table.columns, *trailing]
    partition_columns = [split_by] if split_by else []
    folder = draft.new_folder(table.name, schema_to_ddl(df.select(columns)), "csv")
    write_csv(
        df.select(*columns, *partition_columns).withColumnRenamed("type_code", "type"),
        folder,
        *partition_columns,
    )


def read_staged(release: Release, layout: str) -> DataFrame:
    """Read all files that ``write_staged`` wrote for a layout into one DataFrame."""
    table = LAYOUTS[layout]
    reader = release.spark.read.schema(release.datasets[table.name]["schema"])
    return reader.options(**_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True).csv(
        release.folders(table.name)
    )


def find_staging_folders(spark: SparkSession, staging_dir: str) -> dict[str, str]:
    """Return the staging folder of each layout that is present.

    ``staging_dir`` is either a store that the preparation jobs published to, or a plain folder with a
    subfolder named after each layout.
    """
    release = Store(spark, staging_dir).current()
    if release.number:
        return {
            layout: release.folders(table.name)[0]
            for layout, table in LAYOUTS.items()
            if table.name in release
        }
    folders = {layout: f"{release.root}/{layout}" for layout in LAYOUTS}
    return {
        layout: folder
        for layout, folder in folders.items()
        if files.exists(spark, folder)
    }


def with_line_numbers(
    scans: Iterable[DataFrame], *passthrough_columns: str
) -> DataFrame:
    """Number the lines of text scans: ``line_no`` per file, and a global ``line_id`` ordered by file name and line.

    Large files are split into blocks across tasks, so each block is offset by the line count of the preceding
    blocks. The lines are materialized first, because Spark recomputes the splits whenever the cluster is resized.
    """
    block_key = ["file_name", "block_start"]
    metadata_columns = [
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
    ]
    columns = [
        *metadata_columns,
        *passthrough_columns,
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    ]
    lines = materialize(union_all(scan.selectExpr(columns) for scan in scans))
    blocks = lines.groupBy(block_key).agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("lines")
    )
    blocks = with_preceding_sum(
        assign_range_slices(blocks, [], block_key),
        [],
        block_key,
        "lines",
        "before_block",
    )
    blocks = blocks.withColumn(
        "before_file", F.min("before_block").over(Window.partitionBy("file_name"))
    )
    return lines.join(
        prepare_lookup(blocks, 64 + F.octet_length("file_name")), block_key
    ).selectExpr(
        "serial - first_serial + before_block + 1 AS line_id",
        "file_name",
        *passthrough_columns,
        "serial - first_serial + before_block - before_file + 1 AS line_no",
        "line_text",
    )


def read_lines(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the files under each layout's folder as numbered text lines."""
    if not folders:
        raise FileNotFoundError(
            f"no staging files: expected a folder for any of {', '.join(LAYOUTS)}"
        )
    scans = [
        spark.read.text(folder, recursiveFileLookup=True).withColumn(
            "file_layout", F.lit(layout)
        )
        for layout, folder in folders.items()
    ]
    return with_line_numbers(scans, "file_layout")


def restore_files(draft: Draft, lines: DataFrame) -> dict[str, str]:
    """Write archived lines back to staging files, one line per row, and return the folder of each layout."""
    folders = {
        layout: draft.new_folder(table.name, table.schema, "csv")
        for layout, table in LAYOUTS.items()
    }
    # Each task writes one file, and the low 33 bits of this ID are the row index within the task's partition.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0

    def restore_layout(layout: str) -> None:
        header = F.when(is_first_row, ",".join(LAYOUTS[layout].columns) + "\n")
        data_lines = lines.filter(
            (F.col("file_layout") == layout) & (F.col("line_no") != 1)
        )
        text = F.concat_ws("", header, F.translate("line_text", "\r\n", "  "))
        data_lines.select(text).write.option("maxRecordsPerFile", 0).text(
            folders[layout]
        )

    run_concurrently(
        draft.spark, [partial(restore_layout, layout) for layout in LAYOUTS]
    )
    return folders
