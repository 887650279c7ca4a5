"""Read the input tables of a data folder.

Each input is the Parquet file or folder ``<name>.parquet``. If that is missing, the same rows are read
from raw files: the workbooks and CSV files under ``inbox/``, or the staging files under ``staging/``.
An optional ``sources.json`` maps each kind of source file to its name or path patterns.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup, tune_partition_sizes
from tallyhouse.model import SERIES_KEY
from tallyhouse.operators.feed import Feed
from tallyhouse.operators.ordering import assign_range_slices, with_preceding_sum
from tallyhouse.operators.relational import empty_frame
from tallyhouse.operators.wide import unpivot_series
from tallyhouse.sources import csv_files, files, staging, workbooks
from tallyhouse.sources.landing import Inbox, Landings, Patterns
from tallyhouse.sources.postal_codes import us_postal_codes
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)

_AREAS_SCHEMA = (
    "row_id bigint, sumlev int, state_code string, county_code string, area_name string"
)

SCHEMAS = {
    "state_geocodes": "row_id bigint, region_no int, division_no int, statefips string, area_name string",
    "state_postal_codes": "statecode string, statename string",
    "area_geocodes": _AREAS_SCHEMA,
    "revised_geocodes": _AREAS_SCHEMA,
    "population_estimates": (
        "row_id bigint, sumlev string, state_code string, county_code string, "
        "census2010pop bigint, popestimate2019 bigint"
    ),
    "mortality": "statefips string, countyfips string, data_year int, deaths bigint",
    "feed_files": "file_id bigint, file_label string, published_at timestamp_ntz, headings array<string>",
    "feed_rows": (
        "row_id bigint, file_id bigint, countyfips string, countyname string, state_abbr string, "
        "statefips string, totals array<bigint>"
    ),
    "staged_daily": (
        "record_id bigint, received_at timestamp_ntz, statefips string, countyfips string, "
        "reportdate date, quantity bigint, type_code string"
    ),
    "staged_lines": "line_id bigint, file_name string, file_layout string, line_no bigint, line_text string",
    "landed_files": (
        "landing_id bigint, file_name string, file_kind string, landed_at timestamp_ntz, file_bytes binary"
    ),
}

# Inputs whose rows are very small on disk and are grouped by a high-cardinality key.
_DENSE_INPUTS = {"staged_daily"}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input exists as Parquet in the data folder."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def _dense_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    is_dense = name in _DENSE_INPUTS and has_table(spark, data_dir, name)
    return files.get_size_bytes(spark, f"{data_dir}/{name}.parquet") if is_dense else 0


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared columns, without schema inference."""
    if name in _FALLBACK_READERS and not has_table(spark, data_dir, name):
        return _FALLBACK_READERS[name](spark, data_dir).select(
            empty_frame(spark, SCHEMAS[name]).columns
        )
    tune_partition_sizes(spark, _dense_bytes(spark, data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read an input table as a stream that picks up Parquet files as they arrive."""
    tune_partition_sizes(spark, min(_dense_bytes(spark, data_dir, name), batch_bytes))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Without a large maxFileAge, Spark would skip a late-arriving file with an old modification time.
    reader = reader.option("maxFileAge", "36500d")
    # Using a glob pattern allows the path to be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def open_inbox(
    spark: SparkSession, data_dir: str, patterns: Patterns | None = None
) -> Inbox:
    """Open a data folder's inbox with the given patterns, falling back to those in its ``sources.json``."""
    if patterns is None and files.exists(spark, f"{data_dir}/sources.json"):
        patterns = files.read_json(spark, f"{data_dir}/sources.json")
    return Inbox(spark, f"{data_dir}/inbox", patterns)


def read_landings(
    spark: SparkSession, data_dir: str, patterns: Patterns | None = None
) -> Landings:
    """Read landings from the data folder's ``landed_files`` table, falling back to its store, then its inbox."""
    if has_table(spark, data_dir, "landed_files"):
        return Landings.of(read_input(spark, data_dir, "landed_files"))
    if "landed_files" in (release := Store(spark, data_dir).current()):
        return Landings.of(release.read("landed_files"))
    return open_inbox(spark, data_dir, patterns).landings()


def _with_ordered_id(
    df: DataFrame, file_col: str, position: Column, id_col: str = "row_id"
) -> DataFrame:
    """Add an ID ordered by file, then by ``position`` within the file, which must be positive."""
    max_positions = df.groupBy(file_col).agg(F.max(position).alias("extent"))
    offsets = with_preceding_sum(
        assign_range_slices(max_positions, [], [file_col]),
        [],
        [file_col],
        "extent",
        "offset",
    ).select(file_col, "offset")
    return (
        df.join(prepare_lookup(offsets, 24), file_col)
        .withColumn(id_col, F.col("offset") + position)
        .drop("offset")
    )


def _read_sheet_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    parsed = workbooks.read_workbooks(
        read_landings(spark, data_dir).files.filter(F.col("file_kind") == kind)
    )
    if unreadable_file := parsed.unreadable.first():
        raise ValueError(
            f"cannot read {unreadable_file.file_name}: {unreadable_file.error}"
        )
    return parsed.rows


def _read_state_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = workbooks.parse_state_listing(
        _read_sheet_rows(spark, data_dir, "state_workbook")
    )
    return _with_ordered_id(listing, "landing_id", F.col("row_no"))


def _read_area_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = workbooks.parse_area_listing(
        _read_sheet_rows(spark, data_dir, "area_workbook")
    )
    return _with_ordered_id(listing, "landing_id", F.col("row_no"))


def _read_population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_ordered_id(
        csv_files.read_population(read_landings(spark, data_dir)),
        "landing_id",
        F.col("line_no"),
    )


def _read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.read_feed(read_landings(spark, data_dir))[0]


def _read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_ordered_id(
        csv_files.read_feed(read_landings(spark, data_dir))[1],
        "file_id",
        F.col("row_id"),
    )


def _read_staged_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every cumulative file into daily count records, using its landing time as ``received_at``."""
    lines = Feed.of(
        *csv_files.read_feed(read_landings(spark, data_dir))
    ).complete_lines()
    width = F.array_max("columns.column_no").cast("bigint")
    lines = _with_ordered_id(
        lines, "file_id", F.col("row_id") * width, "last_id"
    ).withColumn("base", F.col("last_id") - width)
    unpivoted = unpivot_series(lines, ["base", "published_at", *SERIES_KEY])
    return unpivoted.withColumns(
        {"record_id": F.expr("base + column_no"), "received_at": F.col("published_at")}
    )


def _read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.read_lines(
        spark, staging.find_staging_folders(spark, f"{data_dir}/staging")
    )


def _empty_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    log.warning(
        "%s has no mortality table, so no county has mortality figures", data_dir
    )
    return empty_frame(spark, SCHEMAS["mortality"])


_FALLBACK_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "state_geocodes": _read_state_geocodes,
    "state_postal_codes": lambda spark, _: us_postal_codes(spark),
    "area_geocodes": _read_area_geocodes,
    "population_estimates": _read_population_estimates,
    "mortality": _empty_mortality,
    "feed_files": _read_feed_files,
    "feed_rows": _read_feed_rows,
    "staged_daily": _read_staged_daily,
    "staged_lines": _read_staged_lines,
}
