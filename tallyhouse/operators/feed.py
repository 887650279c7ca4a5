"""Validate cumulative case and death feeds and convert them to daily rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import ensure_parallelism
from tallyhouse.functions.codes import label_to_type_code
from tallyhouse.model import COUNTY, LAYOUTS, SERIES_KEY, SERIES_DAY_KEY, TYPE_CODES
from tallyhouse.operators import wide
from tallyhouse.operators.relational import latest_per_key

RELEASE_ORDER = ["published_at", "file_id"]
DAILY_COLUMNS = LAYOUTS["daily"].columns


@dataclass(frozen=True)
class Feed:
    """A set of cumulative case and death files, held as per-file layouts and their combined lines."""

    layouts: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, files: DataFrame, lines: DataFrame) -> "Feed":
        """Build a feed, inferring layouts in one pass over the lines. Skip files with an unknown measure label."""
        typed_files = files.withColumn(
            "type_code", label_to_type_code("file_label")
        ).filter("type_code IS NOT NULL")
        return cls(
            wide.drop_empty_columns(typed_files, lines),
            ensure_parallelism(lines, "file_id", "row_id"),
        )

    @classmethod
    def newest(cls, files: DataFrame, lines: DataFrame) -> "Feed":
        """Build a feed from each measure's latest file. The ID filter is pushed down to skip older releases."""
        latest_files = get_latest_files(
            files.filter(F.col("file_label").isin(*TYPE_CODES))
        )
        is_latest = F.col("file_id").isin(
            [file.file_id for file in latest_files.collect()]
        )
        return cls.of(files.filter(is_latest), lines.filter(is_latest))

    def refused(self) -> DataFrame:
        """Return files rejected for having totals under a non-date header, which makes all their rows unreliable."""
        return self.layouts.filter("size(bad_headings) > 0").select(
            "file_id", "file_label", "bad_headings"
        )

    def accepted(self) -> DataFrame:
        """Return the layouts of files that pass header validation."""
        return self.layouts.filter("size(bad_headings) = 0").drop("bad_headings")

    def complete_lines(self) -> DataFrame:
        """Return the complete lines of accepted files, joined to their layouts."""
        return wide.drop_incomplete_rows(self.lines, self.accepted())

    def county_lines(self) -> DataFrame:
        """Deduplicate ``complete_lines``, keeping the last line per county and file."""
        return wide.latest_line_per_county(self.complete_lines()).join(
            self.accepted(), "file_id"
        )

    def daily(self) -> DataFrame:
        """Return the daily rows for all complete lines."""
        return build_daily_rows(self.complete_lines())

    def values(self) -> DataFrame:
        """Return one quantity per file, measure, county and day, keeping the last line and column on duplicates."""
        long_df = wide.unpivot_series(self.county_lines(), SERIES_KEY)
        return long_df.filter("NOT repeated").select(*SERIES_DAY_KEY, "quantity")


def build_daily_rows(complete_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot complete lines into daily staging rows, prefixed with their source file, line and column."""
    long_df = wide.unpivot_series(
        complete_lines, ["file_id", "row_id", *COUNTY, "type_code", *passthrough_cols]
    )
    return long_df.select(
        "file_id", "row_id", "column_no", *DAILY_COLUMNS, *passthrough_cols
    )


def unpivot_to_daily(cumulative_df: DataFrame, label: str = "cases") -> DataFrame:
    """Convert a wide DataFrame (county code, name, postal code, state code, one column per date) to staging rows."""
    if label not in TYPE_CODES:
        raise ValueError(
            f"unknown label {label!r}; expected one of {', '.join(TYPE_CODES)}"
        )
    feed = Feed.of(*wide.pack_series(cumulative_df, label))
    if rejected_file := feed.refused().first():
        raise ValueError(f"these headings are no dates: {rejected_file.bad_headings}")
    return feed.daily().select(DAILY_COLUMNS)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file ID per label. Each file is a full snapshot that supersedes earlier ones."""
    return latest_per_key(files, ["file_label"], RELEASE_ORDER)
