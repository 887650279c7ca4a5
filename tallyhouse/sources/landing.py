"""Landed files: source files with their name, kind and arrival time, stored in a table or in folders."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, prepare_lookup
from tallyhouse.operators.ordering import assign_range_slices, with_preceding_sum
from tallyhouse.operators.relational import latest_per_key
from tallyhouse.sources import files
from tallyhouse.sources.staging import with_line_numbers
from tallyhouse.sources.workbooks import SHEET_LAYOUTS

log = logging.getLogger(__name__)

# File name patterns for each kind; the first matching kind wins. ``*`` matches any text without a slash.
# A relative pattern matches the trailing segments of a path. An absolute one also adds files or folders to read.
Patterns = Mapping[str, Sequence[str]]

DEFAULT_PATTERNS: Patterns = {
    "state_workbook": ("state-geocodes*.xlsx", "state_workbook*.xlsx"),
    "area_workbook": ("all-geocodes*.xlsx", "area_workbook*.xlsx"),
    "population": ("co-est*.csv", "population*.csv"),
    "cases": ("*confirmed*.csv", "*cases*.csv"),
    "deaths": ("*deaths*.csv",),
}
FILE_KINDS = tuple(DEFAULT_PATTERNS)
LANDING_ORDER = ["landed_at", "landing_id"]


def with_default_patterns(patterns: Patterns | None) -> Patterns:
    """Return the given patterns, followed by the defaults for any kinds they omit."""
    overrides = {
        kind: [globs] if isinstance(globs, str) else globs
        for kind, globs in (patterns or {}).items()
    }
    return overrides | {
        kind: defaults
        for kind, defaults in DEFAULT_PATTERNS.items()
        if kind not in overrides
    }


def _is_absolute(pattern: str) -> bool:
    return bool(re.match(r"(\w+:)?/", pattern))


def infer_file_kind(path: Column, patterns: Patterns) -> Column:
    """Infer the file kind from a name or path; null if no pattern matches."""
    if unknown_kinds := patterns.keys() - set(FILE_KINDS):
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; expected some of {', '.join(FILE_KINDS)}"
        )

    def glob_to_regex(pattern: str) -> str:
        body = "[^/]*".join(
            map(
                re.escape,
                re.sub(r"^\w+:(//[^/]*)?", "", pattern).rstrip("/").split("*"),
            )
        )
        return (
            rf"\A(\w+:(//[^/]*)?)?{body}(/|\z)"
            if _is_absolute(pattern)
            else rf"(\A|/){body}\z"
        )

    kind_exprs = [
        F.when(path.rlike(glob_to_regex(pattern)), kind)
        for kind, globs in patterns.items()
        for pattern in globs
    ]
    return F.coalesce(*kind_exprs, F.lit(None).cast("string"))


def _decode_content(content: Column, charset: str) -> Column:
    """Decode bytes to text, replacing invalid UTF-8 because a truncated file may end mid-character."""
    return (
        F.make_valid_utf8(content.cast("string"))
        if charset == "UTF-8"
        else F.decode(content, charset)
    )


@dataclass(frozen=True)
class Landings:
    """Landed files and their metadata.

    ``files`` has ``landing_id``, ``file_name``, ``file_kind``, ``landed_at``, ``byte_count`` and ``file_bytes``.
    For files in folders, only workbooks have ``file_bytes`` set; ``read_in_place`` returns the lines of the others.
    """

    files: DataFrame
    read_in_place: Callable[[Sequence[str]], DataFrame] | None = None

    @classmethod
    def of(cls, table: DataFrame) -> "Landings":
        """Create landings from a table that holds each file's full contents."""
        return cls(
            table.withColumn(
                "byte_count", F.expr("bigint(coalesce(length(file_bytes), 0))")
            )
        )

    def only(self, landing_ids: DataFrame) -> "Landings":
        return replace(
            self, files=self.files.join(landing_ids, "landing_id", "left_semi")
        )

    def current(self) -> "Landings":
        """Keep only the latest non-empty landing for each file name."""
        return self.only(current_landing_ids(self.files))

    def lines(self, kinds: Sequence[str], charset: str) -> DataFrame:
        """Read the lines of all files of the given kinds.

        The result has ``landing_id``, ``file_kind``, ``landed_at``, ``line_no`` and ``line``.
        """
        selected_files = self.files.filter(F.col("file_kind").isin(*kinds))
        metadata_cols = ["landing_id", "file_kind", "landed_at"]
        if self.read_in_place:
            line = F.regexp_replace(
                _decode_content(F.col("line_text").cast("binary"), charset), r"\r\z", ""
            )
            file_lookup = prepare_lookup(
                selected_files.select("file_name", *metadata_cols),
                64 + F.octet_length("file_name"),
            )
            return (
                self.read_in_place(kinds)
                .join(file_lookup, "file_name")
                .select(*metadata_cols, "line_no", line.alias("line"))
            )
        without_bom = F.expr(
            "IF(substring(file_bytes, 1, 3) = X'EFBBBF', substring(file_bytes, 4), file_bytes)"
        )
        lines = selected_files.select(
            *metadata_cols,
            F.posexplode(F.split(_decode_content(without_bom, charset), r"\r?\n")),
        )
        return lines.selectExpr(*metadata_cols, "pos + 1 AS line_no", "col AS line")


class Inbox:
    """Source files found recursively under a folder, plus those matched by absolute patterns.

    As elsewhere in Spark, names that start with a dot or an underscore are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, patterns: Patterns | None = None
    ):
        self._spark = spark
        self._patterns = with_default_patterns(patterns)
        absolute_patterns = [
            pattern.rstrip("/")
            for globs in self._patterns.values()
            for pattern in globs
            if _is_absolute(pattern)
        ]
        paths = {
            path
            for location in (folder, *absolute_patterns)
            for path in files.glob_paths(spark, location)
        }
        if not paths:
            raise FileNotFoundError(
                f"no source files: expected {' or '.join([folder, *absolute_patterns])}"
            )
        nested_paths = {
            path
            for path in paths
            for slash in re.finditer("/", path)
            if path[: slash.start()] in paths
        }
        self._places = sorted(paths - nested_paths)

    @staticmethod
    def _plain(uri_col: str = "_metadata.file_path") -> Column:
        return F.url_decode(F.replace(F.col(uri_col), F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        )

    def _scan(self, file_format: str, kinds: Sequence[str] | None = None) -> DataFrame:
        df = self._spark.read.load(
            self._places, file_format, recursiveFileLookup=True, lineSep="\n"
        )
        return (
            df
            if kinds is None
            else df.filter(infer_file_kind(self._plain(), self._patterns).isin(*kinds))
        )

    def _stamps(self) -> DataFrame:
        """Return each file's name, size and modification time.

        Spark lists empty files but returns no rows for them, so they are looked up separately.
        """
        scan = self._scan("binaryFile")
        columns = [
            "_metadata.file_path AS uri",
            "length",
            "unix_micros(modificationTime) AS micros",
        ]
        metadata = checkpoint(scan.selectExpr(columns))
        if len(input_files := scan.inputFiles()) > metadata.count():
            uris = self._spark.createDataFrame(
                pa.table({"uri": [uri.replace(":///", ":/") for uri in input_files]})
            )
            empty_file_uris = [
                uri for (uri,) in uris.join(metadata, "uri", "left_anti").collect()
            ]
            rows = [
                (uri, 0, files.get_mtime_micros(self._spark, uri))
                for uri in empty_file_uris
            ]
            metadata = metadata.union(
                self._spark.createDataFrame(rows, metadata.schema)
            )
        landed_at = F.expr(
            "timestampadd(MICROSECOND, micros, TIMESTAMP_NTZ'1970-01-01') AS landed_at"
        )
        return metadata.select(
            self._plain("uri"), landed_at, F.col("length").alias("byte_count")
        )

    def listing(self) -> DataFrame:
        """List metadata for all files, numbered in arrival order. ``file_kind`` is null if no pattern matches."""
        order_by = ["landed_at", "file_name"]
        numbered = with_preceding_sum(
            assign_range_slices(self._stamps(), [], order_by),
            [],
            order_by,
            F.lit(1),
            "landing_id",
        )
        kind = infer_file_kind(F.col("file_name"), self._patterns).alias("file_kind")
        listing = checkpoint(
            numbered.select("landing_id", "file_name", kind, "landed_at", "byte_count")
        )
        unmatched_count, example = (
            listing.filter("file_kind IS NULL")
            .selectExpr("count(*)", "min(file_name)")
            .first()
        )
        if unmatched_count:
            log.warning(
                "files that match no kind's pattern and are not read: %d, such as %s",
                unmatched_count,
                example,
            )
        return listing

    def with_bytes(self, listing: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Add ``file_bytes`` to a listing, reading only files of the given kinds."""
        should_read = F.coalesce(F.col("file_kind").isin(*kinds), F.lit(False)) & (
            F.col("byte_count") > 0
        )
        contents = self._scan("binaryFile", kinds).select(
            self._plain(), F.col("content").alias("file_bytes")
        )
        loaded_files = contents.join(
            prepare_lookup(
                listing.filter(should_read), 96 + F.octet_length("file_name")
            ),
            "file_name",
        )
        return listing.filter(~should_read).unionByName(
            loaded_files, allowMissingColumns=True
        )

    def landings(self) -> Landings:
        """Return the files as landings. CSV files of any size are split into blocks and read in parallel."""

        def read_in_place(kinds: Sequence[str]) -> DataFrame:
            lines = with_line_numbers([self._scan("text", kinds)])
            return lines.select(self._plain("file_name"), "line_no", "line_text")

        return Landings(
            self.with_bytes(self.listing(), list(SHEET_LAYOUTS)), read_in_place
        )


def latest_landing_per_name(landed_files: DataFrame) -> DataFrame:
    """Return the latest non-empty landing for each file name."""
    return latest_per_key(
        landed_files.filter("byte_count > 0"), ["file_name"], LANDING_ORDER
    )


def current_landing_ids(landed_files: DataFrame) -> DataFrame:
    """Return the current landing IDs as a lookup, sized so a semi join can avoid shuffling the file contents."""
    return prepare_lookup(
        latest_landing_per_name(landed_files).select("landing_id"), 16
    )


def has_known_kind() -> Column:
    return F.coalesce(F.col("file_kind").isin(*FILE_KINDS), F.lit(False))


def warn_of_missing_kinds(landed_files: DataFrame) -> None:
    present_kinds = {
        kind
        for (kind,) in landed_files.filter(has_known_kind())
        .select("file_kind")
        .distinct()
        .collect()
    }
    if missing_kinds := [kind for kind in FILE_KINDS if kind not in present_kinds]:
        log.warning("there is no file of these kinds: %s", ", ".join(missing_kinds))
