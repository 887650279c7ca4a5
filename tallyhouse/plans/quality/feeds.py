"""Detect and repair data quality issues in the cumulative feed files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, run_concurrently
from tallyhouse.functions.codes import padded_fips_columns
from tallyhouse.functions.dates import parse_header_date
from tallyhouse.functions.text import clean_county_name
from tallyhouse.model import COUNTY
from tallyhouse.operators.feed import Feed
from tallyhouse.operators.fuzzy import find_similar_names
from tallyhouse.operators.isotonic import compute_isotonic_adjustments
from tallyhouse.operators.relational import latest_per_key
from tallyhouse.operators.wide import (
    drop_empty_columns,
    filled_cells,
    last_total,
    missing_totals,
)
from tallyhouse.plans.load.facts import preview_counties
from tallyhouse.plans.prepare.geography import extract_counties
from tallyhouse.plans.quality.records import aggregate_outcomes
from tallyhouse.sources.inputs import read_input


def audit_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each date column's header, filled and empty row counts, and days since the previous valid column."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("column_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_date = F.expr("IF(filled_rows > 0, reportdate, NULL)")
    return (
        files.join(line_counts, "file_id", "left")
        .select(
            "file_id", "line_count", F.posexplode("headings").alias("offset", "heading")
        )
        .withColumns(
            {
                "column_no": F.col("offset") + 1,
                "reportdate": parse_header_date("heading"),
            }
        )
        .join(filled_cells(lines), ["file_id", "column_no"], "left")
        .fillna(0, ["line_count", "filled_rows"])
        .withColumn(
            "span_days",
            F.datediff(
                valid_date, F.last(valid_date, ignorenulls=True).over(preceding_window)
            ),
        )
        .selectExpr(
            "file_id",
            "column_no",
            "heading",
            "reportdate",
            "filled_rows",
            "line_count - filled_rows AS empty_rows",
            """CASE WHEN filled_rows = 0 THEN 'empty' WHEN reportdate IS NULL THEN 'bad_heading' ELSE 'kept' END
                AS column_status""",
            "span_days",
        )
    )


def feed_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for empty date columns, unparseable headers, and missing, duplicate or out-of-order dates."""
    return audit_columns(
        read_input(spark, data_dir, "feed_files"),
        read_input(spark, data_dir, "feed_rows"),
    )


def find_incomplete_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that ``drop_incomplete_rows`` discards, with the reason and their last cumulative total."""
    reason = F.expr("""CASE
        WHEN countyname IS NULL THEN 'no_name'
        WHEN state_abbr IS NULL THEN 'no_state'
        WHEN missing_totals > 0 THEN 'no_total'
    END""")
    return (
        lines.join(drop_empty_columns(files, lines), "file_id")
        .withColumns(
            {
                **padded_fips_columns(),
                "missing_totals": missing_totals(),
                "last_total": last_total(),
            }
        )
        .select(
            "file_id",
            "row_id",
            *COUNTY,
            reason.alias("reason"),
            "missing_totals",
            "last_total"
        )
        .filter("reason IS NOT NULL")
    )


def feed_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed lines whose entire series is dropped because of an empty cell, with the dropped counts."""
    return find_incomplete_lines(
        read_input(spark, data_dir, "feed_files"),
        read_input(spark, data_dir, "feed_rows"),
    )


def summarize_line_outcomes(feed: Feed, counties: DataFrame) -> DataFrame:
    """Count lines and sum their last totals by file, state and load outcome."""
    key_cols = ["file_id", "type_code", *COUNTY]
    is_incomplete = F.expr("countyname IS NULL OR state_abbr IS NULL") | (
        missing_totals() > 0
    )
    outcome = F.when(F.size("bad_headings") > 0, "refused_file").when(
        is_incomplete, "incomplete"
    )
    lines = feed.lines.join(feed.layouts, "file_id").withColumns(padded_fips_columns())
    lines = lines.select(
        *key_cols,
        "row_id",
        outcome.alias("outcome"),
        F.zeroifnull(last_total()).alias("quantity")
    )
    deduplicated = latest_per_key(
        lines,
        [*key_cols, "outcome"],
        ["row_id"],
        ["quantity"],
        records=F.count("*"),
        total=F.sum("quantity"),
    )
    unknown_county = F.when(F.col("countyname").isNull(), "unknown_county")
    classified = deduplicated.join(counties, COUNTY, "left").withColumn(
        "outcome", F.coalesce("outcome", unknown_county)
    )
    return aggregate_outcomes(
        classified, ["file_id", "type_code", "statefips"]
    ).withColumnRenamed("row_count", "line_count")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every line of the cumulative files to show why loaded totals are lower than published ones."""
    feed = Feed.of(
        read_input(spark, data_dir, "feed_files"),
        read_input(spark, data_dir, "feed_rows"),
    )
    return summarize_line_outcomes(feed, preview_counties(spark, data_dir))


def _group_counties_by_name(counties: DataFrame) -> DataFrame:
    """Group counties by state and name so that even a very common name produces a single row.

    Counties with a single name are counted together under their lowest FIPS code. A county with several
    names keeps separate rows, so that it is counted once when more than one of its names matches.
    """
    named_counties = counties.filter("countyname != ''").distinct()
    single_name_flags = named_counties.groupBy(COUNTY).agg(
        (F.count("*") == 1).alias("sole_name")
    )
    return (
        named_counties.join(single_name_flags, COUNTY)
        .groupBy(
            "statefips",
            "countyname",
            F.expr("IF(sole_name, NULL, countyfips) AS own_code"),
        )
        .agg(F.min("countyfips").alias("countyfips"), F.count("*").alias("counties"))
        .drop("own_code")
    )


def suggest_counties(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """For each line with an unknown code, suggest the closest fuzzy match on county name within its state, if any."""
    search_keys = ["statefips", "clean_name"]
    lookup_keys = ["statefips", "countyname"]
    unmatched = lines.withColumns(padded_fips_columns()).join(
        counties, COUNTY, "left_anti"
    )
    unmatched = unmatched.select(
        "row_id", "statefips", clean_county_name("countyname").alias("clean_name")
    )
    unmatched, counties_by_name = run_concurrently(
        lines.sparkSession,
        [
            lambda: checkpoint(unmatched),
            lambda: checkpoint(_group_counties_by_name(counties)),
        ],
    )
    # An exact match is always the closest, so only names without one need fuzzy matching.
    names = (
        unmatched.filter("clean_name != ''")
        .selectExpr(*search_keys, "clean_name AS countyname", "0 AS edits")
        .distinct()
    )
    misspelled = names.join(counties_by_name, lookup_keys, "left_anti")
    best_matches = (
        names.unionByName(
            find_similar_names(
                misspelled, counties_by_name, ["statefips"], "clean_name", "countyname"
            )
        )
        .join(counties_by_name, lookup_keys)
        .select(*search_keys, "edits", "countyfips", "counties")
        .distinct()
        .groupBy(*search_keys, "edits")
        .agg(
            F.min("countyfips").alias("suggested_fips"),
            F.sum("counties").alias("tied_counties"),
        )
        .groupBy(search_keys)
        .agg(
            F.min_by(
                F.struct("suggested_fips", "edits", "tied_counties"), "edits"
            ).alias("nearest")
        )
    )
    return (
        unmatched.join(best_matches, search_keys, "left")
        .select("row_id", *search_keys, "nearest.*")
        .fillna(0, "tied_counties")
    )


def recover_county_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a county, by name, for the feed lines whose code is blank or unknown."""
    counties = extract_counties(read_input(spark, data_dir, "area_geocodes"))
    return suggest_counties(read_input(spark, data_dir, "feed_rows"), counties)


def monotone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply isotonic regression to make each cumulative series non-decreasing, and return the adjustments."""
    return compute_isotonic_adjustments(read_input(spark, data_dir, "feed_rows"))
