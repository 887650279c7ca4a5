"""Report why a delivered file or a listed state was not loaded into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, run_concurrently
from tallyhouse.model import LAYOUTS
from tallyhouse.operators.integrity import column_violation
from tallyhouse.operators.relational import latest_per_key
from tallyhouse.plans.load.facts import preview_geography_tables
from tallyhouse.plans.prepare.feeds import read_landed_feed
from tallyhouse.plans.prepare.geography import flatten_hierarchy, split_levels
from tallyhouse.sources.inputs import read_input, read_landings
from tallyhouse.sources.landing import LANDING_ORDER, Landings, Patterns, has_known_kind
from tallyhouse.sources.workbooks import read_workbooks


def _with_match_flag(
    df: DataFrame, flag_col: str, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row has a match in ``lookup``."""
    return df.join(
        lookup.selectExpr(*join_keys, f"true AS {flag_col}").distinct(),
        join_keys,
        "left",
    ).fillna(False, flag_col)


def classify_landings(landings: Landings) -> DataFrame:
    """Return each landed file's size and status: the first reason a load skips it, or ``used``."""
    files = landings.files.selectExpr(
        "landing_id", "file_name", "file_kind", "landed_at", "byte_count AS size_bytes"
    )
    readers = [
        lambda: read_workbooks(landings.files),
        lambda: read_landed_feed(landings),
    ]
    workbooks, feed = run_concurrently(files.sparkSession, readers)
    flagged = checkpoint(
        _with_match_flag(files, "unreadable", workbooks.unreadable, ["landing_id"])
    )
    latest = latest_per_key(
        flagged.filter("size_bytes > 0 AND NOT unreadable"),
        ["file_name"],
        LANDING_ORDER,
    )
    flagged = _with_match_flag(flagged, "newest", latest, ["landing_id"])
    flagged = _with_match_flag(
        flagged,
        "refused",
        feed.refused().withColumnRenamed("file_id", "landing_id"),
        ["landing_id"],
    )
    status = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.col("unreadable"), "unreadable")
        .when(~F.col("newest"), "replaced")
        .when(~has_known_kind(), "unknown_kind")
        .when(F.col("refused"), "refused")
        .otherwise("used")
    )
    return flagged.select(*files.columns, status.alias("status"))


def landing_audit(
    spark: SparkSession, data_dir: str, patterns: Patterns | None = None
) -> DataFrame:
    """Report whether a load uses each landed file and, if not, why it is skipped."""
    return classify_landings(read_landings(spark, data_dir, patterns))


def unplaced_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state rows excluded from the hierarchy, and therefore from the facts, with the reason for each."""
    levels = split_levels(read_input(spark, data_dir, "state_geocodes"))
    postal_codes = read_input(spark, data_dir, "state_postal_codes")
    get_table = preview_geography_tables(spark, data_dir)
    valid_hierarchy = flatten_hierarchy(levels, postal_codes).filter(
        column_violation(LAYOUTS["hierarchy"]).isNull()
    )
    # Lookups that each state row must match, in the order a load checks them.
    checks = {
        "no_postal_code": (postal_codes, ["statename"]),
        "no_division": (levels.divisions, ["regionid", "divisionid"]),
        "no_region": (levels.regions, ["regionid"]),
        "does_not_fit": (
            valid_hierarchy,
            ["regionid", "divisionid", "statefips", "statename"],
        ),
        "disputed_state": (get_table("states"), ["statefips"]),
        "disputed_division": (get_table("divisions"), ["divisionid"]),
        "disputed_region": (get_table("regions"), ["regionid"]),
    }
    states = levels.states
    for reason, (lookup, join_keys) in checks.items():
        states = _with_match_flag(states, f"passes_{reason}", lookup, join_keys)
    reason = F.coalesce(
        *(F.when(~F.col(f"passes_{reason}"), reason) for reason in checks)
    ).alias("reason")
    states = states.select(
        "row_id", "regionid", "divisionid", "statefips", "statename", reason
    )
    return states.filter("reason IS NOT NULL")
