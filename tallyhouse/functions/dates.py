"""Date and timestamp helpers. All are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_DAY = r"\A(\d{1,2})/(\d{1,2})/"


def parse_header_date(heading: Column | str) -> Column:
    """Parse a column header like ``3/1/2020``, ``3/1/20`` or ``2020-03-01`` as a date. Return null otherwise.

    Two-digit years are interpreted as 20xx.
    """
    iso_date = F.regexp_replace(heading, _MONTH_DAY + r"(\d{4})\z", "$3-$1-$2")
    iso_date = F.regexp_replace(iso_date, _MONTH_DAY + r"(\d{2})\z", "20$3-$1-$2")
    return F.regexp_substr(
        iso_date, F.lit(r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z")
    ).try_cast("date")


def week_start(date_col: Column | str = "reportdate") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str = "reportdate") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def received_date() -> Column:
    """Return the date part of a staged record's ``received_at`` timestamp."""
    return F.col("received_at").cast("date")


def utc_time(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to a naive UTC datetime, the format stored in the warehouse."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(utc_time(timestamp).isoformat()).cast("timestamp_ntz")


def received_between(start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate ``start <= received_at < end``. Pass ``None`` to leave either side unbounded."""
    start_condition = (
        F.col("received_at") >= time_literal(start) if start else F.lit(True)
    )
    return (
        start_condition & (F.col("received_at") < time_literal(end))
        if end
        else start_condition
    )
