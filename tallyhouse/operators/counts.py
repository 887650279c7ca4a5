"""Deduplicate staged daily records, including corrections and redeliveries, to one count per county and day.

A later record replaces an earlier one rather than adding to it. After this step a county has at most one row
per measure and calendar day, however often it reported, so window functions over a county's series are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import COUNTY_DAY_KEY, TYPE_CODES

ARRIVAL_ORDER = ["received_at", "record_id"]

# The county comes first: sort-based aggregation compares a prefix of the first key before whole rows.
PAIR_KEY = ["countyfips", "reportdate", "statefips"]
COUNT_KEY = [*PAIR_KEY, "type_code"]


def usable_records(records: DataFrame, *type_codes: str) -> DataFrame:
    """Return records with non-null keys and quantity for the given measures (both by default)."""
    complete = records.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*COUNTY_DAY_KEY, "quantity"])
    )
    return complete.filter(
        F.col("type_code").isin(*(type_codes or TYPE_CODES.values()))
    )


def get_latest_records(records: DataFrame, *within: str) -> DataFrame:
    """Return the latest record by arrival for each measure, county, day and any extra ``within`` grouping columns."""
    latest_values = [
        F.max_by(name, "position").alias(name) for name in ("record_id", "quantity")
    ]
    grouped = with_arrival_position(records).groupBy(*COUNT_KEY, *within)
    return grouped.agg(F.max("received_at").alias("received_at"), *latest_values)


def with_arrival_position(records: DataFrame) -> DataFrame:
    """Add ``position``, a numeric sort key equivalent to ordering by ``ARRIVAL_ORDER``.

    It is a decimal in which one microsecond outweighs any difference in record ids. Unlike a struct of the two
    columns, a fixed-width number lets Spark pick the latest record with hash aggregation and codegen, avoiding a sort.
    """
    # Subtraction is independent of the session time zone, unlike ``timestampdiff`` and ``unix_micros``.
    epoch_seconds = "CAST(received_at - TIMESTAMP_NTZ'1970-01-01' AS DECIMAL(18, 6))"
    return records.withColumn(
        "position", F.expr(f"{epoch_seconds} * {2**64} + record_id * 0.000001")
    )


def current_counts(records: DataFrame, *type_codes: str) -> DataFrame:
    """Return the latest ``quantity`` per county and day for the given measures (both by default)."""
    grouped = with_arrival_position(usable_records(records, *type_codes)).groupBy(
        COUNT_KEY
    )
    return grouped.agg(F.max_by("quantity", "position").alias("quantity"))


def pivot_measures(records: DataFrame, *within: str) -> DataFrame:
    """Pivot to one row per county and day, with nullable ``cases`` and ``deaths`` columns.

    Each measure comes from the record with the highest ``position``; ``<measure>_records`` counts the candidates.
    If the input has arrival columns, that record also supplies ``<measure>_received_at`` and ``<measure>_record_id``.
    Deduplicating and pivoting in one aggregation takes one shuffle, whereas joining the measures takes two.
    ``within`` lists extra grouping columns.
    """
    aggregates = []
    for name, code in TYPE_CODES.items():
        is_measure = F.col("type_code") == code
        aggregates.append(
            F.max_by("quantity", F.when(is_measure, F.col("position"))).alias(name)
        )
        aggregates.append(F.count_if(is_measure).alias(f"{name}_records"))
        if "record_id" in records.columns:
            aggregates.append(
                F.max(F.when(is_measure, F.col("received_at"))).alias(
                    f"{name}_received_at"
                )
            )
            aggregates.append(
                F.max_by("record_id", F.when(is_measure, F.col("position"))).alias(
                    f"{name}_record_id"
                )
            )
    return usable_records(records).groupBy(*PAIR_KEY, *within).agg(*aggregates)


def get_latest_counts(records: DataFrame, *within: str) -> DataFrame:
    """Deduplicate usable records like ``get_latest_records``, shuffling both measures as one row per county and day."""
    stack_args = ", ".join(
        f"'{code}', {name}_received_at, {name}_record_id, {name}"
        for name, code in TYPE_CODES.items()
    )
    unpivot_expr = f"stack({len(TYPE_CODES)}, {stack_args}) AS (type_code, received_at, record_id, quantity)"
    pivoted = pivot_measures(with_arrival_position(records), *within)
    return pivoted.selectExpr(*PAIR_KEY, *within, unpivot_expr).filter(
        "quantity IS NOT NULL"
    )
