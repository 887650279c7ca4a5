"""Streaming jobs over staged daily records.

Each table stores the arrival time of the records that survive deduplication. Micro-batches are merged with the
same aggregation as a full load, so the result does not depend on batch order or batch size.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, received_date
from tallyhouse.model import COUNTY_DAY_KEY, TYPE_CODES
from tallyhouse.operators.counts import (
    ARRIVAL_ORDER,
    COUNT_KEY,
    PAIR_KEY,
    get_latest_counts,
    get_latest_records,
    usable_records,
)
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.load.facts import register_fact_view
from tallyhouse.plans.load.runner import Load
from tallyhouse.plans.load.staged import read_source
from tallyhouse.plans.load.steps import GEOGRAPHY_STEPS
from tallyhouse.plans.maintain.updates import ingest_records
from tallyhouse.sources.inputs import read_input_stream
from tallyhouse.sources.measures import read_measures
from tallyhouse.sources.months import KeyedTable, compact
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.batches import BATCH_BYTES, process_micro_batches

# A record is late if it arrives more than this many days after its report date.
LATE_AFTER_DAYS = 7


def _merge_measure_state(sides: DataFrame) -> DataFrame:
    """Return the latest record and first arrival time of each measure per county and day."""
    return sides.groupBy(PAIR_KEY).agg(
        *(F.expr(f"max({name}_latest) AS {name}_latest") for name in TYPE_CODES),
        *(F.expr(f"min({name}_first) AS {name}_first") for name in TYPE_CODES),
    )


COUNTY_DAYS = KeyedTable("county_days", PAIR_KEY, _merge_measure_state)
COUNTY_COUNTS = KeyedTable("county_counts", COUNT_KEY, get_latest_records)


def stream_load_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally load cases and deaths into the warehouse, handling corrections, duplicates and late data.

    If the store has no counties, the geography tables are loaded from ``data_dir`` first.
    """
    store = Store(spark, out_dir)

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        if "counties" not in draft or draft.read("counties").isEmpty():
            geography = Load(store).run(
                GEOGRAPHY_STEPS, partial(read_source, spark, data_dir)
            )
            draft.datasets.update(geography.draft.datasets)
        ingest_records(draft, batch_df)

    records = read_input_stream(spark, data_dir, "staged_daily", batch_bytes)
    release = process_micro_batches(records, store, "load_measures", load_batch)
    register_fact_view(release)
    return read_measures(release).select(
        "table_name", *COUNTY_DAY_KEY, "quantity", "record_id"
    )


def _select_complete_pairs(county_days: DataFrame) -> DataFrame:
    return county_days.filter(
        "cases_first IS NOT NULL AND deaths_first IS NOT NULL"
    ).selectExpr(
        *COUNTY_DAY_KEY,
        "cases_latest.quantity AS cases",
        "deaths_latest.quantity AS deaths",
        "greatest(cases_first, deaths_first) AS paired_at",
    )


def join_measures_batch(draft: Draft, records: DataFrame) -> None:
    """Upsert a batch into ``county_days``, which buffers unmatched measures, and append changes to ``pair_changes``."""
    latest_expr = f"struct({', '.join(ARRIVAL_ORDER)}, quantity)"
    sides = usable_records(records).selectExpr(
        *PAIR_KEY,
        *(
            f"IF(type_code = '{code}', {latest_expr}, NULL) AS {name}_latest"
            for name, code in TYPE_CODES.items()
        ),
        *(
            f"IF(type_code = '{code}', received_at, NULL) AS {name}_first"
            for name, code in TYPE_CODES.items()
        ),
    )
    upsert = COUNTY_DAYS.upsert(draft, _merge_measure_state(sides))
    pairs = _select_complete_pairs(upsert.after())
    changed_pairs = pairs.join(
        _select_complete_pairs(upsert.before()), pairs.columns, "left_anti"
    )
    compact(draft, "pair_changes")
    draft.append(
        "pair_changes", changed_pairs.withColumn("release_no", F.lit(draft.number))
    )


def stream_align_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join cases and deaths by county and day as they arrive, updating the pair when either is corrected."""
    records = read_input_stream(spark, data_dir, "staged_daily", batch_bytes)
    release = process_micro_batches(
        records, Store(spark, out_dir), "align_measures", join_measures_batch
    )
    return _select_complete_pairs(COUNTY_DAYS.read(release))


def total_batch(draft: Draft, records: DataFrame) -> None:
    """Upsert a batch into ``county_counts`` and apply the resulting deltas to ``state_totals``."""
    upsert = COUNTY_COUNTS.upsert(draft, get_latest_counts(records))
    group_cols = ["statefips", "type_code", "reportdate"]
    contributions = [
        upsert.after().selectExpr(*group_cols, "1L AS counties", "quantity AS total"),
        upsert.before().selectExpr(
            *group_cols, "-1L AS counties", "-quantity AS total"
        ),
    ]
    if "state_totals" in draft:
        contributions.append(draft.read("state_totals"))
    sum_exprs = [F.sum(name).alias(name) for name in ("counties", "total")]
    draft.replace(
        "state_totals", union_all(contributions).groupBy(group_cols).agg(*sum_exprs)
    )


def stream_state_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain daily totals per state. A correction replaces the previous value instead of adding to it."""
    records = read_input_stream(spark, data_dir, "staged_daily", batch_bytes)
    return process_micro_batches(
        records, Store(spark, out_dir), "state_totals", total_batch
    ).read("state_totals")


def monitor_batch(draft: Draft, records: DataFrame) -> None:
    """Append a batch's new records to ``arrivals`` and recompute ``arrival_figures`` for its received dates.

    A redelivered record keeps its original received timestamp, so only those dates are checked for duplicates.
    """
    arrivals = records.withColumn("received_date", received_date()).selectExpr(
        "record_id",
        "received_date",
        "coalesce(statefips, '') AS statefips",
        f"datediff(received_date, reportdate) > {LATE_AFTER_DAYS} AS late",
        "quantity < 0 AS negative",
        " OR ".join(f"{name} IS NULL" for name in records.columns) + " AS incomplete",
    )
    batch_dates = [
        day for (day,) in arrivals.select("received_date").distinct().collect()
    ]
    months = sorted({day.replace(day=1).isoformat() for day in batch_dates})
    in_batch_dates = F.col("received_date").isin(batch_dates)
    month_col = month_start("received_date")

    compact(draft, "arrivals", month_col)
    new_arrivals = arrivals.distinct()
    if "arrivals" in draft:
        new_arrivals = new_arrivals.join(
            draft.read("arrivals", months).filter(in_batch_dates),
            "record_id",
            "left_anti",
        )
    draft.append("arrivals", new_arrivals, month_col)

    count_exprs = [
        F.count_if(flag).alias(f"{flag}_records")
        for flag in ("late", "negative", "incomplete")
    ]
    received = draft.read("arrivals", months).filter(in_batch_dates)
    metrics = received.groupBy("statefips", "received_date").agg(
        F.count("*").alias("record_count"), *count_exprs
    )
    if "arrival_figures" in draft:
        metrics = metrics.unionByName(
            draft.read("arrival_figures", months).filter(~in_batch_dates)
        )
    draft.append("arrival_figures", metrics, month_col, replacing=months)


def stream_arrival_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count total, late, negative and incomplete records per state and received date."""
    records = read_input_stream(spark, data_dir, "staged_daily", batch_bytes)
    return process_micro_batches(
        records, Store(spark, out_dir), "arrival_windows", monitor_batch
    ).read("arrival_figures")
