"""Register an existing warehouse in the SQL catalog, given only its directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import COUNTY, WAREHOUSE
from tallyhouse.operators.counts import PAIR_KEY
from tallyhouse.plans.load.facts import county_facts, register_fact_view
from tallyhouse.plans.load.runner import Load
from tallyhouse.plans.load.screens import AVG_DEATHS_COLUMN
from tallyhouse.plans.load.staged import read_source
from tallyhouse.plans.load.steps import ALL_STEPS
from tallyhouse.plans.maintain.exports import write_month_partitions
from tallyhouse.sources import catalog
from tallyhouse.sources.store import Store, quote_identifier


def open_warehouse(
    spark: SparkSession, data_dir: str, database: str = "warehouse"
) -> DataFrame:
    """Register a store's tables, fact view, error log and outputs in ``database`` and return the view names.

    Reads no sources and writes no tables. Later jobs using the same catalog keep the views up to date.
    """
    release = Store(spark, data_dir).current()
    if not any(name in release for name in WAREHOUSE):
        raise FileNotFoundError(f"{data_dir} holds no published load")
    catalog.register_store(release, database)
    register_fact_view(release)
    return (
        spark.sql(f"SHOW VIEWS IN {quote_identifier(database)}")
        .filter("NOT isTemporary")
        .selectExpr("viewName AS name")
    )


def build_county_overview(spark: SparkSession, database: str) -> DataFrame:
    """Build a per-county summary from the warehouse views registered in ``database``."""

    def read_table(name: str) -> DataFrame:
        return spark.table(f"{quote_identifier(database)}.{name}")

    county_days = (
        read_table(catalog.FACT_VIEW)
        .groupBy(*PAIR_KEY, "cases", "deaths")
        .agg(F.count("*").alias("fact_rows"))
    )
    sum_columns = ["fact_rows", "cases", "deaths"]
    return (
        read_table("counties")
        .join(read_table("states"), "statefips", "left")
        .join(read_table("census"), COUNTY, "left")
        .join(
            county_days.groupBy(COUNTY).agg(
                *(F.sum(name).alias(name) for name in sum_columns)
            ),
            COUNTY,
            "left",
        )
        .join(
            read_table("fact_months")
            .groupBy(COUNTY)
            .agg(F.count("*").alias("folder_rows")),
            COUNTY,
            "left",
        )
        .join(
            read_table("cases")
            .groupBy(COUNTY)
            .agg(F.max("loaddate").alias("loaddate")),
            COUNTY,
            "left",
        )
        .fillna(0, [*sum_columns, "folder_rows"])
        .select(
            *COUNTY,
            "countyname",
            "statename",
            "pop2019",
            AVG_DEATHS_COLUMN,
            *sum_columns,
            "folder_rows",
            "loaddate",
        )
    )


def attach_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime | None = None,
    database: str = "warehouse",
) -> DataFrame:
    """Register the warehouse in ``out_dir`` in the SQL catalog and return a per-county summary.

    Only missing datasets are built first: tables from ``data_dir``, and monthly partitions from the tables.
    """
    store = Store(spark, out_dir)
    release = store.current()
    if missing_steps := [step for step in ALL_STEPS if step.tables[0] not in release]:
        Load(store, at).run(
            missing_steps, partial(read_source, spark, data_dir)
        ).publish()
    if "fact_months" not in (draft := store.draft()):
        write_month_partitions(draft, county_facts(draft.read))
        catalog.publish(draft)
    open_warehouse(spark, store.root, database)
    return build_county_overview(spark, database)
