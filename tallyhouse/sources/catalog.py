"""Register a store's tables, fact view and outputs under stable names in Spark's catalog for SQL users.

Each stored version of a dataset is registered as a separate, immutable external table. The stable names are views,
each switched to a new version in a single statement. The fact view reads the versioned tables directly, so it
always reflects one consistent release. Dropping any of these tables or views leaves the data files intact.
"""

import re
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from tallyhouse.functions.delimited import split_fields_sql
from tallyhouse.model import FACT_TABLES, LAYOUTS, LOAD_ERRORS, WAREHOUSE, Field, Table
from tallyhouse.operators.line_rules import reject_reason_sql, typed_values_sql
from tallyhouse.operators.relational import empty_frame
from tallyhouse.sources import files
from tallyhouse.sources.store import (
    Draft,
    Release,
    Store,
    quote_identifier,
    quote_literal,
)

FACT_VIEW = "county_facts"
OUTPUT_DATASETS = (
    "fact_months",
    "fact_changes",
    "public_counts",
    "wide_cases",
    "wide_deaths",
)

_FACT_VIEW_QUERY = """
    SELECT regionname, divisionname, statefips, statecode, countyfips, countyname, reportdate,
           cases.quantity AS cases, deaths.quantity AS deaths
    FROM ({cases}) cases
    JOIN ({deaths}) deaths USING (countyfips, reportdate, statefips)
    JOIN ({counties}) counties USING (statefips, countyfips)
    JOIN ({states}) states USING (statefips)
    JOIN ({bridge}) bridge USING (statefips)
    JOIN ({divisions}) divisions USING (divisionid)
    JOIN ({regions}) regions USING (regionid)
"""


def _column_ddl(field: Field) -> str:
    data_type = f"varchar({field.width})" if field.type == "string" else field.type
    return f"{field.name} {data_type}" + (" NOT NULL" if field.required else "")


def _constraint_properties(table: Table) -> str:
    """Build a TBLPROPERTIES clause recording the table's constraints, which Spark does not store for Parquet."""
    constraints = {
        "required": [field.name for field in table.fields if field.required],
        "primary_key": table.key,
        **{f"foreign_key.{parent.name}": parent.key for parent in table.parents},
    }
    return (
        "TBLPROPERTIES ("
        + ", ".join(
            f"'{kind}' = '{','.join(cols)}'" for kind, cols in constraints.items()
        )
        + ")"
    )


def _versioned_table_name(release: Release, name: str) -> str:
    return f"{name}_{release.version(name).replace('-', '_')}"


def _register_version(release: Release, database: str, name: str) -> str:
    """Register the release's version of a dataset, and return a query for its rows."""
    if len(folders := release.folders(name)) > 1:
        return " UNION ALL ".join(
            f"SELECT * FROM parquet.{quote_identifier(folder)}" for folder in folders
        )
    table_name = f"{quote_identifier(database)}.{_versioned_table_name(release, name)}"
    columns = release.schema(name)
    properties = ""
    if table := WAREHOUSE.get(name):
        columns = ", ".join(map(_column_ddl, table.fields))
        properties = _constraint_properties(table)
    if not release.spark.catalog.tableExists(table_name):
        release.spark.sql(
            f"CREATE TABLE {table_name} ({columns}) {release.storage_clause(name)} {properties}"
        )
        if "partitioned_by" in release.datasets[name]:
            release.spark.catalog.recoverPartitions(table_name)
    return release.query(name, table_name)


def _create_or_alter_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create a view or update its query. Altering a view is atomic, whereas replacing it would drop it first."""
    view = f"{quote_identifier(database)}.{name}"
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).tableType == "VIEW"
    ):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {view}")
        spark.sql(
            f"CREATE VIEW {view} {_constraint_properties(WAREHOUSE[name]) if name in WAREHOUSE else ''} AS {query}"
        )


def _staging_query(layout: str, folder: str) -> str:
    """Build a query for the valid lines under a folder at query time, skipping each file's header line."""
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in typed_values_sql(layout).items()
    )
    return f"""
        WITH lines AS (
            SELECT value AS line_text, _metadata.file_path, _metadata.file_block_start,
                   monotonically_increasing_id() AS serial
            FROM text.{quote_identifier(folder)} WITH (recursiveFileLookup = 'true')
        ), placed AS (
            SELECT *, row_number() OVER (PARTITION BY file_path, file_block_start ORDER BY serial) AS place FROM lines
        ), accepted AS (
            SELECT {split_fields_sql("line_text")} AS fields
            FROM placed
            WHERE (file_block_start > 0 OR place > 1) AND {reject_reason_sql(layout)} IS NULL
        )
        SELECT {select_list} FROM accepted
    """


def _register_release(
    release: Release, database: str, changed_datasets: Collection[str]
) -> None:
    spark = release.spark
    queries = {
        name: _register_version(release, database, name)
        for name in (*WAREHOUSE, *OUTPUT_DATASETS)
        if name in release
    }
    if queries.keys() >= set(FACT_TABLES) and set(changed_datasets) & set(FACT_TABLES):
        _create_or_alter_view(
            spark, database, FACT_VIEW, _FACT_VIEW_QUERY.format(**queries)
        )
    for layout, table in LAYOUTS.items():
        if table.name in release:
            queries[table.name] = _staging_query(layout, *release.folders(table.name))
    for name in queries.keys() & changed_datasets:
        _create_or_alter_view(spark, database, name, queries[name])


def _drop_stale_versions(database: str, *retained_releases: Release) -> None:
    spark = retained_releases[0].spark
    names = (*WAREHOUSE, *OUTPUT_DATASETS)
    retained_tables = {
        _versioned_table_name(release, name)
        for release in retained_releases
        for name in names
        if name in release
    }
    for _, table, _ in spark.sql(
        f"SHOW TABLES IN {quote_identifier(database)}"
    ).collect():
        if table not in retained_tables and re.fullmatch(
            rf"({'|'.join(names)})_\d+_[0-9a-f]{{12}}", table
        ):
            spark.sql(f"DROP TABLE {quote_identifier(database)}.{table}")


def register_error_log(store: Store, database: str) -> None:
    """Register a store's error log as the ``load_errors`` view, which re-lists the log's files on every query."""
    spark = store.spark
    folder = f"{store.root}/{LOAD_ERRORS.name}"
    db_location = quote_literal(f"{store.root}/catalog/{database}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {db_location}"
    )
    if not files.glob_paths(spark, f"{folder}/*/*.parquet"):
        # Spark needs at least one file to infer the schema of a file-backed view.
        empty_frame(spark, LOAD_ERRORS.schema).write.parquet(
            f"{folder}/{uuid.uuid4().hex}"
        )
    query = f"SELECT * FROM parquet.{quote_identifier(folder)} WITH (recursiveFileLookup = 'true')"
    _create_or_alter_view(spark, database, LOAD_ERRORS.name, query)


def register_store(
    release: Release, database: str, staging_folders: Mapping[str, str] | None = None
) -> None:
    """Expose a store as a database that stays in sync with later releases published through this catalog.

    ``staging_folders`` points the staging tables at files outside the store.
    """
    spark = release.spark
    register_error_log(Store(spark, release.root), database)
    spark.sql(
        f"COMMENT ON DATABASE {quote_identifier(database)} IS {quote_literal(release.root)}"
    )
    files.make_folder(spark, f"{release.root}/catalog/{database}")
    external_queries = {
        LAYOUTS[layout].name: _staging_query(layout, path)
        for layout, path in (staging_folders or {}).items()
    }
    _register_release(
        release, database, release.datasets.keys() - external_queries.keys()
    )
    for name, query in external_queries.items():
        _create_or_alter_view(spark, database, name, query)
    missing_datasets = {*WAREHOUSE, *OUTPUT_DATASETS} - release.datasets.keys()
    for name in missing_datasets | (
        {FACT_VIEW} if missing_datasets & set(FACT_TABLES) else set()
    ):
        spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(database)}.{name}")
    _drop_stale_versions(database, release)


def publish(draft: Draft) -> Release:
    """Publish a draft, and update the views of every database in this catalog that is registered for its store.

    The previous release's tables stay registered for queries that are still being planned.
    """
    catalog = draft.spark.catalog
    databases = [
        database
        for database in files.list_names(draft.spark, f"{draft.root}/catalog")
        if catalog.databaseExists(quote_identifier(database))
        and catalog.getDatabase(quote_identifier(database)).description == draft.root
    ]
    if not databases:
        return draft.publish()
    previous_release = Store(draft.spark, draft.root).current()
    release = draft.publish()
    changed_datasets = [
        name
        for name, dataset in release.datasets.items()
        if dataset != previous_release.datasets.get(name)
    ]
    for database in databases:
        _register_release(release, database, changed_datasets)
        _drop_stale_versions(database, previous_release, release)
    return release
