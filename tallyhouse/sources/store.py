"""Versioned output storage with atomic commits across multiple datasets.

Every write goes to a new folder under ``data/``. A numbered manifest under ``releases/`` lists the folders
that make up each dataset, and a change is published by creating the next manifest. Readers therefore
never see a partial load, a failed job leaves the previous release intact, and nothing is ever deleted
or overwritten. A store expects one writer at a time.
"""

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.execution import new_scratch_path
from tallyhouse.operators.relational import empty_frame
from tallyhouse.sources import files

log = logging.getLogger(__name__)

# Placeholder partition name for unpartitioned datasets.
_UNPARTITIONED = ""
_CSV_SOURCE = """csv OPTIONS (header true, multiLine true, escape '"')"""


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def schema_to_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def _release_manifest_path(root: str, release_no: int) -> str:
    return f"{root}/releases/{release_no:010d}.json"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Spark supports bucketing only through its catalog."""
    name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass
class Release:
    """A snapshot of a store's datasets. ``notes`` holds job state that persists across releases."""

    spark: SparkSession
    root: str
    number: int = 0
    datasets: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a dataset's data folders, optionally limited to the given partitions."""
        partition_folders = self.datasets[name]["partitions"]
        if (
            partitions is not None
            and _UNPARTITIONED in partition_folders
            and _UNPARTITIONED not in partitions
        ):
            raise ValueError(f"{name} in {self.root} is not partitioned")
        selected = partition_folders if partitions is None else partitions
        return [
            f"{self.root}/{folder}"
            for partition in selected
            for folder in partition_folders.get(partition, [])
        ]

    def layers(self, name: str) -> dict[str, int]:
        """Return the number of layers (one per write) in each partition of a dataset."""
        partition_folders = self.datasets[name]["partitions"] if name in self else {}
        return {
            partition: len(folders) for partition, folders in partition_folders.items()
        }

    def schema(self, name: str) -> str:
        return self.datasets[name]["schema"]

    def version(self, name: str) -> str:
        """Return the unique version ID of an unpartitioned dataset."""
        return self.datasets[name]["partitions"][_UNPARTITIONED][0].split("/")[2]

    def patches(self, name: str) -> list[str]:
        """Return the patch folders holding changes to a bucketed table since its last full write, oldest first."""
        return [
            f"{self.root}/{folder}" for folder in self.datasets[name].get("patches", [])
        ]

    def storage_clause(self, name: str) -> str:
        """Build the ``CREATE TABLE`` clauses that expose an unpartitioned dataset as an external table."""
        dataset, (folder,) = self.datasets[name], self.folders(name)
        clause = _CSV_SOURCE if dataset.get("format") == "csv" else "parquet"
        if bucket_spec := dataset.get("buckets"):
            columns = ", ".join(bucket_spec["columns"])
            clause += f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {bucket_spec['count']} BUCKETS"
        if partition_column := dataset.get("partitioned_by"):
            clause += f" PARTITIONED BY ({partition_column})"
        return f"USING {clause} LOCATION {quote_literal(folder)}"

    def query(self, name: str, base_table: str) -> str:
        """Build the SQL that reads a dataset from a table over its folder. Patches override rows with the same key."""
        if not self.patches(name):
            return f"SELECT * FROM {base_table}"
        columns = ", ".join(self.spark.table(base_table).columns)
        key = ", ".join(self.datasets[name]["buckets"]["columns"])
        return f"""
            SELECT {columns} FROM {base_table} LEFT ANTI JOIN ({self._all_patches(name)}) patched USING ({key})
            UNION ALL SELECT {columns} FROM ({self._latest_patches(name)}) WHERE NOT removed
        """

    def _all_patches(self, name: str) -> str:
        scans = (
            f"SELECT *, {i} AS patch_no FROM parquet.{quote_identifier(path)}"
            for i, path in enumerate(self.patches(name))
        )
        return " UNION ALL ".join(scans)

    def _latest_patches(self, name: str) -> str:
        key = ", ".join(self.datasets[name]["buckets"]["columns"])
        rank_expr = f"rank() OVER (PARTITION BY {key} ORDER BY patch_no DESC) AS age"
        return f"SELECT * EXCEPT (patch_no, age) FROM (SELECT *, {rank_expr} FROM ({self._all_patches(name)})) WHERE age = 1"

    def read(
        self, name: str, partitions: Collection[str] | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read a table, or only the given partitions. Set ``hidden`` to include a bucketed table's hidden columns."""
        dataset = self.datasets[name]
        if dataset.get("format", "parquet") != "parquet":
            raise ValueError(
                f"{name} is not a table but {dataset['format']} files in {self.folders(name)}"
            )
        if "buckets" in dataset and partitions is None:
            schema_ddl = ", ".join(
                filter(None, [dataset["schema"], hidden and dataset["hidden"]])
            )
            with _temporary_table(self.spark) as table:
                self.spark.sql(
                    f"CREATE TABLE {table} ({schema_ddl}) {self.storage_clause(name)}"
                )
                return self.spark.sql(self.query(name, table))
        if folders := self.folders(name, partitions):
            return self.spark.read.schema(dataset["schema"]).parquet(*folders)
        return empty_frame(self.spark, dataset["schema"])


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until it is published."""

    def new_folder(
        self,
        name: str,
        schema: str,
        file_format: str = "parquet",
        partitioned_by: str = "",
    ) -> str:
        """Point a dataset at a new folder and return its path for the caller to write to."""
        folder = self._unused_folder(name)
        dataset = {
            "schema": schema,
            "format": file_format,
            "partitions": {_UNPARTITIONED: [folder]},
        }
        self.datasets[name] = dataset | (
            {"partitioned_by": partitioned_by} if partitioned_by else {}
        )
        return f"{self.root}/{folder}"

    def replace(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> None:
        """Overwrite an entire table."""
        self.datasets[name] = {
            "schema": schema_to_ddl(df),
            "partitions": self._write(name, df, partition_by),
        }

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None = None,
        replacing: Collection[str] = (),
    ) -> Release:
        """Append rows to a table, dropping the partitions or folders in ``replacing``. No other data is rewritten.

        Returns a view of the store in which the table contains only the appended rows.
        """
        appended = {
            "schema": schema_to_ddl(df),
            "partitions": self._write(name, df, partition_by),
        }
        existing = self.datasets[name]["partitions"] if name in self else {}
        replaced = {entry.removeprefix(f"{self.root}/") for entry in replacing}
        partitions = {
            partition: [folder for folder in folders if folder not in replaced]
            for partition, folders in existing.items()
            if partition not in replaced
        }
        for partition, folders in appended["partitions"].items():
            partitions[partition] = partitions.get(partition, []) + folders
        self.datasets[name] = appended | {"partitions": partitions}
        return Release(self.spark, self.root, self.number, {name: appended})

    def replace_bucketed(
        self,
        schemas: Mapping[str, str],
        df: DataFrame,
        bucket_by: Sequence[str],
        num_buckets: int,
        hidden: str = "",
    ) -> DataFrame:
        """Overwrite multiple bucketed tables in a single pass, routing rows by ``table_name``.

        The tables share a bucket spec, so joining or grouping them on ``bucket_by`` needs no shuffle. For one file
        per bucket, hash-partition ``df`` the same way. Returns all written rows, read back from the files.
        """
        folder = self._unused_folder("-".join(schemas))
        writer = (
            df.write.format("parquet")
            .partitionBy("table_name")
            .bucketBy(num_buckets, *bucket_by)
            .sortBy(*bucket_by)
        )
        with _temporary_table(self.spark) as table:
            writer.saveAsTable(table, path=f"{self.root}/{folder}")
        for name, schema in schemas.items():
            files.make_folder(self.spark, f"{self.root}/{folder}/table_name={name}")
            self.datasets[name] = {
                "schema": schema,
                "hidden": hidden,
                "partitions": {_UNPARTITIONED: [f"{folder}/table_name={name}"]},
                "buckets": {"columns": list(bucket_by), "count": num_buckets},
            }
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def patch(self, name: str, df: DataFrame, merge: bool = False) -> None:
        """Upsert rows into a table bucketed by its key, or delete them where ``removed`` is true.

        If ``merge`` is set, the existing patches are first compacted into one.
        """
        existing_patches = self.datasets[name].get("patches", [])
        if merge:
            existing_patches = self._write(
                name, self.spark.sql(self._latest_patches(name)), None
            )[_UNPARTITIONED]
        self.datasets[name] = self.datasets[name] | {
            "patches": existing_patches + self._write(name, df, None)[_UNPARTITIONED]
        }

    def report(self, name: str, findings: DataFrame, keep_earlier: bool = False) -> int:
        """Write rows that need review, log a warning if there are any, and return their count."""
        if not keep_earlier:
            self.datasets.pop(name, None)
        appended = self.append(name, findings)
        if count := appended.read(name).count():
            log.warning("%s: %d rows, see %s", name, count, *appended.folders(name))
        return count

    def snapshot(self) -> Release:
        """Return a snapshot of the draft that is unaffected by later writes."""
        return Release(
            self.spark, self.root, self.number, dict(self.datasets), dict(self.notes)
        )

    def publish(self) -> Release:
        """Commit the draft atomically. Fails if another release has been published since the draft was created."""
        manifest = {"datasets": self.datasets, "notes": self.notes}
        files.create_json_atomically(
            self.spark, _release_manifest_path(self.root, self.number), manifest
        )
        return self.snapshot()

    def _unused_folder(self, name: str) -> str:
        return f"data/{name}/{self.number:06d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, df: DataFrame, partition_by: Column | None
    ) -> dict[str, list[str]]:
        folder = self._unused_folder(name)
        if partition_by is None:
            df.write.parquet(f"{self.root}/{folder}")
            return {_UNPARTITIONED: [folder]}
        df.withColumn("part", partition_by).write.partitionBy("part").parquet(
            f"{self.root}/{folder}"
        )
        partition_dirs = files.list_names(self.spark, f"{self.root}/{folder}", "part=*")
        return {
            entry.removeprefix("part="): [f"{folder}/{entry}"]
            for entry in partition_dirs
        }


class Store:
    """A versioned store at ``root``, which defaults to a new folder in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_scratch_path(spark, "store"))

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published.

        Release numbers are contiguous, so an exponential search finds the latest without listing every manifest.
        """
        release_no, step = 0, 1
        while step:
            if files.exists(
                self.spark, _release_manifest_path(self.root, release_no + step)
            ):
                release_no, step = release_no + step, 2 * step
            else:
                step //= 2
        manifest = (
            files.read_json(self.spark, _release_manifest_path(self.root, release_no))
            if release_no
            else {}
        )
        return Release(self.spark, self.root, release_no, **manifest)

    def draft(self) -> Draft:
        """Create a draft of the next release, based on the latest one."""
        base = self.current()
        return Draft(self.spark, self.root, base.number + 1, base.datasets, base.notes)

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest release, for the storage retention policy to expire.

        This includes folders written by jobs that are still running or waiting to be resumed.
        """
        release = self.current()
        referenced = {
            tuple(folder.split("/")[1:3])
            for dataset in release.datasets.values()
            for folders in (*dataset["partitions"].values(), dataset.get("patches", []))
            for folder in folders
        }
        return [
            f"{self.root}/data/{name}/{version}"
            for name in files.list_names(self.spark, f"{self.root}/data")
            for version in files.list_names(self.spark, f"{self.root}/data/{name}")
            if (name, version) not in referenced
        ]
