"""Spark execution helpers for checkpointing, size-based join hints, partition tuning and concurrent actions."""

import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# A daily record takes about 7 bytes on disk, 10 to 35 in a shuffle, and 200 in an aggregation or a sort.
DENSE_SPLIT_BYTES = 8 * 1024 * 1024
_MAX_ACTIONS = 32
_BROADCAST_THRESHOLDS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)

T = TypeVar("T")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/tallyhouse/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to reliable storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a large DataFrame to a scratch path as Parquet and read it back, so that later scans can be pruned."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def choose_join_hint(df: DataFrame, row_bytes: Column | int) -> str:
    """Return ``broadcast`` if the estimated size of ``df`` is within the broadcast limit, otherwise ``merge``.
    A sort-merge join can spill to disk and lets adaptive query execution split skewed partitions.
    """
    size_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return "broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge"


def prepare_lookup(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Checkpoint a derived lookup table and add a join hint, broadcasting it if small enough to avoid a shuffle.

    Spark cannot know the size of a derived table in advance, and would otherwise start shuffling both sides.
    """
    df = checkpoint(df)
    return df.hint(choose_join_hint(df, row_bytes))


@contextmanager
def disable_auto_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins for actions run inside the ``with`` block.

    Spark decides based on file and shuffle sizes, but arrays of small numbers are many times larger in driver memory.
    """
    original_conf = {key: spark.conf.get(key, None) for key in _BROADCAST_THRESHOLDS}
    for key in original_conf:
        spark.conf.set(key, -1)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _cap_size_config(
    spark: SparkSession, key: str, default: str, limit_bytes: int
) -> None:
    size, unit = re.match(
        r"(\d+)([kmgtp]?)", (spark.conf.get(key, None) or default).strip().lower()
    ).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") > limit_bytes:
        spark.conf.set(key, limit_bytes)


def tune_partition_sizes(spark: SparkSession, dense_bytes: int) -> None:
    """Scale the partition count with the size of a highly compressed input to keep per-task memory bounded.

    Spark sizes partitions by compressed bytes, so one task could otherwise aggregate twenty million rows. The settings
    are not restored because DataFrames are planned lazily. Settings that already give smaller partitions are kept,
    and this is a no-op if the input has at most one split per core.
    """
    num_splits = math.ceil(dense_bytes / DENSE_SPLIT_BYTES)
    if num_splits > spark.sparkContext.defaultParallelism:
        _cap_size_config(
            spark, "spark.sql.files.maxPartitionBytes", "128m", DENSE_SPLIT_BYTES
        )
        _cap_size_config(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "64m",
            DENSE_SPLIT_BYTES,
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(num_splits, get_shuffle_partitions(spark)),
        )


def choose_bucket_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at the core count if ``df`` has at most one partition per core."""
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        cores
        if cores < shuffle_partitions and df.rdd.getNumPartitions() <= cores
        else shuffle_partitions
    )


def ensure_parallelism(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition across all cores, for inputs that are small on disk but expensive to process.

    A DataFrame that already has enough partitions is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores
        else df.repartition(cores, *partition_by)
    )


@contextmanager
def background_actions(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a Spark action to a background thread pool.

    On exit, wait for all actions to finish, then re-raise the first failure in submission order, if any.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_ACTIONS) as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with background_actions(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
