"""Warehouse error log. It is stored outside the releases because a failed load does not publish one."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import time_literal
from tallyhouse.model import LOAD_ERRORS
from tallyhouse.operators.relational import empty_frame
from tallyhouse.sources import files
from tallyhouse.sources.store import Store

MESSAGE_WIDTH = LOAD_ERRORS.fields[-1].width


class LoadError(RuntimeError):
    """Raised when a load fails without publishing. ``entries`` holds the rows appended to the error log."""

    def __init__(self, message: str, entries: DataFrame):
        super().__init__(message)
        self.entries = entries


class ConstraintError(LoadError):
    """Raised when a load is rejected because rows violate warehouse constraints."""


def read_load_errors(store: Store) -> DataFrame:
    """Read all entries from the warehouse error log."""
    log_dir = f"{store.root}/{LOAD_ERRORS.name}"
    if not files.exists(store.spark, log_dir):
        return empty_frame(store.spark, LOAD_ERRORS.schema)
    return store.spark.read.schema(LOAD_ERRORS.schema).parquet(
        log_dir, recursiveFileLookup=True
    )


def log_load_errors(
    store: Store, failures: DataFrame, timestamp: datetime
) -> DataFrame:
    """Append failures (``progname``, ``errcode``, ``bad_rows``, ``errmesg``) to the log and return the new entries."""
    entries = failures.select(
        "progname",
        "errcode",
        F.col("bad_rows").cast("bigint"),
        time_literal(timestamp).alias("progtime"),
        F.substring("errmesg", 1, MESSAGE_WIDTH).alias("errmesg"),
    )
    # Use a unique subdirectory: steps can fail concurrently, and two Spark jobs cannot append to one directory at once.
    entries.write.parquet(f"{store.root}/{LOAD_ERRORS.name}/{uuid.uuid4().hex}")
    return entries


def log_exception(
    store: Store, step_name: str, error: Exception, timestamp: datetime
) -> LoadError:
    """Log a failed step's exception and return a ``LoadError`` for the caller to raise."""
    failure = store.spark.range(1, numPartitions=1).select(
        F.lit(step_name).alias("progname"),
        F.lit(type(error).__name__).alias("errcode"),
        F.lit(None).alias("bad_rows"),
        F.lit(str(error)).alias("errmesg"),
    )
    return LoadError(
        f"{step_name} failed: {str(error)[:MESSAGE_WIDTH]}",
        log_load_errors(store, failure, timestamp),
    )
