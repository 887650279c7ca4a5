"""Temporary storage for intermediate results scoped to part of a job."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import new_scratch_path

# Evaluates a DataFrame once by writing it to Parquet in the shared directory and reading it back.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that writes to a new scratch directory, which is deleted on exit.

    A materialized result no longer needs its shuffle files, so within the block Spark is configured to clean them
    up after each action instead of waiting for garbage collection.
    """
    scratch_dir = new_scratch_path(spark, "work")
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)

    def materialize_to_scratch(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield materialize_to_scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
