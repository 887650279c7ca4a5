"""Common relational operators. Deduplication uses aggregation, so Spark's partial aggregation before the
shuffle prevents hot keys from causing skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. The false positive rate is about 3% at eight million keys.
_BLOOM_FILTER_WORDS = 2**20


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    return spark.range(0).select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a plain projection into every filter that references it, but not a generator's output.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, to reduce the shuffle in a later join.

    The keys are broadcast as a Bloom filter of bounded size. Key types must match on both sides.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_idx = F.expr(f"pmod({hash_sql}, {_BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = keys_df.groupBy(word_idx.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_idx == F.col("filter_word")) & (
        F.bitwise_not("filter_bits").bitwiseAND(bitmask) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the ``order_by`` and ``value_cols`` columns of the last row by ``order_by``.

    ``extra_aggs`` adds named aggregates over all rows for each key, computed in the same pass.
    """
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest"), *aggregates
    )
    return latest_df.select(*keys, "latest.*", *extra_aggs)


def superseded_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the older duplicates that ``latest_per_key`` drops."""
    key_stats = df.groupBy(*keys).agg(
        F.max(order_col).alias("winner"), F.count("*").alias("contenders")
    )
    duplicate_keys = key_stats.filter("contenders > 1").drop("contenders")
    return (
        df.join(duplicate_keys, list(keys))
        .filter(F.col(order_col) < F.col("winner"))
        .drop("winner")
    )


def build_lookup(
    df: DataFrame, key_col: str, value_col: str, order_col: str = "row_id"
) -> DataFrame:
    """Build a key-value lookup table from the latest row per key, even if its value is null."""
    return latest_per_key(df, [key_col], [order_col], [value_col]).select(
        key_col, value_col
    )


def period_average(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_periods: int,
    output_col: str,
) -> DataFrame:
    """Divide each key's sum by a fixed number of periods, including periods with no rows."""
    return df.groupBy(*keys).agg((F.sum(value_col) / num_periods).alias(output_col))


def update_from_aggregate(
    target: DataFrame, source: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Overwrite ``column`` in every target row from a source with one row per key. Unmatched rows get null."""
    return (
        target.drop(column)
        .join(source.select(*keys, column), list(keys), "left")
        .select(target.columns)
    )
