"""Exact similarity join for names within an edit distance of two, without a cross join.

Each name generates signatures such that any two names within the threshold share at least one. Joining on
signature produces candidate pairs, which are then verified by Levenshtein distance.

* Short names use the variants produced by deleting up to two characters. These are highly selective, but
  their number grows quadratically with name length.
* Long names are split into three segments. Two edits leave at least one segment intact, so it appears in
  the other name, shifted by at most two positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1
_MAX_SHORT_NAME_LENGTH = 24


def _generate_deletion_variants(names: DataFrame, name_col: str) -> DataFrame:
    """Generate signatures for up to two deletions. Positions 0 and ``length + 1`` are out-of-range no-ops."""
    variants_sql = f"""flatten(transform(sequence(0, length({name_col})), first -> transform(
        sequence(first + 1, length({name_col}) + 1),
        second -> xxhash64(
            left({name_col}, first - 1)
            || substr({name_col}, first + 1, second - first - 1)
            || substr({name_col}, second + 1)))))"""
    return names.withColumn(
        "signature", F.explode(F.array_distinct(F.expr(variants_sql)))
    )


def _pieces(names: DataFrame, name_col: str, tolerance: int) -> DataFrame:
    """Generate segment signatures, allowing name length and segment offsets to vary by up to ``tolerance``."""
    start = f"piece * size DIV {_NUM_SEGMENTS}"
    width = f"(piece + 1) * size DIV {_NUM_SEGMENTS} - {start}"
    return (
        names.withColumn(
            "size",
            F.expr(
                f"explode(sequence(length({name_col}) - {tolerance}, length({name_col}) + {tolerance}))"
            ),
        )
        .withColumn("piece", F.expr(f"explode(sequence(0, {_NUM_SEGMENTS - 1}))"))
        .withColumn(
            "offset",
            F.expr(f"explode(sequence({start} - {tolerance}, {start} + {tolerance}))"),
        )
        .filter(f"size > {_MAX_SHORT_NAME_LENGTH} AND offset >= 0")
        .withColumn(
            "signature",
            F.expr(f"xxhash64(size, piece, substr({name_col}, offset + 1, {width}))"),
        )
        .drop("size", "piece", "offset")
    )


def find_similar_names(
    query_df: DataFrame,
    ref_df: DataFrame,
    keys: Sequence[str],
    query_col: str,
    ref_col: str,
) -> DataFrame:
    """Return distinct pairs of similar query and reference names per ``keys`` group, with their distance as ``edits``."""
    query_df = query_df.select(*keys, query_col).distinct()
    ref_df = ref_df.select(*keys, ref_col).distinct()
    short_queries = query_df.filter(
        F.length(query_col) <= _MAX_SHORT_NAME_LENGTH + MAX_EDITS
    )
    long_queries = query_df.filter(
        F.length(query_col) > _MAX_SHORT_NAME_LENGTH - MAX_EDITS
    )
    is_short = F.length(ref_col) <= _MAX_SHORT_NAME_LENGTH
    probes = _generate_deletion_variants(short_queries, query_col).union(
        _pieces(long_queries, query_col, MAX_EDITS)
    )
    index = _generate_deletion_variants(ref_df.filter(is_short), ref_col).union(
        _pieces(ref_df.filter(~is_short), ref_col, 0)
    )
    # Force a sort-merge join: Spark's size estimate ignores the signature fan-out and could trigger a broadcast.
    candidates = probes.join(index.hint("merge"), ["signature", *keys]).drop(
        "signature"
    )
    return (
        candidates.withColumn("edits", F.levenshtein(query_col, ref_col, MAX_EDITS))
        .filter("edits >= 0")
        .distinct()
    )
