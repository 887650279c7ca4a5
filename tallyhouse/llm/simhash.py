"""Near-duplicate detection using SimHash, with an exact, tiled comparison of fingerprints.

Fingerprints are deduplicated first, so a group of exact duplicates is compared only once. Distinct fingerprints are
grouped into tiles by popcount. The Hamming distance between two fingerprints is at least the difference between their
popcounts, so only tiles with popcounts within the radius are paired, and each pair is compared exhaustively with XOR.

This alone is still quadratic, so a large corpus is first split into LSH buckets (the ``lane`` column) that are tiled
independently. Fingerprints within the radius match on at least one of ``radius + 1`` bit bands and therefore share a
bucket. Neither step introduces false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.execution import materialize, get_shuffle_partitions
from tallyhouse.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tallyhouse.llm.texts import map_texts, repartition_texts

SEED = 42
_COMPARISONS_PER_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer. Each bit is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> dict:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": [fingerprint(text, shingle_words) for text in texts],
    }


def _lsh_bands(radius: int, buckets_per_band: int) -> Column:
    """Return a fingerprint's LSH bucket ids: one per band, or a single global bucket when that is cheaper."""
    num_bands = radius + 1
    band_width = 64 // num_bands
    if min(buckets_per_band, 2**band_width) <= num_bands:
        return F.array(F.lit(0))
    bands = [
        F.shiftrightunsigned(
            F.shiftleft("fingerprint", i * band_width), 64 - band_width
        )
        for i in range(num_bands)
    ]
    return F.array(
        *(
            F.pmod(F.xxhash64(band), buckets_per_band) * num_bands + i
            for i, band in enumerate(bands)
        )
    )


def _build_tiles(
    distinct_df: DataFrame, radius: int, rows_per_tile: int, rows_per_bucket: int
) -> DataFrame:
    bucket_ids = _lsh_bands(radius, math.ceil(distinct_df.count() / rows_per_bucket))
    bucketed_df = distinct_df.select(
        "*",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(bucket_ids).alias("lane"),
    )
    tile_counts = bucketed_df.groupBy("lane", "ones").agg(
        F.ceil(F.count("*") / rows_per_tile).alias("parts")
    )
    return (
        bucketed_df.join(materialize(tile_counts), ["lane", "ones"])
        .groupBy(
            "lane",
            "ones",
            F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part"),
        )
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("tile"))
    )


def build_tile_pairs(
    distinct_df: DataFrame, radius: int, rows_per_tile: int, rows_per_bucket: int
) -> DataFrame:
    """Return the unique (``left``, ``right``) tile pairs in each bucket whose popcounts are within ``radius``."""
    tiles = materialize(
        _build_tiles(distinct_df, radius, rows_per_tile, rows_per_bucket)
    )
    tile_key = F.struct("ones", "part")
    left_df = tiles.select(
        "lane",
        tile_key.alias("left_place"),
        F.col("tile").alias("left"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    pairs = left_df.join(tiles, ["lane", "ones"]).filter(
        F.col("left_place") <= tile_key
    )
    repartitioned_df = pairs.repartition(
        get_shuffle_partitions(distinct_df.sparkSession),
        "lane",
        "left_place",
        "ones",
        "part",
    )
    return repartitioned_df.select("left", F.col("tile").alias("right"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        union_find = UnionFind()
        for left_tile, right_tile in zip(batch["left"], batch["right"]):
            left_nodes, left_hashes = (
                field.to_numpy() for field in left_tile.values.flatten()
            )
            right_nodes, right_hashes = (
                field.to_numpy() for field in right_tile.values.flatten()
            )
            chunk_size = max(1, _COMPARISONS_PER_CHUNK // len(right_hashes))
            for start in range(0, len(left_hashes), chunk_size):
                distances = np.bitwise_count(
                    (left_hashes[start : start + chunk_size, None] ^ right_hashes).view(
                        np.uint64
                    )
                )
                if distances.min() <= radius:
                    left_indices, right_indices = np.nonzero(distances <= radius)
                    union_find.add(
                        left_nodes[start + left_indices], right_nodes[right_indices]
                    )
        yield union_find.as_batch()


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    rows_per_tile: int = 8192,
    rows_per_bucket: int = 131_072,
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    ``rows_per_tile`` and ``rows_per_bucket`` are target sizes. They affect performance only, not the result.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    has_id = F.col("doc_id").isNotNull()
    distinct_df = materialize(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    pairs = build_tile_pairs(distinct_df, radius, rows_per_tile, rows_per_bucket)
    components = connected_components(
        pairs.mapInArrow(partial(_compare_tiles, radius=radius), EDGE_SCHEMA)
    )
    component_id = F.when(has_id, F.coalesce("component_id", "node"))
    return fingerprints.join(
        distinct_df.join(components, "node", "left"), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (signed long), ``component_id`` (the smallest id in
    the component) and ``kept`` (whether that is the row's own id). Text is split on ASCII whitespace, and only ASCII
    letters are lowercased.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null and empty texts have fingerprint zero
    and are matched like any other. Long texts are not truncated. Duplicate rows get the same result, and rows with
    the same id share a component if that id is the smallest for each of their fingerprints. A row with a null id is
    never matched, has a null component and is kept. Empty input gives an empty result, and other columns are ignored.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = map_texts(
        repartition_texts(documents, id_col, text_col),
        fingerprint_fn,
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(fingerprints, radius)
