"""Near-duplicate embedding detection using spherical k-means cells and blockwise cosine similarity within each cell.

Identical vectors are deduplicated first and weighted by their row count. Each distinct vector is assigned to several
nearest cells, so that neighbours across a cell boundary are still compared; a pair is counted only in its first shared
cell. No two centroids reach the similarity threshold, so a large cluster of near-duplicates stays in one cell.
Oversized cells are split into blocks, and each block pair is processed independently. Tasks emit link counts and a
spanning forest rather than the matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup, materialize
from tallyhouse.llm.components import UnionFind, connected_components
from tallyhouse.llm.workspace import workspace

_SIMILARITIES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class CellIndex:
    """Settings for assigning vectors to cells. Centroids are fitted on a sample, but every vector is indexed."""

    sample_rows: int = 50_000
    """Maximum number of vectors sampled to fit the centroids. There is at most one centroid per eight samples."""
    cell_rows: int = 512
    """Target number of vectors per cell in the largest group."""
    probes: int = 4
    """Number of cells each vector is assigned to. Higher values improve recall near the threshold."""
    block_rows: int = 4096
    """Target number of vectors per block when an oversized cell is split."""
    rounds: int = 10
    """Number of k-means iterations. Cells only need to be balanced, not optimal."""


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_cosine_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    chunk_rows = max(1, _SIMILARITIES_PER_CHUNK // max(1, len(right)))
    for start in range(0, len(left), chunk_rows):
        yield start, left[start : start + chunk_rows] @ right.T


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, probes: int
) -> np.ndarray:
    """Return the indices of the ``probes`` nearest centroids for each unit vector, by cosine similarity."""
    probes = min(probes, len(centroids))
    chunks = _iter_cosine_chunks(unit_vectors, centroids)
    return np.concatenate(
        [
            np.argpartition(cosines, -probes)[:, -probes:].astype(np.int32)
            for _, cosines in chunks
        ]
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop each centroid whose cosine similarity to an earlier retained centroid is at least ``threshold``."""
    keep_mask = np.ones(len(centroids), bool)
    for start, cosines in _iter_cosine_chunks(centroids, centroids):
        for i, below_threshold in enumerate(cosines < threshold, start):
            if keep_mask[i]:
                keep_mask[i + 1 :] &= below_threshold[i + 1 :]
    return centroids[keep_mask]


def spherical_kmeans(
    unit_vectors: np.ndarray, max_cells: int, iterations: int, threshold: float
) -> np.ndarray:
    """Fit up to ``max_cells`` unit centroids to randomly ordered unit vectors. An empty cell keeps its centroid.

    Standard k-means gives a dense cluster centroids in proportion to its size, so most of its members would share
    no cell. To prevent this, centroids with a cosine similarity of at least ``threshold`` are deduplicated.
    """
    centroids = _deduplicate_centroids(unit_vectors[:max_cells], threshold)
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, find_nearest_cells(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
        centroids = _deduplicate_centroids(centroids, threshold)
    return centroids


def _fit_centroids(
    distinct_df: DataFrame, index: CellIndex, threshold: float
) -> dict[int, np.ndarray]:
    """Fit centroids on a sample, separately for each vector dimensionality in that sample."""
    max_group_size = (
        distinct_df.groupBy("group", "dimensions")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    target_cells = math.ceil(max_group_size * index.probes / index.cell_rows)
    fraction = min(1.0, index.sample_rows / max(1, distinct_df.count()))
    sampled_df = distinct_df.filter(
        F.pmod(F.xxhash64("node"), 2**40) < fraction * 2**40
    )
    sample = (
        sampled_df.orderBy(F.xxhash64("node"))
        .limit(index.sample_rows)
        .select("dimensions", "vector")
        .toArrow()
    )
    centroids = {}
    for dim in pc.unique(sample["dimensions"]).to_pylist():
        vectors = _normalize_vectors(
            sample.filter(pc.equal(sample["dimensions"], dim))["vector"]
        )
        centroids[dim] = spherical_kmeans(
            vectors,
            max(1, min(target_cells, len(vectors) // 8)),
            index.rounds,
            threshold,
        )
    return centroids


def _with_cells(
    distinct_df: DataFrame, index: CellIndex, threshold: float
) -> DataFrame:
    centroids_bc = distinct_df.sparkSession.sparkContext.broadcast(
        _fit_centroids(distinct_df, index, threshold)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(batch["dimensions"]).to_pylist():
                dim_batch = batch.filter(pc.equal(batch["dimensions"], dim))
                centroids = centroids_bc.value.get(dim, np.ones((1, dim)))
                cells = find_nearest_cells(
                    _normalize_vectors(dim_batch["vector"]), centroids, index.probes
                )
                cell_lists = pa.FixedSizeListArray.from_arrays(
                    cells.ravel(), cells.shape[1]
                )
                yield dim_batch.append_column(
                    "cells", cell_lists.cast(pa.list_(pa.int32()))
                )

    return distinct_df.mapInArrow(
        assign_cells,
        distinct_df.withColumn("cells", F.lit(None).cast("array<int>")).schema,
    )


def _build_block_pairs(indexed_df: DataFrame, block_rows: int) -> DataFrame:
    """Split cells into blocks and replicate each vector once per block pair that includes its block."""
    cell_keys = ["group", "dimensions", "cell"]
    members_df = indexed_df.withColumn("cell", F.explode("cells"))
    row_bytes = 64 + F.octet_length(F.col("group").cast("string"))
    cell_sizes_df = prepare_lookup(
        members_df.groupBy(cell_keys).count().filter("count > 1"), row_bytes
    )
    num_blocks = F.ceil(F.col("count") / block_rows)
    return (
        members_df.join(cell_sizes_df, cell_keys)
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("count", "other")
    )


def _share_earlier_cell(
    cell: int, left_cells: np.ndarray, right_cells: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) vector pairs that also share a lower-numbered cell."""
    shared_cells = np.intersect1d(left_cells[left_cells < cell], right_cells)
    left, right = (
        (cells.T[:, :, None] == shared_cells).any(axis=0)
        for cells in (left_cells, right_cells)
    )
    return left.astype(np.float32) @ right.astype(np.float32).T > 0


def _compare_blocks(members: pa.Table, threshold: float) -> pa.Table:
    """Compare one block pair and return each linked vector's link count and its parent in the spanning forest."""
    cell, low, high = (members[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, copies, block_ids = (
        members[name].to_numpy() for name in ("node", "copies", "block")
    )
    cells = pc.list_flatten(members["cells"]).to_numpy().reshape(len(nodes), -1)
    unit_vectors = _normalize_vectors(members["vector"])
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    link_counts = np.zeros(len(nodes), np.int64)
    forest = UnionFind()
    for start, cosines in _iter_cosine_chunks(unit_vectors[left], unit_vectors[right]):
        adjacency = cosines >= threshold
        if low == high:
            np.fill_diagonal(adjacency[:, start:], False)
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        if not rows.size:
            continue
        left_idx = left[start + rows]
        right_idx = right[columns]
        adjacency = adjacency[rows].take(columns, axis=1)
        forest.add_matrix(adjacency, nodes[left_idx], nodes[right_idx])
        adjacency &= ~_share_earlier_cell(cell, cells[left_idx], cells[right_idx])
        link_counts[left_idx] += adjacency @ copies[right_idx]
        if low != high:
            link_counts[right_idx] += np.einsum("i,ij->j", copies[left_idx], adjacency)
    result = pa.table(
        {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
    )
    children, parents = forest.stars()
    return result.append_column(
        "parent", pc.take(parents, pc.index_in(result["node"], pa.array(children)))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    index: CellIndex = CellIndex(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Link vectors with a float64 cosine similarity of at least ``threshold``, and keep one per connected component.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the component) and ``kept``. Vectors are compared only if they have the same
    length and, if given, the same ``group_col`` value. Pairs below the threshold are never linked; pairs that share
    no cell are missed.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are left unlinked and kept, as are
    rows with a null group or id. Identical vectors and duplicate rows are always linked. Different vectors with the
    same id have their links combined. Empty input produces an empty result, and other columns are ignored.
    """
    input_df = vectors_df.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).alias("vector"),
        (F.col(group_col) if group_col else F.lit(0)).alias("group"),
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("group").isNotNull()
        & _is_finite_nonzero(F.col("vector"))
    )
    content_hash = F.array(
        *(F.xxhash64(F.lit(seed), "group", "vector") for seed in range(2))
    )
    grouped = input_df.filter(is_valid).groupBy("group", "vector")
    grouped = grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    with workspace(vectors_df.sparkSession) as persist:
        with workspace(vectors_df.sparkSession) as persist_temp:
            distinct_df = persist_temp(
                grouped.withColumn("dimensions", F.size("vector"))
            )
            indexed_df = persist(_with_cells(distinct_df, index, threshold))
        links_df = persist(
            _build_block_pairs(indexed_df, index.block_rows)
            .groupBy("group", "dimensions", "cell", "low", "high")
            .applyInArrow(
                lambda members: _compare_blocks(members, threshold),
                "node long, links long, parent long",
            )
        )
        nodes_df = materialize(
            indexed_df.select(content_hash.alias("content"), "node", "copies")
            .join(
                links_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(
                connected_components(links_df.filter(F.col("parent").isNotNull())),
                "node",
                "left",
            )
        )
    # Invalid rows get id-based join keys, which match nothing and avoid skewing a single partition.
    keyed_df = input_df.select(
        "vec_id",
        F.when(is_valid, content_hash).otherwise(F.array("vec_id")).alias("content"),
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return keyed_df.join(nodes_df, "content", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
