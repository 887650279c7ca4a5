"""Connected components of a graph given as edges between integer ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


class UnionFind:
    """Union-find that reduces any number of edges to one per node, pointing to the smallest node in its component."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._pending = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self._links.append(np.stack([left, right]))
        self._pending += len(left)
        if self._pending > EDGES_PER_TASK:
            self._links, self._pending = [np.stack(self.stars())], 0

    def add_matrix(
        self, adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> None:
        """Add an adjacency matrix of ``left`` rows and ``right`` columns without enumerating a dense group's edges.

        Every row must have an edge. Each row is attached to its first adjacent column, which inherits the row's edges.
        """
        first_neighbors = adjacency.argmax(axis=1)
        order = np.argsort(first_neighbors)
        hubs, starts = np.unique(first_neighbors[order], return_index=True)
        merged_bits = np.bitwise_or.reduceat(
            np.packbits(adjacency, axis=1)[order], starts
        )
        rows, columns = np.nonzero(np.unpackbits(merged_bits, axis=1))
        self.add(left, right[first_neighbors])
        self.add(right[hubs[rows]], right[columns])

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted non-root nodes and their roots. A root is the smallest node in its component."""
        nodes, edges = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        parent = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        has_parent = parent != np.arange(len(nodes))
        return nodes[has_parent], nodes[parent[has_parent]]

    def as_batch(self) -> pa.RecordBatch:
        return pa.record_batch(list(self.stars()), names=["node", "parent"])


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        union_find.add(batch["node"].to_numpy(), batch["parent"].to_numpy())
    yield union_find.as_batch()


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("links")
    )
    return node_stats.filter("has_parent = 1 AND links > 1").count() == 0


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest id reachable from it as ``component_id``. Root nodes are omitted.

    ``edges`` point from a ``node`` to a smaller ``parent``, as produced by ``UnionFind``. Each iteration contracts
    edges within partitions and then halves the paths across partitions, until the graph is a star forest. Edges are
    partitioned by their larger endpoint to avoid skew at the root of a large component. Each iteration is
    materialized in the shared directory.
    """
    edges = materialize(edges.select("node", "parent"))
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        edges = materialize(
            edges.repartition(n_partitions, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges = _compress_paths(edges)
