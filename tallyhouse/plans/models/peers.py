"""Exact k-nearest-neighbor search for the counties with the most similar weekly case rates.

k-means, fitted on a bounded sample, partitions the curves into Voronoi cells. Each county is assigned to its nearest
cell. The search probes the few nearest cells first, then every other cell that could contain a closer neighbor than
those already found, which makes the result exact. Large cells are searched in blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup, materialize, pickle_module_by_value
from tallyhouse.functions.dates import week_start
from tallyhouse.model import COUNTY
from tallyhouse.plans.analytics.basis import read_counts, read_county_population

pickle_module_by_value(__name__)

_PEER_KEY = ["peer_statefips", "peer_countyfips"]
_COUNTY_SCHEMA = "statefips string, countyfips string"
_CELL_ROWS = 256
_BLOCK_ROWS = 4096
_STRIP_ROWS = 256
_SAMPLED_PER_CELL, _ROUNDS = 8, 8


def build_rate_curves(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Build each county's ``curve``: cases per 100,000 residents for every week in which any county has a count."""
    counties = materialize(
        cases.groupBy(*COUNTY, F.unix_date(week_start()).alias("week"))
        .agg(F.sum("quantity").alias("cases"))
        .groupBy(COUNTY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias(
                "by_week"
            )
        )
        .join(population, COUNTY)
    )
    weeks = sorted(
        week
        for (week,) in counties.select(F.explode(F.map_keys("by_week")))
        .distinct()
        .collect()
    )
    rates = F.transform(
        F.lit(weeks).cast("array<int>"),
        lambda week: 1e5 * F.zeroifnull(F.col("by_week")[week]) / F.col("population"),
    )
    return counties.select(*COUNTY, rates.alias("curve"))


def _to_matrix(curves: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(curves).to_numpy().reshape(len(curves), -1)


def _nearest_indices(points: np.ndarray, targets: np.ndarray, count: int) -> np.ndarray:
    """Return the row indices of each point's ``count`` nearest targets, in ascending order of distance."""
    count = min(count, len(targets))
    median = np.median(targets, axis=0)
    index_chunks = []
    targets = targets - median
    for start in range(0, len(points), _STRIP_ROWS):
        distance_scores = (targets**2).sum(axis=1) - 2 * (
            points[start : start + _STRIP_ROWS] - median
        ) @ targets.T
        top_k = np.argpartition(distance_scores, count - 1)[:, :count]
        index_chunks.append(
            np.take_along_axis(
                top_k,
                np.take_along_axis(distance_scores, top_k, axis=1).argsort(),
                axis=1,
            )
        )
    return np.concatenate(index_chunks)


def _fit_centroids(curves: DataFrame, sample_rows: int) -> np.ndarray | None:
    """Fit k-means on a sample and return the centroids of non-empty cells, or None if there are no curves."""
    if not (num_counties := curves.count()):
        return None
    sample_hash = F.pmod(F.xxhash64(*COUNTY), num_counties)
    sample = (
        curves.filter(sample_hash < sample_rows)
        .orderBy(sample_hash, *COUNTY)
        .limit(sample_rows)
    )
    points = _to_matrix(sample.toArrow()["curve"])
    num_cells = math.ceil(
        min(num_counties / _CELL_ROWS, len(points) / _SAMPLED_PER_CELL)
    )
    centroids = np.unique(points[:num_cells], axis=0)
    for _ in range(_ROUNDS):
        _, labels, cell_sizes = np.unique(
            _nearest_indices(points, centroids, 1)[:, 0],
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.zeros((len(cell_sizes), points.shape[1]))
        np.add.at(centroids, labels, points / cell_sizes[labels, None])
    return centroids[np.unique(_nearest_indices(points, centroids, 1))]


def _search_block(queries: pa.Table, candidates: pa.Table, peers: int) -> pa.Table:
    """Return each query's ``peers + 1`` nearest candidates; the extra one allows for a self-match."""
    points = _to_matrix(queries["curve"])
    targets = _to_matrix(candidates["curve"])
    nearest = _nearest_indices(points, targets, peers + 1)
    query_idx = np.repeat(np.arange(len(points)), nearest.shape[1])
    candidate_idx = nearest.ravel()
    key_columns = [
        *queries.select(COUNTY).take(query_idx).columns,
        *candidates.select(COUNTY).take(candidate_idx).columns,
    ]
    return pa.table(
        [
            *key_columns,
            np.linalg.norm(points[query_idx] - targets[candidate_idx], axis=1),
        ],
        [*COUNTY, *_PEER_KEY, "distance"],
    )


def _cells_within_radius(
    point: np.ndarray, searched_cells: list[int], radius: float, centroids: np.ndarray
) -> np.ndarray:
    """Return the unsearched cells that may contain a candidate within ``radius`` of ``point``.

    A cell's candidates lie beyond the hyperplane halfway between its centroid and that of the point's own cell.
    """
    squared_distances = ((centroids - point) ** 2).sum(axis=1)
    centroid_distances = np.linalg.norm(
        centroids - centroids[searched_cells[0]], axis=1
    )
    needs_search = (
        squared_distances - squared_distances[searched_cells[0]]
        <= 2 * centroid_distances * radius + 1e-9 * squared_distances
    )
    needs_search[searched_cells] = False
    return np.flatnonzero(needs_search)


def _search_cells(indexed: DataFrame, candidates: DataFrame, peers: int) -> DataFrame:
    """Find each county's nearest ``candidates`` in every block of its ``cells``, excluding self-matches."""

    def search(block: pa.Table) -> pa.Table:
        return _search_block(
            block.filter(~pc.field("member")), block.filter(pc.field("member")), peers
        )

    queries = indexed.select(
        *COUNTY, "curve", F.explode("cells").alias("cell"), F.lit(False).alias("member")
    )
    combined = candidates.union(queries)
    block_counts = prepare_lookup(
        combined.groupBy("cell", "member").agg(
            F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks")
        ),
        32,
    )
    combined = combined.join(block_counts, ["cell", "member"]).withColumn(
        "block", F.pmod(F.xxhash64(*COUNTY), F.col("blocks"))
    )
    partner_blocks = prepare_lookup(
        combined.selectExpr(
            "cell", "NOT member AS member", "block AS partner"
        ).distinct(),
        32,
    )
    return (
        combined.join(partner_blocks, ["cell", "member"])
        .withColumn(
            "pair", F.expr("IF(member, array(block, partner), array(partner, block))")
        )
        .groupBy("cell", "pair")
        .applyInArrow(
            search,
            f"{_COUNTY_SCHEMA}, peer_statefips string, peer_countyfips string, distance double",
        )
        .filter("statefips != peer_statefips OR countyfips != peer_countyfips")
    )


def _rank_peers(pairs: DataFrame, peers: int) -> DataFrame:
    peer_no = F.row_number().over(
        Window.partitionBy(COUNTY).orderBy("distance", *_PEER_KEY)
    )
    return pairs.select(
        *COUNTY, peer_no.alias("peer_no"), *_PEER_KEY, "distance"
    ).filter(F.col("peer_no") <= peers)


def find_nearest_neighbors(
    curves: DataFrame, peers: int = 5, num_probes: int = 12, sample_rows: int = 100_000
) -> DataFrame:
    """Return each county's ``peers`` nearest neighbors and their distances, searching ``num_probes`` cells first."""
    centroids = _fit_centroids(curves, sample_rows)

    def assign_initial_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _nearest_indices(
                _to_matrix(batch["curve"]), centroids, max(num_probes, peers + 1)
            )
            yield batch.append_column("cells", pa.array(list(cells)))

    def assign_additional_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                _to_matrix(batch["curve"]),
                batch["cells"].to_pylist(),
                batch["reach"].to_pylist(),
            )
            cells = pa.array(
                [_cells_within_radius(*row, centroids) for row in rows],
                pa.list_(pa.int64()),
            )
            yield batch.select([*COUNTY, "curve"]).append_column("cells", cells)

    schema = f"{_COUNTY_SCHEMA}, curve array<double>, cells array<bigint>"
    indexed = materialize(curves.mapInArrow(assign_initial_cells, schema))
    # Counties with identical curves are equally good neighbors, so ``peers + 1`` candidates per curve are enough.
    duplicate_rank = F.row_number().over(Window.partitionBy("curve").orderBy(*COUNTY))
    candidates = indexed.withColumn("place", duplicate_rank).filter(
        F.col("place") <= peers + 1
    )
    candidates = candidates.select(
        *COUNTY, "curve", F.col("cells")[0].alias("cell"), F.lit(True).alias("member")
    )
    candidates = materialize(candidates)
    neighbors = _rank_peers(_search_cells(indexed, candidates, peers), peers)
    if centroids is None or len(centroids) <= num_probes:
        return neighbors
    neighbors = materialize(neighbors)
    search_radii = neighbors.filter(F.col("peer_no") == peers).select(
        *COUNTY, F.col("distance").alias("reach")
    )
    with_radius = indexed.join(search_radii, COUNTY, "left").fillna(math.inf, ["reach"])
    additional_neighbors = _search_cells(
        materialize(with_radius.mapInArrow(assign_additional_cells, schema)),
        candidates,
        peers,
    )
    return _rank_peers(
        neighbors.drop("peer_no").unionByName(additional_neighbors), peers
    )


def peer_counties(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find each county's nearest neighbors nationwide by weekly case rate."""
    return find_nearest_neighbors(
        build_rate_curves(
            read_counts(spark, data_dir, "cases"),
            read_county_population(spark, data_dir),
        ),
        peers,
    )
