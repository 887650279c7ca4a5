import math

import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import CellIndex, group_similar_embeddings
from tests.llm.corpus import collect_by_id, reference_connected_components
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def _create_embeddings_df(spark, vectors, labels):
    return spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
    )


def _adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_oversized_cells_split_into_blocks_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((120, 16))
    vectors = centroids[np.append(np.zeros(150, int), rng.integers(0, 120, 300))]
    vectors[50:] += 0.04 * rng.standard_normal((400, 16))
    labels = rng.integers(0, 2, 450)
    index = CellIndex(cell_rows=60, block_rows=25)
    actual = collect_by_id(
        group_similar_embeddings(
            _create_embeddings_df(spark, vectors, labels),
            index=index,
            group_col="label",
        ),
        "vec_id",
    )
    adjacency = _adjacency_matrix(vectors, labels)
    assert [actual[n].n_links for n in range(450)] == adjacency.sum(axis=1).tolist()
    assert {
        n: row.component_id for n, row in actual.items()
    } == reference_connected_components(range(450), np.argwhere(adjacency))
    assert all(row.kept == (n == row.component_id) for n, row in actual.items())


def test_high_recall_just_above_threshold_and_no_false_positives_below(spark):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.standard_normal((2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(2000) < 1500, 0.9301, 0.9299)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    labels = np.zeros(4000, int)
    index = CellIndex(sample_rows=1000, cell_rows=64)
    actual = collect_by_id(
        group_similar_embeddings(
            _create_embeddings_df(spark, vectors, labels), index=index
        ),
        "vec_id",
    )
    counts = np.array([actual[n].n_links for n in range(4000)])
    true_counts = _adjacency_matrix(vectors, labels).sum(axis=1)
    assert (counts <= true_counts).all()
    assert counts.sum() >= 0.95 * true_counts.sum()


@pytest.mark.parametrize("noise", [0.1, 0.27])
def test_finds_all_edges_in_large_near_duplicate_cluster(spark, noise):
    vectors = np.random.default_rng(3).standard_normal((6000, 64))
    labels = np.zeros(6000, int)
    vectors[:2000] = 1 + noise * vectors[:2000]
    actual = collect_by_id(
        group_similar_embeddings(
            _create_embeddings_df(spark, vectors, labels), index=CellIndex(cell_rows=64)
        ),
        "vec_id",
    )
    assert [actual[n].n_links for n in range(6000)] == _adjacency_matrix(
        vectors, labels
    ).sum(axis=1).tolist()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        *[(32, [1.0, 0.1], 1)] * 2,
    ]
    rows_with_conflicting_cols = [(*row, "x", "y") for row in rows]
    embeddings = spark.createDataFrame(
        rows_with_conflicting_cols, f"{VECTOR_SCHEMA}, vector string, n_links string"
    )
    expected = [
        (n, 3, 30, n == 30) if n in (30, 31, 32) else (n, 0, n, True)
        for n, _, _ in rows
    ]
    assert_same_rows(group_similar_embeddings(embeddings, group_col="label"), expected)
    assert group_similar_embeddings(embeddings.limit(0)).count() == 0
