import random

import numpy as np
import pytest

from tallyhouse.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tests.llm.corpus import reference_connected_components


def _expected_components(edges):
    component = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in component.items() if node != root}


def test_union_find_maps_nodes_to_smallest_id_in_component():
    edges = np.random.default_rng(1).integers(-300, 300, (400, 2))
    union_find = UnionFind()
    for batch in np.array_split(edges, 5):
        union_find.add(*batch.T)
    assert dict(zip(*union_find.stars())) == _expected_components(edges.tolist())


@pytest.mark.parametrize("density", [0.01, 0.04, 0.9])
def test_adjacency_matrix_gives_same_components_as_edge_list(density):
    adjacency = np.random.default_rng(3).random((70, 45)) < density
    left = np.flatnonzero(adjacency.any(axis=1))
    right = np.arange(50, 95)
    union_find = UnionFind()
    union_find.add_matrix(adjacency[left], left, right)
    assert dict(zip(*union_find.stars())) == _expected_components(
        [(row, right[column]) for row, column in np.argwhere(adjacency)]
    )


def test_connects_chains_and_hubs_across_partitions(spark):
    chain = random.Random(2).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 2000) for n in range(2001, 2100)),
        (2099, -(2**40)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    actual = connected_components(edges_df, links_per_task=40).collect()
    assert sorted(map(tuple, actual)) == sorted(_expected_components(edges).items())
