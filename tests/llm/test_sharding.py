from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import create_documents_df

TREE = ShardTree.uniform(regions=2, racks_per_region=2, shards_per_rack=3)
NUM_KEYS = 40_000


def _assign_shards(spark, *trees):
    return [
        tuple(row)
        for row in spark.range(NUM_KEYS)
        .select(*(shard_for_key(F.col("id"), tree) for tree in trees))
        .collect()
    ]


def test_key_distribution_is_proportional_to_shard_weights(spark):
    tree = TREE.reweighted({0: 4, 7: 0}).extended(Shard("region2", "rack0", 2))
    counts = Counter(shard for (shard,) in _assign_shards(spark, tree))
    for shard_id, shard in enumerate(tree.shards):
        assert counts[shard_id] == pytest.approx(NUM_KEYS * shard.weight / 16, rel=0.08)


@pytest.mark.parametrize(
    "added", [Shard("region0", "rack1"), Shard("region5", "rack0")]
)
def test_adding_shard_moves_only_its_share_of_keys(spark, added):
    target_shards = [
        new
        for old, new in _assign_shards(spark, TREE, TREE.extended(added))
        if old != new
    ]
    assert set(target_shards) == {12}
    assert len(target_shards) == pytest.approx(NUM_KEYS / 13, rel=0.08)


@pytest.mark.parametrize(
    "weights, subtree", [({0: 1.5, 1: 0.5}, range(3)), ({0: 2, 3: 0}, range(6))]
)
def test_rebalancing_subtree_moves_keys_only_within_subtree(spark, weights, subtree):
    reassignments = {
        pair
        for pair in _assign_shards(spark, TREE, TREE.reweighted(weights))
        if pair[0] != pair[1]
    }
    assert reassignments and all(
        old in subtree and new in subtree for old, new in reassignments
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    rows = [(n, "copy" if n % 3 else f"text {n}") for n in range(600)]
    rows += [(5, "copy"), (None, None), (None, None), (-1, "x" * 10**6)]
    docs_df = create_documents_df(spark, rows, "slot", "order", "row")
    assigned = assign_shards(docs_df, TREE, key_col="text").collect()
    slots_by_shard = defaultdict(list)
    for row in assigned:
        slots_by_shard[row.shard].append(row.slot)
    assert len(assigned) == 604 and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({row.shard for row in assigned if row.text == "copy"}) == 1
    assert {(row.order, row.row) for row in assigned} == {("order", "row")}
    configure({"spark.sql.shuffle.partitions": "37"})
    assert Counter(
        assign_shards(docs_df.repartition(5), TREE, key_col="text").collect()
    ) == Counter(assigned)
    assert assign_shards(docs_df.limit(0), TREE).count() == 0


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), TREE, id_col="id"),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    (file,) = (tmp_path / "shards/shard=3/part=1").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(10, 20))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 500


@pytest.mark.parametrize("weight", [0, -1, float("nan")])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError):
        ShardTree((Shard("region", "rack", weight),))
