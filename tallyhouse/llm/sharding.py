"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the row's key with the child's name and scaling by its subtree weight
(as in CRUSH straw2), and the row is routed to the highest-scoring child. A child's score does not depend on its
siblings' weights, so rows only move into or out of subtrees whose weight has changed.

Shards added later are scored as separate subtrees, and rows routed to those subtrees are assigned only among the
added shards. Scaling out therefore moves rows only to the new shards, in proportion to their weight.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup, get_shuffle_partitions

_SLICES_PER_PARTITION = 8
_OFFSET_ROW_BYTES = 64


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0
    """Sequence number of the tree extension that added this shard."""


@dataclass(frozen=True)
class ShardTree:
    """Shard topology in which a shard's id is its index. A zero-weight shard is drained and receives no rows."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        racks = [
            (f"region{region}", f"rack{rack}")
            for region in range(regions)
            for rack in range(racks_per_region)
        ]
        return cls(
            tuple(Shard(*rack) for rack in racks for _ in range(shards_per_rack))
        )

    def extended(self, *new_shards: Shard) -> "ShardTree":
        """Return a copy of the tree with shards added to new or existing racks."""
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            self.shards
            + tuple(replace(shard, generation=generation) for shard in new_shards)
        )

    def reweighted(self, weights: Mapping[int, float]) -> "ShardTree":
        """Return a copy of the tree with updated weights for the given shard ids."""
        return ShardTree(
            tuple(
                replace(shard, weight=weights.get(i, shard.weight))
                for i, shard in enumerate(self.shards)
            )
        )

    def levels(self) -> list[list[list[dict]]]:
        """Return the name, weight and node id of every child, grouped by level and then by parent node."""
        paths = {
            shard_id: ((shard.generation, shard.region), shard.rack, shard_id)
            for shard_id, shard in enumerate(self.shards)
            if shard.weight
        }
        levels, parent_ids = [], {(): 0}
        for depth in (1, 2, 3):
            weights: dict[tuple, float] = defaultdict(float)
            for shard_id, path in paths.items():
                weights[path[:depth]] += self.shards[shard_id].weight
            node_ids = {
                path: path[-1] if depth == 3 else i for i, path in enumerate(weights)
            }
            level: list[list[dict]] = [[] for _ in parent_ids]
            for path, weight in weights.items():
                level[parent_ids[path[:-1]]].append(
                    {"name": json.dumps(path), "weight": weight, "node": node_ids[path]}
                )
            levels.append(level)
            parent_ids = node_ids
        return levels


def shard_for_key(key: Column, tree: ShardTree) -> Column:
    """Return the shard id for a key. Keys are cast to string before hashing, so their type does not matter."""

    def score_child(child: Column) -> Column:
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["name"]), 12)
            + 0.5
        ) / 2.0**52
        return F.struct(
            (F.log(uniform_hash) / child["weight"]).alias("straw"),
            child["node"].alias("node"),
        )

    node = F.lit(0)
    for level in tree.levels():
        children = F.from_json(
            F.lit(json.dumps(level)),
            "array<array<struct<name string, weight double, node int>>>",
        )
        node = F.array_max(F.transform(F.get(children, node), score_child))["node"]
    return node


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    *,
    id_col: str = "doc_id",
    key_col: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard, ordered by a hash of the id.

    The shard key defaults to the id; use the text column to co-locate duplicates. Slots are numbered within slices
    of the hash range and then offset, so no task has to hold an entire shard, even with skewed keys.

    Null keys all map to one shard. Duplicate rows, and rows with equal or null ids, get consecutive slots. The text
    is not used unless it is the key. Existing ``shard`` and ``slot`` columns are overwritten, and all other columns
    are preserved. Empty input gives an empty result.
    """
    if {id_col, key_col} & {"shard", "slot"}:
        raise ValueError(
            "the id and the key cannot be named like the results, shard and slot"
        )
    num_slices = math.ceil(
        get_shuffle_partitions(df.sparkSession)
        * _SLICES_PER_PARTITION
        / len(tree.shards)
    )
    id_hash = F.xxhash64(F.col(id_col).cast("string"))
    sharded_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.struct(id_hash, id_col).alias("order"),
        shard_for_key(F.col(key_col or id_col), tree).alias("shard"),
        F.shiftright(id_hash, 64 - num_slices.bit_length()).alias("slice"),
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", slice_offset.alias("before"))
    )
    index_in_slice = (
        F.row_number().over(Window.partitionBy("shard", "slice").orderBy("order")) - 1
    )
    indexed_df = sharded_df.withColumn("within", index_in_slice).join(
        prepare_lookup(offsets_df, _OFFSET_ROW_BYTES), ["shard", "slice"]
    )
    return indexed_df.select(
        "row.*", "shard", (F.col("before") + F.col("within")).alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 250_000
) -> None:
    """Write rows to a new directory partitioned as ``shard=<n>/part=<m>``, each with one file of consecutive slots.

    An existing ``part`` column is overwritten.
    """
    partitioned_df = sharded_df.withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
