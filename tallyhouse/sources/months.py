"""Tables partitioned by month of ``reportdate``, so that a write touches only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import materialize, get_shuffle_partitions
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.relational import bloom_prefilter, union_all
from tallyhouse.sources import files
from tallyhouse.sources.store import Draft, Release

# A partition's newest layers are compacted once it has this many layers.
MAX_LAYERS = 12

# Batch partitions no larger than an equal share of this size are looked up together in one small join.
LIGHT_PARTS_BYTES = 2 * 1024 * 1024

# A keyed table gets one county bucket per _PARTITIONS_PER_BUCKET shuffle partitions of the session that creates it.
_MIN_BUCKETS, _PARTITIONS_PER_BUCKET = 4, 64

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def list_month_partitions(rows: DataFrame) -> list[str]:
    """Return the sorted month partitions in ``rows``. There is only one value per month, so collecting is safe."""
    return sorted(
        month
        for (month,) in rows.select(month_start().cast("string")).distinct().collect()
    )


def overwrite_month_partitions(
    draft: Draft, name: str, rows: DataFrame, months: Sequence[str]
) -> None:
    """Overwrite the given month partitions, creating the table if it does not exist."""
    draft.append(name, rows, month_start(), replacing=months)


def compact(
    draft: Draft,
    name: str,
    partition_by: Column | None = None,
    thin: Transform = _identity,
) -> None:
    """Compact partitions that have reached ``MAX_LAYERS``, skipping old layers larger than all newer ones combined.

    This limits write amplification: a row is rewritten only when its layer doubles, however many batches arrive.
    """
    folders_to_merge = []
    for partition in (
        partition
        for partition, count in draft.layers(name).items()
        if count >= MAX_LAYERS
    ):
        folders = draft.folders(name, [partition])
        sizes = [files.get_size_bytes(draft.spark, folder) for folder in folders]
        folders_to_merge += folders[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            ) :
        ]
    if folders_to_merge:
        draft.append(
            name,
            thin(
                draft.spark.read.schema(draft.schema(name)).parquet(*folders_to_merge)
            ),
            partition_by,
            folders_to_merge,
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of county days whose upsert cost scales with batch size rather than table size.

    It is partitioned by month and county bucket, since a single county resending its history touches every month.
    Each batch is appended as a layer. ``resolve`` drops superseded rows when a partition with multiple layers is
    read or compacted. ``present`` transforms the deduplicated rows for readers.
    """

    name: str
    key: Sequence[str]
    resolve: Transform
    present: Transform = _identity

    def read(self, release: Release) -> DataFrame:
        """Read the table as of ``release``, with one row per key."""
        layer_counts = release.layers(self.name)
        single_layer = release.read(
            self.name,
            [partition for partition, count in layer_counts.items() if count == 1],
        )
        multi_layer = release.read(
            self.name,
            [partition for partition, count in layer_counts.items() if count > 1],
        )
        return self.present(single_layer.unionByName(self.resolve(multi_layer)))

    def upsert(
        self, draft: Draft, rows: DataFrame, bulk: Column | None = None
    ) -> "Upsert":
        """Upsert ``rows``, which must be unique by key.

        Rows are rebalanced by partition to avoid small files. Rows matching ``bulk`` skip that shuffle and should
        span only one or two months.
        """
        default_buckets = max(
            _MIN_BUCKETS, get_shuffle_partitions(draft.spark) // _PARTITIONS_PER_BUCKET
        )
        buckets = draft.notes.setdefault(f"{self.name}_buckets", default_buckets)
        partition = F.concat_ws(
            "_", month_start(), F.pmod(F.xxhash64("countyfips"), buckets)
        )
        compact(draft, self.name, partition, self.resolve)
        snapshot = draft.snapshot()
        non_bulk_rows = rows if bulk is None else rows.filter(~bulk.eqNullSafe(True))
        output_rows = (
            non_bulk_rows.withColumn("part", partition)
            .hint("rebalance", "part")
            .drop("part")
        )
        if bulk is not None:
            output_rows = output_rows.union(rows.filter(bulk))
        return Upsert(self, snapshot, draft.append(self.name, output_rows, partition))


@dataclass(frozen=True)
class Upsert:
    """The before and after state of the upserted keys, for incrementally updating downstream tables."""

    table: KeyedTable
    earlier: Release
    added: Release

    def batch(self) -> DataFrame:
        """Return the incoming rows."""
        return self.added.read(self.table.name)

    def before(self) -> DataFrame:
        """Return the previous rows for the batch's keys. The lookup runs once and scans only the batch's partitions."""
        return self._before

    def after(self) -> DataFrame:
        """Return the rows for the batch's keys after the upsert."""
        return self.uncontested().unionByName(self.contested())

    def uncontested(self) -> DataFrame:
        """Return the rows of ``after`` in newly created partitions. These are always inserts."""
        return self.added.read(
            self.table.name, self.added.layers(self.table.name).keys() - self._shared()
        )

    def contested(self) -> DataFrame:
        """Return the rows of ``after`` in existing partitions, which cover every key in ``before``."""
        return self.table.resolve(
            self.added.read(self.table.name, self._shared()).unionByName(self._before)
        )

    @cached_property
    def _before(self) -> DataFrame:
        """Look up the previous rows. Partitions with few incoming rows are joined separately, so Spark can broadcast
        their keys and avoid shuffling them. The rest are prefiltered with a Bloom filter; otherwise each batch with
        a few late reports for every month would shuffle the whole table."""
        name = self.table.name
        key = list(self.table.key)
        shared_partitions = self._shared()
        sizes = {
            part: files.get_size_bytes(
                self.added.spark, *self.added.folders(name, [part])
            )
            for part in shared_partitions
        }
        small_partitions = {
            part
            for part in shared_partitions
            if sizes[part] * len(shared_partitions) <= LIGHT_PARTS_BYTES
        }
        matches = []
        for partitions in filter(
            None, (small_partitions, shared_partitions - small_partitions)
        ):
            existing = self.earlier.read(name, partitions)
            incoming = self.added.read(name, partitions)
            candidates = (
                existing
                if partitions is small_partitions
                else bloom_prefilter(existing, incoming, key)
            )
            matches.append(candidates.join(incoming, key, "left_semi"))
        return (
            materialize(self.table.resolve(union_all(matches)))
            if matches
            else self.batch().limit(0)
        )

    def _shared(self) -> set[str]:
        return (
            self.added.layers(self.table.name).keys()
            & self.earlier.layers(self.table.name).keys()
        )
