import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tallyhouse.llm import shared_keys
from tallyhouse.llm.workspace import workspace

COLUMN_NAMES = ["key", "doc_id", "mark"]


def test_shared_keys_map_to_earliest_occurrence_regardless_of_skew(spark):
    rng = random.Random(1)
    occurrences_by_key = defaultdict(list)
    rows = [
        (rng.randrange(-900, 900), rng.randrange(-9, 9), rng.randrange(9))
        for _ in range(2000)
    ]
    rows += [
        (1000, doc_id, rng.randrange(9))
        for doc_id in (-(2**63), *range(900), 2**63 - 1)
    ]
    # Add two hot keys within one document; only one of them also appears in another document.
    rows += [(key, 5, mark) for key in (1001, 1002) for mark in range(300)] + [
        (1002, 6, 7)
    ]
    rng.shuffle(rows)
    for key, *occurrence in rows:
        occurrences_by_key[key].append(occurrence)
    expected = [
        (*row, *min(occurrences_by_key[row[0]]))
        for row in rows
        if min(occurrences_by_key[row[0]])[0] < max(occurrences_by_key[row[0]])[0]
    ]
    occurrences_df = spark.createDataFrame(rows, COLUMN_NAMES).coalesce(3)
    with workspace(spark) as checkpoint:
        shared_df = shared_keys.find_shared_occurrences(
            occurrences_df,
            lambda batch: [[column.to_numpy() for column in batch.columns]],
            COLUMN_NAMES,
            5,
            checkpoint,
            "mark > 0",
        )
        assert sorted(map(tuple, shared_df.collect())) == sorted(
            row for row in expected if row[2] > 0
        )


def test_hot_key_does_not_skew_bucket_sizes():
    ids = np.arange(100_000)
    packed = pa.Table.from_batches(
        shared_keys._pack_occurrences(
            [ids], lambda batch: [[batch % 2 * batch, batch, batch]], COLUMN_NAMES, 50
        )
    )
    bucket_sizes = defaultdict(int)
    for row in packed.select(["bucket", "pack"]).drop_null().to_pylist():
        bucket_sizes[row["bucket"]] += len(row["pack"])
    assert len(bucket_sizes) == 50 and max(bucket_sizes.values()) < 1.3 * min(
        bucket_sizes.values()
    )
