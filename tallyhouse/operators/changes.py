"""What changed: between two states of a table, and along the records of one key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, lookup_side
from tallyhouse.operators.ordering import adjacent_value, ordered_slices, sum_before

# A key with about this many records is shared among tasks.
HOT_KEY_ROWS = 25_000
_SAMPLES_PER_HOT_KEY = 50


def compare(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Line up two tables of unique keys and never-null values as ``old_<value>`` and ``new_<value>``.

    ``merge_action`` is what turns the stored table into the incoming one: insert, delete, update or keep.
    """
    old, new = f"old_{value}", f"new_{value}"
    action = F.expr(f"""CASE
        WHEN {old} IS NULL THEN 'insert'
        WHEN {new} IS NULL THEN 'delete'
        WHEN {old} != {new} THEN 'update'
        ELSE 'keep'
    END""")
    stored = stored.selectExpr(*keys, f"{value} AS {old}")
    incoming = incoming.selectExpr(*keys, f"{value} AS {new}")
    return stored.join(incoming, list(keys), "full").withColumn("merge_action", action)


def versions(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """The records at which a key's value changes, with ``version_no``, ``valid_from`` and ``valid_to``.

    The first ``order`` column is the time. A sample finds the keys that are too large for one task. It only
    picks the method: their records are cut into ordered slices, and the result is exact either way.
    """
    records = records.select(*keys, *order, value)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows)
    sampled = records.sample(fraction, seed=0).groupBy(*keys).count()
    hot = sampled.filter(F.col("count") >= fraction * hot_key_rows).drop("count")
    hot = lookup_side(hot, 64 + F.octet_length(F.concat_ws("", *keys)))
    if hot.isEmpty():
        found = _versions_by_window(records, keys, order, value)
    else:
        ordinary = _versions_by_window(
            records.join(hot, list(keys), "left_anti"), keys, order, value
        )
        found = ordinary.unionByName(
            _versions_by_slice(
                records.join(hot, list(keys), "left_semi"), keys, order, value
            )
        )
    return found.selectExpr(
        *keys,
        "int(version_no) AS version_no",
        value,
        f"{order[0]} AS valid_from",
        "valid_to",
    )


def _changed(records: DataFrame, value: str) -> DataFrame:
    """Copies of a record follow it directly and have its value, so they drop out here too."""
    return records.filter(f"previous IS DISTINCT FROM {value}").drop("previous")


def _versions_by_window(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    changes = _changed(records.withColumn("previous", F.lag(value).over(window)), value)
    return changes.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead(order[0]).over(window),
        }
    )


def _versions_by_slice(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    sliced = ordered_slices(records.distinct(), keys, order)
    changes = checkpoint(
        _changed(adjacent_value(sliced, keys, order, value, "previous"), value)
    )
    numbered = checkpoint(sum_before(changes, keys, order, F.lit(1), "version_no"))
    ended = adjacent_value(numbered, keys, order, order[0], "valid_to", following=True)
    return ended.withColumn("version_no", F.col("version_no") + 1).drop("slice_no")
