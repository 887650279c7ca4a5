"""Test the most heavily optimized operators against naive reference implementations."""

import random
from datetime import datetime
from fractions import Fraction
from itertools import groupby
from types import SimpleNamespace

import pytest

from tallyhouse import execution, jobs
from tallyhouse.model import BRIDGE, COUNTIES
from tallyhouse.operators.changes import build_version_history
from tallyhouse.operators.counts import with_arrival_position
from tallyhouse.operators.fuzzy import find_similar_names
from tallyhouse.operators.integrity import (
    count_violations,
    key_profile,
    with_table_name,
)
from tallyhouse.operators.ordering import rank_values_descending
from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    get_physical_plan,
    read_table,
    collect_rows,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_find_similar_names_returns_exactly_the_pairs_within_two_edits(spark):
    rng = random.Random(2)
    alphabet = "abé\N{MUSICAL SYMBOL G CLEF}"

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    lengths = [1, 2, 3, 5, 8, 22, 23, 24, 25, 26, 27, 28, 61] * 2
    candidates = {
        (state, "".join(rng.choices(alphabet, k=length)))
        for state in "XY"
        for length in lengths
    }
    queries = {
        (state, add_typos(name)) for state, name in sorted(candidates) for _ in range(8)
    }
    queries |= {
        (state, text)
        for state, name in candidates
        for text in (name[2:], name[1:-1], "ab" + name, name + "ab")
    }
    expected = [
        (state, name, candidate, edits)
        for state, name in queries
        for candidate_state, candidate in candidates
        if state == candidate_state
        and abs(len(name) - len(candidate)) <= 2
        and (edits := edit_distance(name, candidate)) <= 2
    ]
    result = find_similar_names(
        create_df(spark, "state string, name string", queries),
        create_df(spark, "state string, other string", candidates),
        ["state"],
        "name",
        "other",
    )
    assert_same_rows(result, expected)


def test_recover_county_codes_uses_closest_name_match(spark, data_dir, database):
    counties = [
        county[1:] for county in run_reference_query(database, "prepare_counties")
    ]
    clean_names = {
        name: clean
        for kind, name, clean in run_reference_query(database, "clean_names")
        if kind == "county"
    }
    county_keys = {county[:2] for county in counties}
    expected = []
    for row_id, _, countyfips, countyname, _, statefips, _ in read_table(
        data_dir, "feed_rows"
    ):
        state, name = (statefips or "").rjust(2, "0"), clean_names.get(countyname)
        if (state, (countyfips or "").rjust(5, "0")) not in county_keys:
            candidates = [
                (code, candidate)
                for row_state, code, candidate in counties
                if row_state == state and name and candidate
            ]
            matches = {
                (edits, code)
                for code, candidate in candidates
                if (edits := edit_distance(name, candidate)) <= 2
            }
            edits, code = min(matches, default=(None, None))
            expected.append(
                (
                    row_id,
                    state,
                    name,
                    code,
                    edits,
                    sum(distance == edits for distance, _ in matches),
                )
            )
    assert_same_rows(jobs.recover_county_codes(spark, data_dir), expected)


def test_county_with_two_matching_names_counts_as_one_candidate(spark, tmp_path):
    names = [
        ("4", "Elm"),
        ("4", "Elk"),
        ("3", "Elm"),
        ("3", "Elm"),
        ("5", "Elm"),
        ("2", "Ale"),
        ("1", ""),
    ]
    data_dir = write_tables(
        tmp_path,
        area_geocodes=[
            (row_id, 50, "1", code, name) for row_id, (code, name) in enumerate(names)
        ],
        feed_rows=[
            (1, 1, None, "elf County", "AL", "1", []),
            (2, 1, None, "County", "AL", "1", []),
        ],
    )
    expected = [(1, "01", "Elf", "01003", 1, 3), (2, "01", "", None, None, 0)]
    assert_same_rows(jobs.recover_county_codes(spark, data_dir), expected)


def test_monotone_totals_match_isotonic_max_min_formula(spark, tmp_path):
    rng = random.Random(3)
    series = [
        None,
        [],
        [None],
        [5],
        [1, 2, 2],
        [3, None, 1],
        [1, 2, 3, 4, -100],
        [2**40 + 1, 2**40],
    ]
    series += [
        [rng.choice([None, *range(i, i + 9)]) for i in range(12)] for _ in range(100)
    ]
    expected = []
    for row_id, totals in enumerate(series):
        cells = [
            (column_no, total)
            for column_no, total in enumerate(totals or [], 1)
            if total is not None
        ]
        values = [total for _, total in cells]
        for i, (column_no, total) in enumerate(cells):
            ends = range(i + 1, len(values) + 1)
            fitted = max(
                min(Fraction(sum(values[start:end]), end - start) for end in ends)
                for start in range(i + 1)
            )
            if fitted != total:
                expected.append((row_id, column_no, total, float(fitted)))
    feed_rows = [
        (row_id, 1, None, None, None, None, totals)
        for row_id, totals in enumerate(series)
    ]
    assert_same_rows(
        jobs.monotone_totals(spark, write_tables(tmp_path, feed_rows=feed_rows)),
        expected,
    )


@pytest.mark.parametrize("hot_key_rows", [20, 10**6])
def test_version_history_is_unaffected_by_hot_key_splitting(
    spark, configure, hot_key_rows
):
    configure(NO_COALESCE_CONF)
    rng = random.Random(4)
    values = {
        "busy": rng.choices([1, 2], k=300),
        "steady": [1] * 400 + [2] * 200 + [1],
        "quiet": [4, 4, 5],
    }
    records = [
        (key, i // 70, i, value)
        for key in values
        for i, value in enumerate(values[key])
    ]
    expected = []
    for key in values:
        starts = [
            next(run)
            for _, run in groupby(
                (row for row in records if row[0] == key), lambda row: row[3]
            )
        ]
        ends = [row[1] for row in starts[1:]] + [None]
        expected += [
            (key, version, row[3], row[1], end)
            for version, (row, end) in enumerate(zip(starts, ends), 1)
        ]
    input_df = create_df(
        spark, "key string, time int, id int, value int", records + records[::3]
    )
    assert_same_rows(
        build_version_history(input_df, ["key"], ["time", "id"], "value", hot_key_rows),
        expected,
    )


def test_ranks_are_consistent_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(5)
    rows = [(rng.choice("aaab"), max(0, rng.randint(-100, 200))) for _ in range(600)]
    expected = {
        (
            group,
            value,
            1
            + sum(
                other_group == group and other_value > value
                for other_group, other_value in rows
            ),
        )
        for group, value in rows
    }
    assert_same_rows(
        rank_values_descending(
            create_df(spark, "area string, value int", rows), ["area"], "value"
        ),
        expected,
    )


def test_arrival_position_orders_extreme_timestamps_and_ids(spark):
    times = [
        datetime.min,
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 14, 2, 30, 0, 1),
    ]
    times += [datetime(2021, 3, 14, 3, 10), datetime.max]
    arrivals = [
        (time, record_id)
        for time in times
        for record_id in (-(2**63), -1, 0, 2**63 - 1)
    ]
    records_df = with_arrival_position(
        create_df(spark, "received_at timestamp_ntz, record_id bigint", arrivals)
    )
    positions = [position for *_, position in sorted(collect_rows(records_df))]
    assert positions == sorted(set(positions))


def test_violations_count_each_row_once_per_constraint_type(spark):
    def get_violation_counts(table, rows, **parents):
        profile = key_profile(
            with_table_name(create_df(spark, table.schema, rows), table), table
        )
        return {
            rule: count
            for _, rule, count in collect_rows(
                count_violations(profile, table, parents)
            )
        }

    states_df = create_df(spark, "statefips string", [("01",), ("01",), (None,)])
    county_rows = [
        ("01", "01001", "A"),
        ("01", "01001", ""),
        (None, None, "B"),
        (None, None, "B"),
        ("999", "999001", "C"),
    ]
    expected = {"not_null": 3, "too_long": 1, "primary_key": 2, "foreign_key": 1}
    assert get_violation_counts(COUNTIES, county_rows, states=states_df) == expected
    areas_df = create_df(spark, "regionid int, divisionid int", [(1, 1)])
    bridge_rows = [(1, 1, "01"), (2, 2, "01"), (1, 1, "02")]
    assert get_violation_counts(
        BRIDGE, bridge_rows, regions=areas_df, divisions=areas_df, states=states_df
    ) == {"foreign_key": 2}


@pytest.mark.parametrize(
    ("row_bytes", "join"), [(16, "BroadcastHashJoin"), (2**24, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, row_bytes, join):
    assert join in get_physical_plan(
        spark.range(10).join(execution.prepare_lookup(spark.range(5), row_bytes), "id")
    )


def test_scratch_paths_are_under_checkpoint_root(spark):
    checkpoint_root = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or execution.get_checkpoint_root(spark)
    assert execution.new_scratch_path(spark, "rows").startswith(checkpoint_root)


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
