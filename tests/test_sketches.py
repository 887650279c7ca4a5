"""Approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyhouse import jobs
from tallyhouse.definitions import build_definition_sql
from tests.support import connect_duckdb, collect_rows, write_tables


@pytest.fixture(scope="module", params=["sample", "many counties"])
def folder(request, data_dir, tmp_path_factory):
    """Return a data directory with either the sample tables or more counties than any sketch can track exactly."""
    if request.param == "sample":
        return data_dir
    rng = np.random.default_rng(7)
    start_date = date(2021, 1, 4)
    received_at = datetime(2021, 3, 1)
    counties = [
        *rng.integers(60_000, size=90_000),
        *[1] * 1_100,
        *[2] * 400,
        *[3] * 8_000,
    ]
    day_offsets = rng.choice([0, 1, 27, 28], len(counties))
    quantities = rng.integers(-1, 50, size=len(counties))
    return write_tables(
        tmp_path_factory.mktemp("many"),
        staged_daily=[
            (
                i,
                received_at,
                f"0{county % 2}",
                f"0{county % 2}{county}",
                start_date + timedelta(int(offset)),
                quantity,
                "c",
            )
            for i, (county, offset, quantity) in enumerate(
                zip(counties, day_offsets, quantities)
            )
        ],
        population_estimates=[
            (county, "050", f"0{county % 2}", str(county), 1, county)
            for county in range(60_000)
        ],
    )


def test_approx_active_counties_within_error_bounds(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        WITH positive AS (FROM ({build_definition_sql("complete_records")}) WHERE type_code = 'c' AND quantity > 0),
        active AS (
            SELECT 'state' AS level, statefips AS code, reportdate, statefips, countyfips FROM positive
            UNION SELECT 'nation', 'all', reportdate, statefips, countyfips FROM positive
        )
        SELECT level, code, today, count(DISTINCT (statefips, countyfips))
        FROM (SELECT DISTINCT level, code, reportdate AS today FROM active) JOIN active USING (level, code)
        WHERE today - reportdate BETWEEN 0 AND 27
        GROUP BY ALL
    """)
    exact, approx = sorted(exact.fetchall()), sorted(
        collect_rows(jobs.approx_active_counties(spark, folder))
    )
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for estimate, expected in zip(approx, exact)
    )


def test_approx_incidence_quantiles_within_error_bounds(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        SELECT reportdate, list_sort(list(100000 * quantity / population))
        FROM ({build_definition_sql("current_counts")}) NATURAL JOIN ({build_definition_sql("residents")})
        WHERE type_code = 'c'
        GROUP BY ALL
    """)
    exact, approx = dict(exact.fetchall()), collect_rows(
        jobs.approx_incidence_quantiles(spark, folder)
    )
    assert sorted(row[:2] for row in approx) == sorted(
        (day, len(rates)) for day, rates in exact.items()
    )
    for day, count, *estimates in approx:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert exact[day][min_rank - 1] <= estimate <= exact[day][max_rank - 1]


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    records = connect_duckdb(folder).execute("""
        SELECT date_trunc('week', received_at)::DATE, statefips, countyfips
        FROM staged_daily WHERE statefips IS NOT NULL AND countyfips IS NOT NULL
    """)
    records = records.fetchall()
    exact = Counter(records)
    weekly_totals = Counter(week for week, *_ in records)
    approx = collect_rows(jobs.approx_heavy_senders(spark, folder))
    reported_keys = {row[:3] for row in approx}
    assert len(reported_keys) == len(approx)
    assert {
        key for key, count in exact.items() if count >= 0.01 * weekly_totals[key[0]]
    } <= reported_keys
    for *key, estimate, week_rows in approx:
        assert week_rows == weekly_totals[key[0]]
        assert (
            exact[tuple(key)] >= 0.005 * week_rows >= abs(estimate - exact[tuple(key)])
        )
