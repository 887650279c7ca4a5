"""Test models against NumPy reference implementations, synthetic ground truth and held-out weeks."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse import jobs
from tallyhouse.plans.analytics.basis import read_counts, read_county_population
from tallyhouse.plans.models import peers
from tests.support import (
    assert_same_rows,
    daily_records,
    connect_duckdb,
    run_reference_query,
    read_table,
    collect_rows,
    write_tables,
)

WEEK = timedelta(7)
CUTOFF = datetime(2021, 3, 1)


def get_daily_series(database, type_code="c"):
    """Return the current counts as a mapping of (state, county) to {date: quantity}."""
    series = defaultdict(dict)
    for _, _, state, county, day, quantity, code in run_reference_query(
        database, "current_counts"
    ):
        if code == type_code:
            series[state, county][day] = quantity
    return series


def weekly_sums(daily_counts, floor=-math.inf):
    weeks = Counter()
    for day, quantity in daily_counts.items():
        weeks[day - timedelta(day.weekday())] += max(quantity, floor)
    return weeks


@pytest.fixture(scope="module")
def cases(database):
    return get_daily_series(database)


@pytest.fixture(scope="module")
def held_out(cases):
    """Return each held-out county-week with its previous-week and current-week case counts."""
    return [
        (*county, week, weeks[week - WEEK], weeks[week])
        for county, days in cases.items()
        for weeks in [weekly_sums(days, floor=0)]
        for week in weeks
        if week - WEEK in weeks and date(2021, 3, 1) <= week <= date(2021, 4, 19)
    ]


def test_imputation_matches_ten_full_matrix_iterations(spark, data_dir, cases):
    def safe_divide(totals, weights):
        return np.divide(totals, weights, out=np.zeros(len(totals)), where=weights != 0)

    expected = []
    for state in {state for state, _ in cases}:
        counts = pd.DataFrame(
            {
                county: days
                for (row_state, county), days in cases.items()
                if row_state == state
            }
        ).clip(lower=0)
        reported = counts.notna().to_numpy()
        factors = np.ones(len(counts))
        for _ in range(10):
            levels = safe_divide(counts.sum().to_numpy(), factors @ reported)
            factors = safe_divide(counts.sum(axis=1).to_numpy(), reported @ levels)
        for day, county in np.argwhere(~reported):
            expected.append(
                (
                    state,
                    counts.columns[county],
                    counts.index[day],
                    float(levels[county] * factors[day]),
                )
            )
    assert_same_rows(jobs.impute_missing_days(spark, data_dir), expected)


def test_death_lag_coefficients_match_ridge_regression(
    spark, data_dir, database, cases
):
    samples = defaultdict(list)
    for county, days in get_daily_series(database, "d").items():
        case_weeks = weekly_sums(cases.get(county, {}))
        for week, deaths in weekly_sums(days).items():
            if all(week - lag * WEEK in case_weeks for lag in range(1, 5)):
                samples[county[0]].append(
                    [*(case_weeks[week - lag * WEEK] for lag in range(1, 5)), deaths]
                )
    expected = []
    for state, rows in samples.items():
        augmented = np.vstack([rows, np.eye(4, 5)])
        coefficients = np.linalg.lstsq(augmented[:, :4], augmented[:, 4], rcond=None)[0]
        expected += [
            (state, lag, float(value), len(rows))
            for lag, value in enumerate(coefficients, 1)
        ]
    assert_same_rows(jobs.death_lag_regression(spark, data_dir), expected)


def test_clusters_are_compact_and_assign_counties_to_nearest_centroid(spark, test_data):
    input_dir = str(test_data / "sf0.01")
    monthly_cases = defaultdict(Counter)
    for county, days in get_daily_series(connect_duckdb(input_dir)).items():
        for day, quantity in days.items():
            monthly_cases[county][day.replace(day=1)] += max(quantity, 0)
    monthly_cases = pd.DataFrame(monthly_cases).T.fillna(0).sort_index()
    monthly_cases = monthly_cases[monthly_cases.sum(axis=1) >= 100]
    result = (
        jobs.cluster_county_curves(spark, input_dir)
        .toPandas()
        .set_index(["statefips", "countyfips"])
        .sort_index()
    )
    assert list(result.total_cases.items()) == list(monthly_cases.sum(axis=1).items())
    assert set(result.cluster_no) == {1, 2, 3, 4}

    curves = monthly_cases.to_numpy() / result.total_cases.to_numpy()[:, None]
    labels = result.cluster_no.to_numpy() - 1
    distances = np.array(
        [
            np.linalg.norm(curves - curves[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assert np.allclose(
        result.centre_distance, distances[labels, np.arange(len(labels))]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.99
    assert (result.centre_distance**2).sum() <= 0.6 * (
        (curves - curves.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_cluster_count_does_not_exceed_distinct_curves(spark, tmp_path, shapes):
    series = {
        f"01{shape}{size:02d}": [100 * size, shape * size]
        for shape in range(shapes)
        for size in range(1, 9)
    }
    records = daily_records(series | {"02001": [99, -500]}, date(2021, 1, 31))
    result = collect_rows(
        jobs.cluster_county_curves(spark, write_tables(tmp_path, staged_daily=records))
    )
    assert len(result) == len(series)
    assert {cluster_no for *_, cluster_no, _ in result} == set(range(1, shapes + 1))
    assert all(distance < 1e-12 for *_, distance in result)


def test_forecasts_cover_held_out_weeks_and_beat_naive_baseline(
    spark, data_dir, held_out
):
    result = collect_rows(jobs.forecast_weekly_cases(spark, data_dir))
    assert_same_rows([row[:5] for row in result], held_out)
    assert all(0 <= row[5] < math.inf for row in result)
    if len(result) >= 1000:
        previous, actual, predicted = np.log1p([row[3:] for row in result]).T
        assert (
            np.abs(predicted - actual).mean() <= 0.9 * np.abs(previous - actual).mean()
        )


def test_surge_probabilities_meet_auc_threshold_on_held_out_weeks(
    spark, data_dir, held_out
):
    result = collect_rows(jobs.predict_surges(spark, data_dir))
    expected = [
        (*key, actual >= max(20, 1.5 * previous)) for *key, previous, actual in held_out
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] <= 1 for row in result)
    if len(result) >= 1000:
        positives, negatives = (
            np.array([row[4] for row in result if row[3] == surged])
            for surged in (True, False)
        )
        assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.75


@pytest.mark.parametrize("name", ["forecast_weekly_cases", "predict_surges"])
def test_predictions_have_no_leakage_from_target_or_later_weeks(
    spark, test_data, tmp_path, name
):
    records = read_table(test_data / "sf0.001", "staged_daily")
    week = date(2021, 3, 15)
    altered = [
        (
            (*row[:5], 999, row[6])
            if row[4] and row[5] is not None and row[4] >= week
            else row
        )
        for row in records
    ]
    before, after = (
        [
            (*row[:3], row[-1])
            for row in collect_rows(getattr(jobs, name)(spark, input_dir))
            if row[2] <= week
        ]
        for input_dir in (
            str(test_data / "sf0.001"),
            write_tables(tmp_path, staged_daily=altered),
        )
    )
    assert before
    assert_same_rows(after, before)


def test_forecast_falls_back_to_naive_baseline_without_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        staged_daily=daily_records({"01001": [3] * 7 + [9] * 7}, date(2021, 2, 22)),
    )
    assert_same_rows(
        jobs.forecast_weekly_cases(spark, input_dir),
        [("01", "01001", date(2021, 3, 1), 21, 63, 21.0)],
    )
    assert_same_rows(
        jobs.predict_surges(spark, input_dir),
        [("01", "01001", date(2021, 3, 1), True, 0.5)],
    )


def test_nowcast_covers_every_state_and_ignores_records_after_cutoff(
    spark, data_dir, cases, tmp_path
):
    received = [
        record for record in read_table(data_dir, "staged_daily") if record[1] < CUTOFF
    ]
    snapshot_dir = write_tables(tmp_path, staged_daily=received)
    observed = get_daily_series(connect_duckdb(snapshot_dir))

    def get_state_total(series, state, day):
        return sum(
            days.get(day, 0)
            for (row_state, _), days in series.items()
            if row_state == state
        )

    result = collect_rows(jobs.nowcast_late_reports(spark, data_dir))
    grid = [
        (state, date(2021, 2, day))
        for state in {state for state, _ in observed}
        for day in range(15, 29)
    ]
    assert_same_rows(
        [row[:4] for row in result],
        [
            (*key, get_state_total(observed, *key), get_state_total(cases, *key))
            for key in grid
        ],
    )
    assert_same_rows(
        jobs.nowcast_late_reports(spark, snapshot_dir).drop("final_cases"),
        [(*row[:3], row[4]) for row in result],
    )


# With 200 counties, one large county missing a day accounts for much of the error; with 2,000 it does not.
@pytest.mark.parametrize(("scale", "share"), [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_nowcast_has_lower_error_than_observed_counts(spark, test_data, scale, share):
    result = collect_rows(jobs.nowcast_late_reports(spark, str(test_data / scale)))
    observed, final, nowcast = np.array([row[2:] for row in result]).T
    assert np.abs(nowcast - final).sum() <= share * np.abs(observed - final).sum()


def test_wave_fit_recovers_synthetic_waves_from_noisy_counts(spark, tmp_path):
    rng = np.random.default_rng(8)
    days = np.arange(210)
    start = date(2020, 10, 1)
    true_waves = {
        "01001": [(100, 400, 40)],
        "01003": [(60, 300, 30), (100, 500, 36)],
        "01005": [(30, 900, 20), (105, 250, 45), (180, 600, 25)],
    }
    series = {
        "02001": [0] * 210,
        "02003": [7],
        "02005": [-4, -4] * 20,
        "02007": list(rng.poisson(20, 210)),
    }
    for county, waves in true_waves.items():
        rates = 5 + sum(
            height * 0.5 ** (2 * (days - peak) / width) ** 2
            for peak, height, width in waves
        )
        series[county] = [
            None if day % 23 == 11 else count
            for day, count in enumerate(rng.poisson(rates))
        ]
    result = jobs.fit_epidemic_waves(
        spark, write_tables(tmp_path, staged_daily=daily_records(series, start))
    ).collect()
    assert Counter(wave.countyfips for wave in result) == {
        county: len(waves) for county, waves in true_waves.items()
    }
    for wave in result:
        peak, height, width = true_waves[wave.countyfips][wave.wave_no - 1]
        assert abs((wave.peak_date - start).days - peak) <= 2
        assert (wave.height, wave.width_days) == pytest.approx((height, width), rel=0.1)
        assert wave.explained > 0.98


def test_wave_fit_handles_arbitrary_wave_count_and_width(spark, tmp_path):
    rng = np.random.default_rng(9)
    start = date(2020, 1, 6)
    series_specs = {
        "01001": (900, [(50 + 100 * i, 200 + 40 * i, 30) for i in range(9)]),
        "01003": (900, [(450, 300, 330)]),
        "01005": (2000, [(50 + 100 * i, 300, 25) for i in range(20)]),
    }
    series = {}
    for county, (num_days, waves) in series_specs.items():
        rates = 5 + sum(
            height * 0.5 ** (2 * (np.arange(num_days) - peak) / width) ** 2
            for peak, height, width in waves
        )
        series[county] = rng.poisson(rates)
    result = jobs.fit_epidemic_waves(
        spark, write_tables(tmp_path, staged_daily=daily_records(series, start))
    ).collect()
    assert Counter(wave.countyfips for wave in result) == {
        "01001": 9,
        "01003": 1,
        "01005": 20,
    }
    for wave in result:
        peak, height, width = series_specs[wave.countyfips][1][wave.wave_no - 1]
        assert abs((wave.peak_date - start).days - peak) <= 2
        assert (wave.height, wave.width_days, wave.baseline) == pytest.approx(
            (height, width, 5), rel=0.15
        )


@pytest.mark.parametrize("daily", [10**6, 10**8])
def test_ridge_penalty_is_preserved_with_large_case_counts(spark, tmp_path, daily):
    records = daily_records({"01001": [daily] * 28}) + daily_records(
        {"01001": [None] * 28 + [1000]}, type_code="d"
    )
    result = jobs.death_lag_regression(
        spark, write_tables(tmp_path, staged_daily=records)
    ).collect()
    assert [row.coefficient for row in result] == [
        7 * daily * 1000 / (4 * (7 * daily) ** 2 + 1)
    ] * 4


def _approximate_peer_recall(curves, peer_rows, k):
    """Validate the peer rows and return the fraction within 5% of the true neighbor distance at the same rank."""
    county_index = {(row.statefips, row.countyfips): i for i, row in enumerate(curves)}
    points = np.array([row.curve for row in curves])
    within_tolerance = []
    by_county = defaultdict(list)
    for row in sorted(peer_rows, key=lambda row: row.peer_no):
        by_county[county_index[row[:2]]].append(row)
    assert len(by_county) == len(curves)
    for idx, rows in by_county.items():
        distances = np.linalg.norm(points - points[idx], axis=1)
        neighbors = [county_index[row[3:5]] for row in rows]
        assert [row.peer_no for row in rows] == list(range(1, k + 1)) and len(
            {idx, *neighbors}
        ) == k + 1
        assert np.allclose(
            [row.distance for row in rows], distances[neighbors], rtol=1e-12
        )
        within_tolerance.extend(
            distances[neighbors] <= 1.05 * np.sort(distances)[1 : k + 1]
        )
    return np.mean(within_tolerance)


def test_peer_counties_are_nearest_neighbors(spark, data_dir, database):
    curves = peers.build_rate_curves(
        read_counts(spark, data_dir, "cases"), read_county_population(spark, data_dir)
    ).collect()
    population = {row[:2]: row[2] for row in run_reference_query(database, "residents")}
    series = get_daily_series(database)
    rates = {
        county: 1e5 * sum(series[county].values()) / population[county]
        for county in series.keys() & population
    }
    assert {row[:2]: sum(row.curve) for row in curves} == pytest.approx(rates)
    assert (
        not curves
        or _approximate_peer_recall(
            curves, jobs.peer_counties(spark, data_dir).collect(), 5
        )
        == 1
    )


def test_neighbors_beyond_nearest_cells_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(peers, "_CELL_ROWS", 10)
    points = np.random.default_rng(5).standard_normal((1000, 12))
    curves_pdf = pd.DataFrame(
        {
            "statefips": "01",
            "countyfips": np.arange(1000).astype(str),
            "curve": points.tolist(),
        }
    )
    rows = peers.find_nearest_neighbors(spark.createDataFrame(curves_pdf)).collect()
    nearest = np.linalg.norm(points[:, None] - points, axis=2).argsort()[:, 1:6]
    expected = {
        (idx, neighbor)
        for idx, neighbors in enumerate(nearest.tolist())
        for neighbor in neighbors
    }
    assert (
        len(
            {(int(row.countyfips), int(row.peer_countyfips)) for row in rows} & expected
        )
        == len(rows)
        == 5000
    )


def test_neighbor_search_handles_many_cells_skewed_blocks_and_duplicate_curves(
    spark, monkeypatch
):
    monkeypatch.setattr(peers, "_CELL_ROWS", 32)
    monkeypatch.setattr(peers, "_BLOCK_ROWS", 500)
    points = (
        np.random.default_rng(3).standard_normal((4500, 30)).cumsum(axis=1)
        * (np.arange(4500) % 3 > 0)[:, None]
    )
    curves_pdf = pd.DataFrame(
        {
            "statefips": "01",
            "countyfips": np.arange(4500).astype(str),
            "curve": points.tolist(),
        }
    )
    curves_df = spark.createDataFrame(curves_pdf)
    assert (
        _approximate_peer_recall(
            curves_df.collect(), peers.find_nearest_neighbors(curves_df).collect(), 5
        )
        >= 0.97
    )
    assert [
        peers.find_nearest_neighbors(curves_df.where(f"countyfips < {n}")).count()
        for n in (0, 1, 3)
    ] == [0, 0, 6]
