"""Test reports on small synthetic inputs, with expected results calculated by hand from each report's rules."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyhouse import jobs
from tests import small_country
from tests.support import assert_same_rows

# Day 0 is a Monday, and its week spans the year boundary.
DATES = [date(2020, 12, 28) + timedelta(offset) for offset in range(60)]
DECEMBER = date(2020, 12, 1)
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
A = ("24", "24033")
B = ("24", "24510")
C = ("22", "22071")


def make_count_records(county, quantities, type_code="c", delay=1):
    """Build records without IDs from a {day offset: quantity} dict or a list of quantities starting on day 0."""
    by_day = quantities if isinstance(quantities, dict) else dict(enumerate(quantities))
    received_times = [
        datetime(2020, 12, 28, 23) + timedelta(day + delay) for day in by_day
    ]
    return [
        (received_at, *county, DATES[day], quantity, type_code)
        for received_at, (day, quantity) in zip(received_times, by_day.items())
    ]


def make_population_rows(*entries):
    """Build population rows from (county, population) tuples, each with an optional trailing 2010 population."""
    return [
        (
            row_id,
            "050",
            state,
            county[2:],
            next(iter(population_2010), None),
            population,
        )
        for row_id, ((state, county), population, *population_2010) in enumerate(
            entries
        )
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *series, **tables):
        records = [
            (record_id, *record)
            for record_id, record in enumerate(
                record for rows in series for record in rows
            )
        ]
        return job(
            spark,
            small_country.write_input_tables(
                tmp_path, staged_daily=records + records[:1], **tables
            ),
        )

    return run_job


def test_load_reconciliation(run):
    series = [
        make_count_records(A, [8], delay=3),
        make_count_records(A, [5, None]),
        make_count_records(A, [2], "r"),
        make_count_records((None, "24033"), [4]),
    ]
    expected = [
        ("24", "c", "loaded", 1, 8),
        ("24", "c", "superseded", 2, 13),
        ("24", "c", "incomplete", 1, 0),
        ("24", "r", "unrouted", 1, 2),
        ("", "c", "unknown_county", 1, 4),
    ]
    assert_same_rows(run(jobs.load_reconciliation, *series), expected)


def test_unmatched_days(run):
    result = run(
        jobs.unmatched_days,
        make_count_records(A, [1, 0, None]),
        make_count_records(A, [0, None, -2], "d"),
    )
    assert_same_rows(result, [(*A, DATES[1], "c", 0), (*A, DATES[2], "d", -2)])


def test_reporting_gaps(run):
    result = run(
        jobs.reporting_gaps,
        make_count_records(A, {1: 0, 2: None, 5: 1, 6: 1}),
        make_count_records(B, {8: 1}, "d"),
    )
    assert_same_rows(
        result,
        [
            ("c", *A, DATES[2], DATES[4], 3, False),
            ("c", *A, DATES[7], DATES[8], 2, True),
        ],
    )


def test_county_coverage(run):
    expected = [
        (*A, True, 4, 3, 2, 1, DATES[9]),
        (*B, True, 1, 0, 0, 0, None),
        *(
            (*county, False, 0, 0, 0, 0, None)
            for county in (C, ("35", "35013"), ("11", "11001"))
        ),
    ]
    assert_same_rows(
        run(
            jobs.county_coverage,
            make_count_records(A, [1, 0, 2]),
            make_count_records(A, {2: 0, 9: 1}, "d"),
        ),
        expected,
    )


def test_reporting_delay(run):
    initial_reports = [
        make_count_records(A, {day: 5}, delay=delay)
        for day, delay in enumerate([-1, 2, 3, 10])
    ]
    result = run(
        jobs.reporting_delay, *initial_reports, make_count_records(A, [5, 6], delay=30)
    )
    assert_same_rows(result, [("24", "c", 4, 3.5, 2, 10, 10, 1)])


def test_feed_column_audit(run):
    headers = ["12/31/20", "1/1/21", "2021-01-03", "1/2/2021", "2/30/21"]
    feed_rows = [
        (1, 1, "1", "x", "x", "1", [1, None, 2, 3, 4, 5]),
        (2, 1, "1", "x", "x", "1", [1]),
    ]
    result = run(
        jobs.feed_column_audit,
        feed_files=[(1, "any", datetime(2021, 3, 1), headers)],
        feed_rows=feed_rows,
    )
    expected = [
        (1, 1, "12/31/20", DATES[3], 2, 0, "kept", None),
        (1, 2, "1/1/21", DATES[4], 0, 2, "empty", None),
        (1, 3, "2021-01-03", DATES[6], 1, 1, "kept", 3),
        (1, 4, "1/2/2021", DATES[5], 1, 1, "kept", -1),
        (1, 5, "2/30/21", None, 1, 1, "bad_heading", None),
    ]
    assert_same_rows(result, expected)


FEED_TABLES = {
    "feed_files": [
        (9, "cases", datetime(2021, 1, 5), ["12/28/20", "12/29/20", "12/30/20"]),
        (
            2,
            "cases",
            datetime(2021, 1, 6),
            ["12/28/20", "12/29/20", "12/30/20", "1/1/21"],
        ),
        (3, "deaths", datetime(2021, 1, 6), ["latest"]),
    ],
    "feed_rows": [
        (1, 9, "24033", "PG", "MD", "24", [1, 5, 9]),
        (2, 2, "24033", "PG", "MD", "24", [50, 50, 50, 50]),
        (3, 2, "24033", "PG", "MD", "24", [1, 2, 12, 8]),
        (4, 2, "24033", "PG", "MD", "24", [1, None, 7]),
        (5, 2, None, None, None, "1", None),
        (6, 2, "1001", "Elm", None, "1", [1, 2, 3, 4, 99]),
        (7, 2, "0", "", "MD", "24", [0, 0, 0, 6]),
        (8, 3, "24033", "PG", "MD", "24", [3]),
    ],
}


def test_feed_dropped_rows(run):
    expected = [
        (2, 4, *A, "no_total", 2, 7),
        (2, 5, "01", "00000", "no_name", 4, None),
        (2, 6, "01", "01001", "no_state", 0, 4),
    ]
    assert_same_rows(run(jobs.feed_dropped_rows, **FEED_TABLES), expected)


def test_release_revisions(run):
    assert_same_rows(
        run(jobs.release_revisions, **FEED_TABLES), [(2, *A, 3, 2, DATES[1], -3)]
    )


def test_first_reported_daily(run):
    days = [(0, 9, 1, 1), (1, 9, 5, 4), (2, 9, 9, 4), (4, 2, 8, -1)]
    result = run(jobs.first_reported_daily, **FEED_TABLES).filter(
        "countyfips = '24033'"
    )
    assert_same_rows(result, [("c", *A, DATES[day], *rest) for day, *rest in days])


def test_feed_reconciliation(run):
    expected = [
        (9, "c", "24", "loaded", 1, 9),
        (2, "c", "24", "superseded", 1, 50),
        (2, "c", "24", "loaded", 1, 8),
        (2, "c", "24", "incomplete", 1, 7),
        (2, "c", "01", "incomplete", 2, 4),
        (2, "c", "24", "unknown_county", 1, 6),
        (3, "d", "24", "refused_file", 1, 3),
    ]
    assert_same_rows(run(jobs.feed_reconciliation, **FEED_TABLES), expected)


def test_unplaced_states(run):
    states = [
        (4, 9, "60", "Atlantis"),
        (4, 6, "06", "California"),
        (2, 3, "00", "Lake Division"),
        (2, 3, "39", "Ohio"),
    ]
    result = run(jobs.unplaced_states, states=[*states, (3, 7, "22", "Texas")]).select(
        "statename", "reason"
    )
    expected = [
        ("Atlantis", "no_postal_code"),
        ("California", "no_division"),
        ("Ohio", "no_region"),
    ]
    assert_same_rows(
        result,
        [*expected, ("Louisiana", "disputed_state"), ("Texas", "disputed_state")],
    )


def test_backlog_spikes(run):
    just_above_threshold = [1, 2, 3, 4, 5, 6, 7, -8, 18, 21]
    exactly_fivefold = [4] * 7 + [20]
    short_history = [0] * 6 + [90]
    even_window_records = make_count_records(
        ("11", "11001"), {0: 99, **dict(enumerate([0, 0, 0, 1, 2, 9, 9, 9], 1)), 15: 20}
    )
    series = [
        make_count_records(A, just_above_threshold),
        make_count_records(B, exactly_fivefold),
        make_count_records(C, short_history),
        even_window_records,
    ]
    result = run(jobs.backlog_spikes, *series)
    assert_same_rows(
        result, [(*A, DATES[9], 21, 9, 4.0), ("11", "11001", DATES[15], 20, 8, 1.5)]
    )


def test_spread_backlogs(run):
    days = {
        0: (0, 0),
        1: (-3, -3),
        2: (0, 2),
        5: (0, 3),
        6: (8, 3),
        7: (4, 4),
        8: (0, 0),
    }
    result = run(
        jobs.spread_backlogs,
        make_count_records(A, {day: cases for day, (cases, _) in days.items()}),
    )
    assert_same_rows(
        result, [(*A, DATES[day], *values) for day, values in days.items()]
    )


def test_allocate_unassigned(run):
    series = [
        make_count_records(("24", "00000"), {0: 7, 3: 3, 4: 5, 5: -5}),
        make_count_records(A, {3: 2, 4: 9}),
    ]
    result = run(
        jobs.allocate_unassigned,
        *series,
        population_estimates=make_population_rows((A, 9), (A, 300), (B, 100), (C, 50)),
    )
    assert_same_rows(result, [("c", *A, DECEMBER, 2, 7.5), ("c", *B, DECEMBER, 0, 2.5)])


def test_running_totals(run):
    days = [(2, True, 5, 5), (3, False, 0, 5), (4, True, -2, 3), (5, True, 0, 3)]
    result = run(jobs.running_totals, make_count_records(A, {2: 5, 4: -2, 5: 0}))
    assert_same_rows(result, [("c", *A, DATES[day], *rest) for day, *rest in days])


def test_rolling_average(run):
    days = [(0, 1, 14, 2.0), (6, 2, 7, 1.0), (7, 2, 21, 3.0)]
    result = run(jobs.rolling_average, make_count_records(A, {0: 14, 6: -7, 7: 28}))
    assert_same_rows(result, [("c", *A, DATES[day], *rest) for day, *rest in days])


def test_weekly_growth(run):
    weeks = [(0, 3, None, None, None), (7, 12, 3, 4.0, 3.5), (14, 12, 12, 1.0, None)]
    weeks += [(28, 0, None, None, None), (35, 5, 0, None, None)]
    result = run(
        jobs.weekly_growth,
        make_count_records(A, {0: 1, 6: 2, 7: 12, 20: 12, 28: 0, 35: 5}),
    )
    assert_same_rows(result, [(*A, DATES[day], *rest) for day, *rest in weeks])


def test_county_milestones(run):
    series = [
        make_count_records(A, {0: -1, 1: 1, 2: 1, 3: 99, 20: -90, 30: 100}),
        make_count_records(B, [0, 1, -1], "d"),
    ]
    expected = [
        (*A, DATES[2], DATES[3], None, DATES[3], 100),
        (*B, None, None, DATES[1], None, None),
    ]
    assert_same_rows(run(jobs.county_milestones, *series), expected)


def test_weekday_pattern(run):
    result = run(
        jobs.weekday_pattern,
        make_count_records(A, {0: 9, 6: -1, 7: 0}),
        make_count_records(B, {0: 0}),
        make_count_records(A, {1: 0}, "d"),
    )
    expected = [
        ("24", "c", 1, 3, 2, 9, 1.5),
        ("24", "c", 7, 1, 0, -1, -0.5),
        ("24", "d", 2, 1, 1, 0, None),
    ]
    assert_same_rows(result, expected)


def test_surge_episodes(run):
    series = [
        make_count_records(A, {0: 19, 1: 1, 20: 20, 22: 5, 23: 0, 40: 0}),
        make_count_records(B, {0: 20, 5: 0}),
    ]
    result = run(
        jobs.surge_episodes,
        *series,
        population_estimates=make_population_rows((A, 10_000), (B, 10_000)),
    )
    assert_same_rows(result, [(*A, DATES[20], DATES[26], 7, DATES[22], 25)])


def test_reproduction_number(run):
    result = run(
        jobs.reproduction_number,
        make_count_records(A, {0: 25, 8: 50, 12: -9, 14: 12, 15: 0, 22: 11}),
    )
    # Summed over days 9 to 15, the lag weights are 1 for day 0, 1 + 2 + 3 + 4 + 5 + 4 + 3 for day 8, and 1 for day 14.
    infection_pressure = (25 * 1 + 50 * 22 + 12 * 1) / 25
    assert_same_rows(
        result,
        [(*A, DATES[15], 12, infection_pressure, 13 / (0.2 + infection_pressure))],
    )


def test_geography_rollup(run):
    series = [
        make_count_records(A, [5, 1]),
        make_count_records(A, [1], "d"),
        make_count_records(C, [-2]),
        make_count_records(C, [0], "d"),
    ]
    areas = [("nation", "all", "all", 2, 3, 1), ("region", "3", "South", 2, 3, 1)]
    areas += [
        ("division", "5", "South Atlantic", 1, 5, 1),
        ("division", "7", "West South Central", 2, 3, 1),
    ]
    areas += [("state", "24", "MD", 1, 5, 1), ("state", "22", "LA", 1, -2, 0)]
    result = run(jobs.geography_rollup, *series, states=[(3, 7, "24", "Maryland")])
    assert_same_rows(result, [(*area[:3], DATES[0], *area[3:]) for area in areas])


def test_county_rates(run):
    other_county = ("22", "22001")
    series = [
        make_count_records(A, [4, -1]),
        make_count_records(B, [2], "d"),
        make_count_records(C, [9]),
        make_count_records(other_county, [1]),
        make_count_records(("35", "35013"), [1]),
    ]
    population_rows = make_population_rows(
        (A, 1000), (B, 100), (C, 3000), (other_county, 1000), (("35", "35013"), 0)
    )
    expected = [(*A, 1000, 3, 0, 300.0, 0.0, 1, 1), (*C, 3000, 9, 0, 300.0, 0.0, 1, 1)]
    expected += [
        (*other_county, 1000, 1, 0, 100.0, 0.0, 2, 3),
        (*B, 100, 0, 2, 0.0, 2000.0, 2, 4),
    ]
    assert_same_rows(
        run(jobs.county_rates, *series, population_estimates=population_rows), expected
    )


def test_weekly_hotspots(run):
    tied_counties = [("01", f"010{number:02}") for number in range(11)]
    series = [
        *(make_count_records(county, [1]) for county in tied_counties),
        make_count_records(A, {6: 3, 7: 0}),
        make_count_records(B, [999]),
    ]
    population_rows = make_population_rows(
        *((county, 10_000) for county in tied_counties), (A, 20_000), (B, 9999)
    )
    expected = [
        (DATES[0], rank, *county, 10_000, 1, 10.0)
        for rank, county in enumerate(tied_counties[:9], 2)
    ]
    result = run(jobs.weekly_hotspots, *series, population_estimates=population_rows)
    assert_same_rows(result, [(DATES[0], 1, *A, 20_000, 3, 15.0), *expected])


def test_case_fatality(run):
    result = run(
        jobs.case_fatality,
        make_count_records(A, [40]),
        make_count_records(("24", "00000"), {13: 1, 14: 1, 41: 2, 42: 4}, "d"),
    )
    days = [
        (0, 0, 0, 0, 0.0, None),
        (13, 1, 1, 0, 0.025, None),
        (14, 2, 2, 40, 0.05, 0.05),
    ]
    days += [(41, 4, 3, 40, 0.1, 0.075), (42, 8, 6, 0, 0.2, None)]
    assert_same_rows(result, [("24", DATES[day], 40, *rest) for day, *rest in days])


def test_mortality_burden(run):
    mortality = [(*A, 2015, 730), (*A, 2015, 730), (*A, 2016, None), (*B, 2015, 0)]
    result = run(
        jobs.mortality_burden,
        make_count_records(A, {3: 31, 35: 9, 36: -2}, "d"),
        make_count_records(B, [1], "d"),
        mortality=mortality,
    )
    assert_same_rows(
        result, [(*A, DECEMBER, 31, 1, 31.0, 1.0), (*A, FEBRUARY, 7, 2, 28.0, 0.25)]
    )


def test_size_band_incidence(run):
    other_county = ("22", "22001")
    series = [
        make_count_records(A, {2: 1, 3: 1, 4: 5}),
        make_count_records(other_county, [4], "d"),
        make_count_records(B, [3]),
        make_count_records(C, [0]),
    ]
    population_rows = make_population_rows(
        (A, 10_000, 10_000), (other_county, 90_000, 95_000), (B, 100_000, 1), (C, 9999)
    )
    expected = [
        ("medium", "not_growing", DECEMBER, 2, 100_000, 2, 4, 2.0, 4.0),
        ("medium", "not_growing", JANUARY, 1, 10_000, 5, 0, 50.0, 0.0),
        ("large", "growing", DECEMBER, 1, 100_000, 3, 0, 3.0, 0.0),
        ("small", "unknown", DECEMBER, 1, 9999, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        run(jobs.size_band_incidence, *series, population_estimates=population_rows),
        expected,
    )


def test_case_death_lag(run):
    result = run(
        jobs.case_death_lag,
        make_count_records(A, [1, 2, 3]),
        make_count_records(B, dict(enumerate([2, 4, 6, 6, 6, 0], 26)), "d"),
    )
    assert_same_rows(
        result,
        [("24", 26, 3, 1.0), ("24", 27, 3, math.sqrt(3) / 2), ("24", 28, 3, None)],
    )


def test_case_concentration(run):
    series = [
        make_count_records(A, {0: 30, 7: -1}),
        make_count_records(B, [10]),
        make_count_records(C, [0]),
    ]
    result = run(
        jobs.case_concentration,
        *series,
        population_estimates=make_population_rows((A, 100), (B, 300), (C, 400)),
    )
    expected = [
        ("state", "24", DATES[0], 2, 400, 40, 0.5, 1 / 6),
        ("state", "22", DATES[0], 1, 400, 0, None, None),
        ("nation", "all", DATES[0], 3, 800, 40, 0.75, 1 / 12),
        *(
            (*area, DATES[7], 1, 100, 0, None, None)
            for area in (("state", "24"), ("nation", "all"))
        ),
    ]
    assert_same_rows(result, expected)


def test_publish_suppressed_counts(run):
    # Per week: input sums for A and B, then the published values for A, B and their total (None if suppressed).
    weeks = {
        0: (3, 10, None, None, 13),
        7: (3, 9, None, None, 12),
        14: (0, 10, 0, 10, 10),
        21: (3, -5, None, -5, None),
        28: (12, -5, None, -5, None),
    }
    series = [
        make_count_records(county, {day: week[i] for day, week in weeks.items()})
        for i, county in enumerate((A, B))
    ]
    expected = [
        ("cases", "24", county, DATES[day], published is None, published)
        for day, week in weeks.items()
        for county, published in zip(("24033", "24510", "all"), week[2:])
    ]
    assert_same_rows(run(jobs.publish_suppressed_counts, *series), expected)
