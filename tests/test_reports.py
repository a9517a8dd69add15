"""Tests for trip reports against hand-calculated values and NumPy."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from cabstand.operators.filters import TripFilter
from cabstand.operators.queries import order_by_key
from cabstand.reports import panels
from cabstand.reports.report import trip_report
from cabstand.reports.requests import request_distance_histograms
from cabstand.reports.traffic import peak_trips_under_way
from cabstand.sources.trips_table import replace_trips, scan_trips
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    moment,
    stored,
    collect_tuples,
)

TRIPS = [
    stored(1, "2025-01-01 00:00:00", miles=0.0, fare=3.0, total=4.5),
    stored(2, "2025-01-01 08:15:00", passengers=2, miles=30.0, fare=150.0, total=160.0),
    stored(3, "2025-01-02 08:59:59.999999", miles=2.5, fare=12.0, total=15.25),
    stored(
        4,
        "2025-01-02 23:59:59.999999",
        passengers=0,
        miles=30.01,
        fare=80.0,
        total=90.0,
    ),
    stored(5, "2025-01-02 12:00:00", miles=1.0, fare=-5.0, total=-6.5),
    stored(6, "2025-01-03 00:00:00", passengers=3, miles=5.0, fare=150.01, total=155.0),
    stored(7, "2024-12-31 23:59:59", miles=-1.0, fare=10.0, total=11.0),
    stored(8, "2025-01-01 08:15:00", passengers=2, miles=30.0, fare=150.0, total=160.0),
    stored(9, None),
]
TWO_DAYS = TripFilter(day("2025-01-01"), day("2025-01-02"))
PANEL_FUNCTIONS = {
    "kpi": panels.trip_kpis,
    "hour": panels.trips_by_hour,
    "day": panels.daily_trip_trend,
    "passengers": panels.passenger_distribution,
    "distance": panels.distance_histogram,
    "scatter": panels.fare_distance_sample,
    "preview": panels.trip_preview,
}


@pytest.fixture
def trips(spark):
    return make_dataframe(spark, "stored_trips", reversed(TRIPS))


def test_panels_return_expected_rows_in_chart_order(spark, trips, table):
    replace_trips(trips, table)
    actual = {
        name: collect_tuples(df)
        for name, df in trip_report(scan_trips(spark, table), TWO_DAYS).panels.items()
    }
    assert actual["kpi"] == [(6, 65.0, 15.59, 423.25)]
    assert actual["hour"] == [(0, 1), (8, 3), (12, 1), (23, 1)]
    assert actual["day"] == [(day("2025-01-01"), 3), (day("2025-01-02"), 3)]
    assert actual["passengers"] == [(0, 1), (1, 3), (2, 2)]
    assert actual["distance"] == [
        (n, n, n + 1, {0: 1, 1: 1, 2: 1, 29: 2}.get(n, 0)) for n in range(30)
    ]
    assert actual["scatter"] == [(2, 30.0, 150.0), (3, 2.5, 12.0), (8, 30.0, 150.0)]
    assert actual["preview"] == [
        tuple(TRIPS[n - 1].values()) for n in (1, 2, 3, 4, 5, 8)
    ]
    assert actual == {
        name: collect_tuples(panel(trips, TWO_DAYS))
        for name, panel in PANEL_FUNCTIONS.items()
    }


def test_distance_and_fare_limits_affect_only_histogram_and_scatter(trips):
    def collect_panels(**limits):
        return {
            name: collect_tuples(df)
            for name, df in trip_report(trips, TripFilter(**limits)).panels.items()
        }

    baseline = collect_panels()
    for limits, affected_panels in [
        ({"max_distance": 5}, {"distance", "scatter"}),
        ({"max_fare": 20}, {"scatter"}),
    ]:
        assert {
            name
            for name, rows in collect_panels(**limits).items()
            if rows != baseline[name]
        } == affected_panels


@pytest.mark.parametrize("end", ["start_date", "end_date"])
def test_single_date_bound_falls_back_to_all_dates(trips, end):
    assert (
        panels.trip_kpis(trips, TripFilter(**{end: day("2025-01-02")}))
        .first()
        .total_trips
        == 8
    )


def test_date_range_without_trips_returns_no_panels(trips):
    report = trip_report(trips, TripFilter(day("2025-01-02"), day("2025-01-01")))
    assert not report.has_data
    assert collect_tuples(report.overview) == [(None, None, 0, 0.0, 0.0, 0.0)]
    assert report.as_one_table().isEmpty()
    assert collect_tuples(report.dates) == [
        tuple(map(day, ("2024-12-31", "2025-01-03", "2025-01-02", "2025-01-01")))
    ]


def test_null_key_sorts_last(spark, awkward):
    assert [key for key, _ in collect_tuples(order_by_key(spark, awkward))] == [
        -1,
        0,
        1,
        112,
        None,
    ]


@pytest.mark.parametrize("bins", [1, 7, 30])
@pytest.mark.parametrize(
    "distances",
    [
        [],
        [5.0, 5.0],
        [n / 100 for n in range(601)],
        [n / 100 for n in range(7, 2998, 13)],
    ],
    ids=["none", "constant", "on the edges", "offset"],
)
def test_histogram_matches_numpy(spark, distances, bins):
    trips = make_dataframe(
        spark,
        "stored_trips",
        [stored(n, miles=miles) for n, miles in enumerate(distances)],
    )
    counts, edges = np.histogram(distances, bins)
    assert collect_tuples(panels.distance_histogram(trips, bins=bins)) == list(
        zip(range(bins), edges, edges[1:], counts)
    )


def test_request_histograms_match_individual_reports(spark):
    distances = [math.nextafter(5, 0), 5.0, 5.0, 5.2, 0.0, 0.3, 30.0, 30.01]
    rows = [
        stored(n, f"2025-01-0{1 + n // 2} 08:00", miles=miles)
        for n, miles in enumerate(distances)
    ]
    trips = make_dataframe(spark, "stored_trips", rows)
    filter_params = [(1, 1, 5), (2, 2, 5), (3, 3, 0), (4, 4, 30), (4, 4, 5), (1, 4, 30)]
    requests = [
        (n, dt.date(2025, 1, a), dt.date(2025, 1, b), max_distance, None)
        for n, (a, b, max_distance) in enumerate(filter_params)
    ]
    expected = [
        (request_id, *row)
        for request_id, start, end, max_distance, _ in requests
        for row in collect_tuples(
            panels.distance_histogram(trips, TripFilter(start, end, max_distance))
        )
    ]
    assert_same_rows(
        request_distance_histograms(
            trips, make_dataframe(spark, "filter_requests", requests)
        ),
        expected,
        0,
    )


def test_peak_concurrent_trips_match_brute_force_count(spark):
    rng = random.Random(5)
    origin = moment("2025-03-08 22:00")
    tick = dt.timedelta(seconds=30)
    starts = [rng.choice([120, 40, 1]) * rng.randrange(40) for _ in range(80)]
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 2, 40, 80, 120, 500])) for start in starts
    ]
    trips = [
        stored(n, origin + start * tick, minutes=(end - start) / 2)
        for n, (start, end) in enumerate(intervals)
    ]

    expected = []
    for hour in range(0, 6000, 120):
        active_counts = [
            sum(start <= t < end for start, end in intervals)
            for t in range(hour, hour + 120)
        ]
        if peak := max(active_counts):
            expected.append(
                (
                    origin + hour * tick,
                    peak,
                    origin + (hour + active_counts.index(peak)) * tick,
                )
            )
    assert_same_rows(
        peak_trips_under_way(make_dataframe(spark, "stored_trips", trips)), expected
    )
