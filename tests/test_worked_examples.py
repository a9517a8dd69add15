"""Edge-case tests for data quality, analytics and audit queries, using small inputs and hand-computed results."""

import datetime as dt
from decimal import Decimal

import pytest

from cabstand.catalog import all_queries
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    day,
    moment,
    raw,
    stored,
    collect_tuples,
    values,
    write_datasets,
)

QUERIES = all_queries()
JANUARY = day("2025-01-01")
TENTH = day("2025-01-10")
ELEVENTH = day("2025-01-11")
MORNING = moment("2025-01-10 08:00")
REQUESTS = [
    (1, TENTH, TENTH, 5, 20),
    (2, ELEVENTH, None, None, None),
    (3, ELEVENTH, TENTH, None, None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given datasets. `trips` are written to `stored_trips` with sequential ids starting at 1."""

    def run_query(name, trips=(), **datasets):
        trips_with_ids = [
            {"id": trip_id, **trip} for trip_id, trip in enumerate(trips, start=1)
        ]
        return QUERIES[name](
            spark,
            write_datasets(tmp_path, **{"stored_trips": trips_with_ids, **datasets}),
        ).toArrow()

    return run_query


def test_column_profile_stats_exclude_null_and_nan_but_include_infinity(run):
    rows = [
        raw(n, fare=fare) for n, fare in enumerate([None, NAN, 0.0, -0.0, -INF, 7.0])
    ] + [raw(9, None, fare=7.0)]
    actual = {
        row[1]: row[2:]
        for row in collect_tuples(run("raw_column_profile", raw_trips=rows))
    }
    assert len(actual) == 6
    assert actual["fare_amount"] == (7, 1, 1, 3, 2, 1, -INF, 7.0, None, None)
    assert actual["tpep_pickup_datetime"] == (
        7,
        1,
        0,
        1,
        0,
        0,
        None,
        None,
        MORNING,
        MORNING,
    )


def test_reports_pickup_one_microsecond_outside_source_month(run):
    pickups = [
        "2024-12-31 23:59:59.999999",
        "2025-01-01 00:00",
        "2025-01-31 23:59:59.999999",
        "2026-01-01 00:00",
        None,
    ]
    actual = run(
        "out_of_month_pickups",
        raw_trips=[raw(n, ts, file="a", fare=None) for n, ts in enumerate(pickups)],
    )
    past_ts = moment(pickups[0])
    future_ts = moment(pickups[3])
    expected = [
        (day("2024-12-01"), 1, 1, past_ts, past_ts),
        (day("2026-01-01"), -12, 1, future_ts, future_ts),
    ]
    assert_same_rows(actual, [("a", JANUARY, *row) for row in expected])


def test_totals_are_reconciled_to_the_cent_with_missing_components_as_zero(run):
    rows = [
        raw(1, total=12.004),
        raw(2, total=12.01, tip_amount=INF),
        raw(3, total=13.0, tolls_amount=3.5),
    ]
    rows += [raw(4, total=INF), raw(5, total=1.0, fare=NAN, fleet_code=2)]
    expected = [(JANUARY, None, 3, 1, 1, -2.49), (JANUARY, 2, 1, 1, 0, 1.0)]
    assert_same_rows(run("total_reconciliation", raw_trips=rows), expected)


def test_drift_is_max_difference_between_cumulative_distributions(run):
    existing = [values(fare=fare) for fare in (1.0, 2.0, 3.0, 4.0)]
    incoming = [
        raw(n, fare=fare, passengers=1.5, total=NAN)
        for n, fare in enumerate([3.0, 3.0, INF])
    ]
    expected = [
        ("fare_amount", 4, 2, 0.5),
        ("passenger_count", 4, 3, 1.0),
        ("trip_distance", 4, 3, 0.0),
    ]
    expected.append(("total_amount", 4, 0, None))
    assert_same_rows(
        run("distribution_drift", existing, raw_trips=incoming),
        [(JANUARY, *row) for row in expected],
    )


def test_deduplicates_on_cleaned_values_and_keeps_refunds(run):
    rows = [
        raw(5, miles=0.0),
        raw(3, miles=-0.0, passengers=1.9, month="2025-02"),
        raw(1, miles=NAN),
    ]
    actual = run(
        "dedupe_trips", raw_trips=[*rows, raw(4, miles=0.0, fare=-12.0, total=-15.0)]
    )
    assert_same_rows(actual.select(["record_no", "copies"]), [(3, 2), (4, 1)])


def test_reload_diff_matches_duplicates_one_to_one(run):
    existing = [values(), values(), values(passengers=None), values(None)]
    incoming = [
        raw(1),
        raw(2, passengers=1.5),
        raw(3),
        raw(4, passengers=None),
        raw(5, "2025-01-11 08:00"),
    ]
    expected = [
        (TENTH, 3, 3, 2, 1, 1),
        (ELEVENTH, 0, 1, 0, 0, 1),
        (None, 1, 0, 0, 1, 0),
    ]
    assert_same_rows(run("reload_diff", existing, raw_trips=incoming), expected)


def test_refunds_match_charges_in_order_and_excess_refunds_are_unmatched(run):
    refund = {"fare": -12.0, "total": -15.0}
    trips = [
        values(**refund),
        values(passengers=4),
        values(**refund),
        values(),
        values(**refund),
    ]
    trips += [values(miles=NAN), values(miles=NAN, **refund)]
    assert_same_rows(
        run("refund_pairs", trips),
        [(1, 2, -15.0), (3, 4, -15.0), (5, None, -15.0), (7, None, -15.0)],
    )


def test_plausibility_caps_are_inclusive_and_nan_counts_only_as_missing(run):
    trips = [
        values(miles=30.0, fare=150.0, total=0.0),
        values(miles=NAN, fare=NAN),
        values(minutes=0, passengers=0),
    ]
    trips += [values(miles=30.01, fare=0.0, total=-0.01), values(None)]
    expected = [(TENTH, 4, 1, 1, 1, 1, 1, 1, 3), (None, 1, 1, 0, 0, 0, 0, 0, 1)]
    assert_same_rows(run("implausible_trip_counts", trips), expected)


def test_fare_outliers_exceed_iqr_fence_by_more_than_half_a_cent(run):
    fares = [13.99, 13.996, 20.0, 21.0, 21.0, 21.0, 21.0, 22.0, 28.004, 28.01, INF, 0.0]
    trips = [
        values(None, miles=1.01 if n % 2 else 2.0, fare=fare)
        for n, fare in enumerate(fares)
    ]
    actual = run("fare_outliers", trips)
    assert_same_rows(
        actual, [(1, 2, 13.99, 20.0, 22.0, "low"), (10, 2, 28.01, 20.0, 22.0, "high")]
    )


def test_hourly_volume_anomaly_must_exceed_both_thresholds(run):
    counts = {
        "03 08": 24,
        "10 08": 24,
        "17 08": 44,
        "24 08": 45,
        "31 08": 0,
        "31 09": 4,
        "31 10": 5,
    }
    trips = [
        values(f"2025-01-{hour}:30")
        for hour, count in counts.items()
        for _ in range(count)
    ]
    expected = [
        ("24 08", 45, 24.0, "surge"),
        ("31 08", 0, 24.0, "slump"),
        ("31 10", 5, 0.0, "surge"),
    ]
    actual = run("hourly_volume_anomalies", trips)
    assert_same_rows(
        actual, [(moment(f"2025-01-{hour}:00"), *row) for hour, *row in expected]
    )


def test_pickup_gap_must_exceed_thirty_wall_clock_minutes(run):
    times = [
        moment(f"2025-03-09 {time}")
        for time in ("01:00", "01:30", "02:00:00.000001", "03:00:00.000001")
    ]
    actual = run("pickup_gaps", [values(time) for time in [*times, times[1], None]])
    assert_same_rows(
        actual,
        [(times[1], times[2], 1800.000001), (times[2], times[3], 3600.0)],
        tolerance=1e-13,
    )


def test_density_bins_include_upper_bounds(run):
    points = [
        (1.0, 5.0),
        (0.01, 0.01),
        (1.01, 5.01),
        (30.0, 150.0),
        (0.0, 5.0),
        (30.01, 5.0),
        (1.0, NAN),
    ]
    actual = run(
        "fare_distance_density",
        [values(None), *(values(miles=miles, fare=fare) for miles, fare in points)],
    )
    assert_same_rows(actual, [(1, 5, 2), (2, 10, 1), (30, 150, 1)])


def test_band_quantiles_interpolate(run):
    points = [
        (1.5, 10.0),
        (2.0, 20.0),
        (1.25, 30.0),
        (1.25, 60.0),
        (2.01, 7.0),
        (2.0, 150.01),
    ]
    actual = run(
        "fare_by_distance_band",
        [values(miles=miles, fare=fare) for miles, fare in points],
    )
    assert_same_rows(
        actual, [(2, 4, 30.0, 25.0, 51.0, 20.0), (3, 1, 7.0, 7.0, 7.0, 7 / 2.01)]
    )


def test_regression_requires_distinct_distances_and_correlation_requires_distinct_fares(
    run,
):
    points = [
        (1, 1.0, 5.0),
        (1, 3.0, 9.0),
        (2, 1.0, 7.0),
        (2, 3.0, 7.0),
        (3, 2.0, 5.0),
        (3, 2.0, 9.0),
    ]
    trips = [
        values(f"2025-01-10 0{hour}:00", miles=miles, fare=fare)
        for hour, miles, fare in points
    ]
    expected = [
        (1, 2, 3.0, 2.0, 1.0),
        (2, 2, 7.0, 0.0, None),
        (3, 2, None, None, None),
        (None, 6, 5.0, 1.0, 0.5),
    ]
    assert_same_rows(run("fare_distance_fit", trips), expected)


def test_cap_grid_counts_zero_distance_trips_only_for_histogram(run):
    points = [(0.0, 9.0), (5.0, 20.0), (5.0, 20.01), (5.01, None), (50.01, 9.0)]
    actual = run(
        "cap_coverage_grid",
        [values(None), *(values(miles=miles, fare=fare) for miles, fare in points)],
    )
    grid = {row[:2]: row[2:] for row in collect_tuples(actual)}
    assert len(grid) == 2622
    assert [grid[caps] for caps in [(5, 20), (5, 25), (50, 300)]] == [
        (3, 1, 0.2),
        (3, 2, 0.4),
        (4, 2, 0.4),
    ]


def test_tied_totals_are_split_across_deciles(run):
    actual = run(
        "revenue_deciles",
        [values(total=total) for total in (4.0, -2.0, 4.0, 4.0, INF, None)],
    )
    assert_same_rows(
        actual,
        [
            (1, 1, -2.0, -2.0, -2.0, -0.2),
            *((n, 1, 4.0, 4.0, 4.0, 0.4) for n in (3, 6, 8)),
        ],
    )


def test_week_over_week_change_requires_consecutive_weeks(run):
    trips = [
        values("2024-12-29 23:59"),
        values("2024-12-30 00:00"),
        values("2025-01-05 23:59", fare=None, total=0.5),
    ]
    actual = run(
        "weekly_kpi_change", [*trips, values("2025-01-13 00:00", fare=None, total=None)]
    )
    expected = {
        "2024-12-23": (1, 12.0, 2.0, 15.0, None, None),
        "2024-12-30": (2, 12.0, 2.0, 15.5, 1, 0.5),
        "2025-01-13": (1, None, 2.0, 0.0, None, None),
    }
    assert_same_rows(
        actual, [(day(week_start), *row) for week_start, row in expected.items()]
    )


def test_trend_uses_seven_calendar_day_window_and_resets_running_totals_monthly(run):
    expected = {
        "01-25": (1, 1 / 7, 1, 15.0),
        "01-31": (2, 3 / 7, 3, 45.0),
        "02-01": (1, 3 / 7, 1, 15.0),
    }
    trips = [
        values(f"2025-{date} 12:00")
        for date, row in expected.items()
        for _ in range(row[0])
    ]
    actual = run("daily_trend_smoothed", trips)
    assert_same_rows(
        actual, [(day(f"2025-{date}"), *row) for date, row in expected.items()]
    )


def test_weekday_hour_profile_includes_hours_without_trips(run):
    trips = [
        values("2025-01-12 23:59", passengers=None, fare=8.0),
        *[values("2025-01-12 00:00", fare=None)] * 3,
    ]
    cells = {
        row[:2]: row[2:] for row in collect_tuples(run("weekday_hour_profile", trips))
    }
    assert len(cells) == 168
    assert (cells[7, 23], cells[7, 0]) == ((1, 0.25, 8.0, None), (3, 0.75, None, 1.0))
    assert (cells[7, 1], cells[1, 0]) == ((0, 0.0, None, None), (0, None, None, None))


def test_top_ten_trips_break_ties_by_id(run):
    actual = run(
        "top_trips_by_day",
        [values(total=INF), *[values()] * 10, values(total=900.0, fare=None)],
    )
    assert_same_rows(
        actual.select(["day_rank", "id"]), list(enumerate([12, *range(2, 11)], start=1))
    )


def test_zone_kpis_group_by_id_when_names_are_duplicated_or_null(run):
    rows = [
        raw(n, route=(zone, 1), fare=float(n))
        for n, zone in enumerate([1, 1, 2, 7, None])
    ] + [raw(9, total=NAN)]
    kpis = run(
        "zone_kpis",
        raw_trips=rows,
        city_zones=[(1, "Quay", "North"), (2, "Quay", None), (3, "Idle", "South")],
    )
    expected = [
        (1, "Quay", "North", 2, 0.5, 2.0, 30.0),
        (2, "Quay", None, 1, 2.0, 2.0, 15.0),
    ]
    assert_same_rows(
        kpis,
        [
            *expected,
            (7, None, None, 1, 3.0, 2.0, 15.0),
            (None, None, None, 1, 4.0, 2.0, 15.0),
        ],
    )


def test_top_three_routes_break_ties_by_dropoff_zone(run):
    rows = [
        raw(n, route=(1, dropoff), fare=float(n))
        for n, dropoff in enumerate([9, 9, 5, 1, 4, None, None, None])
    ]
    expected = [(1, 1, 9, 2, 2.0, 0.5), (1, 2, 1, 1, 2.0, 3.0), (1, 3, 4, 1, 2.0, 4.0)]
    assert_same_rows(run("top_routes", raw_trips=rows), expected)


def test_speed_is_total_distance_over_total_duration_for_trips_up_to_three_hours(run):
    points = [
        (180.0, 30.0),
        (40.0, 6.0),
        (19.5, 3.0),
        (0.5, 1.0),
        (180.001, 1.0),
        (0.0, 1.0),
        (5.0, 0.0),
    ]
    trips = [
        values("2025-03-09 01:30", minutes, miles=miles) for minutes, miles in points
    ]
    assert_same_rows(run("speed_by_hour", trips), [(1, 4, 60.0, 29.75, 10.0)])


def test_request_kpis_ignore_caps_and_are_isolated_per_request(run):
    trips = [
        values("2025-01-10 23:59:59.999999", miles=40.0, fare=1.005),
        values("2025-01-11 00:00", fare=INF),
    ]
    expected = [
        (1, True, 1, 1.01, 40.0, 15.0),
        (2, True, 2, INF, 21.0, 30.0),
        (3, False, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run("request_kpis", [*trips, values(None)], filter_requests=REQUESTS), expected
    )


def test_request_charts_exclude_null_passenger_count_only_from_passenger_panel(run):
    trips = [values(passengers=None), values("2025-01-11 08:59", passengers=0)]
    expected = [
        (1, "hour", "8", 1),
        (1, "day", "2025-01-10", 1),
        (2, "hour", "8", 2),
        (2, "passengers", "0", 1),
    ]
    expected += [(2, "day", "2025-01-10", 1), (2, "day", "2025-01-11", 1)]
    assert_same_rows(
        run("request_chart_counts", trips, filter_requests=REQUESTS), expected
    )


def test_request_previews_return_twenty_lowest_ids(run):
    trips = [values(None), values("2025-01-11 08:00"), *[values()] * 21]
    actual = run("request_previews", trips, filter_requests=REQUESTS)
    expected = [(1, trip_id) for trip_id in range(3, 23)] + [
        (2, trip_id) for trip_id in range(2, 22)
    ]
    assert_same_rows(actual.select(["request_id", "id"]), expected)


def test_date_coverage_reports_nearest_trip_dates_outside_selected_range(run):
    outlier_date = day("2004-02-29")
    gap_date = day("2020-01-01")
    trips = [
        values("2004-02-29 08:00"),
        values(),
        values(),
        values("2025-01-11 08:00"),
        values(None),
    ]
    actual = run(
        "report_date_coverage",
        trips,
        filter_requests=[*REQUESTS, (4, gap_date, gap_date, None, None)],
    )
    expected = {
        1: (TENTH, TENTH, 1, outlier_date, ELEVENTH),
        2: (outlier_date, ELEVENTH, 3, None, None),
        3: (ELEVENTH, TENTH, 0, TENTH, ELEVENTH),
        4: (gap_date, gap_date, 0, outlier_date, TENTH),
    }
    assert_same_rows(
        actual,
        [
            (request_id, outlier_date, ELEVENTH, *row)
            for request_id, row in expected.items()
        ],
    )


def test_cube_distinguishes_null_passenger_count_from_grand_total(run):
    actual = run(
        "trip_summary_cube",
        [values(passengers=None, fare=None), values(fare=6.0), values(None)],
    )
    cells = {row[:4]: row[4:] for row in collect_tuples(actual)}
    assert len(cells) == 12
    assert (cells[6, None, None, None], cells[7, None, None, None]) == (
        (1, None, 2.0, 15.0),
        (2, 6.0, 2.0, 30.0),
    )
    assert cells[0, TENTH, 8, 1] == (1, 6.0, 2.0, 15.0)


def test_load_audit_includes_file_with_all_rows_rejected(run):
    rows = [
        raw(1, file="a"),
        raw(2, file="A"),
        raw(3, file="a", fare=NAN),
        raw(7, file="a"),
        raw(5, None, file="c"),
    ]
    expected = [
        ("a", 3, 1, 2, 2, 1, 3),
        ("A", 1, 0, 1, 1, 2, 2),
        ("c", 1, 1, 0, 0, None, None),
    ]
    assert_same_rows(run("load_row_counts", raw_trips=rows), expected)


def test_archive_rows_load_first_with_exact_type_widening(run):
    times = (MORNING + dt.timedelta(minutes=10), MORNING)
    archive = [
        (n, "old", Decimal("0.10"), Decimal("-2.50"), miles, 1, *times)
        for n, miles in ((9, 1.1), (1, NAN))
    ]
    expected = [
        stored(1, miles=1.100000023841858, fare=-2.5, total=0.1),
        stored(2, passengers=0),
    ]
    actual = run(
        "load_mixed_layouts", archive_trips=archive, raw_trips=[raw(1, passengers=-0.9)]
    )
    assert_same_rows(actual, [tuple(row.values()) for row in expected], tolerance=0)
