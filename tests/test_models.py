"""Model tests using brute-force NumPy references, holdout data and synthetic trips with known parameters."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, when

from cabstand.models import (
    anomalies,
    forecast,
    predictions,
    queries,
    robust,
    tariffs,
    zone_flow,
)
from cabstand.schema import MEASURES
from cabstand.sources.datasets import raw_trips, stored_trips
from tests.support import (
    INF,
    assert_same_rows,
    finite_values,
    make_dataframe,
    load,
    moment,
    raw,
    scatter_points,
    stored,
    collect_tuples,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def filter_valid_durations(trips, prefix=""):
    minutes = (
        trips[f"{prefix}dropoff_datetime"] - trips[f"{prefix}pickup_datetime"]
    ).dt.total_seconds() / 60
    return trips.assign(minutes=minutes)[
        minutes.between(0, 180, "right") & trips.trip_distance.between(0, 30, "right")
    ]


def linear_fit_mae(train_df, test_df, label):
    coefficients = np.polyfit(train_df.trip_distance, train_df[label], 1)
    return np.abs(
        test_df[label] - np.polyval(coefficients, test_df.trip_distance)
    ).mean()


def huber_loss(residuals):
    return np.where(
        np.abs(residuals) <= 2, residuals**2 / 2, 2 * (np.abs(residuals) - 1)
    ).mean()


def least(objective, low, high):
    """Return the minimum value of a convex function on [low, high] using ternary search."""
    for _ in range(70):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def check_robust_line(fit, miles, fares):
    min_loss = least(
        lambda slope: least(
            lambda intercept: huber_loss(fares - intercept - slope * miles), -4e3, 4e3
        ),
        -200,
        200,
    )
    assert fit.trip_count == len(miles)
    assert fit.mean_loss == pytest.approx(
        huber_loss(fares - fit.base_fare - fit.per_mile * miles), abs=1e-12
    )
    assert fit.mean_loss <= min_loss * (1 + 1e-7) + 1e-12


@pytest.mark.parametrize("folder", ["generated", "awkward"])
def test_robust_regression_minimizes_huber_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = scatter_points(load(data_dir, "stored_trips"))
    fit = queries.robust_fare_line(spark, data_dir).first()
    check_robust_line(
        fit, points.trip_distance.to_numpy(), points.fare_amount.to_numpy()
    )


@pytest.mark.parametrize("size", [2, 3, 5, 40])
def test_robust_regression_converges_on_random_points(spark, size):
    miles, fares = np.random.default_rng(size).uniform([1, 1], [30, 150], (size, 2)).T
    trips = make_dataframe(
        spark,
        "stored_trips",
        [stored(n, miles=miles[n], fare=fares[n]) for n in range(size)],
    )
    check_robust_line(robust.robust_fare_line(trips).first(), miles, fares)


@pytest.mark.parametrize("fares", [[], [5.0, 9.0]])
def test_robust_regression_returns_nulls_without_two_distinct_distances(spark, fares):
    trips = make_dataframe(
        spark, "stored_trips", [stored(n, fare=fare) for n, fare in enumerate(fares)]
    )
    assert collect_tuples(robust.robust_fare_line(trips)) == [
        (len(fares), None, None, None)
    ]


def reference_sigma_clip(name, values, max_rounds=50):
    inliers, rounds = finite_values(values), 0
    if not len(inliers):
        return (name, 0, 0, 0, None, None, None, None)
    while (
        rounds < max_rounds
        and not (
            is_inlier := np.abs(inliers - inliers.mean()) <= 5 * inliers.std() + 1e-12
        ).all()
    ):
        inliers, rounds = inliers[is_inlier], rounds + 1
    return (
        name,
        rounds,
        len(inliers),
        len(finite_values(values)) - len(inliers),
        inliers.min(),
        inliers.max(),
        inliers.mean(),
        inliers.std(),
    )


def test_sigma_clipping_matches_numpy_reference(spark, data_dir):
    trips = load(data_dir, "stored_trips")
    assert_same_rows(
        queries.clipped_measure_limits(spark, data_dir),
        [reference_sigma_clip(name, trips[name]) for name in MEASURES],
    )


def test_sigma_clipping_preserves_precision_and_stops_at_max_rounds(spark):
    inliers = np.random.default_rng(7).normal(size=95)
    measures = (
        [*inliers, 1e3, 1e6, 1e9, 1e12, 1e15],
        [0.1] * 99 + [1e13],
        [*(inliers + 1e7), *[INF] * 4, -1e18],
    )
    rows = [
        stored(n, miles=miles, fare=fare, total=total)
        for n, (miles, fare, total) in enumerate(zip(*measures))
    ]
    actual = robust.clipped_measure_limits(
        make_dataframe(spark, "stored_trips", rows), max_rounds=3
    )
    assert_same_rows(
        actual,
        [
            reference_sigma_clip(name, values, 3)
            for name, values in zip(MEASURES, measures)
        ],
    )


def test_sigma_clipping_drops_values_with_overflowing_squares_in_first_round(spark):
    inliers = np.random.default_rng(7).uniform(1, 5, 200)
    rows = [
        stored(n, miles=value, fare=value, total=value * 1e-200)
        for n, value in enumerate(inliers)
    ]
    trips = make_dataframe(
        spark,
        "stored_trips",
        [*rows, stored(-1, miles=1e200, fare=-1e70, total=1.7e308)],
    )
    for row, scale in zip(
        collect_tuples(robust.clipped_measure_limits(trips)), (1, 1, 1e-200)
    ):
        assert row[1:4] == (1, 200, 1)
        assert np.array(row[4:]) / scale == pytest.approx(
            reference_sigma_clip("", inliers)[4:]
        )


def check_zone_shares(actual, routes, zones):
    counts = np.zeros((len(zones), len(zones)))
    for origin, destination in routes:
        if origin in zones and destination in zones:
            counts[zones.index(origin), zones.index(destination)] += 1
    damped_transitions = 0.85 * counts / np.maximum(counts.sum(1, keepdims=True), 1)
    ranks = np.linalg.solve(
        np.eye(len(zones)) - damped_transitions.T, np.ones(len(zones))
    )
    assert_same_rows(
        actual,
        list(zip(zones, counts.sum(1), counts.sum(0), ranks / ranks.sum())),
        1e-7,
    )


def test_zone_pagerank_matches_stationary_distribution(spark, data_dir):
    trips = load(data_dir, "raw_trips")
    routes = zip(trips.pickup_zone_id, trips.dropoff_zone_id)
    check_zone_shares(
        queries.zone_flow_rank(spark, data_dir),
        routes,
        list(load(data_dir, "city_zones").zone_id),
    )


@pytest.mark.parametrize(
    "routes",
    [
        [],
        [(1, 2), (2, 1), (3, 1), (4, 4)],
        [(zone, zone % 38 + 1) for zone in range(1, 40)],
    ],
    ids=["no trips", "closed loops", "long ring"],
)
def test_zone_pagerank_converges_on_poorly_connected_graphs(spark, routes):
    trips = make_dataframe(
        spark, "raw_trips", [raw(n, route=route) for n, route in enumerate(routes)]
    )
    zones = list(range(1, 41))
    check_zone_shares(
        zone_flow.zone_flow_rank(
            trips, make_dataframe(spark, "city_zones", zip(zones))
        ),
        routes,
        zones,
    )


@pytest.mark.parametrize("plan", ["usual", "as_if_huge"])
def test_duration_model_learns_zone_offsets_and_applies_none_to_unseen_zones(
    spark, request, plan
):
    if plan != "usual":
        request.getfixturevalue(plan)
    minutes_by_zone = {1: 5.0, 1022: 20.0, None: 40.0, 0: 2.5}
    rows = [
        raw(n, minutes=minutes_by_zone[zone], route=(zone, 7))
        for n, zone in enumerate(list(minutes_by_zone) * 600)
    ]
    rows += [
        raw(-1 - n, month="2025-03", route=(zone, 7))
        for n, zone in enumerate([*minutes_by_zone, 2043, 2**40 + 1])
    ]
    predictions_df = predictions.duration_model(
        make_dataframe(spark, "raw_trips", rows), queries.FIRST_TEST_DELIVERY
    ).predictions
    predicted = [
        row.predicted_minutes
        for row in predictions_df.orderBy(desc("record_no")).collect()
    ]
    assert predicted[:4] == pytest.approx(list(minutes_by_zone.values()), rel=0.08)
    assert predicted[4:] == pytest.approx([10, 10])


def test_fare_model_beats_linear_distance_baseline(spark, generated):
    trips = filter_valid_durations(scatter_points(load(generated, "stored_trips")))
    is_test = trips.pickup_datetime >= "2025-01-01"
    result = predictions.fare_model(
        stored_trips(spark, generated), queries.FIRST_TEST_PICKUP
    )
    predictions_pdf = to_pandas(result.predictions)
    assert sorted(predictions_pdf.id) == sorted(trips[is_test].id)
    assert result.error == pytest.approx(
        (predictions_pdf.fare_amount - predictions_pdf.predicted_fare).abs().mean()
    )
    assert result.baseline_error == pytest.approx(
        linear_fit_mae(trips[~is_test], trips[is_test], "fare_amount")
    )
    assert result.error <= 0.5 * result.baseline_error


def test_duration_model_beats_linear_distance_baseline(spark, generated):
    trips = filter_valid_durations(load(generated, "raw_trips"), "tpep_")
    is_test = trips.file_month >= queries.FIRST_TEST_DELIVERY
    result = predictions.duration_model(
        raw_trips(spark, generated), queries.FIRST_TEST_DELIVERY
    )
    predictions_pdf = to_pandas(result.predictions)
    assert sorted(predictions_pdf.record_no) == sorted(trips[is_test].record_no)
    assert result.error == pytest.approx(
        (predictions_pdf.actual_minutes - predictions_pdf.predicted_minutes)
        .abs()
        .mean()
    )
    assert result.baseline_error == pytest.approx(
        linear_fit_mae(trips[~is_test], trips[is_test], "minutes")
    )
    assert result.error <= 0.8 * result.baseline_error


def test_passenger_imputation_beats_mean_baseline(spark, generated):
    trips = load(generated, "raw_trips")
    has_label = trips.passenger_count.between(0, 9)
    is_test = trips.file_month >= queries.FIRST_TEST_DELIVERY
    result = predictions.impute_passenger_count(
        raw_trips(spark, generated), queries.FIRST_TEST_DELIVERY
    )
    predictions_pdf = to_pandas(result.predictions)
    assert sorted(predictions_pdf.record_no) == sorted(
        trips[trips.passenger_count.isna() | (has_label & is_test)].record_no
    )
    baseline_residuals = (
        trips[has_label & is_test].passenger_count
        - trips[has_label & ~is_test].passenger_count.mean()
    )
    assert result.error == pytest.approx(
        (
            (predictions_pdf.passenger_count - predictions_pdf.expected_passengers) ** 2
        ).mean()
    )
    assert result.baseline_error == pytest.approx((baseline_residuals**2).mean())
    assert result.error <= 0.9 * result.baseline_error


def test_forecast_beats_seasonal_naive_baseline(spark, generated):
    counts = (
        load(generated, "stored_trips").pickup_datetime.dt.floor("h").value_counts()
    )
    hours = pd.date_range(queries.FORECAST_WEEK, periods=168, freq="h")
    actual, last_week = (
        counts.reindex(index, fill_value=0).to_numpy()
        for index in (hours, hours - pd.Timedelta(days=7))
    )
    result = forecast.hourly_demand_forecast(
        stored_trips(spark, generated), queries.FORECAST_WEEK
    )
    predictions_pdf = to_pandas(result.predictions).sort_values("hour_start")
    assert list(zip(predictions_pdf.hour_start, predictions_pdf.actual_trips)) == list(
        zip(hours, actual)
    )
    assert result.error == pytest.approx(
        np.abs(actual - predictions_pdf.forecast_trips).mean()
    )
    assert (
        result.error
        < result.baseline_error
        == pytest.approx(np.abs(actual - last_week).mean())
    )


def test_forecast_ignores_demand_spikes_outages_and_outlier_dates(spark):
    saturday = moment("2025-01-18 00:00")
    counts = {(week, hour): 30 for week in range(5) for hour in range(8, 16)}
    counts |= (
        {(0, hour): 150 for hour in range(8, 16)}
        | {(1, 9): 0}
        | {(week, 3): 1 for week in range(100, 120)}
    )
    pickups = [
        saturday + dt.timedelta(weeks=-week, hours=hour)
        for (week, hour), n in counts.items()
        for _ in range(n)
    ]
    trips = make_dataframe(
        spark,
        "stored_trips",
        [stored(n, pickup) for n, pickup in enumerate([*pickups, None])],
    )
    forecast_rows = (
        forecast.hourly_demand_forecast(trips, queries.FORECAST_WEEK)
        .predictions.orderBy("hour_start")
        .take(24)
    )
    assert [row.forecast_trips for row in forecast_rows] == pytest.approx(
        [0] * 8 + [30] * 8 + [0] * 8
    )


def test_models_do_not_leak_test_labels(spark, awkward):
    def overwrite_test_values(df, is_test, column, value_expr):
        return df.withColumn(
            column, when(expr(is_test), expr(value_expr)).otherwise(col(column))
        )

    trips = stored_trips(spark, awkward)
    raw_df = raw_trips(spark, awkward)
    is_test_month = "file_month >= '2025-03-01'"
    for model, df, test_from, overwrite_args in [
        (
            predictions.fare_model,
            trips,
            queries.FIRST_TEST_PICKUP,
            ("pickup_datetime >= '2025'", "fare_amount", "77"),
        ),
        (
            predictions.impute_passenger_count,
            raw_df,
            queries.FIRST_TEST_DELIVERY,
            (is_test_month, "passenger_count", "5"),
        ),
        (
            predictions.duration_model,
            raw_df,
            queries.FIRST_TEST_DELIVERY,
            (
                is_test_month,
                "tpep_dropoff_datetime",
                "tpep_pickup_datetime + INTERVAL 1 HOUR",
            ),
        ),
        (
            forecast.hourly_demand_forecast,
            trips,
            queries.FORECAST_WEEK,
            ("pickup_datetime >= '2025-01-25'", "pickup_datetime", "NULL"),
        ),
    ]:
        before, after = (
            {
                row[0]: row[-1]
                for row in collect_tuples(model(input_df, test_from).predictions)
            }
            for input_df in (df, overwrite_test_values(df, *overwrite_args))
        )
        assert before
        assert np.isfinite(list(before.values())).all()
        assert before == pytest.approx({key: after[key] for key in before})


def test_models_predict_within_bounds_without_training_data(spark):
    raw_df = make_dataframe(
        spark, "raw_trips", [raw(1, month="2025-03", route=(None, -5))]
    )
    assert (
        predictions.duration_model(
            raw_df, queries.FIRST_TEST_DELIVERY
        ).predictions.first()[-1]
        > 0
    )
    assert (
        0
        <= predictions.impute_passenger_count(
            raw_df, queries.FIRST_TEST_DELIVERY
        ).predictions.first()[-1]
        <= 9
    )
    trips = make_dataframe(spark, "stored_trips", [stored(1)])
    assert np.isfinite(
        predictions.fare_model(trips, queries.FIRST_TEST_PICKUP).predictions.first()[-1]
    )


@pytest.fixture(scope="module")
def planted():
    """Return synthetic trips and their labels for two metered tariffs, a round flat fare and negotiated fares."""
    rng = np.random.default_rng(8)
    labels = rng.choice(
        ["city", "suburb", "flat", "negotiated"], 4000, p=[0.85, 0.06, 0.05, 0.04]
    )
    rows = []
    for trip_id, label in enumerate(labels):
        miles = (
            rng.uniform(12, 18) if label == "flat" else min(rng.lognormal(0.9, 0.5), 20)
        )
        minutes = miles * rng.uniform(2.5, 6)
        fare = {
            "city": round((3.1 + 2 * miles + 0.5 * minutes) / 0.4) * 0.4,
            "suburb": round((4.5 + 4 * miles + 0.2 * minutes) / 0.4) * 0.4,
            "flat": 70.0,
            "negotiated": 5.0 * rng.integers(3, 12),
        }[label]
        pickup = moment("2025-01-06") + dt.timedelta(minutes=2.5 * trip_id)
        rows.append(
            stored(
                trip_id,
                pickup,
                minutes,
                1,
                miles,
                fare,
                fare * rng.uniform(1.05, 1.3) + 1,
            )
        )
    return rows, labels


def test_tariff_discovery_recovers_synthetic_tariffs(spark, planted):
    rows, labels = planted
    edge_cases = [
        stored(-1, miles=15.0, fare=-70.0),
        stored(-2, fare=None),
        stored(-3, fare=INF),
        stored(-4, fare=123.45),
    ]
    result = tariffs.fare_tariff_discovery(
        make_dataframe(spark, "stored_trips", rows + edge_cases)
    )
    rates = collect_tuples(
        result.profiles.dropna(subset="base_fare").select(
            "base_fare", "per_mile", "per_minute"
        )
    )
    assert np.array(sorted(rates)) == pytest.approx(
        np.array([(3.1, 2, 0.5), (4.5, 4, 0.2), (70, 0, 0)]), abs=0.1
    )

    kind_by_id = dict(collect_tuples(result.members.select("id", "tariff_kind")))
    assert [kind_by_id[row["id"]] for row in edge_cases] == [
        "flat",
        "unknown",
        "unknown",
        "irregular",
    ]
    for label, expected_kind in {
        "city": "metered",
        "suburb": "metered",
        "flat": "flat",
        "negotiated": "negotiated",
    }.items():
        assert (
            np.mean(
                [
                    kind_by_id[trip_id] == expected_kind
                    for trip_id in np.flatnonzero(labels == label)
                ]
            )
            > 0.9
        )


def discover_synthetic_rates(spark, true_rates):
    """Generate trips from (trip count, base fare, per mile, per minute) tuples and return the discovered counts and rates."""
    rng, rows = np.random.default_rng(9), []
    for trip_count, base_fare, per_mile, per_minute in true_rates:
        for miles, pace in rng.uniform([0.5, 2.5], [12, 6], (trip_count, 2)):
            fare = round(base_fare + per_mile * miles + per_minute * miles * pace, 2)
            rows.append(stored(len(rows), minutes=miles * pace, miles=miles, fare=fare))
    profiles = tariffs.fare_tariff_discovery(
        make_dataframe(spark, "stored_trips", rows)
    ).profiles
    return collect_tuples(
        profiles.select("trip_count", "base_fare", "per_mile", "per_minute").orderBy(
            "base_fare"
        )
    )


@pytest.mark.parametrize(
    "planted_rates",
    [
        [
            (300, base_fare, 0, 0)
            for base_fare in (20, 25, 30, 35, 40, 45, 52, 63.5, 80, 99)
        ],
        [(1500, 3, 2, 0.5), (900, 70, 0, 0), (600, 75, 0, 0)],
        [
            (600, 2, 1, 0.1),
            (600, 6, 1, 0.1),
            (600, 9, 3, 0),
            (600, 14, 3.3, 0.4),
            (600, 22, 5.1, 0.7),
        ],
    ],
    ids=["ten flat fares", "flat fares one step apart", "five meters"],
)
def test_tariff_discovery_separates_many_or_similar_tariffs(spark, planted_rates):
    assert np.array(discover_synthetic_rates(spark, planted_rates)) == pytest.approx(
        np.array(planted_rates), abs=0.02
    )


def test_discovered_tariffs_match_held_out_rate_codes(spark, generated):
    trips = raw_trips(spark, generated).withColumnsRenamed(
        {
            "record_no": "id",
            "tpep_pickup_datetime": "pickup_datetime",
            "tpep_dropoff_datetime": "dropoff_datetime",
        }
    )
    assignments = tariffs.fare_tariff_discovery(trips.drop("rate_code")).members
    joined_pdf = to_pandas(assignments.join(trips.select("id", "rate_code"), "id"))
    shares = pd.crosstab(joined_pdf.rate_code, joined_pdf.tariff, normalize="index")
    assert shares.idxmax(axis=1).nunique() == 4
    assert shares.max(axis=1).min() > 0.75


def test_injected_anomalies_are_flagged_with_reasons_and_few_false_positives(
    spark, planted
):
    rows, labels = planted
    anomaly_by_reason = {
        "high_fare": stored(-1, fare=70.0, total=82.0),
        "low_fare": stored(-2, fare=-12.0, total=-13.0),
        "high_total": stored(-3, total=150.0),
        "low_duration": stored(-4, minutes=0, fare=7.2, total=9.5),
        "stray_date": stored(-5, "2004-02-29 08:00"),
    }
    edge_cases = [stored(-6, None, None, None, None, None, None), stored(-7, miles=INF)]
    scores = to_pandas(
        anomalies.trip_anomaly_scores(
            make_dataframe(
                spark, "stored_trips", [*rows, *anomaly_by_reason.values(), *edge_cases]
            )
        )
    )
    scores = scores.set_index("id")
    assert len(scores) == len(rows) + 7
    assert np.isfinite(scores.anomaly_score).all()
    assert [scores.reason[row["id"]] for row in anomaly_by_reason.values()] == list(
        anomaly_by_reason
    )
    assert scores.is_flagged[[-1, -2, -3, -4, -5, -7]].all()
    assert scores.is_flagged[np.flatnonzero(labels != "negotiated")].mean() < 0.01
    trips = filter_valid_durations(pd.DataFrame(rows))
    overcharged = trips[
        trips.fare_amount > 2.5 * (3.1 + 2 * trips.trip_distance + 0.5 * trips.minutes)
    ]
    assert len(overcharged) > 50
    assert scores.is_flagged[overcharged.id].all()


@pytest.mark.parametrize("name", ["trip_anomaly_scores", "fare_tariff_discovery"])
def test_every_edge_case_trip_is_scored_and_assigned(spark, awkward, name):
    actual = getattr(queries, name)(spark, awkward).toArrow()
    assert_same_rows(actual.select(["id"]), stored_trips(spark, awkward).select("id"))


def test_forecast_is_zero_for_empty_input(spark, empty):
    assert [
        row[1:] for row in collect_tuples(queries.hourly_demand_forecast(spark, empty))
    ] == [(0, 0.0)] * 168
