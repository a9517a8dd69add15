"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, rand, when

from cabstand.operators import sketches
from cabstand.reports import estimates, queries
from cabstand.schema import MEASURES, RAW_COLUMNS
from cabstand.sources.datasets import stored_trips
from tests.support import (
    assert_same_rows,
    finite_values,
    load,
    scatter_points,
    collect_tuples,
)


def check_quantiles(actual, trips):
    expected_row_count = 0
    for month, month_trips in trips.groupby(trips.pickup_datetime.dt.to_period("M")):
        for measure in MEASURES:
            values = np.sort(finite_values(month_trips[measure]))
            quantiles = sorted(
                row[2:]
                for row in actual
                if row[:2] == (month.start_time.date(), measure)
            )
            expected_row_count += len(estimates.PERCENTILES) * bool(len(values))
            assert [estimate for *_, estimate in quantiles] == sorted(
                estimate for *_, estimate in quantiles
            )
            for pct, count, estimate in quantiles:
                min_rank = np.searchsorted(values, estimate) + 1
                max_rank = np.searchsorted(values, estimate, "right")
                assert count == len(values)
                assert min_rank <= max_rank
                assert (
                    min_rank - (0.001 * count + 1)
                    <= count * pct / 100
                    <= max_rank + (0.001 * count + 1)
                )
    assert len(actual) == expected_row_count


def check_frequent_points(actual, trips):
    exact_counts = (
        scatter_points(trips).groupby(["trip_distance", "fare_amount"]).size()
    )
    total_count = exact_counts.sum()
    assert set(exact_counts[exact_counts >= 0.001 * total_count].index) <= {
        (miles, fare) for miles, fare, _ in actual
    }
    for miles, fare, estimate in actual:
        assert (
            exact_counts[miles, fare]
            >= 0.0005 * total_count
            >= abs(estimate - exact_counts[miles, fare])
        )


def test_monthly_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    check_quantiles(
        collect_tuples(queries.approx_measure_quantiles(spark, data_dir)),
        load(data_dir, "stored_trips"),
    )


def test_frequent_fares_include_all_heavy_hitters_and_no_rare_points(spark, data_dir):
    check_frequent_points(
        collect_tuples(queries.approx_frequent_fares(spark, data_dir)),
        load(data_dir, "stored_trips"),
    )


def test_sketch_error_bounds_hold_when_over_capacity_and_merged(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_LANE", 2)
    row_id = col("id")
    miles = (
        when(row_id % 3 == 0, 1.0)
        .when(row_id % 601 == 1, 2.0)
        .otherwise(0.1 + 29 * rand(6))
    )
    trips = spark.range(400_000, numPartitions=7).select(
        lit("2025-01-10").cast("timestamp_ntz").alias("pickup_datetime"),
        miles.alias("trip_distance"),
        lit(9.5).alias("fare_amount"),
        (row_id / 7).alias("total_amount"),
    )
    trips_pdf = trips.toArrow().to_pandas()
    check_quantiles(
        collect_tuples(estimates.approx_measure_quantiles(trips)), trips_pdf
    )
    check_frequent_points(
        collect_tuples(estimates.approx_frequent_fares(trips)), trips_pdf
    )


def test_request_quantiles_are_within_rank_error(spark, data_dir):
    trips = load(data_dir, "stored_trips").dropna(subset="pickup_datetime")
    requests = load(data_dir, "filter_requests")
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(
            queries.approx_request_fare_quantiles(spark, data_dir)
        )
    }
    assert sorted(actual) == sorted(requests.request_id)
    dates = trips.pickup_datetime.dt.date
    for request in requests.itertuples():
        is_unbounded = request.start_date is None or request.end_date is None
        fares = finite_values(
            (
                trips
                if is_unbounded
                else trips[dates.between(request.start_date, request.end_date)]
            ).fare_amount
        )
        count, median, p95 = actual[request.request_id]
        assert count == len(fares)
        if not count:
            assert (median, p95) == (None, None)
            continue
        assert fares.min() <= median <= p95 <= fares.max()
        for quantile, estimate in ((0.5, median), (0.95, p95)):
            assert (fares < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (fares <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    trips = load(data_dir, "raw_trips").dropna(subset=list(RAW_COLUMNS))
    trips["passenger_count"] = np.trunc(trips.passenger_count)
    groups = dict(list(trips.groupby("file_month"))) | (
        {None: trips} if len(trips) else {}
    )
    actual = collect_tuples(queries.approx_distinct_trips(spark, data_dir))
    assert {month: row_count for month, row_count, _ in actual} == {
        month: len(group) for month, group in groups.items()
    }
    for month, row_count, estimate in actual:
        exact_count = len(groups[month].drop_duplicates(list(RAW_COLUMNS)))
        assert estimate <= row_count
        assert abs(estimate - exact_count) <= max(0.03 * exact_count, 2)


def test_sampled_kpis_are_within_sampling_error(spark, generated):
    trips = load(generated, "stored_trips").dropna(subset="pickup_datetime")
    kpis = queries.sampled_kpis(spark, generated).first()
    assert (
        kpis.total_trips
        == 10 * kpis.sample_rows
        == pytest.approx(len(trips), abs=12 * math.sqrt(len(trips)))
    )
    for estimate, population in (
        (kpis.avg_fare, trips.fare_amount),
        (kpis.avg_distance, trips.trip_distance),
    ):
        assert estimate == pytest.approx(population.mean(), abs=12 * population.sem())
    totals = trips.total_amount
    assert kpis.total_revenue == pytest.approx(
        totals.sum(), abs=12 * math.sqrt((totals**2).sum())
    )


def test_full_sample_gives_exact_kpis_over_finite_values(spark, data_dir, table):
    trips = load(data_dir, "stored_trips").dropna(subset="pickup_datetime")
    sample = estimates.write_trip_sample(stored_trips(spark, data_dir), table, one_in=1)
    miles, fares, totals = (
        pd.Series(finite_values(trips[measure])) for measure in MEASURES
    )
    expected = (
        len(trips),
        len(trips),
        *np.nan_to_num([fares.mean(), miles.mean(), totals.sum()]),
    )
    assert_same_rows(estimates.estimate_kpis_from_sample(sample, one_in=1), [expected])


def test_random_sample_matches_population_distribution(spark, data_dir):
    sample = queries.fare_distance_random_sample(spark, data_dir).toArrow().to_pandas()
    population = scatter_points(load(data_dir, "stored_trips"))
    assert (
        len(sample)
        == sample.id.nunique()
        == len(sample.merge(population))
        == min(5000, len(population))
    )
    for column in sample.columns if len(sample) else ():
        cdfs = [
            np.searchsorted(np.sort(df[column]), population[column], "right") / len(df)
            for df in (sample, population)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.04


def test_samples_depend_on_seed_but_not_row_order(spark, generated, table, as_if_huge):
    trips = stored_trips(spark, generated)
    for sampler in (
        lambda df, seed: estimates.fare_distance_random_sample(
            df, points=100, seed=seed
        ),
        lambda df, seed: estimates.write_trip_sample(df, table, seed=seed),
    ):
        runs = [(trips, 1), (trips.repartition(5), 1), (trips, 2)]
        baseline, repartitioned, reseeded = (
            set(collect_tuples(sampler(df, seed).select("id"))) for df, seed in runs
        )
        assert baseline == repartitioned != reseeded
