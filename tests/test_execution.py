"""Tests that physical plans limit scans and shuffles so jobs stay efficient on large tables."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from cabstand.catalog import all_queries
from cabstand.models.anomalies import trip_anomaly_scores
from cabstand.operators import skew
from cabstand.operators.filters import TripFilter
from cabstand.plans.amendments import merge_trip_amendments
from cabstand.plans.incremental_loads import append_new_months
from cabstand.reports import panels
from cabstand.sources.datasets import read_dataset, stored_trips_table
from cabstand.sources.trips_table import scan_trips
from cabstand.streaming import ingest
from cabstand.streaming.backfill import backfill
from tests.support import make_amendment, day, executed_plan, make_dataframe, raw

QUERIES = all_queries()

# Expected number of file scans for each query that runs as a single lazy plan.
EXPECTED_SCAN_COUNTS = {
    "trip_kpis": 1,
    "cap_coverage_grid": 1,
    "revenue_deciles": 1,
    "peak_trips_under_way": 1,
    "pickup_gaps": 1,
    "raw_column_profile": 1,
    "hourly_volume_anomalies": 1,
    "approx_distinct_trips": 1,
    "fare_outliers": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_plan_has_expected_scans_and_no_python_udfs_or_nested_loop_joins(
    spark, generated, name
):
    plan = executed_plan(QUERIES[name](spark, generated))
    assert plan.count("FileScan") == EXPECTED_SCAN_COUNTS[name]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, generated):
    plan = executed_plan(QUERIES["distance_values"](spark, generated))
    assert "LessThanOrEqual(trip_distance,30.0)" in plan
    assert (
        "ReadSchema: struct<pickup_datetime:timestamp_ntz,trip_distance:double>" in plan
    )


def test_date_filter_prunes_other_partitions(spark, awkward):
    table = stored_trips_table(spark, awkward)
    pickups = [f"2025-01-{day_of_month} 08:00" for day_of_month in (11, 12)]
    raw_df = make_dataframe(
        spark, "raw_trips", [raw(n, pickup) for n, pickup in enumerate(pickups)]
    )
    append_new_months(raw_df, table)
    amendments = [
        make_amendment(n, -900 - n, "2025-02-01", pickup=pickup)
        for n, pickup in enumerate(pickups)
    ]
    merge_trip_amendments(make_dataframe(spark, "trip_amendments", amendments), table)
    backfill(ingest.stream_load_trips, raw_df, "record_no", table, deliveries=1)
    other_partition_files = [
        file
        for file in Path(table).rglob("*.parquet")
        if "=2025-01-11" not in str(file)
    ]
    assert other_partition_files
    for file in other_partition_files:
        # Corrupt the file so the query fails if it is read.
        file.write_text("not Parquet")
    date_filter = TripFilter(day("2025-01-11"), day("2025-01-11"))
    assert (
        panels.trip_kpis(scan_trips(spark, table), date_filter).first().total_trips == 6
    )


@pytest.mark.parametrize(
    ("name", "dataset", "most"),
    [
        ("load_trips", "raw_trips", 2),
        ("fare_model", "stored_trips", 3),
        ("duration_model", "raw_trips", 3),
        ("impute_passenger_count", "raw_trips", 3),
        ("fare_tariff_discovery", "stored_trips", 2),
    ],
)
def test_multi_step_jobs_limit_source_scans(
    spark, generated, stages_of, name, dataset, most
):
    row_count = read_dataset(spark, generated, dataset).count()
    stages = stages_of(
        lambda: QUERIES[name](spark, generated)
        .write.format("noop")
        .mode("append")
        .save()
    )
    assert 1 <= sum(stage.rows_scanned == row_count for stage in stages) <= most


def test_anomaly_scoring_scans_source_twice_and_trains_on_staged_features(
    spark, generated, stages_of
):
    trips = read_dataset(spark, generated, "stored_trips")
    # Score a subset so that row counts distinguish scans of the staged features from scans of the source.
    single_passenger_trips = trips.where("passenger_count = 1")
    stages = stages_of(
        lambda: trip_anomaly_scores(single_passenger_trips)
        .write.format("noop")
        .mode("append")
        .save()
    )
    scans_by_row_count = Counter(stage.rows_scanned for stage in stages)
    assert scans_by_row_count[trips.count()] == 2
    assert 1 <= scans_by_row_count[single_passenger_trips.count()] <= 5


def test_merge_without_broadcast_shuffles_ids_once_and_full_rows_once(
    spark, generated, stages_of, monkeypatch
):
    table = stored_trips_table(spark, generated)
    amendments = read_dataset(spark, generated, "trip_amendments")
    row_count = scan_trips(spark, table).count()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    stages = stages_of(lambda: merge_trip_amendments(amendments, table))
    id_stage, row_stage = (
        stage for stage in stages if stage.rows_shuffled > row_count / 2
    )
    assert id_stage.bytes_shuffled < row_stage.bytes_shuffled / 2


def test_amendment_batch_shuffles_only_matching_ledger_rows(
    spark, table, tmp_path, stages_of
):
    job = partial(ingest.stream_apply_amendments, ledger=str(tmp_path / "ledger"))
    history = [make_amendment(n, n, "2025-02-01", withdrawn=True) for n in range(1000)]
    backfill(
        job,
        make_dataframe(spark, "trip_amendments", history),
        "amendment_id",
        table,
        deliveries=1,
    )
    batch = make_dataframe(
        spark, "trip_amendments", [make_amendment(1000, 7, "2025-02-02")]
    )
    stages = stages_of(
        lambda: backfill(job, batch, "amendment_id", table, deliveries=1)
    )
    assert max(stage.rows_shuffled for stage in stages) < 10
    assert scan_trips(spark, table).count() == 1


def test_deduplicating_late_trip_scans_only_its_date_partition(spark, table, stages_of):
    january_rows = [
        raw(n, f"2025-01-{1 + n % 30:02} 08:00", fare=float(n)) for n in range(600)
    ]
    backfill(
        ingest.stream_dedupe_trips,
        make_dataframe(spark, "raw_trips", january_rows),
        "record_no",
        table,
        deliveries=1,
    )
    late_batch = make_dataframe(spark, "raw_trips", january_rows[:1])
    stages = stages_of(
        lambda: backfill(
            ingest.stream_dedupe_trips, late_batch, "record_no", table, deliveries=1
        )
    )
    assert 20 <= max(stage.rows_scanned for stage in stages) <= 21


def test_id_assignment_does_not_shuffle_trips_when_bitmaps_are_broadcast(
    spark, generated
):
    plan = executed_plan(QUERIES["assign_trip_ids"](spark, generated))
    plan_above_scan = plan.partition("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan
    assert "Exchange" not in plan_above_scan
    assert plan.count("FileScan") == 1


def test_top_trips_by_day_applies_group_limit_before_shuffle(spark, generated):
    plan = executed_plan(QUERIES["top_trips_by_day"](spark, generated))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_trip_preview_pushes_down_id_bound_on_large_scan(spark, generated, as_if_huge):
    plan = executed_plan(QUERIES["trip_preview"](spark, generated))
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(id,", plan)
