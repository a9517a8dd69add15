"""Tests for load and merge jobs: row counts, preservation of unaffected data, crash recovery and idempotency."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cabstand.operators.filters import TripFilter, filter_pickup_dates
from cabstand.plans import (
    amendments,
    full_loads,
    incremental_loads,
    layout,
    quarantine,
    queries,
    summaries,
)
from cabstand.sources import folders
from cabstand.sources.csv_files import export_trips_csv
from cabstand.sources.datasets import stored_trips
from cabstand.sources.tables import open_table, read_table
from cabstand.sources.trips_table import (
    LoadCounts,
    RowCountError,
    add_trips,
    create_trips_table,
    replace_trips,
    scan_trips,
)
from tests.support import (
    INF,
    NAN,
    SimulatedCrash,
    make_amendment,
    make_arrow_table,
    assert_same_rows,
    day,
    make_dataframe,
    raw,
    stored,
    collect_tuples,
)

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")
MARCH = day("2025-03-01")
STORED_TRIPS = [
    stored(3, "2024-12-31 23:59"),
    stored(5, None),
    stored(7, "2025-01-02 08:00"),
    stored(9),
]
RAW_TRIPS = [
    raw(30),
    raw(31),
    raw(32, fare=NAN),
    raw(20, "2025-02-01 08:00", month="2025-02"),
    raw(21, "2025-01-31 08:00", month="2025-02"),
    raw(10, "2025-03-01 08:00", month="2025-03"),
]
AMENDMENT_FEED = [
    make_amendment(1, 7, "2025-02-01", pickup="2025-01-03 08:00"),
    make_amendment(2, 5, "2025-02-01", withdrawn=True),
    make_amendment(3, 100, "2025-02-01"),
    make_amendment(4, 101, "2025-02-01", withdrawn=True),
]
JOBS = {
    "reload": lambda spark, table: full_loads.reload_trips(
        make_raw_trips_df(spark), table, JANUARY
    ),
    "append": lambda spark, table: incremental_loads.append_new_months(
        make_raw_trips_df(spark), table, JANUARY
    ),
    "replace month": lambda spark, table: incremental_loads.replace_trip_month(
        make_raw_trips_df(spark), table, JANUARY
    ),
    "insert missing": lambda spark, table: incremental_loads.insert_missing_trips(
        make_raw_trips_df(spark), table
    ),
    "amend": lambda spark, table: amendments.merge_trip_amendments(
        make_dataframe(spark, "trip_amendments", AMENDMENT_FEED), table
    ),
}
EXPECTED_OUTCOMES = {
    "reload": (LoadCounts(2, 2), [1, 2]),
    "append": (
        {FEBRUARY: LoadCounts(2, 2), MARCH: LoadCounts(1, 1)},
        [3, 5, 7, 9, 10, 11, 12],
    ),
    "replace month": (incremental_loads.ReplaceResult(2, 3), [3, 5, 10, 11, 12]),
    "insert missing": (
        incremental_loads.InsertResult(1, 4),
        [3, 5, 7, 9, 10, 11, 12, 13],
    ),
    "amend": (amendments.MergeCounts(1, 1, 1), [3, 7, 9, 100]),
}


def make_raw_trips_df(spark, rows=RAW_TRIPS):
    return make_dataframe(spark, "raw_trips", rows)


def ids(spark, table):
    return sorted(row.id for row in read_table(spark, table).collect())


@pytest.fixture
def filled(spark, table):
    replace_trips(make_dataframe(spark, "stored_trips", STORED_TRIPS), table)
    return table


@pytest.mark.parametrize("name", JOBS)
def test_job_is_atomic_and_idempotent(spark, filled, crash_on_publish, name):
    december_folders = open_table(spark, filled).only(["2024-12-31"]).folders
    assert december_folders
    with crash_on_publish(filled), pytest.raises(SimulatedCrash):
        JOBS[name](spark, filled)
    assert_same_rows(
        read_table(spark, filled), make_dataframe(spark, "stored_trips", STORED_TRIPS)
    )

    assert (JOBS[name](spark, filled), ids(spark, filled)) == EXPECTED_OUTCOMES[name]
    first_run_rows = collect_tuples(read_table(spark, filled))
    JOBS[name](spark, filled)
    assert_same_rows(read_table(spark, filled), first_run_rows)
    assert open_table(spark, filled).only(["2024-12-31"]).folders == (
        () if name == "reload" else december_folders
    )


def test_jobs_and_filters_read_all_folders_of_date_partition(spark, filled):
    incremental_loads.append_new_months(make_raw_trips_df(spark), filled)
    assert open_table(spark, filled).dates.count("2025-01-10") == 2
    in_range = filter_pickup_dates(
        scan_trips(spark, filled), TripFilter(day("2025-01-10"), FEBRUARY)
    )
    assert sorted(row.id for row in in_range.collect()) == [9, 10, 11, 12, 13]
    assert (
        incremental_loads.insert_missing_trips(
            make_raw_trips_df(spark), filled
        ).rows_inserted
        == 0
    )
    assert (
        incremental_loads.replace_trip_month(
            make_raw_trips_df(spark, []), filled, JANUARY
        ).rows_removed
        == 5
    )
    assert ids(spark, filled) == [3, 5, 12, 14]


def test_append_tracks_loaded_months_and_resumes(spark, filled):
    assert list(
        incremental_loads.append_new_months(
            make_raw_trips_df(spark), filled, JANUARY, max_months=1
        )
    ) == [FEBRUARY]
    assert list(
        incremental_loads.append_new_months(make_raw_trips_df(spark), filled)
    ) == [MARCH]


def test_append_skips_months_from_last_full_load(spark, table):
    full_loads.reload_trips(make_raw_trips_df(spark), table, FEBRUARY)
    assert list(
        incremental_loads.append_new_months(make_raw_trips_df(spark), table)
    ) == [JANUARY, MARCH]
    assert ids(spark, table) == [1, 2, 3, 4, 5]


def test_replacing_month_again_with_different_data_assigns_new_ids(spark, filled):
    incremental_loads.replace_trip_month(make_raw_trips_df(spark), filled, JANUARY)
    incremental_loads.replace_trip_month(
        make_raw_trips_df(spark, [raw(1, fare=99.0)]), filled, JANUARY
    )
    assert ids(spark, filled) == [3, 5, 13]


def test_passenger_count_overflow_fails_load_and_preserves_existing_rows(
    spark, filled, tmp_path
):
    pq.write_table(
        make_arrow_table("raw_trips", [raw(1), raw(2, passengers=INF)]),
        tmp_path / "raw.parquet",
    )
    with pytest.raises(Exception, match="passenger_count does not fit"):
        full_loads.load_and_report(spark, str(tmp_path / "raw.parquet"), filled)
    assert ids(spark, filled) == [3, 5, 7, 9]


def test_post_load_report_has_updated_date_bounds_and_all_panels(
    spark, filled, tmp_path
):
    pq.write_table(make_arrow_table("raw_trips", RAW_TRIPS), tmp_path / "raw.parquet")
    counts, report = full_loads.load_and_report(
        spark, str(tmp_path / "raw.parquet"), filled
    )
    assert counts == LoadCounts(5, 5)
    assert collect_tuples(report.overview) == [
        (day("2025-01-10"), MARCH, 5, 12.0, 2.0, 75.0)
    ]
    assert len(report.panels) == 7


def test_bulk_load_round_trips_export_and_rejects_entire_malformed_file(
    spark, filled, tmp_path
):
    trips = make_dataframe(
        spark, "stored_trips", [*STORED_TRIPS[:3], stored(9, miles=INF, fare=-INF)]
    ).drop("id")
    export_trips_csv(trips, str(tmp_path / "csv"))
    # A synthetic file whose second and third lines are deliberately malformed.
    (tmp_path / "csv/damaged.csv").write_text(",,1,1,1,1\n,,1.0,1,1,1\n\n")
    result = full_loads.bulk_load_csv(spark, str(tmp_path / "csv"), filled)
    assert result.counts == LoadCounts(4, 4)
    assert collect_tuples(result.rejected_files.drop("source_file")) == [
        (2, 2, "passenger_count", ",,1.0,1,1,1")
    ]
    assert ids(spark, filled) == [1, 2, 3, 4]
    assert_same_rows(read_table(spark, filled).drop("id"), trips)


def test_bulk_load_accepts_infinity_literals_but_rejects_overflow(spark, table):
    texts = [
        ',,1,inf,"-INFINITY",+Inf',
        ",,1,1e999,1,1",
        ",,inf,1,1,1",
        ",,1,infinit,1,1",
        ",,1,NaN,1,1",
    ]
    lines = make_dataframe(
        spark, "trip_csv_lines", [(n, f"{n}.csv", text) for n, text in enumerate(texts)]
    )
    assert full_loads.bulk_load_lines(lines, table).rejected_files.count() == 4
    assert collect_tuples(read_table(spark, table)) == [
        (1, None, None, 1, INF, -INF, INF)
    ]


def test_every_raw_row_is_either_passed_or_quarantined_with_all_its_columns(
    spark, tmp_path
):
    output_paths = str(tmp_path / "passed"), str(tmp_path / "quarantine")
    quarantine.quarantine_incomplete_trips(
        make_raw_trips_df(spark, [raw(1), raw(2, None)]), *output_paths
    )
    result = quarantine.quarantine_incomplete_trips(
        make_raw_trips_df(spark), *output_paths
    )
    assert collect_tuples(
        result.quarantined.select("record_no", "missing_columns")
    ) == [(32, "fare_amount")]
    combined = result.passed.union(
        result.quarantined.drop("missing_columns", "missing_count")
    )
    assert_same_rows(combined, make_raw_trips_df(spark))


def test_partition_by_date_removes_stale_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in (STORED_TRIPS, STORED_TRIPS[1:3]):
        layout.partition_trips_by_date(
            make_dataframe(session, "stored_trips", rows), str(tmp_path)
        )
    partition_dirs = {path.name for path in tmp_path.iterdir() if path.is_dir()}
    assert partition_dirs == {
        "pickup_date=2025-01-02",
        "pickup_date=__HIVE_DEFAULT_PARTITION__",
    }


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows_and_metadata(
    spark, filled, crash_on_publish
):
    incremental_loads.append_new_months(make_raw_trips_df(spark), filled, max_months=2)
    before = open_table(spark, filled)
    with crash_on_publish(filled), pytest.raises(SimulatedCrash):
        layout.compact_trips(spark, filled)
    assert open_table(spark, filled) == before

    assert layout.compact_trips(spark, filled) == layout.CompactionResult(3, 7, 6)
    after = open_table(spark, filled)
    assert Counter(after.dates) == Counter(set(before.dates))
    assert after.apart_from(before.folders).dates == ["2025-01-10"]
    assert after.notes == before.notes
    assert_same_rows(after.read(), before.read())
    assert (layout.compact_trips(spark, filled), open_table(spark, filled)) == (
        layout.CompactionResult(0, 6, 6),
        after,
    )


def test_large_partition_is_compacted_into_multiple_files(spark, table, monkeypatch):
    monkeypatch.setattr(folders, "ROWS_PER_FILE", 20)
    for batch in range(5):
        trips = make_dataframe(
            spark, "stored_trips", [stored(n << 20 | batch) for n in range(12)]
        )
        add_trips(create_trips_table(spark, table), trips, 12)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert layout.compact_trips(
        session, table, min_rows_per_file=20
    ) == layout.CompactionResult(60, 5, 3)


def test_compaction_preserves_trips_and_writes_one_file_per_date(spark, data_dir):
    expected = stored_trips(spark, data_dir).selectExpr("*", "1")
    assert_same_rows(queries.compact_trips(spark, data_dir), expected)


@pytest.mark.parametrize("fault", ["loses a row", "changes a value"])
def test_rewrite_detects_lost_or_modified_rows(
    spark, filled, tmp_path, monkeypatch, fault
):
    def inject_fault(transform):
        if fault == "loses a row":
            return lambda *args: transform(*args).where("id != 9")
        return lambda *args: transform(*args).replace(12.0, 0.0, "fare_amount")

    incremental_loads.append_new_months(make_raw_trips_df(spark), filled, max_months=1)
    before = open_table(spark, filled)
    for name in ("arrange_for_folders", "deal_into_files"):
        monkeypatch.setattr(layout, name, inject_fault(getattr(layout, name)))
    with pytest.raises(RowCountError):
        layout.partition_trips_by_date(
            make_dataframe(spark, "stored_trips", STORED_TRIPS),
            str(tmp_path / "by date"),
        )
    with pytest.raises(RowCountError):
        layout.compact_trips(spark, filled)
    assert open_table(spark, filled) == before


def test_audited_load_fails_on_per_file_row_count_mismatch(spark, table, monkeypatch):
    assign_ids = full_loads.assign_trip_ids
    monkeypatch.setattr(
        full_loads,
        "assign_trip_ids",
        lambda *args, **kwargs: assign_ids(*args, **kwargs).replace("a", "b"),
    )
    with pytest.raises(RowCountError, match="for 2 files"):
        full_loads.load_row_counts(
            make_raw_trips_df(spark, [raw(1, file="a"), raw(2, file="b")]), table
        )
    assert ids(spark, table) == []


def test_daily_summary_refresh_skips_already_loaded_months(spark, table):
    trips = make_dataframe(
        spark, "stored_trips", [stored(1, "2025-01-31 07:00", fare=6.0)]
    )
    summaries.build_daily_summary(trips, table, JANUARY)
    assert summaries.refresh_daily_summary(
        make_raw_trips_df(spark, RAW_TRIPS[:5]), table
    ) == [FEBRUARY]
    assert summaries.refresh_daily_summary(make_raw_trips_df(spark), table) == [MARCH]
    assert summaries.refresh_daily_summary(make_raw_trips_df(spark), table) == []
    assert_same_rows(
        summaries.read_daily_summary(spark, table),
        [
            (day("2025-01-31"), 2, 1, 9.0, 2.0, 30.0),
            (FEBRUARY, 1, 1, 12.0, 2.0, 15.0),
            (MARCH, 1, 1, 12.0, 2.0, 15.0),
        ],
    )
