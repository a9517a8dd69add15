"""Tests for table maintenance: catalog registration, cube refresh, version history and purging of obsolete files."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from cabstand.operators.filters import TripFilter
from cabstand.plans import (
    amendments,
    history,
    incremental_loads,
    layout,
    retention,
    roll_forward,
)
from cabstand.plans.cube import StaleCubeError, read_cube, refresh_cube
from cabstand.reports.report import report_from_cube, trip_report
from cabstand.schema import TRIPS_SCHEMA
from cabstand.sources import tables
from cabstand.sources.tables import open_table, read_table
from cabstand.sources.trips_table import (
    RowCountError,
    create_trips_table,
    replace_trips,
    scan_trips,
)
from tests.support import (
    SimulatedCrash,
    make_amendment,
    assert_same_rows,
    day,
    make_dataframe,
    moment,
    raw,
    stored,
    collect_tuples,
)
from tests.test_plans import (
    AMENDMENT_FEED,
    JANUARY,
    RAW_TRIPS,
    STORED_TRIPS,
    make_raw_trips_df,
    ids,
)


def make_stored_trips_df(spark, rows=STORED_TRIPS):
    return make_dataframe(spark, "stored_trips", rows)


def feed(spark, rows=AMENDMENT_FEED):
    return make_dataframe(spark, "trip_amendments", rows)


def assert_cube_matches_table(spark, table, trip_filter=TripFilter()):
    from_cube = report_from_cube(read_cube(open_table(spark, table)), trip_filter)
    from_trips = trip_report(scan_trips(spark, table), trip_filter)
    assert list(from_cube.panels) == ["kpi", "hour", "day", "passengers"]
    assert all(
        collect_tuples(panel) == collect_tuples(from_trips.panels[name])
        for name, panel in from_cube.panels.items()
    )
    assert collect_tuples(from_cube.dates) == collect_tuples(from_trips.dates)


def test_spark_sql_reads_current_snapshot_after_every_job(spark, crash_on_publish):
    location = create_trips_table(spark, "cabs").location
    other_session = spark.newSession()
    assert other_session.table("cabs").schema == TRIPS_SCHEMA
    for job in (
        lambda: replace_trips(make_stored_trips_df(spark), "cabs"),
        lambda: replace_trips(make_stored_trips_df(spark), location),
        lambda: incremental_loads.append_new_months(
            make_raw_trips_df(spark), "cabs", max_months=1
        ),
        lambda: amendments.merge_trip_amendments(feed(spark), "cabs"),
        lambda: layout.compact_trips(spark, "cabs"),
        lambda: retention.purge_superseded(spark, "cabs"),
    ):
        job()
        assert_same_rows(
            other_session.sql("SELECT * FROM cabs"), read_table(spark, "cabs")
        )
    with crash_on_publish(location), pytest.raises(SimulatedCrash):
        replace_trips(make_stored_trips_df(spark, []), "cabs")
    assert spark.table("cabs").count() == 6


def test_create_table_registers_only_valid_unused_names(spark, tmp_path):
    spark.sql("CREATE VIEW taken AS SELECT 1 AS one")
    with pytest.raises(FileExistsError, match="already has"):
        create_trips_table(spark, "taken")
    assert collect_tuples(spark.table("taken")) == [(1,)]
    with pytest.raises(ValueError, match="neither a table name nor a path"):
        create_trips_table(spark, "x; DROP VIEW taken")
    location = create_trips_table(
        spark, str(tmp_path / "it's here"), name="elsewhere"
    ).location
    replace_trips(make_stored_trips_df(spark), location)
    assert spark.table("elsewhere").count() == len(STORED_TRIPS)


def test_create_table_rejects_local_warehouse_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(tables, "runs_on_one_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="warehouse"):
        create_trips_table(spark, "scattered")


def test_purge_deletes_files_superseded_by_this_process_and_only_lists_others(
    spark, table, tmp_path, crash_on_publish
):
    for _ in range(2):
        replace_trips(make_stored_trips_df(spark), table)
    amendments.merge_trip_amendments(feed(spark), table)
    with crash_on_publish(table), pytest.raises(SimulatedCrash):
        replace_trips(make_stored_trips_df(spark), table)
    earlier_run_table = shutil.copytree(table, str(tmp_path / "earlier run"))
    (Path(table) / "_notes.txt").touch()
    before = open_table(spark, table)
    assert (
        not retention.summarize_storage(spark, table)
        .where("rows_on_disk > live_rows")
        .isEmpty()
    )

    result = retention.purge_superseded(spark, table)
    assert (result.files_freed, result.paths_left) == (12, ())
    assert result.bytes_freed > 0
    assert (
        retention.summarize_storage(spark, table)
        .where("rows_on_disk != live_rows")
        .isEmpty()
    )
    assert retention.purge_superseded(spark, table) == retention.PurgeResult(0, 0, ())
    assert (open_table(spark, table), ids(spark, table)) == (before, [3, 7, 9, 100])
    assert (Path(table) / "_notes.txt").exists()

    earlier_run_result = retention.purge_superseded(spark, earlier_run_table)
    assert (earlier_run_result.files_freed, len(earlier_run_result.paths_left)) == (
        0,
        4,
    )
    assert all(Path(path).exists() for path in earlier_run_result.paths_left)


def test_cube_serves_reports_without_scanning_trips_and_fails_when_stale(spark, table):
    replace_trips(make_stored_trips_df(spark), table)
    refresh_cube(open_table(spark, table))
    amendments.merge_trip_amendments(feed(spark), table)
    with pytest.raises(StaleCubeError):
        read_cube(open_table(spark, table))
    refresh_cube(open_table(spark, table))
    assert_cube_matches_table(spark, table, TripFilter(JANUARY, day("2025-01-10")))

    for file in Path(table).glob("write=*/*/*.parquet"):
        # Corrupt the data file so that the report fails if it reads it.
        file.write_text("not Parquet")
    cube = refresh_cube(open_table(spark, table))
    assert report_from_cube(cube).panels["kpi"].first().total_trips == 4
    assert not report_from_cube(cube, TripFilter(JANUARY, JANUARY)).has_data


def test_roll_forward_updates_table_and_cube_atomically_and_is_idempotent(
    spark, table, tmp_path, crash_on_publish
):
    quarantine_path = str(tmp_path / "quarantine")
    incoming_trips = make_raw_trips_df(
        spark, [*RAW_TRIPS, raw(40, month="2025-03", total=None)]
    )
    replace_trips(
        make_stored_trips_df(spark), table, loaded_through=JANUARY.isoformat()
    )
    run_roll_forward = partial(
        roll_forward.roll_forward_trips,
        feed(spark),
        incoming_trips,
        table,
        quarantine_path,
    )
    with crash_on_publish(table), pytest.raises(SimulatedCrash):
        run_roll_forward()
    assert ids(spark, table) == [3, 5, 7, 9]
    assert_cube_matches_table(spark, table)

    reconciliation_by_date = {
        row[0]: row[1:] for row in collect_tuples(run_roll_forward())
    }
    assert reconciliation_by_date[day("2025-01-02")] == (1, 1, 0, 0, 0, 15.0, 0.0)
    assert reconciliation_by_date[day("2025-01-10")] == (1, 0, 1, 0, 2, 15.0, 30.0)
    assert reconciliation_by_date[day("2025-01-31")] == (0, 0, 0, 1, 1, 0.0, 15.0)
    run_roll_forward()
    assert ids(spark, table) == [3, 7, 9, 100, 102, 103, 104]
    assert collect_tuples(
        read_table(spark, quarantine_path).select("record_no", "missing_columns")
    ) == [(40, "total_amount")]
    assert_cube_matches_table(spark, table)


def test_roll_forward_aborts_when_date_fails_reconciliation(
    spark, table, tmp_path, monkeypatch
):
    def merge_and_drop_december(snapshot, resolved_amendments):
        merged, counts = amendments.with_amendments(snapshot, resolved_amendments)
        return merged.without(["2024-12-31"]), counts

    replace_trips(make_stored_trips_df(spark), table)
    monkeypatch.setattr(roll_forward, "with_amendments", merge_and_drop_december)
    with pytest.raises(RowCountError, match="do not reconcile"):
        roll_forward.roll_forward_trips(
            feed(spark),
            make_raw_trips_df(spark, []),
            table,
            str(tmp_path / "quarantine"),
        )
    assert ids(spark, table) == [3, 5, 7, 9]


def test_version_history_supports_point_in_time_queries(spark, table):
    t1, t2, t3 = map(moment, ("2025-03-09 02:30", "2025-03-09 03:15", "2025-03-10"))
    changes = [
        make_amendment(4, 1, str(t3), fare=3.0),
        make_amendment(1, 1, str(t1), withdrawn=True),
        *[make_amendment(2, 1, str(t1), fare=2.0)] * 2,
        make_amendment(3, 1, str(t2), withdrawn=True),
        make_amendment(5, 2, str(t2), fare=9.0),
    ]
    versions = history.trip_version_history(
        make_stored_trips_df(spark, [stored(1, fare=1.0)]), feed(spark, changes), table
    )
    assert_same_rows(
        versions.select("id", "version", "valid_from", "valid_to", "fare_amount"),
        [
            (1, 1, None, t1, 1.0),
            (1, 2, t1, t2, 2.0),
            (1, 3, t3, None, 3.0),
            (2, 1, t2, None, 9.0),
        ],
    )
    for as_of, expected_fares in [
        (moment("2000-01-01"), [1.0]),
        (t1, [2.0]),
        (t2, [9.0]),
        (t3, [3.0, 9.0]),
    ]:
        assert (
            sorted(
                row.fare_amount
                for row in history.trips_as_of(versions, as_of).collect()
            )
            == expected_fares
        )
