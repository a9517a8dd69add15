"""End-to-end CLI tests, from loading raw files to reporting."""

import pyarrow.parquet as pq
import pytest

from cabstand.catalog import all_queries
from cabstand.cli import main
from cabstand.operators.cleaning import MissingColumnsError
from cabstand.sources.tables import open_table
from tests.support import (
    make_amendment,
    make_arrow_table,
    raw,
    collect_tuples,
    write_datasets,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def source(tmp_path):
    rows = [raw(1), raw(2, fare=None), raw(3, "2025-02-01 09:00", month="2025-02")]
    write_datasets(
        tmp_path,
        raw_trips=rows,
        trip_amendments=[make_amendment(1, 1, "2025-02-09", withdrawn=True)],
    )
    return tmp_path / "raw_trips.parquet"


def test_load_then_report(spark, run, source, table, tmp_path):
    assert "2 rows ready, 2 rows in the table" in run("load", source, "--table", table)
    assert "total_revenue" in run("report", "--table", table)
    empty_report = run(
        "report", "--table", table, "--start", "2020-01-01", "--end", "2020-01-02"
    )
    assert empty_report.startswith(
        "trips from 2025-01-10 to 2025-02-01; selected 2020-01-01 to 2020-01-02\nno data"
    )
    run(
        "report",
        "--table",
        table,
        "--start",
        "2025-01-01",
        "--end",
        "2025-01-31",
        "--to",
        tmp_path / "report",
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "report/kpi"))) == [
        (1, 12.0, 2.0, 15.0)
    ]
    assert "30.0" in run("sql", "--table", table, "SELECT sum(total_amount) FROM trips")


def test_table_maintenance_commands(run, source, table, tmp_path):
    assert "2025-02: 1 rows appended" in run("append", source, "--table", table)
    assert "rows_deleted=1" in run(
        "amend", tmp_path / "trip_amendments.parquet", "--table", table
    )
    assert "rows_matched=1, rows_inserted=1" in run(
        "insert-missing", source, "--table", table
    )
    assert "rows_removed=1, rows_inserted=1" in run(
        "replace-month", "2025-02", source, "--table", table
    )
    assert "0 rows rewritten" in run("compact", "--table", table)


def test_incremental_updates_to_table_cube_and_history(run, source, table, tmp_path):
    feed_path = tmp_path / "trip_amendments.parquet"
    history_path = tmp_path / "versions"
    assert (
        run("append", source, "--table", table, "--loaded-through", "2025-01")
        == "2025-02: 1 rows appended\n"
    )
    assert run("append", source, "--table", table) == ""
    assert "1 versions" in run("history", feed_path, history_path, "--table", table)
    assert "no data" in run("report", "--table", history_path, "--as-of", "2025-02-09")
    assert "1 cells" in run("refresh-cube", "--table", table)
    assert "15.0" in run("report", "--table", table, "--from-cube")
    assert "closing_trips" in run(
        "roll-forward",
        feed_path,
        source,
        "--table",
        table,
        "--quarantine",
        tmp_path / "aside",
    )
    assert "no data" in run("report", "--table", table, "--from-cube")
    assert "/write=" in run("obsolete", "--table", table)


def test_jobs_reject_directory_when_one_file_is_missing_a_column(
    spark, run, source, table, tmp_path
):
    run("load", source, "--table", table)
    table_before = open_table(spark, table)
    data_dir = tmp_path / "datasets"
    raw_dir = data_dir / "raw_trips.parquet"
    raw_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("stored_trips", []), data_dir / "stored_trips.parquet"
    )
    pq.write_table(make_arrow_table("raw_trips", [raw(1)]), raw_dir / "a.parquet")
    february_trips = make_arrow_table("raw_trips", [raw(2, month="2025-02")])
    pq.write_table(february_trips.drop_columns("fare_amount"), raw_dir / "b.parquet")
    load_commands = [
        ["load"],
        ["append"],
        ["replace-month", "2025-02"],
        ["insert-missing"],
    ]
    commands = [[*args, raw_dir, "--table", table] for args in load_commands] + [
        ["export-csv", raw_dir, tmp_path / "csv"]
    ]
    commands += [
        ["run", query, data_dir]
        for query in ("reload_trips", "load_row_counts", "refresh_daily_summary")
    ]
    for command in commands:
        with pytest.raises(MissingColumnsError, match="b.parquet: fare_amount"):
            run(*command)
    assert open_table(spark, table) == table_before
    assert not (tmp_path / "csv").exists()


def test_export_then_bulk_load(run, source, table, tmp_path):
    assert "2 rows written" in run("export-csv", source, tmp_path / "csv")
    assert "2 rows in the table" in run("load-csv", tmp_path / "csv", "--table", table)


def test_list_and_run_catalog_queries(run, awkward):
    assert len(run("list").splitlines()) == len(all_queries())
    assert "2032-06-14" in run("run", "pickup_date_bounds", awkward)
