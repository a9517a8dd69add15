"""Tests for reading and writing raw files, CSV files, tables and the shared scratch folder."""

import shutil
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cabstand import workspace
from cabstand.operators.cleaning import MissingColumnsError
from cabstand.plans.retention import find_obsolete_paths
from cabstand.schema import RAW_COLUMNS, SOURCE_FILE, TRIPS_SCHEMA, VALUE_COLUMNS
from cabstand.sources.csv_files import export_trips_csv, numbered_lines, read_trips_csv
from cabstand.sources.folders import save_parquet
from cabstand.sources.raw_files import delivery_months, read_raw_trips
from cabstand.sources.tables import read_table
from cabstand.sources.trips_table import (
    RowCountError,
    create_trips_table,
    replace_trips,
    scan_trips,
)
from tests.support import (
    INF,
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    day,
    make_dataframe,
    moment,
    raw,
    stored,
    collect_tuples,
)


def write_file_without_lineage(path: Path, rows, without=()):
    """Write a raw trip Parquet file as a fleet would deliver it, with no lineage columns."""
    path.parent.mkdir(exist_ok=True)
    selected_columns = [name for name in RAW_COLUMNS if name not in without]
    pq.write_table(
        make_arrow_table("raw_trips", rows).select(selected_columns),
        path,
        row_group_size=2,
    )


def test_read_raw_trips_derives_lineage_from_file_metadata(spark, tmp_path):
    write_file_without_lineage(
        tmp_path / "my files/trips_2025-02.parquet",
        [raw(0, fare=float(n)) for n in (4, 5)],
    )
    write_file_without_lineage(
        tmp_path / "my files/trips_2025-01.parquet",
        [raw(0, fare=float(n)) for n in (3, 1, 2)],
    )
    actual = read_raw_trips(spark, f"{tmp_path}/my files/trips_*.parquet").orderBy(
        "record_no"
    )
    assert collect_tuples(
        actual.select("fare_amount", "source_file", "file_month")
    ) == [
        *((fare, "trips_2025-01.parquet", day("2025-01-01")) for fare in (3, 1, 2)),
        *((fare, "trips_2025-02.parquet", day("2025-02-01")) for fare in (4, 5)),
    ]


def test_delivery_months_rejects_filename_without_month(spark, tmp_path):
    write_file_without_lineage(
        tmp_path / "part-00000-0d0c2025-0111-4a12.parquet", [raw(0)]
    )
    with pytest.raises(ValueError, match="no file_month"):
        delivery_months(read_raw_trips(spark, str(tmp_path)))


@pytest.mark.parametrize("name", ["a first.parquet", "z last.parquet"])
def test_missing_column_in_one_file_fails_entire_read(spark, tmp_path, name):
    write_file_without_lineage(tmp_path / "middle.parquet", [raw(0)])
    write_file_without_lineage(
        tmp_path / "nothing complete.parquet", [raw(0, fare=None)]
    )
    assert read_raw_trips(spark, str(tmp_path)).count() == 2
    write_file_without_lineage(tmp_path / name, [raw(0)], without=["fare_amount"])
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        read_raw_trips(spark, str(tmp_path))


@pytest.mark.parametrize("absent", RAW_COLUMNS)
def test_detects_missing_column_of_any_type_without_flagging_sentinel_values(
    spark, tmp_path, absent
):
    sentinel = Decimal("-99999999.77")
    arrow_table = make_arrow_table(
        "archive_trips",
        [(1, "old", sentinel, sentinel, 1.0, 1, *[moment("2024-09-01")] * 2)],
    )
    pq.write_table(arrow_table, tmp_path / "a.parquet")
    assert read_raw_trips(spark, str(tmp_path)).count() == 1
    pq.write_table(arrow_table.drop_columns(absent), tmp_path / "b.parquet")
    with pytest.raises(MissingColumnsError, match=f"b.parquet: {absent}"):
        read_raw_trips(spark, f"{tmp_path}/*.parquet")


def test_csv_export_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    export_trips_csv(
        make_dataframe(spark, "stored_trips", map(stored, range(9))), export_dir
    )
    edge_case_rows = [
        stored(
            1,
            "2025-03-09 02:30:00.000001",
            miles=5e-324,
            fare=-INF,
            total=19.360000000000003,
        )
    ] * 2
    trips = make_dataframe(spark, "stored_trips", edge_case_rows).select(*VALUE_COLUMNS)
    assert export_trips_csv(trips, export_dir) == 2
    assert_same_rows(read_trips_csv(spark, export_dir), trips, tolerance=0)
    assert spark.read.text(export_dir).first().value == (
        "2025-03-09 02:30:00.000001,2025-03-09 02:40:00.000001,1,4.9E-324,-Infinity,19.360000000000003"
    )


def test_csv_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(300)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    with numbered_lines(session, str(tmp_path)) as numbered:
        actual = collect_tuples(numbered.orderBy("line_no"))
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert [
        (line_no, (Path(file).name, text)) for line_no, file, text in actual
    ] == list(enumerate(expected, start=1))


def test_save_parquet_does_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    saved_df = save_parquet(spark.range(3), str(tmp_path / "my output"))
    with pytest.raises(FileExistsError, match="read from it"):
        save_parquet(saved_df, str(tmp_path / "my output"))
    with pytest.raises(FileExistsError, match="not part of an earlier output"):
        save_parquet(spark.range(3), str(tmp_path))
    assert saved_df.count() == 3


def test_create_table_applies_schema_and_preserves_existing_table(spark):
    create_trips_table(spark, "named_trips")
    assert read_table(spark, "named_trips").schema == TRIPS_SCHEMA
    replace_trips(make_dataframe(spark, "stored_trips", [stored(1)]), "named_trips")
    assert (
        create_trips_table(spark, "named_trips", lineage=[SOURCE_FILE]).schema
        == TRIPS_SCHEMA
    )
    assert scan_trips(spark, "named_trips").count() == 1


def test_create_table_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        create_trips_table(spark, str(tmp_path))


def test_scan_trips_reads_plain_parquet_and_catalog_tables(spark, awkward):
    parquet_df = scan_trips(spark, f"{awkward}/stored_trips.parquet")
    parquet_df.createOrReplaceTempView("catalog_trips")
    assert scan_trips(spark, "catalog_trips").count() == parquet_df.count() > 0


def test_write_with_row_count_mismatch_is_not_published(spark, table):
    replace_trips(make_dataframe(spark, "stored_trips", [stored(1)]), table)
    with pytest.raises(RowCountError):
        replace_trips(
            make_dataframe(spark, "stored_trips", [stored(2)]), table, rows_ready=2
        )
    assert collect_tuples(read_table(spark, table).select("id")) == [(1,)]


def test_table_is_readable_without_obsolete_paths(spark, table, tmp_path):
    for trip_id in (1, 2):
        replace_trips(make_dataframe(spark, "stored_trips", [stored(trip_id)]), table)
    obsolete = [Path(path).name for path in find_obsolete_paths(spark, table)]
    assert len(obsolete) == 3
    table_copy = shutil.copytree(
        table, tmp_path / "copy", ignore=shutil.ignore_patterns(*obsolete)
    )
    assert collect_tuples(read_table(spark, str(table_copy)).select("id")) == [(2,)]


def test_overwrite_preserves_lineage_columns_in_table_schema(spark, table):
    create_trips_table(spark, table, lineage=[SOURCE_FILE])
    replace_trips(make_dataframe(spark, "stored_trips", [stored(1)]), table)
    assert collect_tuples(read_table(spark, table).select("id", "source_file")) == [
        (1, None)
    ]


def test_reader_snapshot_is_isolated_from_overwrite(spark, table):
    replace_trips(make_dataframe(spark, "stored_trips", [stored(1)]), table)
    before = read_table(spark, table)
    replace_trips(make_dataframe(spark, "stored_trips", [stored(2)]), table)
    assert (before.first().id, read_table(spark, table).first().id) == (1, 2)


def test_write_from_stale_snapshot_fails_and_leaves_table_unchanged(spark, table):
    stale_snapshot = create_trips_table(spark, table)
    replace_trips(make_dataframe(spark, "stored_trips", [stored(1)]), table)
    with pytest.raises(FileExistsError):
        stale_snapshot.overwrite(make_dataframe(spark, "stored_trips", [stored(2)]))
    assert collect_tuples(read_table(spark, table).select("id")) == [(1,)]


def test_scratch_paths_and_checkpoints_use_configured_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert workspace.new_scratch_path(spark, "job").startswith(f"{shared_folder}/job-")
    before = set(Path(shared_folder).glob("*/rdd-*"))
    workspace.materialize(spark.range(3))
    assert len(set(Path(shared_folder).glob("*/rdd-*")) - before) == 1


def test_staging_cleans_up_only_its_own_folder_on_failure(spark):
    shared_folder = Path(workspace.get_shared_folder(spark))
    before = set(shared_folder.iterdir())
    with pytest.raises(SimulatedCrash), workspace.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(set(shared_folder.iterdir()) - before) == 1
        raise SimulatedCrash
    assert set(shared_folder.iterdir()) == before


def test_cluster_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(cluster_session)
