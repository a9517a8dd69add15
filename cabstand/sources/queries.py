"""Queries that each run one reader or writer against a data directory. Write queries read back their output."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.cleaning import clean_trips
from cabstand.operators.numbering import assign_trip_ids
from cabstand.schema import TRIP_COLUMNS
from cabstand.sources import csv_files, trips_table
from cabstand.sources.datasets import raw_trips, stored_trips, stored_trips_table
from cabstand.sources.tables import read_table
from cabstand.workspace import new_scratch_path


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip files with all their columns."""
    return raw_trips(spark, data_dir)


def create_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed trips table and load the stored trips into it."""
    table = trips_table.create_trips_table(spark, new_scratch_path(spark, "trips"))
    trips = stored_trips(spark, data_dir)
    trips_table.add_trips(table, trips, trips.count())
    return read_table(spark, table.location)


def replace_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a populated trips table with the cleaned raw trips, restarting its id sequence."""
    table_path = stored_trips_table(spark, data_dir)
    cleaned = clean_trips(raw_trips(spark, data_dir), keep=["record_no"])
    trips_table.replace_trips(assign_trip_ids(cleaned), table_path, cleaned.count())
    return read_table(spark, table_path)


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table with the same scan that reports use."""
    return trips_table.scan_trips(spark, stored_trips_table(spark, data_dir)).select(
        *TRIP_COLUMNS
    )


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips and export them as CSV transfer files."""
    output_dir = new_scratch_path(spark, "export")
    csv_files.export_trips_csv(clean_trips(raw_trips(spark, data_dir)), output_dir)
    return csv_files.read_trips_csv(spark, output_dir)
