"""Input datasets for the built-in queries, each stored as a `<name>.parquet` file or directory in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.filters import TripFilter
from cabstand.sources.raw_files import read_raw_trips
from cabstand.sources.trips_table import replace_trips
from cabstand.workspace import new_scratch_path

# Parameters for the built-in queries. The underlying jobs take these as arguments.
LAST_STORED_MONTH = dt.date(2025, 1, 1)
WINTER_FILTER = TripFilter(
    dt.date(2024, 11, 10), dt.date(2025, 1, 24), max_distance=10, max_fare=60
)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset, inferring its schema from the files."""
    return spark.read.parquet(dataset_path(data_dir, name))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw monthly trip files."""
    return read_raw_trips(spark, dataset_path(data_dir, "raw_trips"))


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously loaded trips."""
    return read_dataset(spark, data_dir, "stored_trips")


def stored_trips_table(spark: SparkSession, data_dir: str) -> str:
    """Copy the stored trips into a scratch table that a job can modify, and return its path."""
    table_path = new_scratch_path(spark, "trips")
    replace_trips(stored_trips(spark, data_dir), table_path)
    return table_path
