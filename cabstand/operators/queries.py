"""Standalone queries that apply each cleaning step, filter and column function to a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_divide

from cabstand.functions import clock, numbers
from cabstand.operators import cleaning, filters, numbering, ordering
from cabstand.schema import MEASURES
from cabstand.sources.datasets import WINTER_FILTER, raw_trips, stored_trips


def select_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six raw columns required for a load."""
    return cleaning.select_trip_columns(raw_trips(spark, data_dir))


def rename_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the six raw columns to match the table schema."""
    return cleaning.rename_trip_columns(select_trip_columns(spark, data_dir))


def drop_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw trips that are missing any of the six required values."""
    return cleaning.drop_incomplete_trips(rename_trip_columns(spark, data_dir))


def cast_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the complete raw trips to the table's column types."""
    return cleaning.cast_trip_columns(drop_incomplete_trips(spark, data_dir))


def assign_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids 1 to N to the cleaned trips in load order."""
    return numbering.assign_trip_ids(
        cleaning.clean_trips(raw_trips(spark, data_dir), keep=["record_no"])
    )


def filter_pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips picked up from 10 November 2024 through 24 January 2025."""
    return filters.filter_pickup_dates(stored_trips(spark, data_dir), WINTER_FILTER)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips with a non-null passenger count, distance and fare."""
    return filters.filter_not_null(
        stored_trips(spark, data_dir),
        ["passenger_count", "trip_distance", "fare_amount"],
    )


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per passenger count, sorted by ascending passenger count with nulls last."""
    trip_counts = (
        stored_trips(spark, data_dir)
        .groupBy("passenger_count")
        .agg(count("*").alias("trip_count"))
    )
    return ordering.order_by_key(trip_counts, "passenger_count")


def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock pickup date of each stored trip."""
    return stored_trips(spark, data_dir).select(
        "id", clock.pickup_date().alias("pickup_date")
    )


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock pickup hour of each stored trip."""
    return stored_trips(spark, data_dir).select(
        "id", clock.pickup_hour().alias("pickup_hour")
    )


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored trip's total amount and fare per mile, using the report's rounding rules."""
    return stored_trips(spark, data_dir).select(
        "id",
        numbers.round_numeric(col("total_amount")).alias("total_amount"),
        numbers.round_numeric(try_divide("fare_amount", "trip_distance")).alias(
            "fare_per_mile"
        ),
    )


def zero_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored trip's three measures, replacing nulls with 0."""
    filled_cols = (numbers.zero_if_null(col(name)).alias(name) for name in MEASURES)
    return stored_trips(spark, data_dir).select("id", *filled_cols)
