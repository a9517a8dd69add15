"""Standalone queries over the trips table for each panel of the trip report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cabstand.functions import totals
from cabstand.functions.bins import Bins, bin_range
from cabstand.functions.clock import pickup_date, pickup_hour
from cabstand.operators.filters import (
    DEFAULT_FILTER,
    TripFilter,
    filter_not_null,
    filter_pickup_dates,
    scatter_trips,
)
from cabstand.operators.ordering import take_ordered, order_by_key
from cabstand.schema import DATE_PARTITION_COLUMN, TRIP_COLUMNS

HISTOGRAM_BINS = 30
SCATTER_POINTS = 5000
PREVIEW_ROWS = 20


def pickup_date_bounds(trips: DataFrame) -> DataFrame:
    """Return the min and max pickup date (null if none). Uses the date partition, if any, to avoid reading data."""
    if DATE_PARTITION_COLUMN in trips.columns:
        return trips.agg(
            F.min(DATE_PARTITION_COLUMN).alias("min_date"),
            F.max(DATE_PARTITION_COLUMN).alias("max_date"),
        )
    return trips.agg(
        pickup_date(F.min("pickup_datetime")).alias("min_date"),
        pickup_date(F.max("pickup_datetime")).alias("max_date"),
    )


def trips_in_date_range(
    trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return the `TRIP_COLUMNS` of all trips in the selected date range."""
    return filter_pickup_dates(trips, chosen).select(*TRIP_COLUMNS)


def trip_kpis(trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Return trip count, average fare and distance, and revenue. Caps are ignored, so refunds and outliers count."""
    return (
        filter_pickup_dates(trips, chosen)
        .agg(*totals.partial_aggregates())
        .select(*totals.headline_metrics())
    )


def trips_by_hour(trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Count trips per hour of day across the selected dates. Hours with no trips are omitted."""
    return _count_by(filter_pickup_dates(trips, chosen), pickup_hour(), "pickup_hour")


def daily_trip_trend(
    trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Count trips per pickup date. Dates with no trips are omitted."""
    return _count_by(filter_pickup_dates(trips, chosen), pickup_date(), "trip_date")


def passenger_distribution(
    trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Count trips per non-null passenger count, including zero."""
    valid_trips = filter_not_null(
        filter_pickup_dates(trips, chosen), ["passenger_count"]
    )
    return _count_by(valid_trips, col("passenger_count"), "passenger_count")


def distance_values(trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Return distances between zero and the cap, inclusive, with one row per trip."""
    return (
        filter_pickup_dates(trips, chosen)
        .where(chosen.in_histogram())
        .select("trip_distance")
    )


def distance_histogram(
    trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram from the min to the max of `distance_values`, including empty bins."""
    distances = distance_values(trips, chosen)
    value_range = distances.agg(
        bin_range(F.min("trip_distance"), F.max("trip_distance"))
    ).scalar()
    return compute_histogram(distances, value_range, bins)


def compute_histogram(
    distances: DataFrame, value_range: Column, bins: int
) -> DataFrame:
    """Compute the histogram of `distances` over `value_range`, a `bin_range` that must be the same for every row."""
    bin_spec = Bins(col("span"), bins)
    binned_trips = distances.withColumn("span", value_range).select(
        bin_spec.index_of(col("trip_distance")), lit(1)
    )
    all_bins = distances.sparkSession.range(bins, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    counts = (
        binned_trips.union(all_bins)
        .toDF("bin", "hit")
        .groupBy("bin")
        .agg(F.sum("hit").alias("trip_count"))
    )
    edges = [
        bin_spec.start(col("bin")).alias("bin_start"),
        bin_spec.end(col("bin")).alias("bin_end"),
    ]
    return order_by_key(
        counts.withColumn("span", value_range).select("bin", *edges, "trip_count"),
        "bin",
    )


def fare_distance_pairs(
    trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return the distance and fare of each trip where both are positive and within their caps."""
    return scatter_trips(trips, chosen).select("trip_distance", "fare_amount")


def fare_distance_sample(
    trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER, points: int = SCATTER_POINTS
) -> DataFrame:
    """Return a deterministic scatter plot sample, with ids, by taking the first qualifying trips in load order."""
    return take_ordered(
        scatter_trips(trips, chosen).select("id", "trip_distance", "fare_amount"),
        ["id"],
        points,
    )


def trip_preview(
    trips: DataFrame, chosen: TripFilter = DEFAULT_FILTER, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `rows` trips in the date range, in load order."""
    return take_ordered(trips_in_date_range(trips, chosen), ["id"], rows)


def _count_by(trips: DataFrame, key: Column, key_name: str) -> DataFrame:
    return order_by_key(
        trips.groupBy(key.alias(key_name)).agg(count("*").alias("trip_count")), key_name
    )
