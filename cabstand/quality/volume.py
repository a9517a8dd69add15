"""Detect gaps and spikes in trip volume, such as those caused by outages, missing files, festivals and holidays.

Both checks aggregate trips to one row per hour or half hour before applying any window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lag, lit, median, sqrt, when

from cabstand.functions.clock import hour_start, pickup_weekday, seconds_between
from cabstand.operators.filters import filter_pickup_dates
from cabstand.reports.trends import hourly_counts


def with_baseline_count(hourly_df: DataFrame) -> DataFrame:
    """Add `usual_count`, the median count for the same weekday and hour, to the output of `hourly_counts`."""
    weekday_hour_window = Window.partitionBy(pickup_weekday("trip_date"), "pickup_hour")
    return hourly_df.withColumn(
        "usual_count", median("trip_count").over(weekday_hour_window)
    )


def is_anomalous_count() -> Column:
    """Return true where an hour's deviation from its baseline exceeds both half the baseline and expected random noise."""
    baseline = col("usual_count")
    return F.abs(col("trip_count") - baseline) > greatest(
        baseline / 2, 4 * sqrt(baseline + 1)
    )


def hourly_volume_anomalies(trips: DataFrame) -> DataFrame:
    """Return hours whose trip count is a 'surge' or 'slump' for their weekday and hour, on dates with any pickup."""
    return (
        with_baseline_count(hourly_counts(trips))
        .where(is_anomalous_count())
        .select(
            hour_start(col("trip_date"), col("pickup_hour")).alias("hour_start"),
            "trip_count",
            "usual_count",
            when(col("trip_count") > col("usual_count"), "surge")
            .otherwise("slump")
            .alias("direction"),
        )
    )


def pickup_gaps(trips: DataFrame, threshold_minutes: int = 30) -> DataFrame:
    """Return gaps between consecutive pickups that exceed `threshold_minutes`.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last pickup are needed.
    """
    threshold_seconds = threshold_minutes * 60
    pickup = col("pickup_datetime")
    pickup_seconds = (pickup - lit("0001-01-01").cast("timestamp_ntz")).cast("long")
    buckets = (
        filter_pickup_dates(trips)
        .groupBy(floor(pickup_seconds / threshold_seconds).alias("slot"))
        .agg(F.min(pickup).alias("first"), F.max(pickup).alias("last"))
    )
    gaps = buckets.select(
        lag("last").over(Window.orderBy("slot")).alias("gap_start"),
        col("first").alias("gap_end"),
    )
    gap_durations = gaps.withColumn(
        "gap_seconds", seconds_between(col("gap_start"), col("gap_end"))
    )
    return gap_durations.where(col("gap_seconds") > threshold_seconds)
