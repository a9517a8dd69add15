"""Trip duration, speed and concurrency reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    hour,
    lead,
    lit,
    make_dt_interval,
    minute,
    sequence,
    stack,
    to_date,
    when,
)

from cabstand.functions.clock import hour_start, pickup_hour
from cabstand.operators.filters import filter_valid_duration_trips
from cabstand.operators.quantiles import count_values, quantile, rank_values
from cabstand.workspace import materialize


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Return trip count, mean and exact median duration, and speed (total miles / total hours) per pickup hour."""
    valid_trips = filter_valid_duration_trips(trips).withColumn(
        "pickup_hour", pickup_hour()
    )
    duration_counts = materialize(
        count_values(
            valid_trips,
            ["pickup_hour"],
            "minutes",
            F.sum("trip_distance").alias("miles"),
        )
    )
    total_minutes = F.sum(col("value") * col("rows"))
    return (
        rank_values(duration_counts, ["pickup_hour"])
        .groupBy("pickup_hour")
        .agg(
            F.sum("rows").alias("trip_count"),
            (total_minutes / F.sum("rows")).alias("avg_minutes"),
            quantile(0.5).alias("median_minutes"),
            (F.sum("miles") * 60 / total_minutes).alias("avg_mph"),
        )
    )


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count, and when it is first reached, for each clock hour with an active trip.

    Uses a sweep line over pickup (+1) and dropoff (-1) events. Each interval is summarised by its net `change`, its
    maximum `rise` above the opening count, and the timestamp of that maximum. Events are rolled up into minutes and
    then hours in parallel, so the unpartitioned window processes only one row per hour.
    """
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    deltas = stack(lit(2), pickup, lit(1), dropoff, lit(-1)).alias("at", "change")
    events = (
        trips.where(dropoff > pickup)
        .select(deltas)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
    )
    events = events.withColumns(
        {
            "rise": col("change"),
            "hour": hour_start(to_date("at"), hour("at")),
            "minute": minute("at"),
        }
    )
    # An event exactly on the hour replaces the opening count, so the carried-over count is not a peak candidate.
    events = events.withColumn("on_the_hour", col("at") == col("hour"))
    hourly_stats = _merge_intervals(_merge_intervals(events, "hour", "minute"), "hour")

    hour_window = Window.orderBy("hour")
    hourly_stats = hourly_stats.withColumns(
        {
            "closing": F.sum("change").over(hour_window),
            "next": lead("hour").over(hour_window),
        }
    )
    is_peak_at_event = col("on_the_hour") | (col("rise") > 0)
    peak_count = (
        col("closing")
        - col("change")
        + when(is_peak_at_event, col("rise")).otherwise(0)
    )

    # Forward-fill the closing count through hours with no events.
    hours_to_next = (col("next") - col("hour")).cast("interval hour").cast("int")
    hour_offset = explode(
        sequence(lit(0), when(col("closing") > 0, hours_to_next - 1).otherwise(0))
    )
    start_time = col("hour") + make_dt_interval(hours=col("later"))
    is_event_hour = col("later") == 0
    return (
        hourly_stats.withColumn("later", hour_offset)
        .select(
            start_time.alias("hour_start"),
            when(is_event_hour, peak_count)
            .otherwise(col("closing"))
            .alias("peak_trips"),
            when(is_event_hour & is_peak_at_event, col("at"))
            .otherwise(start_time)
            .alias("peak_at"),
        )
        .where(col("peak_trips") > 0)
    )


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive interval summaries into one row per `keys` group."""
    time_window = Window.partitionBy(*keys).orderBy("at")
    relative_peak = F.sum("change").over(time_window) - col("change") + col("rise")
    interval_peaks = intervals.withColumn("height", relative_peak).withColumn(
        "top", F.max("height").over(Window.partitionBy(*keys))
    )
    return interval_peaks.groupBy(*keys).agg(
        F.sum("change").alias("change"),
        F.max("height").alias("rise"),
        F.min(when(col("height") == col("top"), col("at"))).alias("at"),
        bool_or("on_the_hour").alias("on_the_hour"),
    )
