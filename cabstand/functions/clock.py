"""Wall-clock dates, hours and durations.

Trip timestamps are timezone-naive. Spark's `date_trunc`, `timestampdiff` and `unix_timestamp` would interpret them in
the session time zone and shift them around DST transitions, so jobs use these expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, to_date, trunc, weekday

from cabstand.schema import DATE_PARTITION_COLUMN


def pickup_date(timestamp: Column | str = "pickup_datetime") -> Column:
    """Return the calendar date of a pickup."""
    return to_date(timestamp)


def trip_date(trips_df: DataFrame) -> Column:
    """Return the pickup date, preferring the partition column to avoid a column read and enable partition pruning."""
    return (
        col(DATE_PARTITION_COLUMN)
        if DATE_PARTITION_COLUMN in trips_df.columns
        else pickup_date()
    )


def pickup_hour(timestamp: Column | str = "pickup_datetime") -> Column:
    """Return the pickup hour of day, 0 to 23."""
    return F.hour(timestamp)


def pickup_month(timestamp: Column | str = "pickup_datetime") -> Column:
    """Return the first day of the pickup month."""
    return trunc(pickup_date(timestamp), "month")


def pickup_weekday(timestamp: Column | str = "pickup_datetime") -> Column:
    """Return the ISO weekday of a pickup, from 1 for Monday to 7 for Sunday."""
    return weekday(pickup_date(timestamp)) + 1


def hour_start(day: Column, hour: Column) -> Column:
    """Return the timestamp `hour` hours after the start of `day`."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_microseconds(timestamp_col: str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 as a long."""
    elapsed = col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")


def trip_minutes() -> Column:
    """Return the duration from pickup to dropoff in fractional minutes."""
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime")) / 60
