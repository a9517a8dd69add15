"""Demand and revenue trends over time.

Trips are aggregated before windowing, so the unpartitioned windows in this module process only one row per day or
week, regardless of trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    unix_date,
)

from cabstand.functions import totals
from cabstand.functions.clock import pickup_date, pickup_hour, pickup_weekday
from cabstand.functions.numbers import is_finite, round_numeric
from cabstand.operators.filters import filter_pickup_dates
from cabstand.operators.ordering import top_n_per_group
from cabstand.schema import MEASURES

HOURS_PER_WEEK = 7 * 24


def daily_partial_aggregates(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute additive partial aggregates of the headline metrics, grouped by `keys` and `trip_date`."""
    return (
        filter_pickup_dates(trips)
        .groupBy(*keys, pickup_date().alias("trip_date"))
        .agg(*totals.partial_aggregates())
    )


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Return `trip_count` for all 24 hours of each date with a pickup, zero-filling hours with no trips."""
    sparse_counts = (
        filter_pickup_dates(trips)
        .groupBy(pickup_date().alias("trip_date"), pickup_hour().alias("hour"))
        .count()
    )
    counts_by_date = sparse_counts.groupBy("trip_date").agg(
        map_from_entries(collect_list(struct("hour", "count"))).alias("counts")
    )
    hour_grid = counts_by_date.withColumn(
        "pickup_hour", explode(sequence(lit(0), lit(23)))
    )
    trip_count = coalesce(try_element_at("counts", "pickup_hour"), lit(0))
    return hour_grid.select("trip_date", "pickup_hour", trip_count.alias("trip_count"))


def weekly_kpi_change(trips: DataFrame) -> DataFrame:
    """Compute KPIs per Monday-to-Sunday week, with week-over-week changes (null if the previous week has no trips)."""
    weekly_kpis = (
        filter_pickup_dates(trips)
        .groupBy(trunc(pickup_date(), "week").alias("week_start"))
        .agg(*totals.partial_aggregates())
        .select("week_start", *totals.summary_metrics())
    )
    prev_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    return weekly_kpis.withColumns(
        {
            "trips_change": col("total_trips")
            - first("total_trips").over(prev_week_window),
            "revenue_change": round_numeric(
                col("total_revenue") - first("total_revenue").over(prev_week_window)
            ),
        }
    )


def daily_trend_smoothed(trips: DataFrame) -> DataFrame:
    """Return daily trip counts with a trailing seven-calendar-day average and month-to-date trips and revenue."""
    seven_day_window = Window.orderBy(unix_date("trip_date")).rangeBetween(-6, 0)
    month_to_date_window = Window.partitionBy(trunc("trip_date", "month")).orderBy(
        "trip_date"
    )
    daily_metrics = daily_partial_aggregates(trips).select(
        "trip_date",
        col("total_trips").alias("trip_count"),
        (F.sum("total_trips").over(seven_day_window) / 7).alias("avg_trips_7d"),
        *(
            F.sum(name).over(month_to_date_window).alias(name)
            for name in totals.partial_aggregate_names(["total_amount"])
        ),
    )
    return daily_metrics.select(
        "trip_date",
        "trip_count",
        "avg_trips_7d",
        col("total_trips").alias("month_trips"),
        totals.revenue().alias("month_revenue"),
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Return trip count, share of the weekday's trips, mean fare and mean passengers for all 168 hours of the week."""
    hourly_metrics = (
        filter_pickup_dates(trips)
        .groupBy(
            pickup_weekday().alias("pickup_weekday"), pickup_hour().alias("pickup_hour")
        )
        .agg(
            count("*").alias("trip_count"),
            avg("fare_amount").alias("avg_fare"),
            avg("passenger_count").alias("avg_passengers"),
        )
    )
    hour_grid = trips.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("pickup_weekday"),
        (col("id") % 24).cast("int").alias("pickup_hour"),
    )
    weekday_share = try_divide(
        "trip_count", F.sum("trip_count").over(Window.partitionBy("pickup_weekday"))
    )
    filled_metrics = hour_grid.join(hourly_metrics, hour_grid.columns, "left").fillna(
        0, ["trip_count"]
    )
    return filled_metrics.select(
        *hour_grid.columns,
        "trip_count",
        weekday_share.alias("weekday_share"),
        "avg_fare",
        "avg_passengers",
    )


def top_trips_by_day(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's `top_n` trips by total amount, excluding non-finite totals and breaking ties by lowest id."""
    valid_trips = filter_pickup_dates(trips).where(is_finite(col("total_amount")))
    dated_trips = valid_trips.select(pickup_date().alias("trip_date"), "id", *MEASURES)
    top_trips = top_n_per_group(
        dated_trips, ["trip_date"], [desc("total_amount"), "id"], top_n
    )
    return top_trips.select("trip_date", col("rank").alias("day_rank"), "id", *MEASURES)
