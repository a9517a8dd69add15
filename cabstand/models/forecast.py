"""Forecast a week of hourly demand."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    hour,
    lit,
    median,
    percentile,
    pmod,
    sqrt,
    to_date,
    try_divide,
)

from cabstand.functions.clock import hour_start, pickup_weekday
from cabstand.models.regression import Evaluation, evaluate
from cabstand.quality.volume import is_anomalous_count, with_baseline_count
from cabstand.reports.trends import HOURS_PER_WEEK, hourly_counts
from cabstand.workspace import materialize

_HALF_LIFE_DAYS = 56


def hourly_demand_forecast(trips: DataFrame, week_start: dt.date) -> Evaluation:
    """Forecast trip counts for the 168 hours from `week_start` using only earlier pickups, and compare with actuals.

    Each forecast is the exponentially weighted mean for that weekday and hour, excluding outliers. The seasonal naive
    baseline is the count from seven days earlier. After a single scan, all processing uses one row per calendar hour.
    """
    hourly_df = materialize(hourly_counts(trips))
    trip_date = col("trip_date")
    training_df = _drop_outlier_hours(hourly_df.where(trip_date < week_start))
    weight = F.pow(
        0.5,
        datediff(F.max(trip_date).over(Window.partitionBy()), trip_date)
        / _HALF_LIFE_DAYS,
    )
    forecast_date = date_add(
        lit(week_start), pmod(datediff(trip_date, lit(week_start)), lit(7))
    )

    spine_df = trips.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
    combined_df = spine_df.select(
        hour_start(lit(week_start), col("id").cast("int")).alias("hour_start")
    )
    for projected_df in (
        _project_onto_date(trip_date, hourly_df, actual=col("trip_count")),
        _project_onto_date(
            date_add(trip_date, 7), hourly_df, baseline=col("trip_count")
        ),
        _project_onto_date(
            forecast_date,
            training_df,
            weight=weight,
            weighted=weight * col("trip_count"),
        ),
    ):
        combined_df = combined_df.unionByName(projected_df, allowMissingColumns=True)
    totals_df = (
        combined_df.where(
            datediff(to_date("hour_start"), lit(week_start)).between(0, 6)
        )
        .groupBy("hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("actual", "baseline", "weight", "weighted")
            )
        )
        .fillna(0)
    )

    # If a weekday has no history, fall back to the same hour on the other days of the week.
    hour_window = Window.partitionBy(hour("hour_start"))
    fallback = try_divide(
        F.sum("weighted").over(hour_window), F.sum("weight").over(hour_window)
    )
    forecast = coalesce(try_divide("weighted", "weight"), fallback, lit(0.0)).alias(
        "forecast_trips"
    )
    forecast_df = materialize(
        totals_df.select(
            "hour_start", col("actual").alias("actual_trips"), forecast, "baseline"
        )
    )
    return evaluate(forecast_df, "actual_trips", "forecast_trips")


def _drop_outlier_hours(history_df: DataFrame) -> DataFrame:
    """Filter out near-empty dates, then outlier days such as holidays, then outlier hours such as outages.

    Near-empty dates can outnumber valid ones, so they are compared with a trip-weighted percentile of daily volume.
    """
    volume = col("day_trips")
    volume_df = history_df.withColumn(
        "day_trips", F.sum("trip_count").over(Window.partitionBy("trip_date"))
    )
    typical_volume = percentile(volume, 0.25, col("trip_count")).over(
        Window.partitionBy()
    )
    active_df = volume_df.withColumn("typical", typical_volume).where(
        volume >= col("typical") / 10
    )
    median_volume = median(volume).over(
        Window.partitionBy(pickup_weekday("trip_date"), "pickup_hour")
    )
    deviation = F.abs(volume - col("usual"))
    inlier_df = active_df.withColumn("usual", median_volume).where(
        deviation <= col("usual") / 4 + 3 * sqrt("usual")
    )
    return with_baseline_count(inlier_df).where(~is_anomalous_count())


def _project_onto_date(
    target_date: Column, hourly_df: DataFrame, **columns: Column
) -> DataFrame:
    timestamp = hour_start(target_date, col("pickup_hour")).alias("hour_start")
    return hourly_df.select(
        timestamp, *(column.alias(name) for name, column in columns.items())
    )
