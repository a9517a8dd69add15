"""Pre-aggregated summary tables that let reports avoid scanning the trips table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, lit

from cabstand.functions import totals
from cabstand.functions.clock import pickup_date, pickup_hour
from cabstand.operators.cleaning import complete_trips
from cabstand.operators.filters import filter_pickup_dates
from cabstand.reports.trends import daily_partial_aggregates
from cabstand.sources.raw_files import delivery_months
from cabstand.sources.tables import create_table, open_table, save_table
from cabstand.workspace import materialize


def build_daily_summary(trips: DataFrame, table: str, covers_through: dt.date) -> None:
    """Rebuild the daily summary from `trips`, which contains the deliveries through the month `covers_through`."""
    daily_totals = daily_partial_aggregates(trips).withColumn(
        "new_trips", lit(0).cast("long")
    )
    summary = create_table(trips.sparkSession, table, daily_totals.schema)
    summary.noting(
        covers_through=covers_through.isoformat(), merged_months=[]
    ).overwrite(daily_totals)


def refresh_daily_summary(raw: DataFrame, table: str) -> list[dt.date]:
    """Incrementally merge unprocessed delivery months into the summary and return those months.

    Only the new deliveries and the summary itself are read. Late-arriving trips count towards their original pickup dates.
    """
    summary = open_table(raw.sparkSession, table)
    delivered_months = delivery_months(
        raw, after=dt.date.fromisoformat(summary.notes["covers_through"])
    )
    pending_months = [
        month
        for month in delivered_months
        if month.isoformat() not in summary.notes["merged_months"]
    ]
    new_trips = complete_trips(
        raw.where(col("file_month").isin(pending_months)), keep=["file_month"]
    )
    increments = materialize(
        daily_partial_aggregates(new_trips, "file_month").withColumn(
            "new_trips", col("total_trips")
        )
    )
    for month in pending_months:
        combined = summary.read().unionByName(
            increments.where(col("file_month") == month).drop("file_month")
        )
        merged = combined.groupBy("trip_date").agg(
            *totals.merge_partial_aggregates(), F.sum("new_trips").alias("new_trips")
        )
        summary = summary.noting(
            merged_months=[*summary.notes["merged_months"], month.isoformat()]
        ).overwrite(merged)
    return pending_months


def read_daily_summary(spark: SparkSession, table: str) -> DataFrame:
    """Return per-date metrics from the daily summary; `new_trips` counts the trips added since it was built."""
    total_trips, *measures = totals.summary_metrics()
    return (
        open_table(spark, table)
        .read()
        .select("trip_date", total_trips, "new_trips", *measures)
    )


def trip_summary_cube(trips: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with a cube of summary metrics over pickup date, hour and passenger count.

    `rolled_up` is the grouping id bitmask: 4 for all dates, 2 for all hours and 1 for all passenger counts. Trips are
    pre-aggregated at the finest grain, so only that result is expanded into the eight grouping sets.
    """
    dimensions = {
        "trip_date": pickup_date(),
        "pickup_hour": pickup_hour(),
        "passenger_count": col("passenger_count"),
    }
    partials = (
        filter_pickup_dates(trips)
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*totals.partial_aggregates())
    )
    cube = partials.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *totals.merge_partial_aggregates()
    )
    return save_table(
        cube.select("rolled_up", *dimensions, *totals.summary_metrics()), table
    )
