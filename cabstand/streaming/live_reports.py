"""Streaming aggregations that keep report metrics current. State grows with the time range, not the trip count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    max_by,
    struct,
    when,
    window,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions import totals
from cabstand.functions.clock import pickup_hour
from cabstand.operators.cleaning import clean_trips, complete_trips
from cabstand.operators.filters import DEFAULT_FILTER, MAX_DISTANCE
from cabstand.reports.trends import daily_partial_aggregates
from cabstand.sources.tables import Table, create_table, open_table
from cabstand.streaming.runtime import MicroBatch, StreamConfig, start_table_stream

# Tasks pre-aggregate, so state with a few thousand keys needs few partitions. Each partition writes a file per batch.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_REVENUE = ["total_amount"]


def stream_daily_kpis(raw: DataFrame, table: str, run: StreamConfig) -> StreamingQuery:
    """Upsert the KPIs for every pickup date affected by each batch, regardless of how late the data is."""
    daily_kpis = daily_partial_aggregates(complete_trips(raw)).select(
        "trip_date", *totals.summary_metrics()
    )

    def process_batch(batch: MicroBatch, target: Table) -> None:
        combined = (
            target.read()
            .withColumn("is_new", lit(False))
            .union(batch.rows.withColumn("is_new", lit(True)))
        )
        latest = combined.groupBy("trip_date").agg(
            max_by(struct(*daily_kpis.columns), "is_new").alias("row")
        )
        target.overwrite(latest.select("row.*"))

    target = create_table(raw.sparkSession, table, daily_kpis.schema)
    return start_table_stream(
        daily_kpis, target, run, process_batch, "update", _SMALL_STATE_SETTINGS
    )


def stream_chart_counts(
    raw: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Atomically publish trip counts for the 'hour', 'passengers' and 'distance' charts after each batch.

    Distance bins are fixed at one mile, because bins based on the observed range would shift as trips arrive.
    """
    distance_bin = least(floor("trip_distance"), lit(MAX_DISTANCE - 1)).cast("int")
    dimensions = clean_trips(raw).select(
        pickup_hour().alias("hour"),
        col("passenger_count").alias("passengers"),
        when(DEFAULT_FILTER.in_histogram(), distance_bin).alias("distance"),
    )
    unpivoted = dimensions.unpivot([], None, "panel", "item").where(
        col("item").isNotNull()
    )
    chart_counts = unpivoted.groupBy("panel", "item").agg(
        count("*").alias("trip_count")
    )

    def process_batch(batch: MicroBatch, target: Table) -> None:
        target.overwrite(batch.rows)

    target = create_table(raw.sparkSession, table, chart_counts.schema)
    return start_table_stream(
        chart_counts, target, run, process_batch, "complete", _SMALL_STATE_SETTINGS
    )


def stream_sliding_demand(
    raw: DataFrame, table: str, run: StreamConfig, zones: DataFrame
) -> StreamingQuery:
    """Merge each batch's pickup counts and revenue into a table of one-hour windows sliding every 15 minutes.

    The table stores additive partial aggregates and is the stream's only state. Read it with `read_sliding_demand`.
    """
    trips = complete_trips(raw, keep=["pickup_zone_id"]).select(
        "pickup_zone_id", "pickup_datetime", "total_amount"
    )

    def process_batch(batch: MicroBatch, target: Table) -> None:
        windows = target.read().unionByName(_demand_windows(batch.rows, zones))
        target.overwrite(
            windows.groupBy("window_start", "district").agg(
                *totals.merge_partial_aggregates(_REVENUE)
            )
        )

    key_fields = [
        StructField("window_start", TimestampNTZType()),
        zones.schema["district"],
    ]
    schema = StructType(
        [*key_fields, *trips.agg(*totals.partial_aggregates(_REVENUE)).schema]
    )
    return start_table_stream(
        trips, create_table(raw.sparkSession, table, schema), run, process_batch
    )


def read_sliding_demand(spark: SparkSession, table: str) -> DataFrame:
    """Return pickup counts and revenue per window and district. Unknown zones are grouped under a null district."""
    windows = open_table(spark, table).read()
    return windows.select(
        "window_start",
        "district",
        col("total_trips").alias("trip_count"),
        totals.revenue(),
    )


def _demand_windows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pre-aggregate trips by 15-minute interval and zone, then join to zones and expand into four sliding windows."""
    interval_totals = trips.groupBy(
        window("pickup_datetime", "15 minutes"), "pickup_zone_id"
    ).agg(*totals.partial_aggregates(_REVENUE))
    agg_columns = totals.partial_aggregate_names(_REVENUE)
    joined = interval_totals.select(
        col("window.start"), col("pickup_zone_id").alias("zone_id"), *agg_columns
    ).join(zones.select("zone_id", "district"), "zone_id", "left")
    window_start = window("start", "60 minutes", "15 minutes")["start"]
    return joined.select(window_start.alias("window_start"), "district", *agg_columns)
