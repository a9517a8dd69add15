"""Pickup zone and route reports. These read the raw data because the trips table has no zone columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from cabstand.functions import totals
from cabstand.operators.cleaning import complete_trips
from cabstand.operators.filters import filter_not_null
from cabstand.operators.ordering import top_n_per_group
from cabstand.operators.quantiles import count_values, quantile, rank_values
from cabstand.operators.skew import lookup_join
from cabstand.schema import ROUTE_COLUMNS
from cabstand.workspace import materialize


def zone_kpis(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute KPIs per pickup zone, including unknown zones. Zone names are joined after aggregation to avoid skew."""
    zone_aggregates = (
        complete_trips(raw_trips, keep=["pickup_zone_id"])
        .groupBy("pickup_zone_id")
        .agg(*totals.partial_aggregates())
    )
    zone_lookup = zones.select(
        col("zone_id").alias("pickup_zone_id"), "zone_name", "district"
    )
    return zone_aggregates.join(zone_lookup, "pickup_zone_id", "left").select(
        *zone_lookup.columns, *totals.summary_metrics()
    )


def top_routes(raw_trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each pickup zone's `top_n` destinations by trip count, with exact median distance and fare.

    Ties go to the lower zone id. Routes are ranked first so that only the top routes' distances and fares are shuffled.
    """
    trips = filter_not_null(
        complete_trips(raw_trips, keep=["record_no", *ROUTE_COLUMNS]), ROUTE_COLUMNS
    )
    route_counts = trips.groupBy(*ROUTE_COLUMNS).count()
    top_ranked_routes = top_n_per_group(
        route_counts, ["pickup_zone_id"], [desc("count"), "dropoff_zone_id"], top_n
    )
    top_ranked_routes = top_ranked_routes.select(
        *ROUTE_COLUMNS, col("rank").alias("route_rank")
    )
    top_route_trips = lookup_join(
        trips, top_ranked_routes, ROUTE_COLUMNS, spread_by="record_no"
    )

    route_keys = ["pickup_zone_id", "route_rank", "dropoff_zone_id"]
    group_keys = [*route_keys, "measure"]
    measure_values = top_route_trips.unpivot(
        route_keys, ["trip_distance", "fare_amount"], "measure", "value"
    )
    ranked = rank_values(
        materialize(count_values(measure_values, group_keys, "value")), group_keys
    )
    medians = ranked.groupBy(*group_keys).agg(
        F.sum("rows").alias("trip_count"), quantile(0.5).alias("median")
    )
    is_distance = col("measure") == "trip_distance"
    return medians.groupBy(*route_keys, "trip_count").agg(
        F.max(when(is_distance, col("median"))).alias("median_distance"),
        F.max(when(~is_distance, col("median"))).alias("median_fare"),
    )
