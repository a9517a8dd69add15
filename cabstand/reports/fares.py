"""Fare, distance and revenue reports computed over all qualifying trips rather than the scatter plot sample."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cabstand.functions.clock import pickup_hour
from cabstand.functions.numbers import is_finite, round_numeric, round_up_to
from cabstand.functions.totals import stable_sum
from cabstand.operators.filters import (
    DEFAULT_FILTER,
    TripFilter,
    filter_pickup_dates,
    scatter_trips,
)
from cabstand.operators.quantiles import count_values, quantile, rank_values
from cabstand.workspace import materialize

# Allowed values of the report's distance (miles) and fare (dollars) sliders.
DISTANCE_CAPS = range(5, 51)
FARE_CAPS = range(20, 301, 5)


def fare_distance_density(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Count trips in one-mile by five-dollar bins, each labelled by its inclusive upper bounds."""
    distance_to = round_up_to(col("trip_distance"), DISTANCE_CAPS.step).alias(
        "distance_to"
    )
    fare_to = round_up_to(col("fare_amount"), FARE_CAPS.step).alias("fare_to")
    return (
        scatter_trips(trips, trip_filter)
        .groupBy(distance_to, fare_to)
        .agg(count("*").alias("trip_count"))
    )


def fare_by_distance_band(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return the trip count, mean fare, exact median and p90 fare, and fare per mile for each one-mile band."""
    banded_trips = scatter_trips(trips, trip_filter).withColumn(
        "distance_band", round_up_to(col("trip_distance"))
    )
    fare_counts = materialize(
        count_values(
            banded_trips,
            ["distance_band"],
            "fare_amount",
            F.sum("trip_distance").alias("miles"),
        )
    )
    total_fare = stable_sum(col("value"), col("rows"))
    return (
        rank_values(fare_counts, ["distance_band"])
        .groupBy("distance_band")
        .agg(
            F.sum("rows").alias("trip_count"),
            (total_fare / F.sum("rows")).alias("avg_fare"),
            quantile(0.5).alias("median_fare"),
            quantile(0.9).alias("p90_fare"),
            (total_fare / F.sum("miles")).alias("fare_per_mile"),
        )
    )


def fare_distance_fit(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Fit a least-squares regression of fare on distance per pickup hour, plus an overall row with a null hour."""
    distance = col("trip_distance")
    fare = col("fare_amount")
    distances_vary = F.min(distance) < F.max(distance)
    covariance = covar_pop(distance, fare)
    slope = when(distances_vary, try_divide(covariance, var_pop(distance)))
    correlation = try_divide(covariance, sqrt(var_pop(distance) * var_pop(fare)))
    return (
        scatter_trips(trips, trip_filter)
        .withColumn("pickup_hour", pickup_hour())
        .rollup("pickup_hour")
        .agg(
            count("*").alias("trip_count"),
            (avg(fare) - slope * avg(distance)).alias("base_fare"),
            slope.alias("per_mile"),
            when(distances_vary & (F.min(fare) < F.max(fare)), correlation).alias(
                "correlation"
            ),
        )
    )


def cap_coverage_grid(trips: DataFrame) -> DataFrame:
    """Count the trips included in the histogram and scatter plot for every combination of distance and fare caps.

    Each trip is counted once, at the lowest caps that include it. Cumulative sums give the counts for higher caps.
    """
    widest_filter = TripFilter(max_distance=DISTANCE_CAPS[-1], max_fare=FARE_CAPS[-1])
    trip_caps = filter_pickup_dates(trips).select(
        _lowest_cap(
            col("trip_distance"), widest_filter.in_histogram(), DISTANCE_CAPS
        ).alias("max_distance"),
        _lowest_cap(col("fare_amount"), widest_filter.in_scatter(), FARE_CAPS).alias(
            "max_fare"
        ),
        widest_filter.in_histogram().alias("histogram"),
        widest_filter.in_scatter().alias("scatter"),
        lit(True).alias("taken"),
    )
    distance_caps = trips.sparkSession.range(
        DISTANCE_CAPS.start, DISTANCE_CAPS.stop, DISTANCE_CAPS.step, 1
    )
    cap_grid = distance_caps.select(
        col("id").cast("int").alias("max_distance"),
        explode(lit(list(FARE_CAPS))).alias("max_fare"),
    )
    cap_counts = (
        trip_caps.unionByName(cap_grid, allowMissingColumns=True)
        .groupBy(*cap_grid.columns)
        .agg(
            *(count_if(name).alias(name) for name in ("histogram", "scatter", "taken"))
        )
    )
    distance_cap_window = Window.partitionBy("max_distance")
    partial_totals = cap_counts.withColumns(
        {
            "histogram": F.sum("histogram").over(distance_cap_window),
            "scatter": F.sum("scatter").over(distance_cap_window.orderBy("max_fare")),
            "taken": F.sum("taken").over(distance_cap_window),
        }
    )
    fare_cap_window = Window.partitionBy("max_fare")
    cumulative_window = fare_cap_window.orderBy("max_distance")
    return partial_totals.select(
        *cap_grid.columns,
        F.sum("histogram").over(cumulative_window).alias("histogram_trips"),
        F.sum("scatter").over(cumulative_window).alias("scatter_trips"),
        try_divide(
            F.sum("scatter").over(cumulative_window),
            F.sum("taken").over(fare_cap_window),
        ).alias("scatter_share"),
    )


def revenue_deciles(trips: DataFrame) -> DataFrame:
    """Split trips into deciles by ascending total amount and return each decile's min, max and revenue share.

    To avoid sorting individual trips, each distinct total gets a rank range that is split across the deciles it spans.
    """
    valid_trips = filter_pickup_dates(trips).where(is_finite(col("total_amount")))
    rank_ranges = rank_values(count_values(valid_trips, [], "total_amount"), []).select(
        "value",
        (col("rows_so_far") - col("rows")).alias("run_start"),
        col("rows_so_far").alias("run_end"),
        col("rows_in_all").alias("n"),
    )
    spanned_deciles = expr(
        "sequence(10 * run_start div n + 1, 10 * (run_end - 1) div n + 1)"
    )
    overlap = expr(
        "least(run_end, (decile * n + 9) div 10) - greatest(run_start, ((decile - 1) * n + 9) div 10)"
    )
    decile_value_counts = (
        rank_ranges.withColumn("decile", explode(spanned_deciles))
        .withColumn("rows", overlap)
        .where(col("rows") > 0)
    )
    deciles = decile_value_counts.groupBy(
        col("decile").cast("int").alias("decile")
    ).agg(
        F.sum("rows").alias("trip_count"),
        F.min("value").alias("min_total"),
        F.max("value").alias("max_total"),
        round_numeric(stable_sum(col("value"), col("rows"))).alias("revenue"),
    )
    total_revenue = F.round(F.sum("revenue").over(Window.partitionBy()), 2)
    return deciles.withColumn("revenue_share", try_divide("revenue", total_revenue))


def _lowest_cap(value: Column, is_eligible: Column, caps: range) -> Column:
    return greatest(when(is_eligible, round_up_to(value, caps.step)), lit(caps.start))
