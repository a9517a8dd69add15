"""Fast approximations from sketches and random samples, each with known error bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    nanvl,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from cabstand.functions.clock import pickup_month
from cabstand.functions.numbers import finite_or_null, zero_if_null
from cabstand.operators.cleaning import complete_trips
from cabstand.operators.filters import (
    DEFAULT_FILTER,
    TripFilter,
    filter_pickup_dates,
    scatter_trips,
)
from cabstand.operators.ordering import take_ordered
from cabstand.operators.sketches import group_by_salted_key
from cabstand.reports.panels import SCATTER_POINTS, trips_in_date_range
from cabstand.schema import MEASURES, VALUE_COLUMNS
from cabstand.sources.tables import save_table

PERCENTILES = (1, 25, 50, 75, 95, 99)
SAMPLE_ONE_IN = 10

# Sized for a rank error of 0.04% (KLL), a standard error of 0.4% (HLL) and an overcount of at most 0.011% of all rows (top-k).
_QUANTILE_SKETCH_SIZE = 8192
_DISTINCT_SKETCH_BITS = 16
_MAX_TRACKED_POINTS = 20_000


def approx_measure_quantiles(trips: DataFrame) -> DataFrame:
    """Return the exact count and approximate, non-interpolated percentiles of finite values per pickup month and measure."""
    agg_exprs = []
    for name in MEASURES:
        value = finite_or_null(col(name))
        sketch = kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)
        agg_exprs.append(
            struct(count(value).alias("size"), sketch.alias("sketch")).alias(name)
        )
    measures = filter_pickup_dates(trips).select(
        pickup_month().alias("pickup_month"), *MEASURES
    )
    partial_sketches = (
        group_by_salted_key(measures, "pickup_month")
        .agg(*agg_exprs)
        .unpivot("pickup_month", MEASURES, "column_name", "lane")
    )
    merged_sketch = kll_merge_agg_double("lane.sketch", _QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit([pct / 100 for pct in PERCENTILES])
    )
    monthly_quantiles = (
        partial_sketches.where(col("lane.size") > 0)
        .groupBy("pickup_month", "column_name")
        .agg(
            F.sum("lane.size").alias("value_count"),
            map_from_arrays(lit(list(PERCENTILES)), estimates).alias("by_pct"),
        )
    )
    return monthly_quantiles.select(
        "*", explode("by_pct").alias("pct", "estimate")
    ).select("pickup_month", "column_name", "pct", "value_count", "estimate")


def approx_distinct_trips(raw: DataFrame) -> DataFrame:
    """Count complete rows and estimate distinct trips per delivery month, with the grand total under a null month.

    A distinct count far below the row count indicates a duplicate file delivery.
    """
    passengers = col("passenger_count")
    trips = complete_trips(raw, keep=["file_month"]).withColumn(
        "passenger_count", nanvl(passengers - passengers % 1, passengers)
    )
    hashed = trips.select("file_month", xxhash64(*VALUE_COLUMNS).alias("trip"))
    partial_sketches = group_by_salted_key(hashed, "file_month").agg(
        count("*").alias("rows"),
        hll_sketch_agg("trip", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return partial_sketches.rollup("file_month").agg(
        F.sum("rows").alias("row_count"),
        least(estimate, F.sum("rows")).alias("distinct_trips"),
    )


def approx_frequent_fares(
    trips: DataFrame, trip_filter: TripFilter = DEFAULT_FILTER
) -> DataFrame:
    """Find (distance, fare) pairs that account for at least 0.1% of the scatter plot's trips, using bounded memory.

    The sketch never undercounts, so there are no false negatives; pairs just below the threshold may be included.
    """
    points = scatter_trips(trips, trip_filter).select(
        concat_ws(" ", "trip_distance", "fare_amount").alias("point")
    )
    partial_sketches = group_by_salted_key(points).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(point, {_MAX_TRACKED_POINTS})").alias("sketch"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_POINTS}), 2000)"
    )
    # Spark cannot combine zero sketches. Group by a constant key so that empty input produces no group to combine.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"), top_k.alias("leaders")
    )
    candidates = merged.select("rows", inline("leaders"))
    coordinates = split("item", " ").cast("array<double>")
    return candidates.where(col("count") * 1000 >= col("rows")).select(
        coordinates[0].alias("trip_distance"),
        coordinates[1].alias("fare_amount"),
        col("count").alias("est_trips"),
    )


def write_trip_sample(
    trips: DataFrame, table: str, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample each trip with probability 1 / `one_in`, overwrite `table` with the sample, and read it back."""
    return save_table(
        trips_in_date_range(trips).where(_sampling_key(seed) < 1 / one_in), table
    )


def estimate_kpis_from_sample(
    sample: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Estimate the KPIs from the output of `write_trip_sample`, using finite values only."""
    distance, fare, total = (finite_or_null(col(name)) for name in MEASURES)
    return sample.agg(
        count("*").alias("sample_rows"),
        (count("*") * one_in).alias("total_trips"),
        zero_if_null(avg(fare)).alias("avg_fare"),
        zero_if_null(avg(distance)).alias("avg_distance"),
        zero_if_null(F.sum(total) * one_in).alias("total_revenue"),
    )


def fare_distance_random_sample(
    trips: DataFrame,
    trip_filter: TripFilter = DEFAULT_FILTER,
    points: int = SCATTER_POINTS,
    seed: int = 0,
) -> DataFrame:
    """Sample scatter plot points uniformly from all qualifying trips by taking the lowest sampling keys."""
    candidates = scatter_trips(trips, trip_filter).select(
        "id", "trip_distance", "fare_amount", _sampling_key(seed).alias("lot")
    )
    return take_ordered(candidates, ["lot", "id"], points).drop("lot")


def _sampling_key(seed: int) -> Column:
    """Hash the seed and trip id to a uniform value in [0, 1), so sampling is deterministic across row orders and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / float(1 << 53)
