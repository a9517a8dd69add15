"""Detect stored trips with implausible or outlying values that are still included in the KPIs."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    lit,
    nanvl,
    when,
)

from cabstand.functions.clock import pickup_date
from cabstand.functions.numbers import is_finite, positive_up_to, round_up_to
from cabstand.operators.cleaning import is_complete
from cabstand.operators.filters import MAX_DISTANCE, MAX_FARE
from cabstand.operators.quantiles import count_values, rank_values, value_at_rank
from cabstand.schema import VALUE_COLUMNS

_HALF_A_CENT = 0.005


def implausible_trip_counts(trips: DataFrame) -> DataFrame:
    """Count the trips that fail each plausibility check, and those that fail any, per pickup date.

    A null or NaN fails only `missing_value`. Trips without a pickup time are grouped under a null date.
    """
    distance, fare = (
        nanvl(name, lit(None)) for name in ("trip_distance", "fare_amount")
    )
    checks = {
        "missing_value": ~is_complete(trips, VALUE_COLUMNS),
        "bad_duration": col("dropoff_datetime") <= col("pickup_datetime"),
        "no_passengers": col("passenger_count") <= 0,
        "bad_distance": ~positive_up_to(distance, MAX_DISTANCE),
        "bad_fare": ~positive_up_to(fare, MAX_FARE),
        "negative_total": col("total_amount") < 0,
    }
    checks["flagged_trips"] = reduce(operator.or_, checks.values())
    return trips.groupBy(pickup_date().alias("trip_date")).agg(
        count("*").alias("trip_count"),
        *(count_if(failed).alias(name) for name, failed in checks.items())
    )


def fare_outliers(trips: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return trips whose fare is more than `iqr_multiplier` IQRs outside the quartiles of their one-mile distance band."""
    distance = col("trip_distance")
    fare = col("fare_amount")
    binned = trips.where(
        positive_up_to(distance, MAX_DISTANCE) & (fare > 0) & is_finite(fare)
    ).select("id", round_up_to(distance).alias("distance_band"), "fare_amount")
    row_count = col("rows_in_all")
    quartiles = (
        rank_values(
            count_values(binned, ["distance_band"], "fare_amount"), ["distance_band"]
        )
        .groupBy("distance_band")
        .agg(
            value_at_rank(ceil(row_count / 4)).alias("q1"),
            value_at_rank(ceil(row_count * 3 / 4)).alias("q3"),
        )
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    outlier_side = when(fare < col("q1") - margin - _HALF_A_CENT, "low")
    outlier_side = outlier_side.when(fare > col("q3") + margin + _HALF_A_CENT, "high")
    # Safe to broadcast: there is one row per mile, up to the distance cap.
    flagged = binned.join(broadcast(quartiles), "distance_band").withColumn(
        "side", outlier_side
    )
    return flagged.where(col("side").isNotNull()).select(
        *binned.columns, "q1", "q3", "side"
    )
