"""Summary metrics built from partial aggregates that can be merged across days, deliveries and micro-batches.

A naive sum of doubles accumulates rounding error and depends on row order. Each measure is therefore summed as whole
hundredths, which doubles add exactly up to 90 trillion dollars, plus a remainder. Very large and non-finite values
go entirely into the remainder, so they propagate to the result as they would in a naive sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when

from cabstand.functions.numbers import round_numeric, zero_if_null
from cabstand.schema import MEASURES

_LARGEST_SPLIT_VALUE = 1e9


def split_hundredths(value: Column) -> tuple[Column, Column]:
    """Split a value into whole hundredths and a remainder."""
    hundredths = when(F.abs(value) < _LARGEST_SPLIT_VALUE, rint(value * 100)).otherwise(
        0.0
    )
    return hundredths, value - hundredths / 100


def stable_sum(value: Column, weight: Column | int = 1) -> Column:
    """Return a numerically stable sum of `value * weight`, or null if there are no values."""
    hundredths, remainder = split_hundredths(value)
    return F.sum(hundredths * weight) / 100 + F.sum(remainder * weight)


def total_revenue_agg(column_name: str) -> Column:
    """Sum a column as `total_revenue`, rounded to cents. Returns 0 if there are no values."""
    return zero_if_null(round_numeric(stable_sum(col(column_name)))).alias(
        "total_revenue"
    )


def partial_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return aggregate expressions for the trip count and each measure's count and partial sums."""
    columns = [count("*").alias("total_trips")]
    for name in measures:
        hundredths, remainder = split_hundredths(col(name))
        columns += [
            count(name).alias(f"{name}_count"),
            F.sum(hundredths).alias(f"{name}_hundredths"),
            F.sum(remainder).alias(f"{name}_rest"),
        ]
    return columns


def partial_aggregate_names(measures: Sequence[str] = MEASURES) -> list[str]:
    """Return the column names produced by `partial_aggregates`."""
    return [
        "total_trips",
        *(
            f"{name}_{suffix}"
            for name in measures
            for suffix in ("count", "hundredths", "rest")
        ),
    ]


def merge_partial_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return expressions that merge rows of partial aggregates by summing each column."""
    return [F.sum(name).alias(name) for name in partial_aggregate_names(measures)]


def revenue() -> Column:
    """Compute total revenue from partial aggregates, rounded to cents. Returns 0 if there are no values."""
    return zero_if_null(round_numeric(_sum_from_partials("total_amount"))).alias(
        "total_revenue"
    )


def summary_metrics() -> list[Column]:
    """Compute trip count, mean fare, mean distance and revenue from partial aggregates.

    The means are unrounded, and null if there are no values.
    """
    return [
        col("total_trips"),
        _mean_from_partials("fare_amount").alias("avg_fare"),
        _mean_from_partials("trip_distance").alias("avg_distance"),
        revenue(),
    ]


def headline_metrics() -> list[Column]:
    """Compute the four report metrics from partial aggregates, rounded and with nulls replaced by 0."""
    return [
        coalesce("total_trips", lit(0)).alias("total_trips"),
        zero_if_null(round_numeric(_mean_from_partials("fare_amount"))).alias(
            "avg_fare"
        ),
        zero_if_null(round_numeric(_mean_from_partials("trip_distance"))).alias(
            "avg_distance"
        ),
        revenue(),
    ]


def _sum_from_partials(measure: str) -> Column:
    return col(f"{measure}_hundredths") / 100 + col(f"{measure}_rest")


def _mean_from_partials(measure: str) -> Column:
    return try_divide(_sum_from_partials(measure), col(f"{measure}_count"))
