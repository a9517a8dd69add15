"""Aggregate daily summaries over many date ranges without a range join.

Days are the leaves of a segment tree whose nodes are aligned periods of 1, 2, 4, ... days. A day belongs to one period
per level, and any range decomposes into at most two periods per level. Daily summaries are rolled up into periods
once, and each range is then equi-joined to a small number of periods, regardless of its length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from cabstand.operators.skew import lookup_join

RANGE_KEYS = ("first_leaf", "last_leaf")

# Periods are numbered as in a binary heap: the root is 1, and the children of period p are 2p and 2p + 1.
_LEVELS = 32
_FIRST_LEAF = 1 << _LEVELS
_LAST_LEAF = 2 * _FIRST_LEAF - 1
_EPOCH_LEAF = _FIRST_LEAF + _FIRST_LEAF // 2

Merge = Callable[[DataFrame, Sequence[str]], DataFrame]


def with_range_key(df: DataFrame) -> DataFrame:
    """Add non-null `RANGE_KEYS` for `start_date` through `end_date`. If either is null, the range covers all dates."""
    is_unbounded = col("start_date").isNull() | col("end_date").isNull()
    return df.withColumns(
        {
            "first_leaf": when(is_unbounded, _FIRST_LEAF).otherwise(
                _date_to_leaf("start_date")
            ),
            "last_leaf": when(is_unbounded, _LAST_LEAF).otherwise(
                _date_to_leaf("end_date")
            ),
        }
    )


def explode_enclosing_periods(daily_df: DataFrame) -> DataFrame:
    """Explode each row into one row per `period` that contains its `trip_date`."""
    return (
        _explode_levels(daily_df)
        .withColumn("period", _ancestor(_date_to_leaf("trip_date")))
        .drop("level", "trip_date")
    )


def explode_covering_periods(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `period` in its minimal exact cover. Reversed ranges produce no rows."""
    first = _ancestor(col("first_leaf") - 1) + 1
    last = _ancestor(col("last_leaf") + 1) - 1
    # A boundary period is needed at this level if its sibling lies outside the range.
    boundaries = array(
        when(first.bitwiseAND(1) == 1, first), when(last.bitwiseAND(1) == 0, last)
    )
    range_periods = (
        _explode_levels(ranges)
        .where(first <= last)
        .withColumn("period", explode(boundaries))
    )
    return range_periods.where(col("period").isNotNull()).drop("level")


def summarise_ranges(daily_df: DataFrame, ranges: DataFrame, merge: Merge) -> DataFrame:
    """Return one summary per distinct `RANGE_KEYS` pair in `ranges` that contains a `trip_date` from `daily_df`.

    `merge(df, keys)` must aggregate summaries by `keys` into a flat summary with the same schema.
    """
    period_summaries = merge(explode_enclosing_periods(daily_df), ["period"])
    # Range rows are small but fan out in the join, so repartition by core count rather than by data size.
    num_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    range_periods = explode_covering_periods(
        ranges.select(*RANGE_KEYS).distinct().repartition(num_partitions, *RANGE_KEYS)
    )
    return merge(
        lookup_join(
            range_periods, period_summaries, ["period"], spread_by="first_leaf"
        ).drop("period"),
        RANGE_KEYS,
    )


def _date_to_leaf(date_column: str) -> Column:
    return unix_date(date_column).cast("long") + _EPOCH_LEAF


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", explode(sequence(lit(0), lit(_LEVELS))))


def _ancestor(leaf: Column) -> Column:
    return call_function("shiftright", leaf, col("level"))
