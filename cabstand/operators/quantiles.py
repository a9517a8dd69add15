"""Exact order statistics for groups of any size.

Spark's `percentile` holds a group's values in one task's memory. This module first counts rows per distinct value,
which also removes skew from frequent values, then ranks the values using block-wise running totals of the counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from cabstand.operators.running import real_blocks, running_totals


def count_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row count (`rows`) and any extra aggregates for each group and distinct `value`."""
    return rows.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("rows"), *extra_aggs
    )


def rank_values(
    value_counts: DataFrame, keys: Sequence[str], order: str = "value"
) -> DataFrame:
    """Add the inclusive cumulative count (`rows_so_far`) and group size (`rows_in_all`) to `count_values` output.

    If a value appears in several rows, `order` must name a column that sorts by value and then breaks ties.
    """
    return running_totals(value_counts, keys, order, ["rows"], real_blocks("value"))


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate over ranked values that selects the value at the 1-based ascending `rank`."""
    return F.min(when(col("rows_so_far") >= rank, col("value")))


def quantile(share: float) -> Column:
    """Return an aggregate over ranked values for the quantile `share` (0 to 1), using linear interpolation."""
    position = (col("rows_in_all") - 1) * share
    lower = value_at_rank(floor(position) + 1)
    upper = value_at_rank(ceil(position) + 1)
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
