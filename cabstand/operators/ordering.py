"""Sorting and top-N selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from cabstand.operators.running import real_blocks

MAX_MERGED_ROWS = 1_000_000


def order_by_key(aggregates: DataFrame, key: str) -> DataFrame:
    """Sort aggregated results for charting: ascending by `key`, nulls last."""
    return aggregates.orderBy(col(key).asc_nulls_last())


def take_ordered(rows: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows, sorted ascending by the non-null numeric columns in `order`.

    Spark merges the top `limit` rows of every partition in one task, which means billions of rows for a scan of a
    million files. For inputs with many partitions, a single-column first pass finds an upper bound covering at least
    `limit` rows. The bound is pushed down to the Parquet scan, so the second pass skips the files above it.
    """
    if rows.rdd.getNumPartitions() * limit > MAX_MERGED_ROWS:
        rows = rows.where(col(order[0]) <= _upper_bound(rows, order[0], limit))
    return rows.orderBy(*order).limit(limit)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank` column.

    For limits up to 1,000, Spark applies the limit before the shuffle, so a hot key shuffles `limit` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= limit)


def _upper_bound(rows: DataFrame, key: str, limit: int) -> Column:
    """Return a scalar subquery for an upper bound on `key` that covers the first `limit` rows.

    64-bit keys produce at most 130,000 coarse blocks, so an unpartitioned window is safe.
    """
    block_stats = rows.groupBy(real_blocks(key)[-1]).agg(
        count("*").alias("rows"), F.max(key).alias("last_key")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("last_key")) - col("rows")
    return (
        block_stats.withColumn("before", preceding_rows)
        .where(col("before") < limit)
        .agg(F.max("last_key"))
        .scalar()
    )
