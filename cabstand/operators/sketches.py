"""Two-stage aggregation for large partial results, such as sketches."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import floor, spark_partition_id

_TASKS_PER_LANE = 1000


def group_by_salted_key(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by `keys` and a salt (`lane`) shared by adjacent partitions. The caller merges the results per key.

    Every scan task emits one sketch per key. Without the salt, a single task could have to merge a million sketches.
    """
    salt = floor(spark_partition_id() / _TASKS_PER_LANE)
    return rows.withColumn("lane", salt).groupBy(*keys, "lane")
