"""Row numbering for skewed groups too large for one task, even when most rows are duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cabstand.operators.running import running_totals
from cabstand.operators.skew import get_shuffle_partitions
from cabstand.workspace import materialize


def add_row_number_by_range(
    rows: DataFrame, keys: Sequence[str], order: str, into: str
) -> DataFrame:
    """Add `into`, a zero-based row number within each `keys` group, sorted by the non-null `order` column.

    Ties get consecutive numbers. Partitioning by value cannot split identical rows, so each row gets a unique id as a
    tiebreaker before being range-partitioned into roughly equal partitions. The ids are nondeterministic and the range
    boundaries are sampled, so both steps are materialized before use to keep task retries consistent.
    """
    with_id_df = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    partitioned_df = with_id_df.repartitionByRange(
        get_shuffle_partitions(rows), *keys, order, "_serial"
    ).drop("_serial")
    with_range_df = materialize(
        partitioned_df.withColumns({"_range": spark_partition_id(), "_rows": lit(1)})
    )
    running_counts_df = running_totals(
        with_range_df, keys, order, ["_rows"], [col("_range")]
    )
    return running_counts_df.select(
        *rows.columns, (col("_rows_so_far") - 1).alias(into)
    )
