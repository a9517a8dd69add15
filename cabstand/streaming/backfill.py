"""Backfill a streaming job with historical data from a table rather than from incoming files."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from cabstand.streaming.runtime import StreamConfig, read_parquet_stream
from cabstand.workspace import new_scratch_path

StreamJob = Callable[[DataFrame, str, StreamConfig], StreamingQuery]


def backfill(
    job: StreamJob,
    history: DataFrame,
    order_column: str,
    table: str,
    deliveries: int = 3,
) -> None:
    """Replay `history` through `job` in roughly equal batches, ordered by the non-null integer `order_column`.

    The job stops after each batch and resumes from its checkpoint for the next, like a scheduled stream.
    """
    spark = history.sparkSession
    scratch_dir = new_scratch_path(spark, "backfill")
    input_dir = f"{scratch_dir}/inbox"
    config = StreamConfig(f"{scratch_dir}/progress")
    order_key = col(order_column)
    quantiles = [step / deliveries for step in range(1, deliveries + 1)]
    boundaries = (
        history.agg(percentile_approx(order_key, quantiles, 100)).first()[0] or []
    )[:-1]
    for lower_bound, upper_bound in pairwise([None, *sorted(set(boundaries)), None]):
        batch = (
            history if lower_bound is None else history.where(order_key > lower_bound)
        )
        batch = batch if upper_bound is None else batch.where(order_key <= upper_bound)
        batch.write.mode("append").parquet(input_dir)
        job(
            read_parquet_stream(spark, input_dir, history.schema), table, config
        ).awaitTermination()
