"""Shared streaming utilities: file sources and an exactly-once table sink."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cabstand.filesystem import read_text
from cabstand.schema import RAW_COLUMNS, VALUE_COLUMNS
from cabstand.sources.absent_columns import has_sentinel, with_sentinel_defaults
from cabstand.sources.tables import Table, open_table

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as "1 minute".

    If `every` is not set, the stream processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. A new checkpoint restarts batch IDs at zero under a new `stream_id`.

    Batches in the same run share the `editions_seen` cache, so the cost of opening a table doesn't grow with its history.
    """

    rows: DataFrame
    stream_id: str
    number: int
    editions_seen: dict[str, int]

    def claim(self, table_path: str) -> Table | None:
        """Return the table with this batch ID added to its metadata, or None if the batch is already committed.

        The batch ID is committed atomically with the batch's rows. When Spark replays a batch after a crash,
        the table metadata shows whether the first attempt succeeded.
        """
        table = open_table(
            self.rows.sparkSession, table_path, self.editions_seen.get(table_path, 0)
        )
        self.editions_seen[table_path] = table.edition
        last_batch_ids = table.notes.get("batches", {})
        if self.number <= last_batch_ids.get(self.stream_id, -1):
            return None
        return table.noting(batches={**last_batch_ids, self.stream_id: self.number})


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files in `path`, oldest first, with an explicit schema.

    A file missing any of the schema's trip columns fails its batch. Fix the file and restart the stream to ingest it.
    """
    required_columns = [
        name for name in schema.names if name in (*RAW_COLUMNS, *VALUE_COLUMNS)
    ]
    df = (
        _file_reader(spark, files_per_batch)
        .schema(with_sentinel_defaults(schema, required_columns))
        .parquet(path)
    )
    error_message = concat(
        lit("a trip column is missing from "), col("_metadata.file_path")
    )
    validated_df = df.where(
        assert_true(~has_sentinel(schema, required_columns), error_message).isNull()
    )
    return validated_df.select(
        *(
            col(field.name).alias(field.name, metadata=field.metadata)
            for field in schema
        )
    )


def read_csv_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the raw lines of the CSV files in `path`. `line_no` is null because streams have no line order."""
    return (
        _file_reader(spark, files_per_batch)
        .text(path)
        .select(
            lit(None).cast("long").alias("line_no"),
            col("_metadata.file_path").alias("source_file"),
            col("value").alias("line_text"),
        )
    )


def start_table_stream(
    stream_df: DataFrame,
    table: Table,
    config: StreamConfig,
    write_batch: Callable[[MicroBatch, Table], object],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and the table, skipping committed batches.

    `settings` are Spark config overrides for this query only.
    """
    version_cache = {table.location: table.edition}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            read_text(batch_df.sparkSession, f"{config.checkpoint}/metadata")
        )["id"]
        batch = MicroBatch(batch_df, stream_id, batch_id, version_cache)
        target_table = batch.claim(table.location)
        if target_table:
            write_batch(batch, target_table)
        else:
            # Evaluate the skipped batch anyway: Spark only saves streaming state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", config.checkpoint
    )
    writer = (
        writer.trigger(processingTime=config.every)
        if config.every
        else writer.trigger(availableNow=True)
    )
    with _session_settings(stream_df.sparkSession, settings or {}):
        return writer.foreachBatch(process_batch).start()


def _file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a stream reader with a large `maxFileAge`, since by default Spark skips files modified over a week ago."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it at startup, so it can be restored right afterwards."""
    with _STREAM_START_LOCK:
        original_settings = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)
