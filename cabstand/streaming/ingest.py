"""Streaming jobs that insert, update and delete rows in a trips table."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.totals import total_revenue_agg
from cabstand.operators.cleaning import clean_trips, is_complete, select_trip_columns
from cabstand.operators.numbering import assign_trip_ids
from cabstand.operators.skew import fits_broadcast, lookup_join
from cabstand.plans.amendments import get_latest_amendments, with_amendments
from cabstand.schema import (
    LINE_NO,
    RAW_COLUMNS,
    RECORD_NO,
    SOURCE_FILE,
    TRIP_VALUES_SCHEMA,
    VALUE_COLUMNS,
)
from cabstand.sources.csv_files import screened_lines
from cabstand.sources.tables import Table, create_table, open_table, count_rows_by_date
from cabstand.sources.trips_table import add_trips, create_trips_table, last_id
from cabstand.streaming.runtime import MicroBatch, StreamConfig, start_table_stream
from cabstand.workspace import staged

log = logging.getLogger(__name__)

_TYPED_LINES_SCHEMA = StructType([LINE_NO, SOURCE_FILE, *TRIP_VALUES_SCHEMA])
_BAD_LINES_SCHEMA = (
    StructType([LINE_NO, SOURCE_FILE])
    .add("line_text", StringType())
    .add("reason", StringType())
)


@dataclass(frozen=True)
class BatchCounts:
    """The number of rows read and loaded in one micro-batch."""

    batch: int
    rows_read: int
    rows_loaded: int


def stream_load_trips(
    raw: DataFrame,
    table: str,
    run: StreamConfig,
    report: Callable[[BatchCounts], object] = log.info,
) -> StreamingQuery:
    """Append each batch's cleaned trips, continuing the table's id sequence, and pass its row counts to `report`.

    If the input has a `record_no` column, it determines id order within a batch and is stored for lineage.
    """
    lineage = [RECORD_NO] if RECORD_NO.name in raw.columns else []
    lineage_columns = [field.name for field in lineage]

    def process_batch(batch: MicroBatch, target: Table) -> None:
        numbered = (
            batch.rows
            if lineage_columns
            else batch.rows.withColumn("record_no", monotonically_increasing_id())
        )
        # Generated record numbers are nondeterministic, so materialize them to keep them stable across passes.
        with nullcontext(numbered) if lineage_columns else staged(numbered) as rows:
            rows_read, rows_ready = rows.agg(
                count("*"), count_if(is_complete(rows, RAW_COLUMNS))
            ).first()
            trips = assign_trip_ids(
                clean_trips(rows, keep=["record_no"]),
                after=last_id(target),
                keep=lineage_columns,
            )
            report(
                BatchCounts(
                    batch.number,
                    rows_read,
                    add_trips(target, trips, rows_ready).rows_loaded,
                )
            )

    target = create_trips_table(raw.sparkSession, table, lineage)
    return start_table_stream(
        select_trip_columns(raw, lineage_columns), target, run, process_batch
    )


def stream_dedupe_trips(
    raw: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Deduplicate and append cleaned trips, regardless of how late duplicates arrive.

    Each batch is deduplicated against the target table's partitions for its pickup dates. Using the state store
    instead would require retaining a second copy of every trip indefinitely.
    """

    def process_batch(batch: MicroBatch, target: Table) -> None:
        rows_per_date = count_rows_by_date(batch.rows)
        existing = (
            target.only(rows_per_date)
            .read()
            .select(*VALUE_COLUMNS, lit(True).alias("seen"))
        )
        if fits_broadcast(sum(rows_per_date.values()), len(VALUE_COLUMNS)):
            # Broadcast a small batch in a semi join to avoid shuffling non-matching table rows.
            existing = existing.join(
                broadcast(batch.rows), list(VALUE_COLUMNS), "left_semi"
            )
        grouped = (
            batch.rows.withColumn("seen", lit(False))
            .unionByName(existing)
            .groupBy(*VALUE_COLUMNS)
        )
        target.publish(
            target.draft(grouped.agg(bool_or("seen").alias("seen")).where(~col("seen")))
        )

    target = create_table(raw.sparkSession, table, TRIP_VALUES_SCHEMA, by_pickup=True)
    return start_table_stream(clean_trips(raw), target, run, process_batch)


def stream_apply_amendments(
    feed: DataFrame, table: str, run: StreamConfig, ledger: str
) -> StreamingQuery:
    """Merge a stream of amendments into the trips table, handling duplicates and out-of-order arrival.

    The `ledger` table records when each trip was amended, including withdrawals. A late amendment older than the
    ledger entry is ignored, so it cannot overwrite a newer one or restore a withdrawn trip. Each batch looks up only
    its own trip ids in the ledger, and only amendments that supersede any existing entry are applied and recorded.
    """
    ledger_schema = feed.select("trip_id", "amended_at", "amendment_id").schema

    def process_batch(batch: MicroBatch, ledger_table: Table) -> None:
        trip_ids = batch.rows.select("trip_id").distinct()
        existing = lookup_join(
            ledger_table.read(),
            trip_ids,
            ["trip_id"],
            spread_by="amendment_id",
            how="left_semi",
        )
        latest = get_latest_amendments(
            batch.rows.unionByName(existing, allowMissingColumns=True)
        )
        with staged(latest.where(col("withdrawn").isNotNull())) as new_amendments:
            # Commit the trips table first, because the ledger commit marks the batch as complete.
            if target := batch.claim(table):
                with_amendments(target, new_amendments)[0].publish()
            ledger_table.publish(
                ledger_table.draft(new_amendments.withColumnRenamed("id", "trip_id"))
            )

    create_trips_table(feed.sparkSession, table)
    return start_table_stream(
        feed, create_table(feed.sparkSession, ledger, ledger_schema), run, process_batch
    )


def stream_csv_ingest(
    lines: DataFrame, table: str, run: StreamConfig, quarantine: str
) -> StreamingQuery:
    """Append valid CSV lines to `table` as typed rows, and rejected lines unchanged to `quarantine`."""

    def process_batch(batch: MicroBatch, target: Table) -> None:
        with screened_lines(batch.rows) as (valid, rejected):
            # Commit the quarantine table first, because the target commit marks the batch as complete.
            quarantine_table = batch.claim(quarantine)
            if quarantine_table:
                quarantine_table.publish(quarantine_table.draft(rejected))
            target.publish(target.draft(valid))

    create_table(lines.sparkSession, quarantine, _BAD_LINES_SCHEMA)
    return start_table_stream(
        lines,
        create_table(lines.sparkSession, table, _TYPED_LINES_SCHEMA, by_pickup=True),
        run,
        process_batch,
    )


def csv_ingest_summary(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """Summarize `stream_csv_ingest` output per source file: loaded and rejected counts, revenue and latest pickup."""
    lines = (
        open_table(spark, table)
        .read()
        .unionByName(open_table(spark, quarantine).read(), allowMissingColumns=True)
    )
    return lines.groupBy("source_file").agg(
        count_if(col("reason").isNull()).alias("loaded_rows"),
        count("reason").alias("rejected_rows"),
        total_revenue_agg("total_amount"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
