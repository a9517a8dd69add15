"""Partitioning and compaction jobs that change the file layout without changing the data."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_distinct, xxhash64

from cabstand.functions.clock import pickup_date
from cabstand.schema import DATE_PARTITION_COLUMN, TRIP_COLUMNS
from cabstand.sources.folders import (
    arrange_for_folders,
    deal_into_files,
    get_overwrite_writer,
)
from cabstand.sources.tables import Table, open_table
from cabstand.sources.trips_table import LoadCounts, RowCountError
from cabstand.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """The number of rows rewritten by a compaction, and the table's live file counts before and after."""

    rows_rewritten: int
    files_before: int
    files_after: int


def partition_trips_by_date(trips: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with a plain Parquet table partitioned by pickup date, and return per-partition statistics.

    The output is validated against the input by row count and a checksum over all columns.
    """
    trips = trips.select(*TRIP_COLUMNS)
    repartitioned = arrange_for_folders(trips, DATE_PARTITION_COLUMN, pickup_date())
    get_overwrite_writer(repartitioned, folder).format("parquet").partitionBy(
        DATE_PARTITION_COLUMN
    ).save()

    written = trips.sparkSession.read.schema(repartitioned.schema).parquet(folder)
    partition_stats = materialize(
        written.groupBy(DATE_PARTITION_COLUMN).agg(
            count("*").alias("trip_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            _checksum().alias("checksum"),
        )
    )
    _validate_written_rows(
        trips,
        *partition_stats.agg(F.sum("trip_count"), bit_xor("checksum")).first(),
        folder,
    )
    return partition_stats.drop("checksum")


def compact_trips(
    spark: SparkSession, table: str, min_rows_per_file: int = 500_000
) -> CompactionResult:
    """Compact only the date partitions that have more than `ceil(rows / min_rows_per_file)` files.

    The new files are published only if their row count and checksum match the originals. Table metadata is preserved.
    """
    target = open_table(spark, table)
    partition_stats = (
        count_files_by_date(target)
        .withColumn(DATE_PARTITION_COLUMN, col(DATE_PARTITION_COLUMN).cast("string"))
        .collect()
    )
    files_before = sum(file_count for _, _, file_count in partition_stats)
    fragmented_dates = {
        date: row_count
        for date, row_count, file_count in partition_stats
        if file_count > math.ceil(row_count / min_rows_per_file)
    }
    if not fragmented_dates:
        return CompactionResult(0, files_before, files_before)
    trips = target.only(fragmented_dates).read()
    draft = target.draft(deal_into_files(trips, fragmented_dates), arranged=True)
    written = draft.read(with_file=True)
    rows_rewritten, checksum, new_file_count = written.agg(
        count("*"), _checksum(), count_distinct("file")
    ).first()
    _validate_written_rows(trips, rows_rewritten, checksum, draft.location)
    target.without(fragmented_dates).publish(draft)
    result = CompactionResult(
        rows_rewritten,
        files_before,
        new_file_count
        + sum(
            file_count
            for date, _, file_count in partition_stats
            if date not in fragmented_dates
        ),
    )
    log.info("%s: %s", target.location, result)
    return result


def count_files_by_date(table: Table) -> DataFrame:
    """Return the row count (`rows`) and live file count (`date_files`) per pickup date, without reading data columns."""
    counts_by_file = (
        table.read(with_file=True).groupBy(DATE_PARTITION_COLUMN, "file").count()
    )
    return counts_by_file.groupBy(DATE_PARTITION_COLUMN).agg(
        F.sum("count").alias("rows"), count("*").cast("int").alias("date_files")
    )


def _checksum() -> Column:
    return bit_xor(xxhash64(*TRIP_COLUMNS))


def _validate_written_rows(
    trips: DataFrame, rows_written: int | None, checksum: int | None, folder: str
) -> None:
    rows_ready, expected_checksum = trips.agg(count("*"), _checksum()).first()
    LoadCounts(rows_ready, rows_written or 0).check()
    if checksum != expected_checksum:
        raise RowCountError(
            f"the rows in {folder} differ from those that were to be written"
        )
