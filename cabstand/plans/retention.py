"""Find files that a table no longer references and delete those written by this process.

An argument or stored metadata alone never authorises deleting a path, so files from earlier runs are only listed, for
the storage system's retention job. List or purge only while no other job is writing the table or reading an older version.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cabstand.filesystem import list_names, get_fs_and_path
from cabstand.functions.clock import pickup_date
from cabstand.functions.totals import total_revenue_agg
from cabstand.schema import DATE_PARTITION_COLUMN
from cabstand.sources.tables import (
    WRITE_PREFIX,
    Table,
    list_version_files,
    open_table,
    written_by_this_process,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PurgeResult:
    """Counts of the files and bytes a purge deleted, and the superseded directories from earlier runs that it skipped."""

    files_freed: int
    bytes_freed: int
    paths_left: tuple[str, ...]


def find_obsolete_paths(spark: SparkSession, table: str) -> list[str]:
    """Return superseded or uncommitted directories and the metadata files of older table versions."""
    snapshot = open_table(spark, table)
    return [
        path for _, path in _find_superseded_folders(snapshot)
    ] + list_version_files(spark, snapshot.location)[:-1]


def purge_superseded(spark: SparkSession, table: str) -> PurgeResult:
    """Delete superseded directories written by this process. Call periodically from long-running loads or streams.

    Live directories and table metadata are not modified, so an interrupted purge is safe to retry.
    """
    files_freed, bytes_freed, skipped_paths = 0, 0, []
    for write_path, folder in _find_superseded_folders(open_table(spark, table)):
        if not written_by_this_process(write_path):
            skipped_paths.append(folder)
            continue
        fs, path = get_fs_and_path(spark, folder)
        content_summary = fs.getContentSummary(path)
        if not fs.delete(path, True):
            raise OSError(f"could not remove {folder}")
        files_freed = files_freed + content_summary.getFileCount()
        bytes_freed = bytes_freed + content_summary.getLength()
    log.info(
        "%s: %d files and %d bytes freed, %d folders of earlier runs left",
        table,
        files_freed,
        bytes_freed,
        len(skipped_paths),
    )
    return PurgeResult(files_freed, bytes_freed, tuple(skipped_paths))


def summarize_storage(spark: SparkSession, table: str) -> DataFrame:
    """Compare the trips in all of the table's data files, live or not, with those visible to readers, per pickup date."""
    snapshot = open_table(spark, table)
    stored = (
        spark.read.schema(snapshot.schema)
        .option("recursiveFileLookup", True)
        .parquet(snapshot.location)
    )
    on_disk = stored.select(
        pickup_date().alias(DATE_PARTITION_COLUMN),
        "id",
        "total_amount",
        lit(False).alias("live"),
    )
    combined = on_disk.unionByName(
        snapshot.read().select(DATE_PARTITION_COLUMN, lit(True).alias("live")),
        allowMissingColumns=True,
    )
    return combined.groupBy(DATE_PARTITION_COLUMN).agg(
        count_if(~col("live")).alias("rows_on_disk"),
        count_if("live").alias("live_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        total_revenue_agg("total_amount"),
    )


def _find_superseded_folders(table: Table) -> list[tuple[str, str]]:
    """Return (write path, directory) pairs for fully unreferenced writes and for unreferenced partitions of other writes."""
    live_folders, superseded = set(table.folders), []
    live_writes = {folder.partition("/")[0] for folder in live_folders}
    for name in list_names(table.spark, table.location):
        write_path = f"{table.location}/{name}"
        if name.startswith(WRITE_PREFIX) and name not in live_writes:
            superseded.append((write_path, write_path))
        elif name in live_writes and table.by_pickup:
            partitions = (
                entry
                for entry in list_names(table.spark, write_path)
                if entry.startswith(DATE_PARTITION_COLUMN)
            )
            superseded += [
                (write_path, f"{write_path}/{entry}")
                for entry in partitions
                if f"{name}/{entry}" not in live_folders
            ]
    return superseded
