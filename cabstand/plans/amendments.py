"""Merge a change feed of updates, inserts and deletes into the trips table by trip id."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct

from cabstand.functions.clock import pickup_date
from cabstand.operators.skew import choose_join_strategy
from cabstand.schema import DATE_PARTITION_COLUMN, TRIP_COLUMNS, VALUE_COLUMNS
from cabstand.sources.folders import FILE_KEY, deal_into_files
from cabstand.sources.tables import Table, count_rows_by_date
from cabstand.sources.trips_table import create_trips_table, stage_trips
from cabstand.workspace import materialize, staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    """Counts of the rows updated, inserted and deleted by a merge."""

    rows_updated: int
    rows_inserted: int
    rows_deleted: int


def get_latest_amendments(feed: DataFrame) -> DataFrame:
    """Return the latest amendment for each trip, keyed by `id`, breaking ties by the highest amendment_id.

    A metadata-only record (null `withdrawn`) takes precedence over a duplicate of the same amendment. Partial
    aggregation reduces heavily amended trips before the shuffle.
    """
    sort_key = struct("amended_at", "amendment_id", isnull("withdrawn"))
    latest = max_by(
        struct("amended_at", "amendment_id", "withdrawn", *VALUE_COLUMNS), sort_key
    )
    return (
        feed.groupBy(col("trip_id").alias("id"))
        .agg(latest.alias("latest"))
        .select("id", "latest.*")
    )


def merge_trip_amendments(feed: DataFrame, table: str) -> MergeCounts:
    """Apply the feed's upserts and deletes atomically. The merge is idempotent."""
    with staged(get_latest_amendments(feed)) as latest_amendments:
        merged, counts = with_amendments(
            create_trips_table(feed.sparkSession, table), latest_amendments
        )
    merged.publish()
    log.info("%s: %s", merged.location, counts)
    return counts


def with_amendments(
    table: Table, latest_amendments: DataFrame
) -> tuple[Table, MergeCounts]:
    """Apply the staged output of `get_latest_amendments` and return the unpublished table and merge counts.

    An id-only join produces a tombstone for every existing row that is updated or deleted. Only date partitions with
    tombstones are rewritten, and the tombstones are applied in the same shuffle that distributes rows into files.
    """
    change_keys = latest_amendments.select("id", "withdrawn")
    tombstones = materialize(
        table.read()
        .select(DATE_PARTITION_COLUMN, "id")
        .join(change_keys.hint(choose_join_strategy(change_keys)), "id")
    )
    tombstone_counts = (
        tombstones.groupBy(col(DATE_PARTITION_COLUMN).cast("string"), "withdrawn")
        .count()
        .collect()
    )
    affected_dates = {date for date, _, _ in tombstone_counts}
    rows_updated, rows_deleted = (
        sum(count for _, withdrawn, count in tombstone_counts if withdrawn == is_delete)
        for is_delete in (False, True)
    )

    upserts = latest_amendments.where(~col("withdrawn")).select(
        *TRIP_COLUMNS, pickup_date().alias(DATE_PARTITION_COLUMN)
    )
    combined = (
        table.only(affected_dates)
        .read()
        .unionByName(upserts.withColumn("is_new", lit(True)), allowMissingColumns=True)
    )
    counts_by_date = count_rows_by_date(combined)
    repartitioned = deal_into_files(
        combined.unionByName(tombstones, allowMissingColumns=True), counts_by_date
    )
    has_tombstone = F.count("withdrawn").over(Window.partitionBy(*FILE_KEY, "id")) > 0
    retained = repartitioned.withColumn(
        "stays", coalesce("is_new", ~has_tombstone)
    ).where("stays")
    merged = stage_trips(
        table.without(affected_dates),
        retained,
        sum(counts_by_date.values()) - rows_updated - rows_deleted,
        arranged=True,
    )
    return merged, MergeCounts(
        rows_updated, upserts.count() - rows_updated, rows_deleted
    )
