"""Incremental loads into the trips table. Unaffected date partitions are not rewritten, and ids are never renumbered."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from cabstand.functions.clock import pickup_month
from cabstand.operators.cleaning import clean_trips
from cabstand.operators.numbering import assign_trip_ids, assign_trip_ids_with_count
from cabstand.operators.running import running_totals_by_key
from cabstand.schema import RAW_COLUMN_MAPPING, VALUE_COLUMNS
from cabstand.sources.raw_files import delivery_months
from cabstand.sources.tables import Table, count_rows_by_date
from cabstand.sources.trips_table import (
    LoadCounts,
    add_trips,
    create_trips_table,
    last_id,
    stage_trips,
)
from cabstand.workspace import staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplaceResult:
    """Counts of the rows removed and inserted when replacing a month."""

    rows_removed: int
    rows_inserted: int


@dataclass(frozen=True)
class InsertResult:
    """Result of an insert-only merge: counts of the rows already in the table and the rows inserted."""

    rows_matched: int
    rows_inserted: int


def append_new_months(
    raw: DataFrame,
    table: str,
    loaded_through: dt.date | None = None,
    max_months: int | None = None,
) -> dict[dt.date, LoadCounts]:
    """Append the delivery months that have not been loaded yet, oldest first, and return the row counts for each.

    Each month's rows and load metadata are published atomically, so a restart neither skips nor duplicates a month.
    `loaded_through` sets a persistent watermark: months up to and including it are treated as already loaded.
    `max_months` limits the number of months appended in this run.
    """
    target = mark_loaded_through(
        create_trips_table(raw.sparkSession, table), loaded_through
    )
    counts_by_month = {}
    for month in get_pending_months(raw, target)[:max_months]:
        target, counts_by_month[month] = stage_months(target, raw, [month])
        target = target.publish()
        log.info("%s: %s appended, %s", target.location, month, counts_by_month[month])
    return counts_by_month


def mark_loaded_through(table: Table, loaded_through: dt.date | None) -> Table:
    """Advance and publish the table's `loaded_through` watermark, unless it is already at or past that month."""
    if loaded_through is None or loaded_through.isoformat() <= table.notes.get(
        "loaded_through", ""
    ):
        return table
    return table.noting(loaded_through=loaded_through.isoformat()).publish()


def get_pending_months(raw: DataFrame, table: Table) -> list[dt.date]:
    """Return the delivery months not yet recorded as loaded, oldest first."""
    watermark = table.notes.get("loaded_through")
    source_months = delivery_months(
        raw, after=watermark and dt.date.fromisoformat(watermark)
    )
    return [
        month
        for month in source_months
        if month.isoformat() not in table.notes.get("loaded_months", [])
    ]


def stage_months(
    table: Table, raw: DataFrame, months: Sequence[dt.date]
) -> tuple[Table, LoadCounts]:
    """Stage the cleaned trips and load metadata for these delivery months. Return the unpublished table and counts."""
    cleaned = clean_trips(
        raw.where(col("file_month").isin(list(months))), keep=["record_no"]
    )
    updated_table = table.noting(
        loaded_months=[
            *table.notes.get("loaded_months", []),
            *map(dt.date.isoformat, months),
        ]
    )
    trips, rows_ready = assign_trip_ids_with_count(cleaned, after=last_id(table))
    return stage_trips(updated_table, trips, rows_ready), LoadCounts(
        rows_ready, rows_ready
    )


def replace_trip_month(raw: DataFrame, table: str, month: dt.date) -> ReplaceResult:
    """Replace the trips picked up in `month` with that month's trips from `raw`, regardless of delivery month.

    A fingerprint of the new trips is stored in the table metadata. If the same replacement is already the table's
    latest change, the run is a no-op, so a restart does not assign new ids to the same trips.
    """
    target = create_trips_table(raw.sparkSession, table)
    month_start = month.replace(day=1)
    month_trips = raw.where(
        pickup_month(RAW_COLUMN_MAPPING["pickup_datetime"]) == month_start
    )
    cleaned = clean_trips(month_trips, keep=["record_no"])
    rows_ready, checksum = cleaned.agg(
        count("*"), bit_xor(xxhash64(*cleaned.columns))
    ).first()
    fingerprint = f"{month_start}/{rows_ready}/{checksum}"

    last_replacement = target.notes.get("replacement", {})
    if (last_replacement.get("fingerprint"), last_replacement.get("edition")) == (
        fingerprint,
        target.edition,
    ):
        return ReplaceResult(**last_replacement["outcome"])

    replaced_dates = {
        date
        for date in target.dates
        if date and date.startswith(f"{month_start:%Y-%m}")
    }
    result = ReplaceResult(target.only(replaced_dates).read().count(), rows_ready)
    metadata = {
        "fingerprint": fingerprint,
        "edition": target.edition + 1,
        "outcome": asdict(result),
    }
    add_trips(
        target.without(replaced_dates).noting(replacement=metadata),
        assign_trip_ids(cleaned, after=last_id(target)),
        rows_ready,
    )
    log.info("%s: %s", target.location, result)
    return result


def insert_missing_trips(raw: DataFrame, table: str) -> InsertResult:
    """Insert the incoming trips that are not already in the table, reading only the matching date partitions."""
    target = create_trips_table(raw.sparkSession, table)
    cleaned = clean_trips(raw, keep=["record_no"])
    counts_by_date = count_rows_by_date(cleaned)
    with staged(
        find_missing_trips(cleaned, target.only(counts_by_date).read())
    ) as missing:
        rows_inserted = add_trips(
            target, *assign_trip_ids_with_count(missing, after=last_id(target))
        ).rows_loaded
    result = InsertResult(sum(counts_by_date.values()) - rows_inserted, rows_inserted)
    log.info("%s: %s", target.location, result)
    return result


def find_missing_trips(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference of `incoming` minus `existing`.

    For a trip with r incoming and s existing copies, this keeps the last r - s by record_no. Each existing copy offsets
    the trip's running total by -1 and each incoming copy adds 1, so rows with a positive running total are missing.
    This requires one shuffle and no join.
    """
    weighted_rows = incoming.select(
        "record_no", *VALUE_COLUMNS, lit(1).alias("surplus")
    ).unionByName(
        existing.select(*VALUE_COLUMNS, lit(-1).alias("surplus")),
        allowMissingColumns=True,
    )
    totals = running_totals_by_key(
        weighted_rows, VALUE_COLUMNS, "record_no", ["surplus"]
    )
    return totals.where(col("surplus_so_far") > 0).select("record_no", *VALUE_COLUMNS)
