"""The trips table: seven typed columns, partitioned by pickup date and modified only through audited writes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructField, StructType

from cabstand.schema import TRIP_COLUMNS, TRIPS_SCHEMA
from cabstand.sources.tables import Table, create_table, find_table

log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when the number of rows written differs from the expected count."""


@dataclass(frozen=True)
class LoadCounts:
    """The expected row count of a load and the actual row count of its output files."""

    rows_ready: int
    rows_loaded: int

    def check(self) -> None:
        """Raise `RowCountError` if the counts differ, indicating lost or duplicated rows."""
        if self.rows_loaded != self.rows_ready:
            raise RowCountError(
                f"{self.rows_ready:,} rows were ready but {self.rows_loaded:,} were written"
            )


def create_trips_table(
    spark: SparkSession,
    table: str,
    lineage: Sequence[StructField] = (),
    name: str | None = None,
) -> Table:
    """Create the trips table if it does not exist, with any `lineage` columns after the seven standard columns."""
    return create_table(
        spark, table, StructType([*TRIPS_SCHEMA, *lineage]), by_pickup=True, name=name
    )


def scan_trips(spark: SparkSession, table: str) -> DataFrame:
    """Read a trips table with its partition column for reporting, falling back to a Parquet path or catalog table."""
    snapshot = find_table(spark, table)
    if snapshot:
        return snapshot.read()
    return spark.read.parquet(table) if "/" in table else spark.table(table)


def last_id(table: Table) -> int:
    """Return the id high-water mark since the last full refresh, or 0. Deleted ids are not reused."""
    return table.notes.get("last_id", 0)


def reset_table(table: Table) -> Table:
    """Return a copy with the same definition but no rows, id counter or load history."""
    return replace(table.emptied(), notes={})


def stage_trips(
    table: Table, trips: DataFrame, rows_ready: int, arranged: bool = False
) -> Table:
    """Return an unpublished snapshot with `trips` appended. Raise unless the staged files contain `rows_ready` rows.

    The trips must already have ids. Lineage columns in the table schema but missing from `trips` are set to null.
    """
    missing_lineage = set(table.schema.names) - {*TRIP_COLUMNS, *trips.columns}
    staged_write = table.draft(
        trips.withColumns(dict.fromkeys(missing_lineage, lit(None))), arranged
    )
    rows_loaded, max_id = staged_write.read().agg(count("*"), F.max("id")).first()
    LoadCounts(rows_ready, rows_loaded).check()
    if max_id is not None:
        table = table.noting(last_id=max(max_id, table.notes.get("last_id", max_id)))
    return table.including(staged_write)


def add_trips(table: Table, trips: DataFrame, rows_ready: int) -> LoadCounts:
    """Append `trips`, publishing only after `stage_trips` verifies that `rows_ready` rows were written."""
    stage_trips(table, trips, rows_ready).publish()
    counts = LoadCounts(rows_ready, rows_ready)
    log.info("%s: %s", table.location, counts)
    return counts


def replace_trips(
    trips: DataFrame, table: str, rows_ready: int | None = None, **notes: Any
) -> LoadCounts:
    """Create or overwrite the table with `trips`, which must already have ids. On failure, existing rows are kept."""
    target = reset_table(create_trips_table(trips.sparkSession, table)).noting(**notes)
    return add_trips(target, trips, trips.count() if rows_ready is None else rows_ready)
