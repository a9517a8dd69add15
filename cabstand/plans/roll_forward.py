"""Incremental update of the trips table, reconciled and then published atomically."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cabstand.functions import totals
from cabstand.functions.clock import trip_date
from cabstand.operators.skew import choose_join_strategy
from cabstand.plans.amendments import get_latest_amendments, with_amendments
from cabstand.plans.cube import refresh_cube
from cabstand.plans.incremental_loads import (
    mark_loaded_through,
    get_pending_months,
    stage_months,
)
from cabstand.plans.quarantine import find_incomplete_trips
from cabstand.sources.tables import create_table
from cabstand.sources.trips_table import RowCountError, create_trips_table, last_id
from cabstand.workspace import materialize, staged

_MOVEMENTS = (
    "opening_trips",
    "amended_out",
    "amended_in",
    "appended_trips",
    "closing_trips",
)
_REVENUES = ("opening_revenue", "closing_revenue")


def roll_forward_trips(
    feed: DataFrame,
    raw: DataFrame,
    table: str,
    quarantine: str,
    loaded_through: dt.date | None = None,
) -> DataFrame:
    """Merge amendments, append pending delivery months, refresh the cube, and reconcile trip counts by date.

    Appended trips get ids greater than all stored and amended ids. Incomplete rows are written to the `quarantine`
    table with their rejection reasons. Returns one row per pickup date with the opening trip count, the removed,
    inserted and appended counts, the closing count from the stored cube, and the opening and closing revenue.
    If any date fails reconciliation, nothing is published.

    The trips table is updated atomically as the last step, so rerunning after a failure never loses or duplicates rows.
    """
    opening = mark_loaded_through(
        create_trips_table(feed.sparkSession, table), loaded_through
    )
    months = get_pending_months(raw, opening)
    with staged(get_latest_amendments(feed)) as latest_amendments:
        merged, _ = with_amendments(opening, latest_amendments)
        merged = merged.noting(
            last_id=max(
                last_id(merged), latest_amendments.agg(F.max("id")).first()[0] or 0
            )
        )
        closing, _ = stage_months(merged, raw, months)

        ids = latest_amendments.select("id")
        removed_trips = (
            opening.apart_from(merged.folders)
            .read()
            .join(ids.hint(choose_join_strategy(ids)), "id", "left_semi")
        )
        reconciliation = _reconcile(
            _balance_entries(refresh_cube(opening), "opening"),
            _movement_entries(removed_trips, "amended_out"),
            _movement_entries(latest_amendments.where(~col("withdrawn")), "amended_in"),
            _movement_entries(
                closing.apart_from(merged.folders).read(), "appended_trips"
            ),
            _balance_entries(refresh_cube(closing), "closing"),
        )
    _quarantine_incomplete_rows(raw, months, quarantine)
    closing.publish()
    return reconciliation.where(col("trip_date").isNotNull())


def _balance_entries(cube: DataFrame, prefix: str) -> DataFrame:
    daily_totals = cube.groupBy("trip_date").agg(
        *totals.merge_partial_aggregates(["total_amount"])
    )
    balances = daily_totals.select("trip_date", "total_trips", totals.revenue())
    return balances.toDF("trip_date", f"{prefix}_trips", f"{prefix}_revenue")


def _movement_entries(trips: DataFrame, name: str) -> DataFrame:
    return trips.select(trip_date(trips).alias("trip_date"), lit(1).alias(name))


def _reconcile(*entries: DataFrame) -> DataFrame:
    all_entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entries
    )
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in (*_MOVEMENTS, *_REVENUES)
    )
    reconciliation = materialize(all_entries.groupBy("trip_date").agg(*sums))
    mismatch = reconciliation.where(
        "closing_trips != opening_trips - amended_out + amended_in + appended_trips"
    ).first()
    if mismatch:
        raise RowCountError(f"the trips of a date do not reconcile: {mismatch}")
    return reconciliation


def _quarantine_incomplete_rows(
    raw: DataFrame, months: list[dt.date], quarantine: str
) -> None:
    """Append incomplete rows from `months` to the quarantine table, skipping months it has already recorded."""
    incomplete = find_incomplete_trips(raw)
    quarantine_table = create_table(raw.sparkSession, quarantine, incomplete.schema)
    recorded_months = quarantine_table.notes.get("months", [])
    if new_months := [
        month for month in months if month.isoformat() not in recorded_months
    ]:
        draft = quarantine_table.draft(
            incomplete.where(col("file_month").isin(new_months))
        )
        quarantine_table.noting(
            months=[*recorded_months, *map(dt.date.isoformat, new_months)]
        ).publish(draft)
