"""Build an SCD Type 2 history of trips, so that earlier reports can be reproduced after corrections and withdrawals."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from cabstand.functions.clock import epoch_microseconds
from cabstand.operators.running import running_totals_by_key
from cabstand.operators.skew import Lookup
from cabstand.schema import TRIP_COLUMNS, VALUE_COLUMNS
from cabstand.sources.tables import save_table
from cabstand.workspace import staged


def trip_version_history(trips: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with each trip's versions, numbered from 1, and their validity intervals.

    `valid_from` is null for an original row and `amended_at` for an amendment. `valid_to` is the timestamp of the
    trip's next amendment, or null if there is none. Amendments with the same timestamp are deduplicated by keeping the
    highest amendment_id. A withdrawal closes a version without opening a new one. Heavily amended trips are numbered
    in blocks to avoid a single-task sort.
    """
    latest_change = max_by(struct("withdrawn", *VALUE_COLUMNS), "amendment_id").alias(
        "change"
    )
    deduplicated = feed.groupBy(
        col("trip_id").alias("id"), col("amended_at").alias("valid_from")
    ).agg(latest_change)
    first_changes = Lookup.of(
        feed.groupBy(col("trip_id").alias("id")).agg(
            F.min("amended_at").alias("valid_to")
        )
    )
    originals = first_changes.attach(
        trips.select(*TRIP_COLUMNS), ["id"], spread_by="id", how="left"
    )

    changes = deduplicated.select("id", "valid_from", "change.*").withColumns(
        {
            "moment": epoch_microseconds("valid_from"),
            "changes": lit(1),
            "versions": (~col("withdrawn")).cast("int"),
        }
    )
    version_offsets = originals.where("valid_to is not null").select(
        "id", lit(1).alias("versions")
    )
    with_offsets = changes.unionByName(version_offsets, allowMissingColumns=True)
    with staged(
        running_totals_by_key(with_offsets, ["id"], "moment", ["changes", "versions"])
    ) as numbered_changes:
        next_changes = numbered_changes.selectExpr(
            "id", "changes_so_far - 1 AS changes_so_far", "valid_from AS valid_to"
        )
        amended = numbered_changes.where(~col("withdrawn")).join(
            next_changes, ["id", "changes_so_far"], "left"
        )
        versions = amended.unionByName(
            originals.withColumn("versions_so_far", lit(1)), allowMissingColumns=True
        )
        version = col("versions_so_far").cast("int").alias("version")
        return save_table(
            versions.select("id", version, "valid_from", "valid_to", *VALUE_COLUMNS),
            table,
        )


def trips_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return a snapshot of the trips at the wall-clock time `as_of`, including amendments made at exactly that time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
    return history.where(
        has_started & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    ).select(*TRIP_COLUMNS)
