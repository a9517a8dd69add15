"""Record matching for trips: deduplication, full-refresh diffs, and pairing refunds with charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, signum, when

from cabstand.functions.clock import pickup_date
from cabstand.operators.cleaning import clean_trips, is_complete
from cabstand.operators.running import running_totals_by_key
from cabstand.schema import VALUE_COLUMNS

_REFUND_MATCH_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "total_amount",
)


def dedupe_trips(raw: DataFrame) -> DataFrame:
    """Deduplicate cleaned trips, returning each with its lowest `record_no` and its occurrence count as `copies`."""
    grouped = clean_trips(raw, keep=["record_no"]).groupBy(*VALUE_COLUMNS)
    deduplicated = grouped.agg(
        F.min("record_no").alias("record_no"), count("*").alias("copies")
    )
    return deduplicated.select("record_no", *VALUE_COLUMNS, "copies")


def reload_diff(trips: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the rows that a full refresh from `raw` would keep, remove and add per pickup date, ignoring ids."""
    existing = trips.select(*VALUE_COLUMNS, lit(True).alias("is_old"))
    incoming = clean_trips(raw).withColumn("is_old", lit(False))
    counts_per_trip = (
        existing.unionByName(incoming)
        .groupBy(*VALUE_COLUMNS)
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    unchanged = F.sum(least("old", "new"))
    return counts_per_trip.groupBy(pickup_date().alias("trip_date")).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        unchanged.alias("unchanged_rows"),
        (F.sum("old") - unchanged).alias("removed_rows"),
        (F.sum("new") - unchanged).alias("added_rows"),
    )


def refund_pairs(trips: DataFrame) -> DataFrame:
    """Pair each refund with the charge it reverses; `charge_id` is null for unmatched refunds.

    A refund matches a charge with the same timestamps and distance and the negated fare and total. Within each match
    key, the k-th refund by id is paired with the k-th charge by id, which avoids a many-to-many join.
    """
    total = col("total_amount")
    has_match_key = is_complete(trips, _REFUND_MATCH_COLUMNS)
    transactions = trips.where((total < 0) | (has_match_key & (total > 0))).select(
        "id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        (col("fare_amount") * signum(total)).alias("fare_amount"),
        F.abs(total).alias("total_amount"),
        (total < 0).cast("int").alias("refunds"),
        (total > 0).cast("int").alias("charges"),
    )
    is_refund = col("refunds") == 1
    match_rank = when(is_refund, col("refunds_so_far")).otherwise(col("charges_so_far"))
    ranked = running_totals_by_key(
        transactions, _REFUND_MATCH_COLUMNS, "id", ["refunds", "charges"]
    ).withColumn("turn", match_rank)
    pairs = (
        ranked.where(col("turn") <= col("refunds_in_all"))
        .groupBy(*_REFUND_MATCH_COLUMNS, "turn")
        .agg(
            F.max(when(is_refund, col("id"))).alias("refund_id"),
            F.max(when(~is_refund, col("id"))).alias("charge_id"),
        )
    )
    return pairs.select("refund_id", "charge_id", (-total).alias("refund_amount"))
