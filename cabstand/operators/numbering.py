"""Assign consecutive trip ids in load order without a global sort.

A trip's id is the rank of its key. Keys are packed into 64-bit bitmap words, and only the words are sorted to compute
cumulative counts. Each trip is then joined to its word and ranked by subtracting the set bits above its own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    lit,
    raise_error,
    shiftright,
    when,
)

from cabstand.operators.running import integer_blocks, running_totals
from cabstand.operators.skew import choose_join_strategy
from cabstand.schema import TRIP_COLUMNS
from cabstand.workspace import materialize


def build_key_bitmaps(
    rows: DataFrame,
    key: str,
    condition: Column | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the key bitmap (`bits`) and count (`rows`) of the rows matching `condition` in a single scan.

    Returns one row per combination of `group_cols` and 64-key `word`.
    """
    condition = lit(True) if condition is None else condition
    bit_mask = when(
        condition, call_function("shiftleft", lit(1).cast("long"), _bit_offset(key))
    ).otherwise(0)
    grouped = rows.groupBy(*group_cols, _word_index(key).alias("word"))
    return grouped.agg(
        bit_or(bit_mask).alias("bits"), count_if(condition).alias("rows")
    )


def assign_trip_ids(
    trips: DataFrame,
    order_by: str = "record_no",
    after: int = 0,
    keep: Sequence[str] = (),
    bitmaps: DataFrame | None = None,
) -> DataFrame:
    """Assign ids starting at `after` + 1, ordered by the integer column `order_by`, which must be unique.

    Returns the seven table columns plus `keep`. Pass `bitmaps` from `build_key_bitmaps` to avoid an extra scan.

    Up to about 60 million trips, the bitmaps are small enough to count in a single window and broadcast, so the trips
    are not shuffled. Larger inputs use block-wise running totals and a shuffle join, which cannot be skewed.
    """
    if bitmaps is None:
        bitmaps = build_key_bitmaps(trips, order_by)
    else:
        bitmaps = bitmaps.groupBy("word").agg(
            bit_or("bits").alias("bits"), F.sum("rows").alias("rows")
        )
    has_unique_keys = bit_count("bits") == col("rows")
    validated_bits = when(has_unique_keys, col("bits")).otherwise(
        raise_error(f"null or repeated {order_by}")
    )
    words = materialize(bitmaps.withColumn("bits", validated_bits))
    strategy = choose_join_strategy(words)
    blocks = [] if strategy == "broadcast" else integer_blocks("word")
    cumulative_counts = running_totals(words, [], "word", ["rows"], blocks).select(
        "word", "bits", "rows_so_far"
    )

    bits_at_or_above = bit_count(
        call_function("shiftrightunsigned", col("bits"), _bit_offset(order_by))
    )
    joined = trips.withColumn("word", _word_index(order_by)).join(
        cumulative_counts.hint(strategy), "word"
    )
    return joined.withColumn(
        "id", col("rows_so_far") - bits_at_or_above + (after + 1)
    ).select(*TRIP_COLUMNS, *keep)


def assign_trip_ids_with_count(
    trips: DataFrame, order_by: str = "record_no", after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of `assign_trip_ids` and the trip count, sharing one scan between them."""
    bitmaps = materialize(build_key_bitmaps(trips, order_by))
    return (
        assign_trip_ids(trips, order_by, after, bitmaps=bitmaps),
        bitmaps.agg(F.sum("rows")).first()[0] or 0,
    )


def _word_index(key: str) -> Column:
    return shiftright(col(key).cast("long"), 6)


def _bit_offset(key: str) -> Column:
    return col(key).cast("long").bitwiseAND(63).cast("int")
