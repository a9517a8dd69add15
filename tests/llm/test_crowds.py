"""Test that large groups get consecutive row numbers while window partitions stay small."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from cabstand.llm import crowds
from cabstand.llm.crowds import add_row_number_by_range
from tests.support import assert_same_rows, collect_tuples


def test_row_numbers_match_per_group_sort_order(spark):
    df = spark.range(900).selectExpr(
        "nullif(least(id % 5, 2), 2) AS key", "id % 7 AS value"
    )
    expected, counts_by_key = [], Counter()
    for key, value in sorted(collect_tuples(df), key=lambda row: row[1]):
        expected.append((key, value, counts_by_key[key]))
        counts_by_key[key] += 1
    assert_same_rows(add_row_number_by_range(df, ["key"], "value", "place"), expected)


def test_identical_rows_in_one_partition_are_split_into_balanced_blocks(
    spark, monkeypatch
):
    block_sizes = []
    original_running_totals = crowds.running_totals

    def record_block_sizes(df, keys, order, weights, blocks):
        block_sizes.extend(
            size for _, size in collect_tuples(df.groupBy(*blocks).count())
        )
        return original_running_totals(df, keys, order, weights, blocks)

    monkeypatch.setattr(crowds, "running_totals", record_block_sizes)
    df = spark.range(40_000, numPartitions=1).selectExpr("1 AS key", "2 AS value")
    numbered_df = add_row_number_by_range(df, ["key"], "value", "place")
    assert collect_tuples(
        numbered_df.agg(count_distinct("place"), F.min("place"), F.max("place"))
    ) == [(40_000, 0, 39_999)]
    assert max(block_sizes) < 15_000


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            add_row_number_by_range(
                spark.range(0).withColumn("key", lit(1)), ["key"], "id", "place"
            )
        )
        == []
    )
