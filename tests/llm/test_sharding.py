"""Test weighted shard assignment, minimal data movement on rebalancing, and contiguous slot numbering."""

from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, length, lit, spark_partition_id

from cabstand.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    assert_columns_preserved,
    assert_jvm_only_plan,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, collect_tuples

NUM_KEYS = 20_000
WEIGHTED_SHARDS = [
    Shard(number, f"region {number // 6}", f"rack {number // 2}", 1 + number % 5)
    for number in range(18)
]


def get_shard_assignments(spark, *layouts):
    return collect_tuples(
        spark.range(NUM_KEYS).select(
            *(shard_for_key(col("id"), layout) for layout in layouts)
        )
    )


def assert_follows_weights(shards, layout):
    weights = {shard.number: shard.weight for shard in layout if not shard.vacant}
    counts = Counter(shards)
    assert counts.keys() == weights.keys()
    for number, weight in weights.items():
        expected = NUM_KEYS * weight / sum(weights.values())
        assert abs(counts[number] - expected) < 4.5 * expected**0.5


def assert_contiguous_slots(df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("count", [1, 5, 13, 39, 40, 46])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, count):
    assignments = get_shard_assignments(
        spark, build_uniform_layout(count), build_uniform_layout(count + 1)
    )
    assert {after for before, after in assignments if before != after} == {count}
    assert_follows_weights(
        [after for _, after in assignments], build_uniform_layout(count + 1)
    )


def test_reweighting_moves_rows_only_to_subtrees_with_increased_weight(spark):
    reweighted = [
        replace(shard, weight=9.0) if shard.number == 7 else shard
        for shard in WEIGHTED_SHARDS
    ]
    assignments = get_shard_assignments(spark, WEIGHTED_SHARDS, reweighted)
    assert_follows_weights([before for before, _ in assignments], WEIGHTED_SHARDS)
    assert_follows_weights([after for _, after in assignments], reweighted)
    for before, after in set(assignments):
        diff_depths = [
            depth
            for depth in (1, 2, 3)
            if WEIGHTED_SHARDS[before].path[:depth]
            != WEIGHTED_SHARDS[after].path[:depth]
        ]
        assert (
            not diff_depths
            or WEIGHTED_SHARDS[after].path[: diff_depths[0]]
            == WEIGHTED_SHARDS[7].path[: diff_depths[0]]
        )


def test_draining_shards_redistributes_only_their_rows_by_weight(spark):
    drained = [
        replace(shard, vacant=shard.number in (2, 3, 4, 9) or shard.number >= 12)
        for shard in WEIGHTED_SHARDS
    ]
    assignments = get_shard_assignments(spark, WEIGHTED_SHARDS, drained, drained[::-1])
    assert all(
        before == after or drained[before].vacant for before, after, _ in assignments
    )
    assert all(after == after_reversed for _, after, after_reversed in assignments)
    assert_follows_weights([after for _, after, _ in assignments], drained)


def test_slot_assignment_is_complete_and_deterministic_on_edge_cases(spark):
    ids = [
        None,
        None,
        -(2**63),
        2**63 - 1,
        7,
        7,
        7,
        *range(16_380, 16_390),
        *range(2**38 - 5, 2**38 + 5),
    ]
    rows = [
        (doc_id, [None, "", "long " * 50_000][index % 3], None, None)
        for index, doc_id in enumerate(ids)
    ]
    docs = with_conflicting_columns(documents(spark, rows + rows[:5]), "shard", "slot")
    sharded_df = assign_shards(docs, build_uniform_layout(3))
    assert sharded_df.columns == docs.columns
    assert_contiguous_slots(sharded_df)
    assert_columns_preserved(sharded_df)
    original_counts, repartitioned_counts = (
        Counter(
            collect_tuples(result_df.select("doc_id", length("text"), "shard", "slot"))
        )
        for result_df in (
            sharded_df,
            assign_shards(docs.repartition(5), build_uniform_layout(3)),
        )
    )
    assert original_counts == repartitioned_counts
    assert original_counts.total() == len(rows) + 5


def test_hot_key_gets_ordered_slots_without_single_partition_shuffle(spark):
    skewed_df = spark.range(150_000).select(
        col("id").alias("doc_id"), lit("web").alias("source")
    )
    sharded_df = assign_shards(skewed_df, build_uniform_layout(2), key="source")
    mismatches_df = sharded_df.groupBy(spark_partition_id()).agg(
        count_if(col("slot") != col("doc_id"))
    )
    assert not any(count for _, count in collect_tuples(mismatches_df))
    plan = executed_plan(sharded_df.limit(1))
    assert "SinglePartition" not in plan
    assert_jvm_only_plan(plan)


def test_skewed_ids_get_same_slots_with_range_based_numbering(spark, request):
    rows = (
        [(None, f"text {n % 7}") for n in range(60)]
        + [(5, "again")] * 40
        + [(n << 13, "") for n in range(30)]
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "_serial", "_range", "_rows"
    )
    expected = collect_tuples(
        assign_shards(docs, build_uniform_layout(3)).select(
            "doc_id", "text", "shard", "slot"
        )
    )
    request.getfixturevalue("as_if_huge")
    sharded_df = assign_shards(docs, build_uniform_layout(3))
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows(sharded_df.select("doc_id", "text", "shard", "slot"), expected)
    assert_columns_preserved(sharded_df)


def test_shards_are_written_as_part_files_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(n, "text") for n in range(50)]), build_uniform_layout(2)
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted(tmp_path.glob("shards/shard=0/part=*/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(sharded_df.where("shard = 0").count()))
    assert len(files) == -(-len(slots) // 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(assign_shards(documents(spark, []), build_uniform_layout(4)))
        == []
    )


@pytest.mark.parametrize(
    "layout", [[], [WEIGHTED_SHARDS[0]] * 2, [replace(WEIGHTED_SHARDS[0], weight=0)]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)
