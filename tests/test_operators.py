"""Tests for the skew-safe operators against plain Python reference results."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from cabstand.operators import skew
from cabstand.operators.cleaning import MissingColumnsError, clean_trips
from cabstand.operators.date_ranges import (
    RANGE_KEYS,
    summarise_ranges,
    explode_covering_periods,
    with_range_key,
)
from cabstand.operators.numbering import assign_trip_ids
from cabstand.operators.ordering import take_ordered
from cabstand.operators.quantiles import count_values, quantile, rank_values
from cabstand.operators.running import real_blocks, running_totals_by_key
from tests.support import (
    INF,
    assert_same_rows,
    executed_plan,
    make_dataframe,
    raw,
    collect_tuples,
)


def columns(spark, **data):
    return spark.createDataFrame(pa.table(data))


def test_clean_trips_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="tpep_dropoff_datetime, fare_amount"):
        clean_trips(
            make_dataframe(spark, "raw_trips", [raw(1)]).drop(
                "fare_amount", "tpep_dropoff_datetime"
            )
        )


@pytest.mark.parametrize(("partitions", "broadcast_bytes"), [(1, 1 << 20), (7, 0)])
def test_trip_ids_follow_record_no_order_across_64_bit_range(
    spark, monkeypatch, partitions, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    record_numbers = {
        -(2**63),
        2**63 - 1,
        *range(16_380, 16_390),
        *range(2**38 - 3, 2**38 + 3),
        *range(-3, 3),
    }
    record_numbers |= {rng.randrange(-(2**63), 2**63) for _ in range(100)}
    trips = clean_trips(
        make_dataframe(spark, "raw_trips", map(raw, record_numbers)), keep=["record_no"]
    ).repartition(partitions)
    actual = assign_trip_ids(trips, after=2**40, keep=["record_no"]).select(
        "id", "record_no"
    )
    assert_same_rows(actual, list(enumerate(sorted(record_numbers), start=2**40 + 1)))


@pytest.mark.parametrize("numbers", [(1, 2, 2), (1, None)])
def test_assign_trip_ids_rejects_null_or_duplicate_record_no(spark, numbers):
    with pytest.raises(Exception, match="null or repeated record_no"):
        assign_trip_ids(
            clean_trips(
                make_dataframe(spark, "raw_trips", map(raw, numbers)),
                keep=["record_no"],
            )
        )


def test_running_totals_start_from_opening_balances_for_hot_and_regular_keys(
    spark, as_if_huge
):
    rng = random.Random(2)
    keys = [rng.choice(["hot", None, f"rare {n // 2}"]) for n in range(300)]
    positions = [None if n % 5 == 0 else (n - 150) ** 7 for n in range(300)]
    weights = [rng.randint(-3, 3) for _ in keys]
    actual = running_totals_by_key(
        columns(spark, key=keys, place=positions, w=weights), ["key"], "place", ["w"]
    )

    rows = list(zip(keys, positions, weights))
    expected = []
    for key, position, _ in rows:
        group = [(p, w) for k, p, w in rows if k == key]
        if position is not None:
            expected.append(
                (
                    position,
                    sum(w for p, w in group if p is None or p <= position),
                    sum(w for _, w in group),
                )
            )
    assert_same_rows(actual.select("place", "w_so_far", "w_in_all"), expected)


def test_running_totals_split_hot_key_across_partitions(spark):
    key = when(col("id") % 3 > 0, col("id") / 7)
    df = spark.range(900_000).select("id", key.alias("key"), lit(1).alias("w"))
    totals = running_totals_by_key(df, ["key"], "id", ["w"]).withColumn(
        "task", spark_partition_id()
    )
    is_hot = col("key").isNull()
    is_mismatch = col("w_so_far") != when(is_hot, col("id") / 3 + 1).otherwise(1)
    partition_counts = collect_tuples(
        totals.groupBy("task").agg(count_if(is_hot), count_if(is_mismatch))
    )
    assert sum(hot_count for _, hot_count, _ in partition_counts) == 300_000
    assert max(hot_count for _, hot_count, _ in partition_counts) < 150_000
    assert not any(mismatch_count for _, _, mismatch_count in partition_counts)


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert skew.detect_hot_keys(spark.range(200_000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_huge, how):
    df = columns(
        spark, key=[0] * 40 + [1] * 9 + [2, 3, None, None, None], row=range(54)
    )
    lookup = columns(spark, key=[0, 0, 2, 4, None], label=list("abcde"))
    joined = skew.lookup_join(df, lookup, ["key"], spread_by="row", how=how)
    assert_same_rows(joined, df.join(lookup, "key", how))
    plan = executed_plan(joined)
    assert "_salt" in plan
    assert "Broadcast" not in plan


def test_string_length_counts_toward_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    assert (
        skew.choose_join_strategy(columns(spark, text=["short", None])) == "broadcast"
    )
    assert skew.choose_join_strategy(columns(spark, text=["long" * 300])) == "merge"


def test_quantiles_match_numpy_across_signs_and_magnitudes(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(size=400) * 10.0 ** rng.integers(-300, 300, 400),
        "tied": [-0.0, 0.0, *rng.integers(-2, 3, 301)],
        "narrow": 1 + rng.random(200) * 1e-9,
        "single": [5e-324],
    }
    df = columns(
        spark,
        name=[name for name, values in groups.items() for _ in values],
        x=np.concatenate(list(groups.values())),
    )
    probabilities = (0, 0.25, 0.5, 0.9, 1)
    actual = (
        rank_values(count_values(df, ["name"], "x"), ["name"])
        .groupBy("name")
        .agg(*map(quantile, probabilities))
    )
    assert_same_rows(
        actual,
        [
            (name, *np.quantile(values, probabilities))
            for name, values in groups.items()
        ],
        1e-13,
    )


def test_dense_doubles_are_ranked_in_many_small_blocks(spark):
    df = spark.range(20_000).select(
        "id", (1 + col("id") * 1e-11).alias("value"), lit(1).alias("rows")
    )
    assert df.groupBy(*real_blocks("value")).count().agg(F.max("count")).first()[0] < 20
    ranked = rank_values(df, []).select("id", "rows_so_far", "rows_in_all")
    assert_same_rows(ranked, [(n, n + 1, 20_000) for n in range(20_000)])


def test_exact_median_is_unaffected_by_adjacent_infinity(spark):
    ranked = rank_values(count_values(columns(spark, x=[-INF, 2.0, INF]), [], "x"), [])
    assert collect_tuples(ranked.agg(quantile(0.5), quantile(0.75))) == [(2.0, INF)]


@pytest.mark.parametrize("limit", [1, 25, 1000])
def test_take_ordered_bounded_search_matches_sort_and_limit(spark, as_if_huge, limit):
    ids = [n**5 for n in range(-20, 20)] + list(range(10**12, 10**12 + 50))
    random.Random(4).shuffle(ids)
    assert collect_tuples(take_ordered(columns(spark, id=ids), ["id"], limit)) == [
        (n,) for n in sorted(ids)[:limit]
    ]


def test_periods_cover_date_ranges_without_gaps_or_overlaps(spark):
    days = [dt.date(1969, 12, 20) + dt.timedelta(n) for n in range(36)]
    endpoints = [dt.date.min, *days, dt.date.max, None]
    pairs = [(start, end) for start in endpoints for end in endpoints]
    ranges = with_range_key(
        columns(spark, start_date=[a for a, _ in pairs], end_date=[b for _, b in pairs])
    )
    daily = columns(spark, trip_date=days, bit=[1 << n for n in range(len(days))])

    sums = summarise_ranges(
        daily, ranges, lambda df, keys: df.groupBy(*keys).agg(F.sum("bit").alias("bit"))
    )
    expected = [
        (
            a,
            b,
            sum(
                1 << n
                for n, date in enumerate(days)
                if None in (a, b) or a <= date <= b
            )
            or None,
        )
        for a, b in pairs
    ]
    assert_same_rows(
        ranges.join(sums, list(RANGE_KEYS), "left").drop(*RANGE_KEYS), expected
    )
    assert (
        max(
            Counter(
                collect_tuples(
                    explode_covering_periods(ranges).select("start_date", "end_date")
                )
            ).values()
        )
        <= 44
    )
