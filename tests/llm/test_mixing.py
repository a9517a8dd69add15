"""Test source targets against an iterative reference implementation, and copy counts against sampling rates."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cabstand.llm.mixing import (
    MixConfig,
    count_copies,
    round_robin_weights,
    mix_sources,
    named_weights,
)
from cabstand.llm.queries import TRAINING_MIX
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples


def reference_mix_targets(source_sizes: dict) -> dict:
    """Compute the training mix targets by capping sources and redistributing the excess until none remains."""
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


@pytest.mark.parametrize("plan", ["usual", "as_if_huge"])
def test_targets_match_reference_for_edge_case_rows(spark, request, plan):
    if plan != "usual":
        request.getfixturevalue(plan)
    rng = random.Random(1)
    sources = [
        None,
        "",
        "null",
        "Z",
        "a",
        "source 10",
        "source 2",
        "source 21",
        "é",
        "～",
        "🙂",
    ]
    rows = [
        (n, "word " * rng.randrange(3 ** (n % 7)), None, rng.choice(sources))
        for n in range(120)
    ]
    rows += [
        (None, "no id", None, "a"),
        (200, None, None, "silent"),
        (201, "", None, "a"),
        *rows[:9],
    ]
    rows += [(202, "long " * 100_000, None, "hot")]
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(words(text))

    result_df = count_copies(
        with_conflicting_columns(documents(spark, rows), "rate", "copies"), TRAINING_MIX
    )
    actual = collect_tuples(
        result_df.select("source", "source_size", "target", "rate", "copies")
    )
    assert len(actual) == len(rows)
    assert {source: size for source, size, *_ in actual} == dict(source_sizes)
    assert {source: target for source, _, target, *_ in actual} == pytest.approx(
        reference_mix_targets(source_sizes)
    )
    assert all(abs(copies - rate) < 1 and copies <= 2 for *_, rate, copies in actual)
    assert_columns_preserved(result_df)


def test_mix_matches_weights_and_is_deterministic(spark):
    source = lit(["books", "web", "web", "web", "code", "spam"])[col("id") % 6]
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), source.alias("source"), lit(10).alias("copies")
    )
    config = MixConfig(named_weights({"books": 5, "web": 3, "code": 2}), budget=0.9)
    mixed_df = mix_sources(docs, config, size=col("copies"))
    assert mixed_df.schema.names == docs.schema.names
    sampled_rows = collect_tuples(mixed_df)
    counts_by_source = Counter(source for _, source, _ in sampled_rows)
    assert counts_by_source == pytest.approx(
        {"books": 13_500, "web": 8100, "code": 5400}, 0.03
    )
    assert {
        (source, copies) for (_, source, _), copies in Counter(sampled_rows).items()
    } == {
        *(("books", copies) for copies in (2, 3)),
        *(("code", copies) for copies in (1, 2)),
        ("web", 1),
    }
    assert sorted(
        collect_tuples(mix_sources(docs.repartition(3), config, size=col("copies")))
    ) == sorted(sampled_rows)


def test_oversized_budget_samples_every_source_at_max_rate(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b", "en", None), (2, "c", "en", "web")])
    )
    mixed_df = mix_sources(
        docs, MixConfig(named_weights({None: 9}, otherwise=1), budget=10, max_rate=3)
    )
    assert Counter(collect_tuples(mixed_df.select("doc_id"))) == {(1,): 3, (2,): 3}
    assert_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(mix_sources(documents(spark, []), TRAINING_MIX)) == []


def test_rejects_invalid_mix_config():
    with pytest.raises(ValueError):
        MixConfig(round_robin_weights([1]), max_rate=0)
