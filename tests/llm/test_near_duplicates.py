"""Test MinHash signatures against exact weighted Jaccard similarity, and clusters against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import near_duplicates
from cabstand.llm.components import Components
from cabstand.llm.dart_minhash import WeightedSets, shingle_counts, compute_signatures
from cabstand.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

# Many narrow LSH bands put all texts with substantial overlap in a shared bucket, even if they are not near-duplicates.
HIGH_COLLISION_CONFIG = SimilarityConfig(bands=24, band_size=1)


def roots(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def brute_force_clusters(texts):
    multisets = [Counter(shingles(text)) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, multiset in enumerate(multisets):
        for shingle in multiset:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, doc_ids in inverted_index.items():
        overlaps.update(
            {
                (a, b): min(multisets[a][shingle], multisets[b][shingle])
                for a, b in combinations(doc_ids, 2)
            }
        )
    sizes = [multiset.total() for multiset in multisets]
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap)
    ]
    return roots(len(multisets), edges)


def test_shingles_are_counted_per_text():
    texts = [
        "",
        " \n",
        "a",
        "A  b c d e",
        "a b c d e f",
        "so " * 9,
        generate_text(1, 300) * 2,
    ]
    sets = shingle_counts(pa.array(texts), 5)
    for text, (start, end), hashes in zip(
        texts, pairwise(sets.offsets), sets.unit_hashes().to_pylist()
    ):
        assert sorted(sets.weights[start:end]) == sorted(
            Counter(shingles(text)).values()
        )
        assert len(set(hashes)) == len(shingles(text))


@pytest.mark.parametrize(("size", "scale"), [(1, 1), (5, 0.01), (40, 3), (3000, 1)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    sets = WeightedSets(
        np.tile(np.arange(size, dtype=np.uint64), 2),
        weights.ravel(),
        np.array([0, size, 2 * size]),
    )
    first, second = compute_signatures(sets, 4096)
    assert len(set(first)) == 4096
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 3), generate_text(2, 5000), generate_text(3, 40)]
    batched = compute_signatures(shingle_counts(pa.array(texts), 5), 64)
    assert np.array_equal(
        batched,
        [
            compute_signatures(shingle_counts(pa.array([text]), 5), 64)[0]
            for text in texts
        ],
    )


def test_connected_components_merge_incrementally(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(40, 70), 30)),
        *((99, n) for n in range(80, 99)),
    ]
    new_edges = [(69, 39), (75, 76), (0, 1), (5, 5)]
    components = Components()
    for batch in (edges, new_edges):
        components = components.joined(
            spark.createDataFrame(pa.table(list(zip(*batch)), ["a", "b"]))
        )
    nodes = spark.range(100).selectExpr("id", "id AS group")
    assert_same_rows(
        components.resolve(nodes, "group", "id"),
        list(enumerate(roots(100, edges + new_edges))),
    )


@pytest.mark.parametrize(
    "nearness",
    [SimilarityConfig(), HIGH_COLLISION_CONFIG],
    ids=["usual bands", "crowded buckets"],
)
def test_clusters_match_brute_force(spark, nearness):
    unique_words = [f"w{n}" for n in range(200)]
    passage = generate_text(1, 120)
    texts = [" ".join(unique_words[:length]) for length in (44, 54)] + [
        " ".join(unique_words[100:end]) for end in (143, 153)
    ]
    texts += [
        replace_random_words(generate_text(2, 200), seed, 1 + seed % 7)
        for seed in range(40)
    ]
    texts += [f"{passage} {generate_text(100 + n, 8 + 2 * n)}" for n in range(30)]
    texts += [
        " ".join(generate_text(3, 900).split()[start : start + 100])
        for start in range(0, 300, 9)
        if start % 63
    ]
    texts += [
        f"{generate_text(4, 150)} {generate_text(10 + a, 40)} {generate_text(20 + b, 10 + 3 * b)}"
        for a in range(4)
        for b in range(5)
    ]
    texts += [
        "so " * 50,
        "so " * 58,
        "so " * 200,
        generate_text(5, 80),
        generate_text(5, 80).upper(),
        generate_text(6, 80),
    ]
    random.Random(2).shuffle(texts)
    expected = brute_force_clusters(texts)
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)), nearness)
    assert_same_rows(
        result_df,
        [
            (n, cluster_id, expected.count(cluster_id))
            for n, cluster_id in enumerate(expected)
        ],
    )


def test_comparisons_are_bounded_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    passage = generate_text(1, 200)
    texts = [
        replace_random_words(f"{passage} {generate_text(2 + n % 2, 60)}", n, 1)
        for n in range(600)
    ]
    texts += [f"{passage} {generate_text(n, 45)}" for n in range(600, 1200)]
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_same_rows(
        result_df.select("doc_id", "class_id"),
        [(n, n % 2 if n < 600 else n) for n in range(1200)],
    )
    assert sum(pair_counts) < 25 * len(texts)


@pytest.mark.parametrize("plan", ["usual", "as_if_huge"])
def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark, request, plan):
    if plan != "usual":
        request.getfixturevalue(plan)
    long_text = generate_text(1, 200_000)
    expected = [
        (1, None),
        (2, long_text),
        (3, long_text[:600_000]),
        (4, "twice"),
        (4, "same id"),
        (None, "no id"),
        (9, "late id"),
    ]
    duplicates = [
        (5, ""),
        (6, " "),
        (7, replace_random_words(long_text, 1, 500)),
        (4, "twice"),
        (None, "no id"),
        (None, "LATE id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, None) for row in duplicates + expected]),
        "class_id",
        "leads",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_columns_preserved(deduplicated_df)


def test_rows_with_null_or_duplicate_ids_are_clustered_by_text(spark):
    docs = documents(
        spark, [(None, "a"), (3, "a"), (None, "b"), (None, "b"), (7, "a"), (7, "c")]
    )
    expected = [
        (None, 3, 3),
        (3, 3, 3),
        (None, None, 2),
        (None, None, 2),
        (7, 3, 3),
        (7, 7, 1),
    ]
    assert_same_rows(cluster_near_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(cluster_near_duplicates(documents(spark, []))) == []
