"""Test MinHash fingerprints against a per-bin reference, and their estimates against exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from cabstand.llm.columns import shingle_hashes, split_words
from cabstand.llm.fingerprints import OnePermutationMinHash, add_fingerprints, as_hex
from tests.llm.support import (
    assert_columns_preserved,
    assert_jvm_only_plan,
    documents,
    replace_random_words,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_tuples


def jaccard(first, second):
    first = set(shingles(first))
    second = set(shingles(second))
    return len(first & second) / len(first | second)


def reference_xxhash64(long_value, int_value):
    """Reproduce Spark's xxhash64 of a long and an int."""
    return xxhash.xxh64_intdigest(
        np.int32(int_value).tobytes(),
        xxhash.xxh64_intdigest(np.int64(long_value).tobytes(), 42),
    )


def test_nonempty_bins_store_min_hash_and_empty_bins_are_densified_uniformly(spark):
    minhash = OnePermutationMinHash(bins=256, bits=32)
    docs = documents(
        spark,
        [
            (length, generate_text(length, length).lower())
            for length in (0, 3, 8, 60, 5000)
        ],
    )
    for hashes, packed in collect_tuples(
        docs.select(shingle_hashes(split_words("text"), 5), minhash.fingerprint("text"))
    ):
        bin_mins = {
            (value >> 56) + 128: value for value in sorted(hashes, reverse=True)
        }
        source_bins = []
        for i, stored_hash in enumerate(np.array(packed, "<i8").view("<u4")):
            candidates = (
                {bin_mins[i]: i}
                if i in bin_mins
                else {reference_xxhash64(bin_mins[j], i): j for j in bin_mins}
            )
            source_bins += [
                source_bin
                for value, source_bin in candidates.items()
                if value & 0xFFFFFFFF == stored_hash
            ]
        assert len(source_bins) == 256
        assert (
            max(map(source_bins.count, source_bins))
            <= 256 / len(bin_mins) + 5 * (256 / len(bin_mins)) ** 0.5
        )


@pytest.mark.parametrize(("bins", "bits"), [(128, 8), (256, 1), (256, 2)])
@pytest.mark.parametrize("length", [14, 400])
def test_jaccard_estimate_is_unbiased(spark, bins, bits, length):
    minhash = OnePermutationMinHash(bins, bits)
    texts = [generate_text(seed, length) for seed in range(150)]
    edited_texts = [
        replace_random_words(text, seed, 1 + seed % (length // 14))
        for seed, text in enumerate(texts)
    ]
    pairs_df = spark.createDataFrame(pa.table({"one": texts, "other": edited_texts}))
    estimates = np.ravel(
        collect_tuples(
            pairs_df.select(
                minhash.likeness(
                    minhash.fingerprint("one"), minhash.fingerprint("other")
                )
            )
        )
    )
    errors = estimates - list(map(jaccard, texts, edited_texts))
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.075


def test_similarity_of_identical_unrelated_and_null_fingerprints(spark):
    minhash = OnePermutationMinHash()
    base, unrelated = (
        minhash.fingerprint(lit(generate_text(seed, 300))) for seed in (1, 2)
    )
    similarities = (
        minhash.likeness(base, other)
        for other in (base, unrelated, lit(None).cast("array<long>"))
    )
    assert collect_tuples(spark.range(1).select(*similarities)) == [
        (1.0, pytest.approx(0, abs=0.03), None)
    ]


def test_edge_case_texts_share_fingerprints_only_when_normalized_words_match(spark):
    long_text = generate_text(1, 100_000)
    groups = [
        [None, "", " \n"],
        ["One two", "one\ttwo ", "One two"],
        ["two one"],
        [long_text],
        [long_text + generate_text(2, 20_000)],
    ]
    rows = [(None, text, None, None) for group in groups for text in group]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    result_df = add_fingerprints(docs)
    fingerprint_by_text = dict(
        collect_tuples(result_df.select("text", as_hex(col("fingerprint"))))
    )
    assert [len({fingerprint_by_text[text] for text in group}) for group in groups] == [
        1
    ] * len(groups)
    assert [len(hex_digits) for hex_digits in set(fingerprint_by_text.values())] == [
        256
    ] * len(groups)
    assert_columns_preserved(result_df.drop("fingerprint"))


def test_fingerprint_plan_has_no_shuffle_or_python_udfs(spark):
    plan = executed_plan(
        add_fingerprints(spark.range(3).select(col("id").cast("string").alias("text")))
    )
    assert "Exchange" not in plan
    assert_jvm_only_plan(plan)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(add_fingerprints(documents(spark, []))) == []


@pytest.mark.parametrize(
    "settings",
    [{"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 4}, {"shingle_words": 0}],
)
def test_rejects_invalid_minhash_settings(settings):
    with pytest.raises(ValueError):
        OnePermutationMinHash(**settings)
