"""Test quality counts against plain Python, MCD estimates against NumPy, and filtering of low-quality text."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm.mcd import consistency_factor, fit_mcd, with_mahalanobis_distance
from cabstand.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_tuples

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Deliberately corrupted texts that still pass the base rules.
LOW_QUALITY_TEXTS = [
    generate_text(900, 200).replace(" ", "### "),
    generate_text(901, 200).replace(" ", " | "),
    generate_text(902, 200).upper(),
    " ".join(word for word in generate_text(903, 30).split() for _ in range(7)),
]


def counted(doc_id, text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_min_log_determinant(points, support_size):
    """Return the minimum covariance log-determinant found by concentration steps from random starts."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(60):
        subset = rng.choice(points, 4, replace=False)
        for _ in range(15):
            centred = points - subset.mean(axis=0)
            distances = (centred @ np.linalg.pinv(np.cov(subset.T)) * centred).sum(
                axis=1
            )
            subset = points[np.argsort(distances)[:support_size]]
        best = min(best, np.linalg.slogdet(np.cov(subset.T, ddof=0))[1])
    return best


def test_counts_match_python_reference_on_edge_cases(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a\xa0b\u2003c 🙂#<é>\n\n \n \nline\nline\nline \nline\r\n",
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        " ".join(unique_words[:51] + unique_words[:9]),
        " ".join(unique_words[:50] + unique_words[:9]),
        " ".join(unique_words[:30] + unique_words[:7]),
        "ab c d e f g h i x a bc d e f g h i",
        "so " * 8,
        "so " * 9,
        generate_text(1, 60_000) + "\n" + generate_text(1, 9_000),
        *(" ".join(rng.choices("ab", k=length)) for length in range(5, 90, 4)),
    ]
    rows = [
        (None if index % 9 == 0 else index // 2, text, None, None)
        for index, text in enumerate(texts)
    ] * 2
    result_df = evaluate_quality(
        with_conflicting_columns(
            documents(spark, rows), "kept", "n_words", "language", "x0"
        )
    )
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS),
        [counted(doc_id, text) for doc_id, text, _, _ in rows],
    )
    assert result_df.where(
        "kept is null or base_failed and (kept or distance is not null)"
    ).isEmpty()


def test_mcd_is_robust_to_outliers_and_minimises_determinant(spark):
    rng = np.random.default_rng(2)
    transform = np.array([[1, 0, 0], [2, 0.5, 0], [-1, 1, 0.2]])
    groups = [
        rng.normal(size=(900, 3)) @ (transform * scale).T + centre
        for centre, scale in ((0, 1), (50, 3))
    ]
    groups[0][:300] += [0, 6, -6]
    table = pa.table(
        {
            "group": np.repeat([0, 1], 900),
            **{f"x{n}": np.vstack(groups)[:, n] for n in range(3)},
        }
    )
    points_df = spark.createDataFrame(table)
    estimates = fit_mcd(points_df, [1e-3] * 3, 0.6)
    scored_pdf = (
        with_mahalanobis_distance(
            estimates.attach(points_df, ["group"], spread_by="x0"), 3
        )
        .toArrow()
        .to_pandas()
    )

    for group_id, group_pdf in scored_pdf.groupby("group"):
        fit = group_pdf.iloc[0]
        cholesky = np.array(
            [
                [fit.get(f"l{row}_{column}", 0) for column in range(3)]
                for row in range(3)
            ]
        )
        centred = group_pdf[["x0", "x1", "x2"]].to_numpy() - fit[
            ["m0", "m1", "m2"]
        ].to_numpy(float)
        assert group_pdf.distance.to_numpy() == pytest.approx(
            np.linalg.norm(np.linalg.solve(cholesky, centred.T), axis=0)
        )
        raw_log_det = fit.log_determinant - 3 * np.log(consistency_factor(3, 0.6))
        assert raw_log_det == pytest.approx(
            reference_min_log_determinant(groups[group_id], 540), abs=0.06
        )
        assert (group_pdf.distance > 6).sum() == (300, 0)[group_id]


def test_consistency_factor_recovers_normal_distribution_variance():
    squared_distances = np.sort(np.random.default_rng(3).chisquare(7, 400_000))
    assert consistency_factor(7, 0.6) == pytest.approx(
        7 / squared_distances[:240_000].mean(), rel=0.005
    )


@pytest.mark.parametrize("plan", ["usual", "as_if_huge"])
def test_drops_low_quality_documents_using_per_source_baselines(spark, request, plan):
    if plan != "usual":
        request.getfixturevalue(plan)
    clean = [(n, generate_text(n, 25 + 7 * n), "en", "web") for n in range(70)]
    clean += [
        (n, generate_text(n, 200).replace(" ", " | "), "en", "tables")
        for n in range(100, 152)
    ]
    clean += [(n, generate_text(n, n), None, f"small {n % 9}") for n in range(200, 230)]
    clean += [
        (300, LOW_QUALITY_TEXTS[0], "too rare to judge", "web"),
        (None, generate_text(301, 50), "en", "web"),
        clean[0],
    ]
    low_quality = [
        (n, text, *group)
        for n, text in enumerate(LOW_QUALITY_TEXTS)
        for group in (("en", "web"), (None, None))
    ]
    low_quality += [
        (400 + n, LOW_QUALITY_TEXTS[0], "en", "web") for n in range(200)
    ] + [(None, None, "en", "web")]
    docs = with_conflicting_columns(documents(spark, clean + low_quality))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), clean)
    assert_columns_preserved(filtered_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_low_quality(documents(spark, []))) == []
