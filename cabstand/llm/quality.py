"""Filter out documents that fail either of two base rules or are statistical outliers for their language and source.

Each document is described by seven transformed statistics. Their centre and covariance are estimated robustly per
language and source, so low-quality documents do not inflate the covariance and no threshold is needed per statistic
or language. Texts are read once and never shuffled, and everything runs in built-in expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    md5,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cabstand.llm.columns import (
    WORD_PATTERN,
    group_key,
    let,
    empty_if_null,
    pack_columns,
    unpack_columns,
    shingle_hashes,
    split_words,
)
from cabstand.llm.mcd import fit_mcd, with_mahalanobis_distance
from cabstand.operators.skew import Lookup, lookup_join
from cabstand.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Maps each variance-stabilised statistic to its scale floor, a difference too small to matter in any corpus.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.06,
    "ln(n_distinct_words) / ln(n_words)": 0.015,
    "asin(sqrt(n_symbols / word_chars))": 0.025,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
}
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class OutlierRule:
    """Flag documents beyond Mahalanobis distance `max_distance` from the densest `support` fraction of their group.

    The threshold is far above the normal quantiles because the statistics of clean text are heavy-tailed. A source
    with fewer than `min_source_texts` distinct texts in a language falls back to the estimate for that language.
    Outlier detection is skipped for languages with fewer than `min_language_texts`.
    """

    max_distance: float = 8.0
    support: float = 0.6
    min_source_texts: int = 50
    min_language_texts: int = 10

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1:
            raise ValueError("support must be at least 0.5 and below 1")


def evaluate_quality(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Return counts, `base_failed`, `kept`, `distance` and `content_key` per row of `docs` (doc_id, text, lang, source).

    The counts cover the whole text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and
    duplicate an earlier line) and `n_repeat_words` (words covered by repeated 8-grams). The base rules reject texts
    with fewer than 20 words, including null and empty texts, and texts with over 30% repeated words. The distance is
    null for these texts and for those skipped by outlier detection.

    Null is treated as a regular language or source. Duplicate rows are preserved and get the same result, but documents
    with identical statistics are deduplicated before fitting, so copies cannot bias the estimate. A distance equal to
    the threshold is kept. `doc_id` is only passed through, and other columns are ignored. Empty input gives empty output.
    """
    stats_df = materialize(_compute_text_stats(docs))
    feature_cols = [f"x{axis}" for axis in range(len(_STATISTICS))]
    feature_exprs = (
        f"if(base_failed, null, {expr}) AS {name}"
        for name, expr in zip(feature_cols, _STATISTICS)
    )
    features_df = stats_df.selectExpr("*", *feature_exprs)
    distinct_df = materialize(
        features_df.where("not base_failed")
        .select("source", "language", *feature_cols)
        .distinct()
    )

    groups = Lookup.of(_peer_groups(distinct_df, rule))
    points_df = distinct_df.select(
        explode(array("source", "language")).alias("group"), *feature_cols
    )
    points_df = lookup_join(
        points_df,
        groups.rows.select("group").distinct(),
        ["group"],
        spread_by="x0",
        how="left_semi",
    )
    estimates = fit_mcd(
        materialize(points_df), list(_STATISTICS.values()), rule.support
    )

    grouped_df = groups.attach(features_df, ["source"], spread_by="doc_id", how="left")
    scored_df = with_mahalanobis_distance(
        estimates.attach(grouped_df, ["group"], spread_by="doc_id", how="left"),
        len(feature_cols),
    )
    passes_checks = ~col("base_failed") & coalesce(
        col("distance") <= rule.max_distance, lit(True)
    )
    return scored_df.select(
        "doc_id",
        *_BASE_COUNTS,
        "base_failed",
        passes_checks.alias("kept"),
        "distance",
        "content_key",
    )


def drop_low_quality(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged. Ids may be null or duplicated."""
    rejected_df = (
        evaluate_quality(docs, rule).where("not kept").select("content_key").distinct()
    )
    packed_df = pack_columns(docs, doc_id=col("doc_id"), content_key=_content_key())
    return unpack_columns(
        lookup_join(
            packed_df, rejected_df, ["content_key"], spread_by="doc_id", how="left_anti"
        )
    )


def _content_key() -> Column:
    """Hash the columns that determine the quality result: language, source and text."""
    return unhex(md5(concat(group_key("lang", "source"), empty_if_null("text"))))


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute per-document counts, with hash keys for the `language` and for the `source` within that language."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = docs.select(
        "doc_id",
        xxhash64(group_key("lang")).alias("language"),
        xxhash64(group_key("lang", "source")).alias("source"),
        _content_key().alias("content_key"),
        empty_if_null(text).alias("text"),
        split_words(text).alias("words"),
        F.filter(
            split(empty_if_null(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            shingle_hashes(words, REPEAT_WINDOW_WORDS), _count_repeated_words
        ),
    }
    stats_df = tokenized_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return stats_df.withColumn("base_failed", base_failed).drop(
        "text", "words", "lines"
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated shingles. Sorting their 64-bit hashes makes duplicates adjacent."""

    def find_duplicate_starts(sorted_shingles: Column) -> Column:
        def is_duplicate(shingle: Column, index: Column) -> Column:
            return (get(sorted_shingles, index - 1).hash == shingle.hash) | (
                get(sorted_shingles, index + 1).hash == shingle.hash
            )

        return sort_array(F.filter(sorted_shingles, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW_WORDS)
        increments = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_shingles = transform(
        windows,
        lambda shingle, start: struct(shingle.alias("hash"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(
            let(sort_array(indexed_shingles), find_duplicate_starts),
            count_covered_words,
        )
    )


def _peer_groups(distinct_df: DataFrame, rule: OutlierRule) -> DataFrame:
    """Map each eligible `source` to its reference `group`: itself, or its language if it has too few texts."""
    source_counts_df = distinct_df.groupBy("source", "language").count()
    eligible_languages_df = (
        distinct_df.groupBy("language")
        .count()
        .where(col("count") >= rule.min_language_texts)
    )
    group = when(col("count") >= rule.min_source_texts, col("source")).otherwise(
        col("language")
    )
    return source_counts_df.join(eligible_languages_df, "language", "left_semi").select(
        "source", group.alias("group")
    )
