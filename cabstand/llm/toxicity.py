"""Score text toxicity with a fastText-style bag-of-subwords classifier (Joulin et al., 2016).

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax layer maps that
mean to a probability. The embeddings and softmax layer are trained jointly. An unseen misspelling still shares most
of its n-grams, and therefore most of its embeddings, with the original word.

Spark counts n-grams and builds features for the labelled sample; only gradient descent runs on the driver. N-grams
that pass feature selection get their own embedding, and all others map to the zero vector. A long text contains nearly
every n-gram, so its contribution to feature selection is weighted by each n-gram's relative frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    desc,
    first,
    greatest,
    lit,
    log,
    md5,
    when,
    xxhash64,
)

from cabstand.llm.workers import (
    code_points,
    map_texts,
    lengths_to_offsets,
    iter_slices,
    prepare_workers,
    sanitize_text,
)
from cabstand.operators.ordering import top_n_per_group
from cabstand.operators.skew import lookup_join
from cabstand.workspace import materialize

THRESHOLD = 0.3

_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 7
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = ord(" ")
# A single n-gram contributes very little to the mean embedding, so the softmax weights start large to compensate.
_INITIAL_WEIGHT = 30.0
# Binary fractions sum exactly in floating point, so the counts do not depend on partitioning.
_PRESENCE_SCALE = 256
_COUNT_COLUMNS = ("entries", "holders", "toxic_holders")


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    At most `max_documents` labelled documents are sampled by a hash of their ids. A text adds 1 to an n-gram's weighted
    document frequency if the n-gram's relative frequency is at least 1 / `passage_ngrams`, and proportionally less
    otherwise. An n-gram is a candidate if it is at least `min_ratio` times as frequent in one class as in the other and
    its G-statistic reaches `min_evidence`. The top candidates are selected, up to `max_ngrams` features and
    `max_entries` non-zero entries in the feature matrix, which bounds driver memory.
    """

    max_documents: int = 12_000
    max_ngrams: int = 30_000
    max_entries: int = 4_000_000
    passage_ngrams: int = 1_000
    min_ratio: float = 3.0
    min_evidence: float = 3.84
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.5
    ridge: float = 0.01
    seed: int = 0


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """A trained model: the selected n-gram hash buckets, their embeddings, and the softmax weights and bias."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must be non-null."""
        mean_embeddings = _Bags.of(texts, self.buckets).means(self.embeddings)
        return _softmax(mean_embeddings @ self.weights + self.bias)[:, 1]

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column of toxicity probabilities for `text`."""
        return map_texts(
            spark, text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier on `docs` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1), ignoring other columns.

    Null labels and null ids are skipped. Multiple labels for an id are averaged, and an id with multiple texts uses the
    one with the smallest digest. Identical texts are deduplicated and their labels averaged. Unless both classes are
    present, every text scores approximately the toxic class prior, or 0 if there are no labels.
    """
    sample_df = _sample_training_data(docs, labels, config)
    buckets, g_statistics = _select_informative_buckets(sample_df, config)
    parameters = _fit_with_adam(
        *_collect_training_data(sample_df, buckets), g_statistics, config
    )
    pa.default_memory_pool().release_unused()
    return SubwordClassifier(buckets, *parameters)


def score_toxicity(
    docs: DataFrame, classifier: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`) without a shuffle.

    Only `text` is read, and it is not truncated. Null and empty texts score the same as any text with no selected
    n-grams. Identical texts get identical scores, and duplicate rows are kept. Existing `score` and `predicted` columns
    are overwritten; all others pass through, including nulls. Empty input produces empty output.
    """
    scored_df = docs.withColumn("score", classifier.score(docs.sparkSession))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, classifier: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` would classify as non-toxic, with all columns unchanged."""
    return docs.where(classifier.score(docs.sparkSession) < threshold)


@dataclass(frozen=True)
class _Bags:
    """A sparse COO feature matrix: `share` is the frequency of selected n-gram `row` among all n-grams of `text`."""

    SPARK_TYPE = "array<struct<row:int,share:double>>"

    text_count: int
    text: np.ndarray
    row: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: np.ndarray) -> "_Bags":
        offsets, ngrams = _hash_ngrams(texts)
        bucket_mask = _build_bucket_mask(buckets.tobytes())
        totals, matched_keys = np.zeros(len(texts)), []
        for hashes, within_word in ngrams:
            totals += np.add.reduceat(within_word, offsets[:-1], dtype=np.int32)
            positions = np.flatnonzero(bucket_mask.take(hashes) & within_word)
            matched_keys.append(
                (np.searchsorted(offsets, positions, "right") - 1) << _BUCKET_BITS
                | hashes[positions]
            )
        keys, counts = np.unique(np.concatenate(matched_keys), return_counts=True)
        text_indices, bucket_ids = np.divmod(keys, 1 << _BUCKET_BITS)
        return cls(
            len(texts),
            text_indices,
            np.searchsorted(buckets, bucket_ids),
            counts / totals[text_indices],
        )

    @classmethod
    def from_arrow(cls, bags: pa.ListArray) -> "_Bags":
        rows, frequencies = (field.to_numpy() for field in bags.flatten().flatten())
        return cls(
            len(bags),
            pc.list_parent_indices(bags).to_numpy(),
            rows.astype(np.int64),
            frequencies,
        )

    def to_arrow(self) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(
            [self.row.astype(np.int32), self.share], ["row", "share"]
        )
        offsets = np.searchsorted(self.text, np.arange(self.text_count + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean n-gram vector for each text."""
        sums = [
            np.bincount(self.text, self.share * col[self.row], self.text_count)
            for col in vectors.T
        ]
        return np.column_stack(sums)

    def spread(self, errors: np.ndarray, row_count: int) -> np.ndarray:
        """Backpropagate each text's error vector to its n-grams. This is the transpose of `means`."""
        return np.column_stack(
            [
                np.bincount(self.row, self.share * col[self.text], row_count)
                for col in errors.T
            ]
        )


@lru_cache(maxsize=1)
def _build_bucket_mask(buckets: bytes) -> np.ndarray:
    mask = np.zeros(1 << _BUCKET_BITS, bool)
    mask[np.frombuffer(buckets, np.int64)] = True
    return mask


def _hash_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the offsets of the concatenated lowercase texts, and two per-character arrays for each n-gram length.

    The arrays hold the bucket of the n-gram at each position, and whether it lies within one word and its boundaries.
    """
    lowercased = pc.utf8_lower(texts)
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    chars = np.maximum(
        code_points(" " + " ".join(lowercased.to_pylist()) + " " * _LONGEST_NGRAM),
        _WORD_BOUNDARY,
    )
    length = offsets[-1]
    in_word = chars != _WORD_BOUNDARY
    hashes = np.zeros(length, np.uint32)
    within_word = np.ones(length, bool)
    ngrams = []
    for last_pos in range(_LONGEST_NGRAM):
        hashes = (
            hashes ^ hashes >> np.uint32(15) ^ chars[last_pos : last_pos + length]
        ) * _HASH_MULTIPLIER
        if last_pos >= 2:
            within_word = within_word & in_word[last_pos - 1 : last_pos - 1 + length]
        if last_pos + 1 >= _SHORTEST_NGRAM:
            ngrams.append((hashes >> np.uint32(32 - _BUCKET_BITS), within_word))
    return offsets, ngrams


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a deduplicated sample of training texts with their `digest` and mean `toxic` label."""
    labels_df = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
    labels_df = labels_df.agg(avg(F.col("toxic").cast("double")).alias("toxic"))
    matched_df = labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(
        xxhash64(lit(config.seed), "doc_id"), "doc_id"
    ).limit(config.max_documents)
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text"))
    joined_df = lookup_join(
        texts_df, sampled_df, ["doc_id"], spread_by="text"
    ).withColumn("digest", md5("text"))
    joined_df = top_n_per_group(joined_df, ["doc_id"], ["digest"], 1)
    return materialize(
        joined_df.groupBy("digest").agg(
            first("text").alias("text"), avg("toxic").alias("toxic")
        )
    )


def _select_informative_buckets(
    sample_df: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by a G-test on per-class document frequencies. Return sorted buckets and their G-statistics."""
    n_docs, n_toxic = sample_df.agg(count("*"), F.sum("toxic")).first()
    if not n_docs or n_toxic in (0, n_docs):
        return np.zeros(0, np.int64), np.zeros(0)
    prepare_workers(sample_df.sparkSession)
    count_partition = partial(
        _count_document_frequencies, passage_ngrams=config.passage_ngrams
    )
    schema = ", ".join(["bucket long", *(f"{name} double" for name in _COUNT_COLUMNS)])
    counts_df = sample_df.select("text", "toxic").mapInArrow(count_partition, schema)
    counts_df = counts_df.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic_holders")
    cells = []
    for class_freq, class_size in (
        (toxic_freq, n_toxic),
        (doc_freq - toxic_freq, n_docs - n_toxic),
    ):
        cells += [
            (class_freq, doc_freq * class_size),
            (class_size - class_freq, (n_docs - doc_freq) * class_size),
        ]
    g_statistic = 2 * sum(
        when(obs > 1e-6, obs * log(obs * n_docs / margins)).otherwise(0)
        for obs, margins in cells
    )
    odds = n_toxic / (n_docs - n_toxic)
    ratio = (
        (toxic_freq + odds / (1 + odds))
        / (doc_freq - toxic_freq + 1 / (1 + odds))
        / odds
    )
    candidates_df = counts_df.where(
        (g_statistic >= config.min_evidence)
        & (greatest(ratio, 1 / ratio) >= config.min_ratio)
    )
    candidates_df = candidates_df.select(
        "bucket", "entries", F.round(g_statistic, 6).alias("evidence")
    )
    selected = (
        candidates_df.orderBy(desc("evidence"), "bucket")
        .limit(config.max_ngrams)
        .toArrow()
    )
    selected = selected.filter(
        np.cumsum(selected["entries"].to_numpy()) <= config.max_entries
    ).sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["evidence"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], passage_ngrams: int
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's raw, weighted and toxic-class weighted document frequency within one partition."""
    doc_freq, weighted_freq, toxic_freq = totals = np.zeros(
        (len(_COUNT_COLUMNS), 1 << _BUCKET_BITS)
    )
    for batch in batches:
        labels = iter(batch["toxic"].to_pylist())
        for texts in iter_slices(batch["text"]):
            offsets, ngrams = _hash_ngrams(texts)
            for start, end in zip(offsets, offsets[1:]):
                bag = np.concatenate(
                    [
                        hashes[start:end][within_word[start:end]]
                        for hashes, within_word in ngrams
                    ]
                )
                doc_buckets, counts = np.unique(bag, return_counts=True)
                weights = (
                    np.ceil(
                        np.minimum(counts * passage_ngrams / len(bag), 1)
                        * _PRESENCE_SCALE
                    )
                    / _PRESENCE_SCALE
                )
                doc_freq[doc_buckets] += 1
                weighted_freq[doc_buckets] += weights
                if label := next(labels):
                    toxic_freq[doc_buckets] += label * weights
    buckets = np.flatnonzero(doc_freq)
    yield pa.record_batch(
        [buckets, *(total[buckets] for total in totals)], ["bucket", *_COUNT_COLUMNS]
    )


def _collect_training_data(
    sample_df: DataFrame, buckets: np.ndarray
) -> tuple[_Bags, np.ndarray]:
    """Collect the sample's features and labels to the driver, in an order that does not depend on partitioning."""
    bag = map_texts(
        sample_df.sparkSession,
        "text",
        lambda texts: _Bags.of(texts, buckets).to_arrow(),
        _Bags.SPARK_TYPE,
    )
    table = (
        sample_df.select("digest", "toxic", bag.alias("bag"))
        .toArrow()
        .sort_by("digest")
    )
    return _Bags.from_arrow(table["bag"].combine_chunks()), table["toxic"].to_numpy()


def _fit_with_adam(
    bags: _Bags, labels: np.ndarray, g_statistics: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias by minimising cross-entropy with full-batch Adam.

    Each n-gram's contribution to the logits has a ridge penalty that grows with its frequency, so a word's weight is
    distributed over its n-grams and favours those not shared with other words. The penalty is inversely proportional
    to the squared G-statistic, so weakly supported n-grams only fit the residual left by strongly supported ones.
    """
    n_features = len(g_statistics)
    weights = np.random.default_rng(config.seed).normal(
        0, _INITIAL_WEIGHT, (config.dimensions, 2)
    )
    feature_norms = np.sqrt(np.bincount(bags.row, bags.share**2, n_features))
    ridge = (config.ridge * feature_norms / np.maximum(g_statistics, 1) ** 2)[:, None]
    prior = np.clip(labels.sum() / max(len(labels), 1), 1e-6, 1 - 1e-6)
    embeddings = np.zeros((n_features, config.dimensions))
    bias = np.log([1 - prior, prior])
    parameters = [embeddings, weights, bias]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    targets = np.column_stack([1 - labels, labels])
    for step in range(1, config.steps + 1 if n_features else 0):
        ngram_logits = embeddings @ weights
        errors = _softmax(bags.means(ngram_logits) + bias) - targets
        logit_gradients = bags.spread(errors, n_features) + ridge * ngram_logits
        gradients = [
            logit_gradients @ weights.T,
            embeddings.T @ logit_gradients,
            errors.sum(axis=0),
        ]
        lr = config.learning_rate * min(1.0, 2 * (1 - step / (config.steps + 1)))
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
            )
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))
