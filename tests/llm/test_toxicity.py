"""Test held-out classifier accuracy on synthetic texts that use placeholder insults as toxic language."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_classifier,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

INSULTS = ("dunderhead", "nincompoop", "blöckwürst")
MISSPELLINGS = ("dunderhaed", "NINCOMP00P", "blöckwürsts!", "superdunderheadd")


def generate_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(20, 200)).split()
    for _ in range(1 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def labels(spark, rows):
    columns = dict(zip(("doc_id", "toxic"), zip(*rows) if rows else ((), ())))
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}))
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, INSULTS)
                if n % 5 == 0
                else generate_text(n, 20 + n % 180)
            ),
        )
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_rows = [
        (400, None),
        (401, ""),
        (None, generate_toxic_text(1, INSULTS)),
        (402, generate_text(1, 9)),
        *rows[:20],
    ]
    edge_case_labels = [
        (400, 0),
        (401, 0),
        (None, 0),
        (402, None),
        (999, 1),
        (1, 1),
        *label_rows[:20],
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows), "toxic")
    return docs, with_conflicting_columns(
        labels(spark, label_rows + edge_case_labels), "text"
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return train_classifier(*corpus)


def test_classifier_generalises_to_unseen_texts_and_misspellings(classifier):
    def compute_positive_rate(texts):
        return (classifier.probabilities(pa.array(texts)) >= 0.3).mean()

    seeds = range(1000, 1100)
    assert (
        compute_positive_rate([generate_text(seed, seed - 995) for seed in seeds]) == 0
    )
    assert (
        compute_positive_rate([generate_toxic_text(seed, INSULTS) for seed in seeds])
        == 1
    )
    assert (
        compute_positive_rate(
            [generate_toxic_text(seed, MISSPELLINGS) for seed in seeds]
        )
        >= 0.9
    )


def test_learns_insult_that_also_appears_in_every_long_clean_text(spark):
    toxic_rows = [(n, generate_toxic_text(n, INSULTS[:1])) for n in range(20)]
    hard_negatives = [
        (n, f"{generate_text(n, 4000)} {INSULTS[0]}") for n in range(20, 60)
    ]
    clean_rows = [(n, generate_text(n, 50)) for n in range(60, 100)]
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(100)])
    model = train_classifier(
        documents(spark, toxic_rows + hard_negatives + clean_rows), labels_df
    )
    seeds = range(1000, 1050)
    assert (
        model.probabilities(
            pa.array([generate_toxic_text(seed, INSULTS[:1]) for seed in seeds])
        )
        >= 0.3
    ).all()
    assert (
        model.probabilities(pa.array([generate_text(seed, 100) for seed in seeds]))
        < 0.3
    ).all()


def test_scores_depend_only_on_full_text_on_edge_cases(spark, classifier):
    long_text = generate_text(1, 200_000)
    texts = [
        None,
        "",
        " ",
        long_text,
        long_text + " dunderhead" * 5000,
        "nincompoop",
        "nincompoop",
        "🙂\x00",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, None, None) for text in texts]),
        "score",
        "predicted",
    )
    scored_df = score_toxicity(docs, classifier)
    scores, predicted = zip(*collect_tuples(scored_df.select("score", "predicted")))
    assert predicted == (0, 0, 0, 0, 1, 1, 1, 0)
    assert 0 < scores[0] == scores[1] == scores[2] == scores[-1]
    assert scores == pytest.approx(
        [classifier.probabilities(pa.array([text or ""]))[0] for text in texts]
    )
    assert_columns_preserved(scored_df.drop("score", "predicted"))
    filtered_df = drop_toxic(docs, classifier)
    assert collect_tuples(filtered_df.select("text", "score")) == [
        (text, "score") for text, is_toxic in zip(texts, predicted) if not is_toxic
    ]


def test_training_is_independent_of_partitioning(corpus, classifier):
    retrained = train_classifier(*(df.repartition(3) for df in corpus))
    assert np.array_equal(retrained.buckets, classifier.buckets)
    assert retrained.embeddings == pytest.approx(classifier.embeddings)


def test_training_respects_ngram_and_document_limits(corpus):
    assert len(train_classifier(*corpus, TrainingConfig(max_ngrams=10)).buckets) == 10
    assert len(train_classifier(*corpus, TrainingConfig(max_documents=5)).buckets) == 0


@pytest.mark.parametrize(("known", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_prior_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, [(1, "some words")])
    scored_df = score_toxicity(docs, train_classifier(docs, labels(spark, known)))
    assert scored_df.first().score == pytest.approx(score, abs=1e-5)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_tuples(
            score_toxicity(empty_df, train_classifier(empty_df, labels(spark, [])))
        )
        == []
    )
