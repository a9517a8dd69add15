"""Test the predefined text queries on the generated corpus against brute-force results and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cabstand.llm import queries
from tests.llm.support import words
from tests.llm.test_mixing import reference_mix_targets
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_quality import COUNT_COLUMNS, counted
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_tokens import machine_and_library
from tests.support import (
    assert_same_rows,
    dataset_folder,
    executed_plan,
    load,
    collect_tuples,
)


@pytest.fixture(scope="module")
def docs(generated):
    return load(generated, "documents").sort_values("doc_id")


def test_page_texts_extracts_article_blocks(spark, generated):
    expected = []
    for page in load(generated, "pages").itertuples():
        blocks = re.split(
            "<[^>]*>", page.html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, generated), expected)


def test_quality_verdicts_match_reference_counts_and_held_out_labels(
    spark, generated, docs
):
    verdicts = queries.quality_verdicts(spark, generated).toArrow()
    assert_same_rows(
        verdicts.select(COUNT_COLUMNS), list(map(counted, docs.doc_id, docs.text))
    )
    labelled_pdf = (
        verdicts.to_pandas().query("not base_failed").merge(load(generated, "labels"))
    )
    pass_rates = labelled_pdf.groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.05


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    folder = dataset_folder("sf0.1")
    scores = queries.toxicity_scores(spark, folder).toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(load(folder, "documents").doc_id)
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.3)
    held_out = scores[scores.held_out].merge(load(folder, "labels"))
    assert held_out.query("toxic == 1").predicted.mean() >= 0.9
    assert held_out.query("predicted == 1").toxic.mean() >= 0.9


def test_duplicate_classes_match_brute_force(spark, generated, docs):
    expected = list(
        zip(docs.doc_id, docs.doc_id.to_numpy()[brute_force_clusters(docs.text)])
    )
    assert_same_rows(
        queries.duplicate_classes(spark, generated).select("doc_id", "class_id"),
        expected,
    )


def test_document_shards_contain_each_document_exactly_once(spark, generated, docs):
    sharded_df = queries.document_shards(spark, generated)
    contents = zip(docs.doc_id, docs.text.str.encode("utf-8"))
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(sharded_df)
    assignments = set(collect_tuples(sharded_df.select("shard", "grown_shard")))
    assert {shard for shard, _ in assignments} == set(range(40))
    assert {new_shard for shard, new_shard in assignments if new_shard != shard} == {40}


def test_source_mix_is_within_tolerance_of_targets(spark, generated, docs):
    mix_pdf = (
        queries.source_mix(spark, generated).toArrow().to_pandas().sort_values("doc_id")
    )
    assert list(mix_pdf["size"]) == [len(words(text)) for text in docs.text]
    targets = reference_mix_targets(mix_pdf.groupby("source")["size"].sum().to_dict())
    assert Counter(mix_pdf.copies).keys() <= {0, 1, 2}
    for source, source_pdf in mix_pdf.groupby("source"):
        assert list(source_pdf.target) == pytest.approx(
            [targets[source]] * len(source_pdf)
        )
        assert abs(source_pdf.taken.sum() - targets[source]) <= 2 * np.linalg.norm(
            source_pdf["size"]
        )


def test_token_ids_and_counts_match_tiktoken(spark, generated, docs):
    _, reference = machine_and_library(queries.RANK_FILE)
    round_trips, counts = [], []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        round_trips.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
    assert_same_rows(queries.token_round_trip(spark, generated), round_trips)
    assert_same_rows(queries.token_counts(spark, generated), counts)


def test_token_round_trip_uses_one_python_worker_per_task(spark, generated):
    assert (
        executed_plan(queries.token_round_trip(spark, generated)).count(
            "ArrowEvalPython"
        )
        == 1
    )
