"""Test the corpus pipeline on synthetic data with injected low-quality, toxic and duplicate documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cabstand.llm.queries import RANK_FILE
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
)
from tests.llm.test_quality import LOW_QUALITY_TEXTS
from tests.llm.test_tokens import machine_and_library
from tests.llm.test_toxicity import INSULTS, generate_toxic_text
from tests.support import collect_tuples


def write_corpus(folder, rows, toxic_ids):
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    toxic_labels = pa.array([int(row[0] in toxic_ids) for row in rows], pa.int32())
    pq.write_table(
        docs.select(["doc_id"]).append_column("toxic", toxic_labels),
        folder / "labels.parquet",
    )
    for name in (*CONFLICTING_COLUMNS, "score", "copies", "kept", "token_ids"):
        docs = docs.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(docs, folder / "documents.parquet")
    return str(folder)


@pytest.fixture
def handed_over(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, inputs.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs


def test_each_stage_receives_previous_stage_output(spark, tmp_path, handed_over):
    clean = [
        (n, generate_text(n, 100 + n), "en", ["web", "books", None][n % 3])
        for n in range(150)
    ]
    clean += [
        (None, generate_text(150, 90), None, None),
        (151, generate_text(151, 30_000), "en", "web"),
    ]
    toxic = [(n, generate_toxic_text(n, INSULTS), "en", "web") for n in range(200, 260)]
    duplicates = [
        (300, clean[0][1], "en", "books"),
        (301, replace_random_words(clean[1][1], 1, 1), "en", "books"),
        clean[2],
    ]
    low_quality = [
        (400 + n, text, "en", "web")
        for n, text in enumerate([*LOW_QUALITY_TEXTS, None, "", "too short"])
    ]
    tokens_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, clean + toxic + duplicates + low_quality, range(200, 260)
        ),
    )

    def collect_stage_input(stage):
        assert handed_over[stage].schema == handed_over["quality_rules"].schema
        return sorted(
            collect_tuples(handed_over[stage].select(*DOCUMENTS_SCHEMA.names)), key=repr
        )

    assert collect_stage_input("toxicity") == sorted(
        clean + toxic + duplicates, key=repr
    )
    assert collect_stage_input("near_dedup") == sorted(clean + duplicates, key=repr)
    assert collect_stage_input("source_mixing") == sorted(clean, key=repr)
    mixed = collect_stage_input("byte_bpe")
    assert set(mixed) <= set(clean)
    assert max(map(mixed.count, mixed)) == 2
    _, reference = machine_and_library(RANK_FILE)
    expected = [
        (doc_id, reference.encode_ordinary(text), True) for doc_id, text, _, _ in mixed
    ]
    assert sorted(
        collect_tuples(tokens_df.select("doc_id", "token_ids", "round_trips")), key=repr
    ) == sorted(expected, key=repr)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, [], ()))) == []
    )
