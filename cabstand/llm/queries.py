"""Queries that run the text operators on a dataset directory with production settings."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit, octet_length

from cabstand.llm import bpe, mixing, sharding, toxicity
from cabstand.llm.columns import empty_if_null, word_count
from cabstand.llm.main_text import extract_main_text
from cabstand.llm.near_duplicates import cluster_near_duplicates
from cabstand.llm.quality import evaluate_quality
from cabstand.llm.token_counts import count_tokens
from cabstand.llm.vocabulary import VocabularyFile
from cabstand.llm.workers import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    repartition_small_input,
)
from cabstand.sources.datasets import read_dataset
from cabstand.workspace import materialize

SHARD_COUNT = 40
RECORD_OVERHEAD_BYTES = 16
TRAINING_MIX = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), budget=1.5, max_rate=2
)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages_df = extract_main_text(
        repartition_small_input(read_dataset(spark, data_dir, "pages"))
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality filter result and Mahalanobis distance from its peer group."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("content_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier fitted on the training split."""
    scored_df = toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_classifier(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to if one more were added."""
    content = empty_if_null("text").cast("binary")
    records_df = read_dataset(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        records_df, sharding.build_uniform_layout(SHARD_COUNT)
    )
    return sharded_df.withColumn(
        "grown_shard",
        sharding.shard_for_key(
            col("doc_id"), sharding.build_uniform_layout(SHARD_COUNT + 1)
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_dataset(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    copy_counts_df = mixing.count_copies(sizes_df, TRAINING_MIX, col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    digest_udf = arrow_udf(
        _round_trip_digests,
        "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>",
    )
    digests = digest_udf(bpe.round_trip(spark, VocabularyFile.read(RANK_FILE)))
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", digests.alias("digests"))
        .select("doc_id", "digests.*")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_documents(spark, data_dir), VocabularyFile.read(TOKENIZER_FILE)
    ).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_classifier(
    spark: SparkSession, data_dir: str
) -> toxicity.SubwordClassifier:
    """Train a classifier on the labelled documents in `data_dir`, holding out a quarter for evaluation."""
    train_labels_df = read_dataset(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.train_classifier(
        read_dataset(spark, data_dir, "documents"), train_labels_df
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_dataset(spark, data_dir, "documents"))


def _round_trip_digests(trips: pa.Array) -> pa.Array:
    """Return the token count and SHA-256 digests of the token ids (as little-endian uint32) and the decoded bytes."""
    sequences, decoded = trips.flatten()
    counts = pc.list_value_length(sequences).to_numpy().astype(np.int64)
    token_ids = sequences.flatten().to_numpy().astype("<u4")
    fields = [
        counts,
        _sha256_digests(token_ids, lengths_to_offsets(counts)),
        _sha256_digests(*to_bytes_and_offsets(decoded)),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
    )


def _sha256_digests(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(content[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
