"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the dataset folder. All but the last
preserve the input schema. Usage: `python corpus_pipeline.py DATASET_FOLDER NEW_OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cabstand.llm import bpe
from cabstand.llm.mixing import mix_sources
from cabstand.llm.near_duplicates import drop_near_duplicates
from cabstand.llm.quality import drop_low_quality
from cabstand.llm.queries import RANK_FILE, TRAINING_MIX, toxicity_classifier
from cabstand.llm.toxicity import drop_toxic
from cabstand.llm.vocabulary import VocabularyFile
from cabstand.llm.workers import repartition_small_input
from cabstand.session import build_session
from cabstand.sources.datasets import read_dataset
from cabstand.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers and null, empty, short or repetitive texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(repartition_small_input(docs))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the dataset's labels. Null text is treated as empty."""
    return drop_toxic(repartition_small_input(docs), toxicity_classifier(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and repeated rows, keeping the lowest-ID row of each group."""
    return drop_near_duplicates(repartition_small_input(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Null counts as a source, and copies keep their ID."""
    return mix_sources(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether decoding round-trips. Null text produces no tokens."""
    encoded_df = bpe.encode_verified(
        repartition_small_input(docs), VocabularyFile.read(RANK_FILE)
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trips"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_dedup", keep_one_of_each),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`. Empty input produces empty output.

    Each stage's output is written to the shared folder and read back, so executor loss only reruns tasks of the
    current stage, and intermediate results can be inspected afterwards.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "datasets", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.datasets).write.parquet(arguments.output)
