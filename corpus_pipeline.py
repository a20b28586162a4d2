"""Prepare packed training sequences from raw documents: filter by language and quality, deduplicate, and pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All but the last return a subset of `docs` with its schema and values unchanged. Each stage's
operator documents how it handles nulls, long texts and duplicate rows. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///prepared
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tunekin.llm.documents import read_corpus_table
from tunekin.llm.exact_dedup import remove_exact_duplicates
from tunekin.llm.language import learn_profiles
from tunekin.llm.packing import packing_plan
from tunekin.llm.quality import co_train
from tunekin.llm.simhash import remove_near_duplicates
from tunekin.session import build_session
from tunekin.sources.checkpoints import (
    clean_up_shuffles,
    resolve_output_folder,
    temporary_checkpoints,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in the corpus, including those whose text is null or has no letters."""
    return learn_profiles(docs).accepted(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a model trained on `labels`. Keep all rows if there are no labels."""
    return co_train(docs, read_corpus_table(spark, sf_dir, "labels")).accepted(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return remove_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of documents linked by a SimHash distance of at most 2 bits."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a sequence of at most 4,096 tokens. Null text is treated as empty."""
    return packing_plan(docs, capacity=4096)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes Parquet to a subdirectory of `output_dir` named after it, which is read back for the next stage.
    `output_dir` defaults to a new directory in the shared checkpoint directory. Existing output is never overwritten.
    """
    base_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_checkpoints():
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        clean_up_shuffles(spark)
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
