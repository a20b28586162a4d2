"""Shared helpers for document tables: text access, fold assignment, row identity and filtering.

A document table has `doc_id` and `text` columns. Both may contain nulls and duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.sources.checkpoints import save


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_text() -> Column:
    """Return `text` with invalid UTF-8 bytes converted to replacement characters, for character-level processing."""
    return F.make_valid_utf8("text").alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def text_hash() -> Column:
    """Hash `text` to distinguish rows with the same `doc_id`. Rows with the same id and hash count as duplicates."""
    return F.xxhash64(F.col("text").isNull(), "text").alias("text_tag")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` flagged as `kept`, with all columns. Duplicate rows are returned at most once.

    `keep_flags` has `doc_id`, `text_tag` and `kept` for each row. Only dropped or duplicated keys are joined, so the
    texts are not shuffled as long as those keys are few enough to broadcast.
    """
    by_key = keep_flags.groupBy(F.struct("doc_id", "text_tag").alias("key"))
    affected_keys = by_key.agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    ).filter("NOT kept OR rows > 1")
    affected_keys = save(affected_keys.drop("rows"), repeated=F.count_if("kept"))

    keyed_docs = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), F.struct("*").alias("row")
    )
    rows = keyed_docs.join(affected_keys.lookup, "key", "left_anti")
    if affected_keys.metrics["repeated"]:
        duplicates = keyed_docs.join(
            affected_keys.lookup.filter("kept"), "key", "left_semi"
        )
        rows = rows.union(
            duplicates.groupBy("key").agg(
                F.min_by("row", F.xxhash64(F.col("row").cast("string")))
            )
        )
    return rows.select("row.*")
