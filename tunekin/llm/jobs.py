"""Jobs that run the operators on a directory of Parquet tables, with defaults suited to a production corpus.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`, `quality`) and
`embeddings` (`vec_id`, `embedding`). Every job processes its entire input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.llm.documents import in_fold, read_corpus_table, text_or_empty
from tunekin.llm.exact_dedup import find_exact_duplicates
from tunekin.llm.language import learn_profiles
from tunekin.llm.licenses import scan_licenses
from tunekin.llm.ngrams import encode_corpus, train_model
from tunekin.llm.packing import packing_plan
from tunekin.llm.permutation_index import build_index
from tunekin.llm.piece_model import PieceModel
from tunekin.llm.piece_sampling import sample_pieces
from tunekin.llm.quality import CoTrainingConfig, co_train
from tunekin.llm.sharding import assign_shards, text_group, text_size
from tunekin.llm.simhash import find_near_duplicates
from tunekin.llm.tokens import tokenizer_file


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    max_labelled: int = 20_000,
    rounds: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Predict each document's probability of good quality from content, metadata and both, and flag those to keep."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = co_train(
        docs, labels, CoTrainingConfig(max_labelled=max_labelled, rounds=rounds)
    )
    return model.score(docs, threshold).select(
        "doc_id", "score", "kept", "content_score", "metadata_score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A fifth of the documents are `held_out` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = learn_profiles(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sampled_segmentations(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 0.2,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample a segmentation of each document using `seed`. Return its piece ids and whether they decode losslessly."""
    model = PieceModel.load(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    sampled = sample_pieces(
        read_corpus_table(spark, data_dir, "documents"), model, alpha, seed
    )
    return sampled.selectExpr(
        "doc_id", "ids", "array_size(ids) AS n_pieces", "lossless"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document chunk's position in training sequences of `capacity` tokens, with a checksum of its ids."""
    return packing_plan(
        read_corpus_table(spark, data_dir, "documents"), capacity, tokenizer_dir
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, co-locating equal texts and minimising the size of the largest shard.

    `law` records that shards are balanced by bytes. Adding a shard requires a full reshard, so `grown_shard` is null.
    """
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = docs.select(
        "doc_id", text_size().alias("size"), checksum, text_group().alias("group")
    )
    return assign_shards(doc_stats, shards, F.col("size"), F.col("group")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_licenses(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Detect the licenses in each document, by name or by notice text."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), threshold=threshold
    ).documents


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one to keep among those with the same text, ignoring whitespace."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each vector whose id is divisible by `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model and its unigram baseline.

    A seventh of the documents are `held_out` from training.
    """
    corpus = encode_corpus(
        read_corpus_table(spark, data_dir, "documents"), trains=~in_fold(7, 2)
    )
    held_out = "NOT trains AS held_out"
    train_tokens = f"{corpus.vocabulary.unigrams.tokens}L AS train_tokens"
    scores = train_model(corpus, order).score(corpus)
    return scores.selectExpr(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
