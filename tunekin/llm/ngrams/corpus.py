"""Encode texts as word ids, keeping the vocabulary in a DataFrame regardless of its size.

Documents are processed in chunks of a few megabytes, and the vocabulary is hashed into one bucket per shuffle
partition. Each chunk emits one row of distinct words per bucket, so frequent words do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunekin.llm.arrays import (
    hash_buckets,
    lengths_to_offsets,
    run_starts,
    run_sums,
    span_indices,
    split_words,
    stable_argsort,
    text_slices,
    to_lists,
)
from tunekin.llm.ngrams.varints import from_varints, to_varints
from tunekin.llm.workers import Batches, map_batches
from tunekin.sources.checkpoints import (
    checkpoint,
    clean_up_shuffles,
    release_checkpoints,
)

UNKNOWN, END, FIRST_WORD = 0, 1, 2
CHUNK_BYTES, CHUNK_ROWS = 8 << 20, 10_000

_DOCUMENT_SCHEMA = "doc_id: long, trains: boolean, n_tokens: long"


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded training counts by word id. The words themselves are not stored.

    Ids are assigned by descending count, so equal counts form runs: the run starting at `first_ids[i]` has count
    `counts[i]`. N tokens produce fewer than sqrt(2 N) + 2 runs, so this is small enough to send to every task.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, with one extra vocabulary entry for all unknown words."""
        return (counts + 1) / (self.tokens + self.distinct + 1)


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary and its word counts.

    `table` has one row per hash bucket. Its `words` are space-separated in descending order of frequency, and their
    ids are stored as `runs` of consecutive values, each with a `first_id` and a `length`.
    """

    table: DataFrame
    buckets: int
    unigrams: Unigrams


@dataclass(frozen=True)
class EncodedCorpus:
    """A corpus encoded as word ids. Each row of `chunks` has a `chunk` id, its `documents` and all their `tokens`.

    Each document has `doc_id`, `trains`, `n_tokens`, `n_known` (the number of in-vocabulary tokens) and `base_score`
    (its log10 probability under the unigram model).
    """

    chunks: DataFrame
    vocabulary: Vocabulary


def encode_corpus(
    docs: DataFrame, trains: Column | None = None, vocabulary: Vocabulary | None = None
) -> EncodedCorpus:
    """Encode each row's full `text` as ids: lowercase A-Z, split on ASCII whitespace and append an end token.

    `trains` selects the training rows (default: all). If no `vocabulary` is given, one is built from every word in
    those rows. Null text is treated as empty. Each row is encoded separately, even with a null or duplicate `doc_id`.
    """
    spark = docs.sparkSession
    trains = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    buckets = (
        vocabulary.buckets
        if vocabulary
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), trains.alias("trains"), "text")
    by_bucket_field = (
        "by_bucket array<struct<bucket: int, words: string, counts: binary>>"
    )
    schema = (
        f"documents array<struct<{_DOCUMENT_SCHEMA}>>, tokens binary, {by_bucket_field}"
    )
    raw_chunks = map_batches(texts, partial(_split_chunks, buckets), schema)
    raw_chunks = checkpoint(
        raw_chunks.withColumn("chunk", F.monotonically_increasing_id())
    )
    chunk_words = raw_chunks.select("chunk", F.inline("by_bucket"))
    vocabulary = vocabulary or _learn_vocabulary(
        chunk_words, buckets, raw_chunks.select(F.inline("documents"))
    )

    cogrouped = (
        chunk_words.drop("counts")
        .groupBy("bucket")
        .cogroup(vocabulary.table.groupBy("bucket"))
    )
    word_ids = cogrouped.applyInArrow(
        _lookup_word_ids, "chunk long, bucket int, ids binary"
    ).groupBy("chunk")
    word_ids = word_ids.agg(
        F.array_sort(F.collect_list(F.struct("bucket", "ids")))["ids"].alias("ids")
    )
    with_ids = raw_chunks.drop("by_bucket").join(word_ids, "chunk", "left")
    schema = f"chunk long, documents array<struct<{_DOCUMENT_SCHEMA}, n_known: long, base_score: double>>, tokens binary"
    chunks = checkpoint(
        map_batches(with_ids, partial(_remap_chunk_tokens, vocabulary.unigrams), schema)
    )
    release_checkpoints(raw_chunks)
    clean_up_shuffles(spark)
    return EncodedCorpus(chunks, vocabulary)


def read_chunks(batches: Batches) -> Iterator[tuple[int, pa.StructArray, np.ndarray]]:
    """Yield (chunk id, documents, decoded tokens) for each row."""
    for batch in batches:
        for row in range(len(batch)):
            tokens, _ = from_varints(batch["tokens"][row : row + 1])
            yield batch["chunk"][row].as_py(), batch["documents"][row].values, tokens


def _learn_vocabulary(
    chunk_words: DataFrame, buckets: int, docs: DataFrame
) -> Vocabulary:
    spark = chunk_words.sparkSession
    schema = "bucket int, words string, runs array<struct<count: long, length: long>>"
    word_counts = checkpoint(
        chunk_words.drop("chunk").groupBy("bucket").applyInArrow(_count_words, schema)
    )
    runs = word_counts.select("bucket", F.inline("runs"))
    histogram = (
        runs.groupBy("count")
        .agg(F.sum("length").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    lengths = histogram["words"].to_numpy()
    n_docs = docs.filter("trains").count()
    first_ids = FIRST_WORD + lengths_to_offsets(lengths)[:-1]

    # Words with the same count get a contiguous id range, which is split across buckets in bucket order.
    base_ids = F.broadcast(
        spark.createDataFrame(pa.table({"count": counts, "step_id": first_ids}))
    )
    offset = F.sum("length").over(
        Window.partitionBy("count").orderBy("bucket")
    ) - F.col("length")
    id_ranges = (
        runs.join(base_ids, "count")
        .withColumn("first_id", F.col("step_id") + offset)
        .groupBy("bucket")
    )
    id_ranges = id_ranges.agg(
        F.array_sort(F.collect_list(F.struct("first_id", "length"))).alias("runs")
    )
    table = checkpoint(word_counts.drop("runs").join(id_ranges, "bucket"))
    release_checkpoints(word_counts)
    clean_up_shuffles(spark)
    unigrams = Unigrams(
        first_ids=np.concatenate([[UNKNOWN, END], first_ids]),
        counts=np.concatenate([[0, n_docs], counts]),
        tokens=int(counts @ lengths) + n_docs,
        distinct=int(lengths.sum()) + (n_docs > 0),
    )
    return Vocabulary(table, buckets, unigrams)


def _split_chunks(buckets: int, batches: Batches) -> Batches:
    """Split batches into chunks encoded with chunk-local word ids, assigned from `FIRST_WORD` in bucket order."""
    for batch in batches:
        for rows in text_slices(batch["text"], CHUNK_BYTES, CHUNK_ROWS):
            words, codes, lengths = split_words(pc.ascii_lower(batch["text"][rows]))
            trains = batch["trains"][rows]
            counts = np.bincount(
                codes[trains.to_numpy(zero_copy_only=False).repeat(lengths)],
                minlength=len(words),
            )
            bucket_ids = hash_buckets(words, buckets)
            sort_idx = stable_argsort(bucket_ids)
            local_ids = FIRST_WORD + stable_argsort(sort_idx).astype(np.int32)
            tokens = np.insert(local_ids[codes], lengths_to_offsets(lengths)[1:], END)
            starts = run_starts(bucket_ids[sort_idx])
            offsets = np.append(starts, len(words))
            joined = pc.binary_join(to_lists(words.take(sort_idx), offsets), " ")
            counts = to_varints(counts[sort_idx], offsets)
            yield pa.record_batch(
                {
                    "documents": _single_struct_list(
                        doc_id=batch["doc_id"][rows],
                        trains=trains,
                        n_tokens=lengths + 1,
                    ),
                    "tokens": to_varints(tokens, np.array([0, len(tokens)])),
                    "by_bucket": _single_struct_list(
                        bucket=bucket_ids[sort_idx[starts]], words=joined, counts=counts
                    ),
                }
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's training words sorted by descending count, with the counts run-length encoded as `runs`."""
    totals = pa.table(
        {"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        for rows in text_slices(batch["words"], CHUNK_BYTES, CHUNK_ROWS):
            words, (counts, _) = pc.split_pattern(
                batch["words"][rows], " "
            ), from_varints(batch["counts"][rows])
            merged = pa.concat_tables(
                [
                    totals,
                    pa.table({"word": words.flatten(), "count": counts}).filter(
                        counts > 0
                    ),
                ]
            )
            summed = merged.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = summed.rename_columns({"count_sum": "count"})
    totals = totals.sort_by([("count", "descending")]).combine_chunks()
    counts = totals["count"].to_numpy()
    starts = run_starts(counts)
    joined = pc.binary_join(
        to_lists(totals["word"].combine_chunks(), np.array([0, len(totals)])), " "
    )
    runs = _single_struct_list(
        count=counts[starts], length=np.diff(starts, append=len(counts))
    )
    yield pa.record_batch(
        {"bucket": batch["bucket"][:1], "words": joined, "runs": runs}
    )


def _lookup_word_ids(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Look up the ids of each chunk's words (`asked`) in one vocabulary bucket (`known`)."""
    runs = pc.list_flatten(known["runs"]).combine_chunks()
    ids = np.append(
        span_indices(
            runs.field("first_id").to_numpy(), runs.field("length").to_numpy()
        ),
        UNKNOWN,
    )
    words, vocabulary = (
        pc.split_pattern(table["words"], " ") for table in (asked, known)
    )
    vocab_idx = (
        pc.index_in(pc.list_flatten(words), pc.list_flatten(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    encoded_ids = to_varints(
        ids[vocab_idx], lengths_to_offsets(pc.list_value_length(words).to_numpy())
    )
    return asked.select(["chunk", "bucket"]).append_column("ids", encoded_ids)


def _remap_chunk_tokens(unigrams: Unigrams, batches: Batches) -> Batches:
    for batch in batches:
        for row in (batch[i : i + 1] for i in range(len(batch))):
            tokens, _ = from_varints(row["tokens"])
            ids = np.concatenate(
                [[UNKNOWN, END], from_varints(row["ids"].flatten())[0]]
            )
            counts, (doc_ids, trains, lengths) = (
                unigrams.count(ids),
                row["documents"].flatten().flatten(),
            )
            documents = _single_struct_list(
                doc_id=doc_ids,
                trains=trains,
                n_tokens=lengths,
                n_known=run_sums((counts > 0)[tokens], lengths.to_numpy()),
                base_score=run_sums(
                    np.log10(unigrams.probability(counts))[tokens], lengths.to_numpy()
                ),
            )
            remapped = to_varints(ids[tokens], np.array([0, len(tokens)]))
            yield pa.record_batch(
                {"chunk": row["chunk"], "documents": documents, "tokens": remapped}
            )


def _single_struct_list(**fields: pa.Array | np.ndarray) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays([0, len(entries)], entries)
