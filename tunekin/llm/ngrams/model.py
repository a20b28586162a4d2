"""Distributed training and scoring for an unpruned n-gram model. No task holds more than one shard of the n-grams.

N-grams are stored in reverse, from the predicted word back through its context, and sharded by their last two words
(Brants et al., 2007). An n-gram's lower-order backoff n-grams therefore lie on the same path in that shard's trie.

The model interpolates all orders. With n denoting training counts and h ranging over the suffixes of a word's context,

    p(word | context) = (p1(word) + sum of n(h word) / mass(h)) / (1 + sum of n(h) / mass(h)),

where p1 is the add-one unigram probability and the mass is set by `Smoothing`. The denominator depends on the n-gram
that ends one token earlier, so it is folded into that n-gram's score (as in Heafield, Koehn and Lavie, 2012). Each node
thus stores one quantised score, each token needs one lookup, and a text's token scores sum to its log10 probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.llm.arrays import (
    apply_in_blocks,
    mix64,
    lengths_to_offsets,
    run_starts,
    stable_argsort,
    text_slices,
)
from tunekin.llm.ngrams.corpus import (
    END,
    EncodedCorpus,
    Unigrams,
    Vocabulary,
    encode_corpus,
    read_chunks,
)
from tunekin.llm.ngrams.trie import LevelNodes, Trie, build_levels, write_trie
from tunekin.llm.ngrams.varints import (
    from_varints,
    to_varints,
    zigzag_decode,
    zigzag_encode,
)
from tunekin.llm.workers import Batches, map_batches
from tunekin.sources.checkpoints import (
    SizedFrame,
    clean_up_shuffles,
    save,
    create_scratch_folder,
)

SHARD_TOKENS = 1_000_000
# Size limit per slice of shuffled rows, measured on the `word0` column: about a million n-grams.
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 1 << 20
# Combines the word ids of an n-gram into a single hash. Any large odd number works.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Smoothing:
    """Parameters for weighting contexts against the unigram model and for quantising log10 probabilities.

    A context's mass is `scale * (1 + e) ** power`, where e is its expected count if words were independent. By Heaps'
    law this approximates its number of distinct successors, which would take an extra shuffle to count exactly as in
    Witten-Bell smoothing.
    """

    scale: float = 10.0
    power: float = 0.7
    steps_per_unit: int = 64

    def quantised(
        self,
        unigrams: Unigrams,
        levels: Sequence[LevelNodes],
        counts: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        """Return the quantised score of each trie node, given the `counts` for every level after the first."""
        word_counts = unigrams.count(levels[0].words)
        numerators = unigrams.probability(word_counts)
        is_end = levels[0].words == END
        expected = word_counts.astype(float)
        context_expected = np.full(len(word_counts), float(unigrams.tokens))
        denominators = 1 + word_counts / self._mass(expected)
        ratios = [np.where(is_end, numerators, numerators / denominators)]
        for depth, ((parents, words), count) in enumerate(
            zip(levels[1:], counts), start=2
        ):
            word_probs = unigrams.count(words) / unigrams.tokens
            context_expected = context_expected[parents] * word_probs
            is_end = is_end[parents]
            denominators = denominators[parents]
            numerators = numerators[parents] + count / self._mass(context_expected)
            # Highest-order n-grams are never used as a context.
            if depth < len(levels):
                expected = expected[parents] * word_probs
                denominators += count / self._mass(expected)
            ratios.append(np.where(is_end, numerators, numerators / denominators))
        return [
            np.rint(np.log10(ratio) * self.steps_per_unit).astype(np.int64)
            for ratio in ratios
        ]

    def opening_cost(self, unigrams: Unigrams, order: int) -> float:
        """Return the log10 denominator for a text's first token, whose context consists only of end tokens."""
        n_docs = unigrams.count(END)
        expected = n_docs * (n_docs / max(unigrams.tokens, 1)) ** np.arange(order - 1)
        return float(np.log10(1 + (n_docs / self._mass(expected)).sum()))

    def _mass(self, expected_counts: np.ndarray) -> np.ndarray:
        return self.scale * (1 + expected_counts) ** self.power


@dataclass(frozen=True)
class NgramModel:
    """A trained model. `tries` has one row per non-empty `shard`, with its `file` in `folder`, `ngrams` and `bytes`."""

    vocabulary: Vocabulary
    order: int
    smoothing: Smoothing
    shards: int
    folder: str
    tries: SizedFrame

    def score(self, docs: DataFrame | EncodedCorpus) -> DataFrame:
        """Return one row of scores per document, tokenised as in `encode_corpus`. Empty input returns no rows.

        The columns are `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (unigram log10
        probability) and `score` (full-model log10 probability, accurate to half a quantisation step per token).
        All out-of-vocabulary words map to one token. A model trained on an empty corpus scores every text as 0.
        """
        corpus = (
            docs
            if isinstance(docs, EncodedCorpus)
            else encode_corpus(docs, F.lit(False), self.vocabulary)
        )
        if corpus.vocabulary is not self.vocabulary:
            raise ValueError("The corpus was encoded with another vocabulary")
        unigrams = self.vocabulary.unigrams
        build_requests = partial(_build_lookup_requests, self.order, self.shards)
        requests = map_batches(
            corpus.chunks, build_requests, f"{_shuffled_schema(self.order)}, chunk long"
        )
        # Any task can open any trie, so lookup requests for a hot shard can be split across tasks.
        with_files = requests.join(
            self.tries.lookup.select("shard", "file"), "shard", "left"
        )
        sorted_by_shard = with_files.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        lookup_ngrams = partial(
            _lookup_ngrams, self.order, self.folder, unigrams, self.smoothing
        )
        partial_sums = map_batches(
            sorted_by_shard, lookup_ngrams, "chunk long, places binary, sums binary"
        )
        sums = partial_sums.groupBy("chunk").applyInArrow(
            _document_sums, "chunk long, place long, steps long"
        )

        documents = corpus.chunks.select(
            "chunk", F.posexplode("documents").alias("place", "document")
        )
        score = F.col(
            "steps"
        ) / self.smoothing.steps_per_unit - self.smoothing.opening_cost(
            unigrams, self.order
        )
        return documents.join(sums, ["chunk", "place"]).select(
            "document.*", F.least(score, F.lit(0.0)).alias("score")
        )


def train_model(
    corpus: EncodedCorpus, order: int = 3, smoothing: Smoothing = Smoothing()
) -> NgramModel:
    """Count all n-grams up to `order` in the training documents, and store them in the shared checkpoint folder."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = corpus.chunks.sparkSession
    unigrams = corpus.vocabulary.unigrams
    shards = max(
        math.ceil(unigrams.tokens / SHARD_TOKENS), spark.sparkContext.defaultParallelism
    )
    folder, _ = create_scratch_folder(spark, "tries")

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_trie(order, folder, unigrams, smoothing, batches)

    ngram_counts = map_batches(
        corpus.chunks, partial(_count_ngrams, order, shards), _shuffled_schema(order)
    )
    # Partition explicitly: AQE sizes partitions by bytes and would coalesce many of these compact shards into one task.
    by_shard = ngram_counts.repartitionById(shards, F.col("shard")).groupBy("shard")
    tries = save(
        by_shard.applyInArrow(
            build_shard, "shard int, file string, ngrams long, bytes long"
        )
    )
    clean_up_shuffles(spark)
    return NgramModel(corpus.vocabulary, order, smoothing, shards, folder, tries)


def _shuffled_schema(order: int) -> str:
    """Return the row schema for a chunk's n-grams in one shard. `numbers` holds their counts or document indices."""
    return ", ".join(
        ["shard int", *(f"word{lag} binary" for lag in range(order)), "numbers binary"]
    )


def _ngrams(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the tokens lagged by 0 to `order - 1` positions, padding the start of each text with end tokens."""
    columns = [tokens, np.roll(tokens, 1)]
    while len(columns) < order:
        columns.append(np.where(columns[-1] == END, END, np.roll(columns[-1], 1)))
    return columns


def _hash_to_buckets(columns: Sequence[np.ndarray], n_buckets: int) -> np.ndarray:
    def assign_buckets(*words: np.ndarray) -> np.ndarray:
        hashes = mix64(reduce(lambda acc, word: acc * _HASH_MULTIPLIER + word, words))
        return (
            (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        ).astype(np.uint32)

    return apply_in_blocks(assign_buckets, *columns)


def _rows_by_shard(
    shards: int, columns: Sequence[np.ndarray], values: np.ndarray
) -> pa.RecordBatch:
    shard_ids = _hash_to_buckets(columns[:2], shards)
    sort_idx = stable_argsort(shard_ids)
    starts = run_starts(shard_ids[sort_idx])
    fields = {f"word{lag}": column for lag, column in enumerate(columns)} | {
        "numbers": values
    }
    packed = {
        name: to_varints(column[sort_idx], np.append(starts, len(sort_idx)))
        for name, column in fields.items()
    }
    return pa.record_batch({"shard": shard_ids[sort_idx[starts]], **packed})


def _slices(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield size-limited slices of the shuffled rows along with their decoded word id columns."""
    for rows in text_slices(batch["word0"], _BATCH_BYTES, _BATCH_ROWS):
        yield batch[rows], [
            from_varints(batch[f"word{lag}"][rows])[0] for lag in range(order)
        ]


def _merge_counts(
    columns: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum the counts of duplicate n-grams. The hash is only a sort key; equality is checked on the word ids."""
    sort_idx = stable_argsort(_hash_to_buckets(columns, 1 << 32))
    columns = [col[sort_idx] for col in columns]
    starts = run_starts(*columns)
    return [col[starts] for col in columns], np.diff(
        lengths_to_offsets(counts[sort_idx])[starts], append=counts.sum()
    )


def _count_ngrams(order: int, shards: int, batches: Batches) -> Batches:
    for _, documents, tokens in read_chunks(batches):
        train_mask = documents.field("trains").to_numpy(zero_copy_only=False)
        if train_mask.any():
            tokens = tokens[train_mask.repeat(documents.field("n_tokens").to_numpy())]
            yield _rows_by_shard(
                shards,
                *_merge_counts(_ngrams(tokens, order), np.ones(len(tokens), np.int8)),
            )


def _build_trie(
    order: int, folder: str, unigrams: Unigrams, smoothing: Smoothing, batches: Batches
) -> Batches:
    columns, counts, merge_threshold = (
        [np.zeros(0, np.int64)] * order,
        np.zeros(0, np.int64),
        _BATCH_ROWS,
    )
    for batch in batches:
        for rows, new_columns in _slices(batch, order):
            if len(counts) > merge_threshold:
                columns, counts = _merge_counts(columns, counts)
                merge_threshold = max(merge_threshold, 2 * len(counts))
            columns = [np.concatenate(pair) for pair in zip(columns, new_columns)]
            counts = np.concatenate([counts, from_varints(rows["numbers"])[0]])

    levels, leaves = build_levels(columns)
    level_counts = [np.bincount(leaves, counts)]
    for level in levels[:1:-1]:
        level_counts.insert(0, np.bincount(level.parents, level_counts[0]))
    file, size = write_trie(
        folder, levels, smoothing.quantised(unigrams, levels, level_counts)
    )
    n_ngrams = sum(map(len, level_counts))
    yield pa.record_batch(
        {
            "shard": batch["shard"][:1],
            "file": [file],
            "ngrams": [n_ngrams],
            "bytes": [size],
        }
    )


def _build_lookup_requests(order: int, shards: int, batches: Batches) -> Batches:
    for chunk, documents, tokens in read_chunks(batches):
        doc_idx = np.arange(len(documents)).repeat(
            documents.field("n_tokens").to_numpy()
        )
        rows = _rows_by_shard(shards, _ngrams(tokens, order), doc_idx)
        yield rows.append_column("chunk", pa.array(np.full(len(rows), chunk)))


def _lookup_ngrams(
    order: int, folder: str, unigrams: Unigrams, smoothing: Smoothing, batches: Batches
) -> Batches:
    """Yield each request row's document indices (`places`) and per-document `sums` of quantised n-gram scores."""
    open_trie = lru_cache(maxsize=1)(partial(Trie, folder))
    for batch in batches:
        shard_starts = run_starts(batch["shard"].to_numpy())
        for start, stop in zip(shard_starts, [*shard_starts[1:], len(batch)]):
            file = batch["file"][start].as_py()
            for rows, columns in _slices(batch[start:stop], order):
                levels, leaves = build_levels(columns if file else columns[:1])
                (scores,) = smoothing.quantised(unigrams, levels[:1], [])
                if file:
                    scores = open_trie(file).longest_matches(levels, scores)
                doc_idx, lengths = from_varints(rows["numbers"])
                starts = run_starts(np.arange(len(rows)).repeat(lengths), doc_idx)
                sums = np.add.reduceat(scores[leaves], starts)
                offsets = np.searchsorted(starts, lengths_to_offsets(lengths))
                packed = {
                    "places": to_varints(doc_idx[starts], offsets),
                    "sums": to_varints(zigzag_encode(sums), offsets),
                }
                yield pa.record_batch({"chunk": rows["chunk"], **packed})


def _document_sums(answers: pa.Table) -> pa.Table:
    """Sum the partial scores from all shards for each document in one chunk."""
    doc_idx, sums = (
        from_varints(answers[name].combine_chunks())[0] for name in ("places", "sums")
    )
    totals = np.zeros(doc_idx.max() + 1, np.int64)
    np.add.at(totals, doc_idx, zigzag_decode(sums))
    chunk_ids = pa.repeat(answers["chunk"][0], len(totals))
    return pa.table(
        {"chunk": chunk_ids, "place": np.arange(len(totals)), "steps": totals}
    )
