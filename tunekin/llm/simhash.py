"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are indexed in one table per segment. Two fingerprints within a small Hamming distance are within an even
smaller distance in some segment, so probing a small Hamming ball around each segment finds every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.graph.components import connected_components
from tunekin.llm.documents import filter_kept_documents, text_hash
from tunekin.llm.ordering import long_array
from tunekin.llm.workers import text_udf
from tunekin.operators.skew import lookup_join, with_group_totals
from tunekin.sources.checkpoints import checkpoint, save

BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 65_535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Return `doc_id`, `text_tag`, `fingerprint` (a long), `component_id` and `kept` for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Each connected component is
    identified by its smallest `doc_id` (nulls last), and that document is marked `kept`. Duplicate rows get the same
    result. A text that is null or has no words gets fingerprint 0 and is matched like any other. Other columns are
    ignored. `num_segments` and `max_bucket_size` affect only performance: see `find_hamming_pairs`.
    """
    fingerprint = text_udf(
        docs.sparkSession, partial(_fingerprints, shingle_words), "long"
    )("text")
    fingerprints = checkpoint(
        docs.select("doc_id", text_hash(), fingerprint.alias("fingerprint"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_tag")
    # Deduplicate so that each fingerprint is searched only once.
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own"), F.count("*").alias("rows")
        )
    )

    components = connected_components(
        find_hamming_pairs(
            distinct.select("fingerprint"), max_distance, num_segments, max_bucket_size
        )
    )
    with_components = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = with_components.filter("component IS NOT NULL OR rows > 1")
    grouped = checkpoint(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = with_group_totals(grouped, ["component"], leader=F.min("own"))
    representatives = save(representatives.select("fingerprint", "rows", "leader"))

    representative = F.coalesce("leader", sort_key)
    result_columns = [
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("kept"),
    ]
    return lookup_join(
        fingerprints, representatives, ["fingerprint"], "rows", "left"
    ).select(*fingerprints.columns, *result_columns)


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row of `docs` per component from `find_near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Return all unique pairs (`node`, `other`) of the distinct `fingerprint` values within `max_distance` bits.

    Each probe is joined to the bucket for one segment value, and candidates are verified on the full Hamming distance.
    Hot buckets, with more than `max_bucket_size` fingerprints, are excluded from this join. Their probes are instead
    expanded to every possible fingerprint within the distance and matched exactly. This bounds the work per probe,
    however similar the documents are.
    """
    if max_distance < 0 or num_segments < 1:
        raise ValueError(
            "max_distance must not be negative, and segments must be positive"
        )
    num_segments = min(num_segments, max_distance + 1)
    segment_bits = [
        range(BITS * segment // num_segments, BITS * (segment + 1) // num_segments)
        for segment in range(num_segments)
    ]
    masks = long_array(_signed_mask(span) for span in segment_bits)
    segmented = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("segment", "mask")
    )
    index = segmented.selectExpr(
        "segment", "fingerprint & mask AS value", "fingerprint AS other"
    )

    # The sum of (radius + 1) exceeds the distance, so by the pigeonhole principle some segment is within its radius.
    flip_masks = [
        _hamming_ball_masks(span, (max_distance - segment) // num_segments)
        for segment, span in enumerate(segment_bits)
    ]
    probes = segmented.withColumn(
        "flips", F.explode(F.array(*flip_masks)[F.col("segment")])
    )
    probes = probes.selectExpr(
        "fingerprint AS node",
        "segment",
        "flips",
        "(fingerprint ^ flips) & mask AS value",
    )
    # Pairs are symmetric, so probe only from the side with the larger segment value.
    probes = probes.filter("value <= value ^ flips")

    bucket_keys = ["segment", "value"]
    hot_buckets = save(
        index.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select(*bucket_keys)
    )
    cold_probes, cold_index = (
        df.join(hot_buckets.lookup, bucket_keys, "left_anti") for df in (probes, index)
    )
    # Force a sort-merge join: Spark's size estimates ignore that probes outnumber fingerprints, so it might broadcast them.
    candidate_pairs = [
        cold_probes.join(cold_index.hint("merge"), bucket_keys).select("node", "other")
    ]
    if hot_buckets.rows:
        hot_probes = probes.join(
            hot_buckets.lookup, bucket_keys, "left_semi"
        ).repartition("node")
        expanded = _enumerate_candidates(hot_probes, segment_bits, max_distance)
        candidate_pairs.append(
            expanded.join(fingerprints.toDF("other"), "other", "left_semi").select(
                "node", "other"
            )
        )
    pairs = reduce(DataFrame.union, candidate_pairs).filter(
        f"bit_count(node ^ other) BETWEEN 1 AND {max_distance}"
    )
    return pairs.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    ).distinct()


def _enumerate_candidates(
    probes: DataFrame, segment_bits: list[range], max_distance: int
) -> DataFrame:
    """Expand each probe to every fingerprint `other` that has its segment value and is within `max_distance` of `node`."""
    masks_by_segment = []
    for span in segment_bits:
        other_bits = [bit for bit in range(BITS) if bit not in span]
        masks_by_segment.append(
            F.array(
                *(
                    _hamming_ball_masks(other_bits, max_distance - num_flips)
                    for num_flips in range(max_distance + 1)
                )
            )
        )
    extra_flips = F.explode(
        F.array(*masks_by_segment)[F.col("segment")][F.bit_count("flips")]
    )
    return probes.withColumn("further", extra_flips).selectExpr(
        "node", "node ^ flips ^ further AS other"
    )


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Column:
    """Return all bitmasks that set at most `radius` of the given bits."""
    return long_array(
        _signed_mask(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    )


def _signed_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.fill_null("").cast(pa.binary()).to_pylist()):
        hashes = map(
            xxhash.xxh64_intdigest, _shingles(text, shingle_words), repeat(_SEED)
        )
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8), bitorder="little")
                .reshape(-1, BITS)
                .sum(0, dtype=np.uint16)
            )
            num_shingles += len(batch)
        majority_bits[row] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _shingles(text: bytes, length: int) -> Iterator[bytes]:
    """Return ASCII-lowercased shingles of `length` words, or one shingle of all the words if there are fewer."""
    words = text.lower().split()
    return map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(length, len(words))))),
    )
