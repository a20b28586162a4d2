"""Vectorised candidate generation: the first step of a large search, without materialising a row per pair.

Queries are partitioned into *blocks* with a bounded number of pairs, and a feature's posting list is shuffled once to
each block that needs it. Each query's terms are then summed in arrays, and only its *shortlist* is emitted as rows: the
pairs that can still make its top k. Blocks run in batches (`waves`), so only one batch's shuffle is on disk at a time.

The posting list of a hot feature holds only its top items. Every item has a `signature`, a bitmask of its hot features.
A pair is partially scored (`is_open`) if the signature indicates a possible shared hot feature that is not yet scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tunekin.functions.measures import Measure
from tunekin.operators import skew
from tunekin.operators.pairing import ItemIndex, Pairing
from tunekin.sources.checkpoints import SizedFrame, checkpoint, save

# A vectorised task handles this many times more pairs than a row-based one.
_ARRAY_GAIN = 4
# A batch has about this many pairs per index entry, or this many blocks, whichever is larger.
_WAVE_PAIRS_PER_ENTRY = 16
WAVE_BLOCKS = 64
# The most frequent hot features each get a dedicated signature bit. The rest share the next bit.
OWN_BITS = 62


def build_posting_lists(
    index: ItemIndex, top_items: DataFrame | None, expected_rows: int
) -> SizedFrame:
    """Build one row per feature, with its `bit` (0 for cold features) and an array for each posting column."""
    postings = index.quiet.withColumns(
        {"copies": F.lit(1).cast("long"), "bit": F.lit(0).cast("long")}
    )
    columns = [*index.columns, "value"]
    has_nulls = F.expr(
        f"bool_or({' OR '.join(f'{column} IS NULL' for column in columns)}) AS has_nulls"
    )
    if top_items is not None:
        hot_entries = _assign_feature_bits(index)
        hot_postings = hot_entries.join(
            top_items, ["feature", "item_id"], "left_semi"
        ).select(*postings.columns)
        signatures = save(
            hot_entries.groupBy("item_id").agg(F.bit_or("bit").alias("signature"))
        )
        postings = _join_signatures(
            postings.union(hot_postings), signatures, index, expected_rows
        ).fillna(0, ["signature"])
        columns.append("signature")
    posting_lists = skew.repartition_for_fan_out(
        postings, ["feature"], expected_rows
    ).groupBy("feature", "bit")
    posting_lists = posting_lists.agg(
        F.collect_list(F.struct(*columns, "copies")).alias("members"), has_nulls
    ).selectExpr(
        "feature",
        "bit",
        "has_nulls",
        *[f"members.{column} AS {column}" for column in columns],
        "IF(bit = 0, array(), members.copies) AS copies",
    )
    with_feature_ids = posting_lists.join(
        index.features.lookup.select("feature", "feature_id"), "feature"
    )
    return save(
        with_feature_ids,
        entries=F.sum(F.size("item_id")),
        has_nulls=F.bool_or("has_nulls"),
    )


def _join_signatures(
    postings: DataFrame, signatures: SizedFrame, index: ItemIndex, expected_rows: int
) -> DataFrame:
    if signatures.is_small:
        return postings.join(signatures.lookup, "item_id", "left")
    # The index entries identify hot items just as well, and counting the postings would recompute their join.
    key_counts = index.entries.groupBy("item_id").agg(F.count("*").alias("load"))
    return skew.salted_join(
        postings, signatures.frame, key_counts, "left", expected_rows
    )


def _assign_feature_bits(index: ItemIndex) -> DataFrame:
    top_features = (
        index.features.frame.filter("is_crowded")
        .orderBy(F.desc("audience"), "feature")
        .limit(OWN_BITS)
    )
    positions = top_features.agg(F.collect_list("feature").alias("all")).selectExpr(
        "posexplode(all) AS (place, feature)"
    )
    bits = checkpoint(positions.selectExpr("feature", "shiftleft(1L, place) AS bit"))
    return index.crowded.frame.join(F.broadcast(bits), "feature", "left").fillna(
        1 << OWN_BITS, ["bit"]
    )


class QueryBlocks:
    """The narrow queries of a pairing, partitioned into blocks.

    `add_pruning_columns` takes one row per query and adds three columns: the number of pairs to keep (`wanted`), and
    the maximum `gain` and `loss` that hot features can contribute to a partially scored pair.
    """

    def __init__(
        self,
        pairing: Pairing,
        posting_lists: SizedFrame,
        add_pruning_columns: Callable[[DataFrame], DataFrame],
    ):
        self._pairing = pairing
        self._audiences = posting_lists
        self._block_pairs = _ARRAY_GAIN * skew.TASK_ROWS
        self.waves = self.waves_for(pairing.pairs)
        blocked_queries = self._placed(add_pruning_columns(self._packed_queries()))
        self._queries = save(
            blocked_queries, has_nulls=F.bool_or("has_nulls"), last_block=F.max("block")
        )
        self.has_nulls = bool(
            posting_lists.metrics["has_nulls"] or self._queries.metrics["has_nulls"]
        )

    def waves_for(self, pairs: int) -> int:
        index_pair_budget = _WAVE_PAIRS_PER_ENTRY * (
            self._audiences.metrics["entries"] or 0
        )
        return math.ceil(
            pairs / max(index_pair_budget, WAVE_BLOCKS * self._block_pairs)
        )

    @property
    def plain_audiences(self) -> DataFrame:
        """The posting lists in the schema that `Pairing.pair_out` expects."""
        masked_values = F.expr(
            "IF(bit = 0, value, array_repeat(double(NULL), size(value)))"
        )
        postings = F.arrays_zip(*self._pairing.item_columns, "value").alias("members")
        return self._audiences.frame.withColumn("value", masked_values).select(
            "feature", postings
        )

    def shortlists(self, batch: int, measure: Measure) -> DataFrame:
        """Return one batch's candidate pairs. Where `is_open` is set, `total` and `shared` cover only cold features."""
        pairing = self._pairing
        queries = self._queries.frame.filter(F.col("block") % self.waves == batch)
        queries = queries.withColumn("block", F.expr(f"int(block div {self.waves})"))
        num_tasks = min(
            (self._queries.metrics["last_block"] or 0) // self.waves + 1,
            skew.MAX_PARTITIONS,
        )
        feature_blocks = queries.select(
            "block", F.explode("feature_id").alias("feature_id")
        ).repartition("feature_id")
        feature_blocks = feature_blocks.groupBy("feature_id").agg(
            F.collect_set("block").alias("blocks")
        )
        posting_lists = self._audiences.frame.drop("feature", "has_nulls").join(
            feature_blocks, "feature_id"
        )
        posting_lists = posting_lists.withColumn(
            "destination", F.explode("blocks")
        ).drop("blocks")

        def group_by_block(df: DataFrame, key: str) -> GroupedData:
            # Re-alias the columns to avoid ambiguous references, since both sides derive from the query table.
            aliased = df.toDF(*df.columns)
            # Each task sorts its whole input, and hash partitioning would assign several blocks to some tasks.
            return aliased.repartitionById(num_tasks, key).groupBy(key)

        schema = queries.select(*pairing.query_columns).schema
        for column in pairing.item_columns:
            schema = schema.add(
                column, posting_lists.schema[column].dataType.elementType
            )
        schema = (
            schema.add("total", "double")
            .add("shared", "long")
            .add("is_open", "boolean")
        )
        shortlist_udf = _make_shortlist_udf(
            measure, pairing.query_columns, pairing.item_columns
        )
        return (
            group_by_block(queries, "block")
            .cogroup(group_by_block(posting_lists, "destination"))
            .applyInArrow(shortlist_udf, schema)
        )

    def _packed_queries(self) -> DataFrame:
        pairing = self._pairing
        null_predicate = " OR ".join(
            f"{column} IS NULL" for column in (*pairing.query_columns, "weight")
        )
        queries = skew.repartition_for_fan_out(
            pairing.narrow_entries, pairing.by, pairing.query_entries
        ).groupBy(*pairing.query_columns)
        packed = queries.agg(
            F.expr("collect_list(struct(feature_id, weight)) AS entries"),
            F.expr("sum(fan_out) AS pairs"),
            F.expr(
                f"max(IF(greatest(audience, askers) > {pairing.crowd}, NULL, (audience, feature_id))) AS anchor"
            ),
            F.expr(f"bool_or({null_predicate}) AS has_nulls"),
        )
        return packed.selectExpr("*", "entries.feature_id", "entries.weight").drop(
            "entries"
        )

    def _placed(self, queries: DataFrame) -> DataFrame:
        """Assign blocks by most frequent cold feature (`anchor`), as queries that share it tend to share others."""
        key_cols = self._pairing.by
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(num_cores, math.ceil(self._pairing.pairs / self._block_pairs))
        bucket_hash = F.when(F.col("anchor").isNull(), F.xxhash64(*key_cols)).otherwise(
            F.xxhash64("anchor")
        )
        bucketed = queries.withColumn("bucket", F.pmod(bucket_hash, F.lit(num_buckets)))
        cumulative_pairs = F.sum("pairs").over(
            Window.partitionBy("bucket").orderBy("anchor", *key_cols)
        )
        overflow = F.floor(cumulative_pairs / (1.5 * self._block_pairs))
        return bucketed.withColumn(
            "block", F.col("bucket") + num_buckets * overflow
        ).drop("bucket", "anchor", "pairs")


def _make_shortlist_udf(
    measure: Measure, query_columns: list[str], item_columns: list[str]
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block Arrow UDF. It references nothing in this package, which executors may not have installed."""
    term = measure.array_term
    normalise = measure.array_normalise
    scale = 10.0**measure.decimals
    min_shared = measure.min_shared
    shared_bit = 1 << OWN_BITS

    def flatten_column(table: pa.Table, column: str) -> np.ndarray:
        return pc.list_flatten(table[column]).to_numpy()

    def get_prune_mask(
        lower: np.ndarray, upper: np.ndarray, is_eligible: np.ndarray, k: int
    ) -> np.ndarray:
        """Flag the pairs that rank below `k` others regardless of score rounding. Inputs must be sorted by item id."""
        rounded_lower = np.floor((lower - np.abs(lower) * 1e-12) * scale + 0.49)
        rounded_upper = np.floor((upper + np.abs(upper) * 1e-12) * scale + 0.51)
        eligible_bounds = rounded_lower[is_eligible & np.isfinite(rounded_lower)]
        if len(eligible_bounds) < k:
            return np.zeros(len(rounded_lower), bool)
        threshold = np.partition(eligible_bounds, -k)[-k]
        last_tied = np.flatnonzero(is_eligible & (rounded_lower == threshold))[
            k - np.count_nonzero(eligible_bounds > threshold) - 1
        ]
        prune_mask = rounded_upper < threshold
        prune_mask[last_tied + 1 :] = rounded_upper[last_tied + 1 :] <= threshold
        return prune_mask

    def shortlist_block(queries: pa.Table, posting_lists: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(posting_lists["item_id"]).to_numpy()
        bits = posting_lists["bit"].to_numpy()
        offsets = sizes.cumsum() - sizes
        items = {
            column: flatten_column(posting_lists, column) for column in item_columns
        }
        ids = items["item_id"]
        values = flatten_column(posting_lists, "value")
        if bits.any():
            signatures = flatten_column(posting_lists, "signature")
            copies = flatten_column(posting_lists, "copies")
            cold_offsets = (sizes * (bits == 0)).cumsum()
        list_indices = pc.index_in(
            pc.list_flatten(queries["feature_id"]),
            posting_lists["feature_id"].combine_chunks(),
        ).to_numpy()
        weights = flatten_column(queries, "weight")
        query_rows = queries.drop_columns(["feature_id", "weight"]).to_pylist()

        def shortlist_query(
            list_idx: np.ndarray, query_weights: np.ndarray, query: dict
        ) -> tuple[np.ndarray, ...]:
            counts = sizes[list_idx]
            entry_idx = np.arange(len(list_idx)).repeat(counts)
            posting_idx = (offsets[list_idx] - counts.cumsum() + counts)[
                entry_idx
            ] + np.arange(len(entry_idx))
            matched_ids = ids[posting_idx]
            order = matched_ids.argsort()
            entry_idx = entry_idx[order]
            posting_idx = posting_idx[order]
            matched_ids = matched_ids[order]
            is_first = np.concatenate(([True], matched_ids[1:] != matched_ids[:-1]))
            pair_idx = is_first.cumsum() - 1
            item_idx = posting_idx[is_first]
            terms = term(query_weights[entry_idx], values[posting_idx])
            is_partial = np.zeros(len(item_idx), bool)
            if query_mask := np.bitwise_or.reduce(bits[list_idx]):
                is_cold = (bits[list_idx] == 0)[entry_idx]
                hot_idx = np.flatnonzero(~is_cold)
                hot_list_idx = list_idx[entry_idx[hot_idx]]
                hot_pair_idx = pair_idx[hot_idx]
                seen_bits = np.zeros(len(item_idx), np.int64)
                hot_copies = copies[posting_idx[hot_idx] - cold_offsets[hot_list_idx]]
                np.bitwise_or.at(
                    seen_bits, hot_pair_idx, bits[hot_list_idx] & ~shared_bit
                )
                is_partial = signatures[item_idx] & query_mask & ~seen_bits != 0
                cold_total = np.bincount(pair_idx, np.where(is_cold, terms, 0))
                cold_shared = np.bincount(pair_idx, is_cold)
                known_total = cold_total + np.bincount(
                    hot_pair_idx, terms[hot_idx] * hot_copies, len(item_idx)
                )
                known_shared = cold_shared + np.bincount(
                    hot_pair_idx, hot_copies, len(item_idx)
                )
                total = np.where(is_partial, cold_total, known_total)
                shared = np.where(is_partial, cold_shared, known_shared)
                bounds = known_total - np.where(
                    is_partial, query["loss"], 0
                ), known_total + np.where(is_partial, query["gain"], 0)
            else:
                total = np.bincount(pair_idx, terms)
                shared = np.bincount(pair_idx)
                bounds, known_shared = (total, total), shared
            candidates = np.flatnonzero(is_partial | (known_shared >= min_shared))
            bounds = [bound[candidates] for bound in bounds]
            if normalise:
                bounds = [
                    normalise(
                        bound,
                        query["query_norm"],
                        items["item_norm"][item_idx[candidates]],
                    )
                    for bound in bounds
                ]
            candidates = candidates[
                ~get_prune_mask(
                    *bounds, known_shared[candidates] >= min_shared, query["wanted"]
                )
            ]
            return (
                item_idx[candidates],
                total[candidates],
                shared[candidates],
                is_partial[candidates],
            )

        spans = pairwise(
            [0, *pc.list_value_length(queries["weight"]).to_numpy().cumsum()]
        )
        with np.errstate(all="ignore"):
            shortlists = [
                shortlist_query(list_indices[start:end], weights[start:end], query)
                for (start, end), query in zip(spans, query_rows)
            ]
        item_idx, total, shared, is_partial = map(np.concatenate, zip(*shortlists))
        query_idx = np.arange(len(shortlists)).repeat(
            [len(shortlist[0]) for shortlist in shortlists]
        )
        return pa.table(
            {column: queries[column].take(query_idx) for column in query_columns}
            | {column: items[column][item_idx] for column in item_columns}
            | {"total": total, "shared": shared.astype(np.int64), "is_open": is_partial}
        )

    return shortlist_block
