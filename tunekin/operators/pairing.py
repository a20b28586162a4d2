"""Join sparse vectors on shared features while avoiding a pair explosion on hot features.

Users are vectors over tracks, tracks are vectors over users, and so on. Both sides are DataFrames of entries:

    queries   the `by` columns, `feature`, `weight` and optionally `query_norm`; one row per query and feature
    items     `item_id`, `feature`, `value` and optionally `item_norm`; an item may have duplicate features

A feature is *hot* (`crowded`) if it has more than `crowd` item entries, and *cold* (`quiet`) otherwise. Only cold
features are joined directly, so a query entry yields at most `crowd` pairs. Hot features are looked up for existing
candidate pairs, and each operator has its own exact method for finding pairs that share only hot features.

A query is *wide* if it yields more pairs than one task should process or has many hot features, otherwise *narrow*.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from contextvars import copy_context
from functools import cached_property, partial
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunekin.operators import skew
from tunekin.sources.checkpoints import SizedFrame, checkpoint, save

CROWD = 2000
MANY_CROWDED = 200
# A task can emit about this many times more pairs, packed into arrays, than it can aggregate.
_PACKING_GAIN = 10
# A bitmap covers 32,768 items and costs about as much to process as this many regular rows.
_BITMAP_ROWS = 50

# Transforms the rows of either narrow or wide queries. The flag is true for wide queries.
ByWidth = Callable[[DataFrame, bool], DataFrame]
Built = TypeVar("Built")


def more_frequent_entries_window(partition_cols: Sequence[str]) -> WindowSpec:
    """Return a window over the same vector's entries whose features are more frequent than the current row's."""
    window = Window.partitionBy(*partition_cols).orderBy(F.desc("audience"), "feature")
    return window.rowsBetween(Window.unboundedPreceding, -1)


class ItemIndex:
    """The query-independent side of a pairing, reusable across query batches.

    Each table is built lazily and has the same lifetime as checkpoints created in the same scope as the index.
    """

    def __init__(
        self,
        items: DataFrame,
        crowd: int | None = None,
        features: SizedFrame | None = None,
    ):
        self.entries = items
        self.crowd = crowd or CROWD
        self.columns = ["item_id", *{"item_norm"}.intersection(items.columns)]
        self._built: dict[Hashable, Any] = {"features": features} if features else {}
        self._scope = copy_context()

    def once(self, name: Hashable, build: Callable[[], Built]) -> Built:
        if name not in self._built:
            self._built[name] = self._scope.copy().run(build)
        return self._built[name]

    @property
    def features(self) -> SizedFrame:
        """Per-feature statistics: `feature_id`, `audience`, `fan_out`, `first_id` (lowest item ID) and `is_crowded`."""
        return self.once(
            "features",
            lambda: save(
                _compute_feature_stats(self.entries, self.crowd),
                **_index_size_aggregates(),
            ),
        )

    @property
    def quiet(self) -> DataFrame:
        columns = [*self.columns, "feature", "value"]
        # The join keys alone can still be broadcast when the full feature statistics are far too large.
        cold_keys = SizedFrame(
            self.features.frame.filter("NOT is_crowded").select("feature"),
            self.features.rows,
        )
        if cold_keys.is_small:
            return self.entries.join(cold_keys.lookup, "feature", "left_semi").select(
                *columns
            )
        return self._described.filter("NOT is_crowded").select(*columns)

    @property
    def crowded(self) -> SizedFrame:
        """Distinct hot-feature entries, with their row count as `copies` and the feature's `audience` and `first_id`."""

        def build() -> SizedFrame:
            # There are few hot features, so selecting their entries rarely requires a shuffle.
            hot_features = SizedFrame(
                self.features.frame.filter("is_crowded"),
                self.features.metrics["crowded"],
            )
            entries = skew.lookup_join(
                self.entries, hot_features, ["feature"], "audience"
            )
            entries = entries.groupBy(
                *self.columns, "feature", "audience", "first_id", "value"
            )
            return save(entries.agg(F.count("*").alias("copies")))

        return self.once("crowded", build)

    @property
    def _described(self) -> DataFrame:
        join = partial(skew.lookup_join, expected_rows=self.features.metrics["entries"])
        return self.once(
            "described",
            lambda: join(self.entries, self.features, ["feature"], "audience"),
        )


def _index_size_aggregates() -> dict[str, Column]:
    return {
        "crowded": F.expr("count_if(is_crowded)"),
        "entries": F.expr("coalesce(sum(audience), 0)"),
    }


def _compute_feature_stats(
    entries: DataFrame, crowd: int, *extra_aggs: Column
) -> DataFrame:
    aggs = [
        F.count("item_id").alias("audience"),
        F.min("item_id").alias("first_id"),
        *extra_aggs,
    ]
    derived_exprs = [
        f"audience > {crowd} AS is_crowded",
        f"least(audience, {crowd}) AS fan_out",
    ]
    derived_exprs.append("monotonically_increasing_id() AS feature_id")
    return entries.groupBy("feature").agg(*aggs).selectExpr("*", *derived_exprs)


class Pairing:
    """Queries and items with their features classified as cold or hot.

    Items passed as a plain DataFrame are indexed only on the features that appear in the queries.
    """

    def __init__(
        self,
        queries: DataFrame,
        items: DataFrame | ItemIndex,
        by: Sequence[str],
        crowd: int | None = None,
    ):
        self.by = list(by)
        self.query_columns = [*by, *{"query_norm"}.intersection(queries.columns)]
        self.queries = checkpoint(
            queries.select(*self.query_columns, "feature", "weight")
        )

        self._shares_index = isinstance(items, ItemIndex)
        if self._shares_index:
            query_counts = self.queries.groupBy("feature").agg(
                F.count("*").alias("askers")
            )
            features = query_counts.join(items.features.lookup, "feature")
        else:
            entries = items.select("feature", "item_id").union(
                self.queries.selectExpr("feature", "NULL")
            )
            features = _compute_feature_stats(
                entries, crowd or CROWD, F.expr("count_if(item_id IS NULL) AS askers")
            )
        self._features = save(
            features.filter("askers > 0 AND audience > 0"),
            **_index_size_aggregates(),
            pairs=F.expr("coalesce(sum(askers * fan_out), 0)"),
            most_pairs=F.expr("coalesce(max(askers * fan_out), 0)"),
            query_entries=F.expr("coalesce(sum(askers), 0)"),
            item_entries=F.expr("coalesce(sum(fan_out), 0)"),
        )
        totals = self._features.metrics
        self.pairs = totals["pairs"]
        self.query_entries = totals["query_entries"]
        self.item_entries = totals["item_entries"]
        self.items = (
            items if self._shares_index else ItemIndex(items, crowd, self._features)
        )
        self.crowd, self.item_columns = self.items.crowd, self.items.columns
        self.pair_columns = [*self.query_columns, *self.item_columns]

    @property
    def has_crowds(self) -> bool:
        return self._features.metrics["crowded"] > 0

    @cached_property
    def crowded_queries(self) -> SizedFrame:
        """Query entries on hot features, with the feature's `audience`."""
        hot_features = SizedFrame(
            self._features.frame.filter("is_crowded"), self._features.metrics["crowded"]
        )
        entries = skew.lookup_join(self.queries, hot_features, ["feature"], "askers")
        return save(entries.select(*self.queries.columns, "audience"))

    @property
    def narrow_entries(self) -> DataFrame:
        """Narrow-query entries whose feature appears in at least one item, joined with the feature statistics."""
        wide = self._wide_queries
        return (
            self._described_queries.join(wide.lookup, self.by, "left_anti")
            if wide
            else self._described_queries
        )

    @property
    def wide_entries(self) -> tuple[DataFrame, int] | None:
        """Wide-query entries and their total pair count, or None if there are no wide queries."""
        wide = self._wide_queries
        return (
            (
                self.queries.join(wide.lookup, self.by, "left_semi"),
                wide.metrics["pairs"],
            )
            if wide
            else None
        )

    def by_width(self, rows: DataFrame, transform: ByWidth) -> DataFrame:
        """Apply `transform` separately to the rows of narrow and wide queries, then union the results."""
        wide = self._wide_queries
        if wide is None:
            return transform(rows, False)
        narrow_result = transform(rows.join(wide.lookup, self.by, "left_anti"), False)
        return narrow_result.unionByName(
            transform(rows.join(wide.lookup, self.by, "left_semi"), True)
        )

    def over_quiet_entries(
        self, aggregate: ByWidth, extra_items: DataFrame | None = None
    ) -> DataFrame:
        """Apply `aggregate` to all cold-feature matches, given as (pair columns, `feature`, `weight`, `value`).

        Each feature's items are joined to its queries as a single array. This is much cheaper than shuffling the
        pairs and lets `aggregate` group by pair or query within each partition. Only wide queries shuffle their pairs.

        `extra_items` may supply a bounded number of items per hot feature. These are also paired, with a null value.
        """
        members_agg = F.collect_list(F.struct(*self.item_columns, "value")).alias(
            "members"
        )
        posting_lists = self.items.quiet.groupBy("feature").agg(members_agg)
        if self._shares_index:
            posting_lists = self.items.once(
                "audiences", partial(checkpoint, posting_lists)
            )
        if extra_items is not None:
            extra_entries = extra_items.withColumn(
                "value", F.lit(None).cast(self.items.quiet.schema["value"].dataType)
            )
            posting_lists = posting_lists.union(
                extra_entries.groupBy("feature").agg(members_agg)
            )
        return self.pair_out(self.queries, posting_lists, aggregate, self.pairs)

    def quiet_entries(self) -> DataFrame:
        """Return the `over_quiet_entries` matches via a join on feature, for callers that do not group by query."""
        loads = self._features.frame.selectExpr("feature", "askers * fan_out AS load")
        return skew.salted_join(
            self.queries, self.items.quiet, loads, expected_rows=self.pairs
        )

    def pair_out(
        self,
        queries: DataFrame,
        posting_lists: DataFrame,
        aggregate: ByWidth,
        pairs: int,
    ) -> DataFrame:
        """Explode query entries by their feature's `members` and apply `aggregate`. `pairs` estimates the row count."""

        def explode_and_aggregate(entries: DataFrame, is_wide: bool) -> DataFrame:
            partition_cols = [*self.by, "feature"] if is_wide else self.by
            packed = skew.repartition_for_fan_out(
                self._with_audiences(entries, posting_lists), partition_cols, pairs
            )
            return aggregate(
                packed.select(
                    *self.query_columns, "feature", "weight", F.inline("members")
                ),
                is_wide,
            )

        return self.by_width(queries, explode_and_aggregate)

    def look_up(
        self,
        pairs: DataFrame,
        is_wide: bool,
        queries: DataFrame,
        items: DataFrame,
        how: str,
    ) -> DataFrame:
        """Join `pairs` to their shared query and item entries, adding `feature`, `weight`, `value` and `copies`.

        Each pair is expanded with one side's entries, which are then looked up on the other side. The query side is
        expanded unless it is wide, so a very large vector on either side is never expanded once per pair.
        """
        sides = [
            (queries.select(*self.by, "feature", "weight"), self.by),
            (items.select("item_id", "feature", "value", "copies"), ["item_id"]),
        ]
        (probe_side, probe_keys), (lookup_side, lookup_keys) = (
            reversed(sides) if is_wide else sides
        )
        return pairs.join(probe_side, probe_keys, how).join(
            lookup_side, [*lookup_keys, "feature"], how
        )

    def look_up_crowded(
        self, pairs: DataFrame, is_wide: bool, how: str = "inner"
    ) -> DataFrame:
        return self.look_up(
            pairs, is_wide, self.crowded_queries.lookup, self.items.crowded.lookup, how
        )

    def _with_audiences(
        self, queries: DataFrame, posting_lists: DataFrame
    ) -> DataFrame:
        if self._features.metrics["most_pairs"] <= _PACKING_GAIN * skew.TASK_ROWS:
            return queries.join(posting_lists, "feature")
        loads = self._features.frame.selectExpr(
            "feature", f"askers * fan_out / {_PACKING_GAIN} AS load"
        )
        return skew.salted_join(queries, posting_lists, loads)

    @cached_property
    def _described_queries(self) -> DataFrame:
        return skew.lookup_join(self.queries, self._features, ["feature"], "askers")

    @cached_property
    def _wide_queries(self) -> SizedFrame | None:
        totals = self._features.metrics
        if totals["pairs"] <= skew.TASK_ROWS and totals["crowded"] <= MANY_CROWDED:
            return None
        loads = self._described_queries.groupBy(*self.by)
        loads = loads.agg(
            F.sum("fan_out").alias("pairs"), F.count_if("is_crowded").alias("crowded")
        )
        wide = save(
            loads.filter(f"pairs > {skew.TASK_ROWS} OR crowded > {MANY_CROWDED}"),
            pairs=F.sum("pairs"),
        )
        return (
            SizedFrame(wide.frame.select(*self.by), wide.rows, wide.metrics)
            if wide.rows
            else None
        )


def find_shared_entries(
    pairing: Pairing, min_shared: int, pair_filter: Column | str = "true"
) -> DataFrame:
    """Return (pair columns, `feature`, `weight`, `value`) per shared feature, for pairs sharing at least `min_shared`.

    Pairs sharing fewer may be included, so callers must count and filter. Items must not have duplicate features.
    `pair_filter` is a predicate on the pair columns, applied before pairs are checkpointed or looked up.
    """
    columns = [*pairing.pair_columns, "feature", "weight", "value"]
    cold_entries = pairing.quiet_entries().select(*columns).filter(pair_filter)
    if not pairing.has_crowds:
        return cold_entries
    cold_entries = checkpoint(cold_entries)
    pairs = cold_entries.select(*pairing.pair_columns).union(
        _hot_feature_candidates(pairing, min_shared).filter(pair_filter)
    )
    return cold_entries.union(
        pairing.by_width(pairs.distinct(), pairing.look_up_crowded).select(*columns)
    )


def aggregate_shared_entries(
    pairing: Pairing, min_shared: int, agg_expr: Column
) -> DataFrame:
    """Aggregate the cold (`quiet`) and hot (`crowded`) shared entries of each `find_shared_entries` pair.

    `agg_expr` must aggregate `weight` and `value` and ignore nulls. If a pair has no entries of one kind, that column
    is null or the aggregate of an empty input. Cold entries are exploded once and aggregated in the same partition.
    """
    pair_cols = pairing.pair_columns
    cold_pairs = pairing.over_quiet_entries(
        lambda entries, _: entries.groupBy(*pair_cols).agg(agg_expr.alias("quiet"))
    )
    if not pairing.has_crowds:
        return cold_pairs.withColumn(
            "crowded", F.lit(None).cast(cold_pairs.schema["quiet"].dataType)
        )

    def with_hot_aggregate(pairs: DataFrame, is_wide: bool) -> DataFrame:
        is_shared = F.col("weight").isNotNull() & F.col("value").isNotNull()
        masked_cols = {
            column: F.when(is_shared, F.col(column)) for column in ("weight", "value")
        }
        entries = pairing.look_up_crowded(pairs, is_wide, "left").withColumns(
            masked_cols
        )
        return entries.groupBy(*pair_cols, "quiet").agg(agg_expr.alias("crowded"))

    candidates = cold_pairs.unionByName(
        _hot_feature_candidates(pairing, min_shared), allowMissingColumns=True
    )
    return pairing.by_width(
        checkpoint(candidates.groupBy(*pair_cols).agg(F.max("quiet").alias("quiet"))),
        with_hot_aggregate,
    )


def _hot_feature_candidates(pairing: Pairing, min_shared: int) -> DataFrame:
    """Return candidate pairs that could share `min_shared` hot features. The result may contain duplicates.

    The rarest feature of such a pair cannot be among the `min_shared` - 1 most frequent ones of either side, so those
    are never joined (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
    """

    def apply_prefix_filter(
        entries: SizedFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        ranked = entries.frame.withColumn(
            "ahead", F.count("*").over(more_frequent_entries_window(partition_cols))
        )
        return ranked.filter(F.col("ahead") >= min_shared - 1).select(
            *partition_cols, "feature"
        )

    queries = apply_prefix_filter(pairing.crowded_queries, pairing.query_columns)
    items = apply_prefix_filter(pairing.items.crowded, pairing.item_columns)
    return skew.join_in_blocks(save(queries), items, ["feature"], pairing.crowd).select(
        *pairing.pair_columns
    )


def count_partners(pairing: Pairing) -> DataFrame:
    """Return the exact number of distinct items (`partners`) that share at least one feature with each query.

    Items matched on hot features are counted from the union of the features' bitmaps, without enumerating the pairs.
    """
    by = pairing.by

    def count_cold_only_partners(entries: DataFrame, is_wide: bool) -> DataFrame:
        pairs = entries.select(*by, "item_id").distinct()
        if pairing.has_crowds:
            grouped = pairing.look_up_crowded(pairs, is_wide, "left").groupBy(
                *by, "item_id"
            )
            pairs = grouped.agg(F.expr("count(weight, value) AS crowded")).filter(
                "crowded = 0"
            )
        return pairs.groupBy(*by).agg(F.count("*").alias("partners"))

    counts = pairing.over_quiet_entries(count_cold_only_partners)
    if pairing.has_crowds:
        counts = (
            counts.unionByName(_count_hot_feature_partners(pairing))
            .groupBy(*by)
            .agg(F.sum("partners").alias("partners"))
        )
    return counts


def _count_hot_feature_partners(pairing: Pairing) -> DataFrame:
    """Count partners using one bitmap per hot feature and bucket (`stretch`). Dense item indices keep buckets few."""
    entries = pairing.items.crowded.frame.select("item_id", "feature")
    item_indices = save(
        skew.with_row_index(
            entries.groupBy("item_id").count(), [], ["item_id"], "number"
        )
    )
    indexed_entries = skew.lookup_join(entries, item_indices, ["item_id"], "count")
    bitmaps = indexed_entries.groupBy(
        "feature", F.expr("bitmap_bucket_number(number + 1) AS stretch")
    )
    bitmaps = bitmaps.agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(number + 1)) AS members")
    )
    bitmaps = save(bitmaps, stretches=F.max("stretch"))
    fan_out = bitmaps.metrics["stretches"] * _BITMAP_ROWS

    # Hash each query's set of hot features so the count is computed once per distinct set.
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "feature")).over(
            Window.partitionBy(*pairing.by)
        )
        for seed in (0, 1)
    ]
    queries = checkpoint(
        pairing.crowded_queries.frame.select(
            *pairing.by, "feature", F.struct(*hashes).alias("set")
        )
    )
    feature_sets = skew.repartition_for_fan_out(
        queries.select("set", "feature").distinct(),
        ["set"],
        pairing.crowded_queries.rows * fan_out,
    )
    grouped_bitmaps = skew.lookup_join(
        feature_sets, bitmaps, ["feature"], fan_out=fan_out
    ).groupBy("set", "stretch")
    bucket_counts = grouped_bitmaps.agg(
        F.expr("bitmap_count(bitmap_or_agg(members)) AS partners")
    )
    partner_counts = save(
        bucket_counts.groupBy("set").agg(F.sum("partners").alias("partners"))
    )
    return skew.lookup_join(
        queries.select(*pairing.by, "set").distinct(), partner_counts, ["set"]
    ).drop("set")
