"""Exact top-k similarity search: the `k` highest-scoring items per query for any `Measure`.

Without hot (high-frequency) features this is a join, an aggregation and a top-k. With them it takes three steps:

1. Score the pairs that share a cold (low-frequency) feature, and pair each query with the few top items (`leaders`)
   of its hot features. The k-th best score becomes the query's pruning threshold (`bar`).
2. Any remaining item shares only hot features with the query. Bucket each hot feature's items into *bands* with
   similar statistics, compute an upper bound on each band's score, and expand only the bands that meet the
   threshold (block-max pruning: Ding and Suel, 2011).
3. Score the items in those bands whose own upper bound meets the threshold, and merge them into the results.

Large searches run the first step on blocks of queries (see `shortlists`).

The bounds affect performance only. No pair that could be in the top k is pruned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunekin.functions.measures import Measure
from tunekin.operators import skew
from tunekin.operators.pairing import Built, Pairing, more_frequent_entries_window
from tunekin.operators.shortlists import QueryBlocks, build_posting_lists
from tunekin.operators.skew import (
    join_in_blocks,
    lookup_join,
    only_keys,
    repartition_for_fan_out,
    top_k,
)
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    build_in_batches,
    save,
    ensure_sized,
)

# Within a band, each statistic used in the upper bound varies by less than these factors.
_BAND_WIDTHS = {
    "copies": 1.3,
    "peak": 1.2,
    "other_rows": 2.0,
    "other_copies": 2.0,
    "other_peak": 4.0,
    "other_mean": 4.0,
    "item_norm": 1.3,
}
# Ties go to the lower id, so the lowest ids of a feature get their own bands.
_ID_BAND_WIDTH = 8.0


@dataclass(frozen=True)
class PairFilter:
    """`keep` filters out excluded pairs. `with_barred` adds each query's maximum exclusion count as `barred`."""

    keep: Callable[[DataFrame], DataFrame]
    with_barred: Callable[[DataFrame], DataFrame]


def exclude_self(query_id_col: str) -> PairFilter:
    """Return a filter that excludes self-matches."""
    return PairFilter(
        lambda pairs: pairs.filter(F.col("item_id") != F.col(query_id_col)),
        lambda queries: queries.withColumn("barred", F.lit(1)),
    )


def exclude_known_pairs(known_pairs: DataFrame) -> PairFilter:
    """Return a filter that excludes `known_pairs`, which has the query key columns and `item_id`."""
    key_cols = known_pairs.drop("item_id").columns
    counts = known_pairs.groupBy(*key_cols).agg(F.count("*").alias("barred"))
    return PairFilter(
        lambda pairs: pairs.join(known_pairs, known_pairs.columns, "left_anti"),
        lambda queries: queries.join(counts, key_cols, "left").fillna(0, ["barred"]),
    )


def find_top_matches(
    pairing: Pairing,
    measure: Measure,
    k: int,
    pair_filter: PairFilter,
    exact: bool = True,
) -> DataFrame:
    """Return each query's top `k` allowed items: query key, `item_id`, `score`, `shared` count and 1-based `rank`.

    Ties go to the lower item id. With `exact=False` the search stops after the first step: scores are still exact,
    but an item is missed if it shares only hot features and is not a top item for any of them.
    """
    search = _TopKSearch(pairing, measure, k, pair_filter)
    top_matches = search.first_guess()
    if exact and pairing.has_crowds:
        top_matches = search.with_challengers(checkpoint(top_matches))
    return top_matches.select(*pairing.by, "item_id", "score", "shared", "rank")


class _TopKSearch:
    """Runs the search steps. Intermediate rows hold the pair columns, the term sum `total` and the `shared` count."""

    def __init__(
        self, pairing: Pairing, measure: Measure, k: int, pair_filter: PairFilter
    ):
        self.pairing = pairing
        self.measure = measure
        self.k = k
        self.allowed = pair_filter
        self.by = pairing.by
        self.term = measure.term(F.col("weight"), F.col("value"))
        self.bounds = _HotFeatureBounds(pairing, measure, k)

    def first_guess(self) -> DataFrame:
        top_items = self.bounds.leaders if self.pairing.has_crowds else None
        if self.pairing.pairs > skew.TASK_ROWS and self.measure.array_term:
            return self._first_guess_in_blocks(top_items)
        return self._best_of(self.pairing.over_quiet_entries(self._totals, top_items))

    def with_challengers(self, top_matches: DataFrame) -> DataFrame:
        candidate_bands = save(self.bounds.opened_bands(top_matches))
        if not candidate_bands.rows:
            return top_matches
        pairs = self.allowed.keep(self.bounds.members_of(candidate_bands)).select(
            *self.pairing.pair_columns, "bar", "bar_id"
        )
        pairs = pairs.distinct().withColumns({"total": F.lit(0.0), "shared": F.lit(0)})
        scored = self.pairing.by_width(pairs, self._add_crowded)
        candidates = scored.filter(
            self.bounds.reaches_bar(F.col("total"), F.col("shared"))
        ).drop("bar", "bar_id")
        new_pairs = save(
            candidates.join(top_matches, [*self.by, "item_id"], "left_anti")
        )
        if not new_pairs.rows:
            return top_matches
        # Some of these pairs also share cold features, whose terms can be negative.
        fully_scored = self._add_quiet(new_pairs)
        return self._best_of(
            fully_scored.unionByName(top_matches.select(*fully_scored.columns))
        )

    def _first_guess_in_blocks(self, top_items: DataFrame | None) -> DataFrame:
        pairing, index = self.pairing, self.pairing.items
        cache_key = ("packed", self.measure, self.k, pairing.has_crowds)
        posting_lists = index.once(
            cache_key,
            lambda: build_posting_lists(index, top_items, pairing.item_entries),
        )
        blocks = QueryBlocks(pairing, posting_lists, self._with_demands)

        def search_row_based(entries: DataFrame, pairs: int) -> DataFrame:
            num_batches = blocks.waves_for(pairs)

            def search_batch(batch: int) -> DataFrame:
                batch_entries = entries.filter(
                    F.pmod(F.xxhash64(*self.by), F.lit(num_batches)) == batch
                )
                return self._best_of(
                    pairing.pair_out(
                        batch_entries,
                        blocks.plain_audiences,
                        self._totals,
                        pairs // num_batches,
                    )
                )

            return build_in_batches(num_batches, search_batch)

        # Fall back to the row-based path for nulls (unsupported in the arrays) and wide queries (too large for a block).
        if blocks.has_nulls:
            return search_row_based(pairing.queries, pairing.pairs)
        top_matches = build_in_batches(
            blocks.waves,
            lambda batch: self._best_of(
                self._closed(blocks.shortlists(batch, self.measure))
            ),
        )
        return (
            top_matches.unionByName(search_row_based(*wide))
            if (wide := pairing.wide_entries)
            else top_matches
        )

    def _with_demands(self, queries: DataFrame) -> DataFrame:
        queries = (
            self.allowed.with_barred(queries)
            .withColumn("wanted", F.col("barred") + self.k)
            .drop("barred")
        )
        if not self.pairing.has_crowds:
            return queries
        return queries.join(self.bounds.leeway, self.by, "left").fillna(
            0, ["gain", "loss"]
        )

    def _closed(self, shortlists: DataFrame) -> DataFrame:
        """Compute full totals for the allowed pairs in `shortlists`."""
        pairs = self.allowed.keep(shortlists)
        if not self.pairing.has_crowds:
            return pairs.drop("is_open")
        pairs = checkpoint(pairs)
        fully_scored = self._add_crowded(
            pairs.filter("is_open").drop("is_open"), is_wide=False
        )
        return pairs.filter("NOT is_open").drop("is_open").unionByName(fully_scored)

    def _best_of(self, pairs: DataFrame) -> DataFrame:
        eligible = pairs.filter(F.col("shared") >= self.measure.min_shared)
        total = F.col("total")
        scored = eligible.withColumns(
            {"score": self.measure.score(total), "level": self.measure.level(total)}
        )
        return top_k(scored, self.by, [F.desc("level"), "item_id"], self.k, "rank")

    def _totals(self, entries: DataFrame, is_wide: bool) -> DataFrame:
        """Compute full pair totals from `entries`, which holds cold-feature terms and a null for each top item."""
        is_top_item = F.col("value").isNull()
        pairs = entries.groupBy(*self.pairing.pair_columns).agg(
            F.sum(F.when(is_top_item, 0.0).otherwise(self.term)).alias("total"),
            F.count("value").alias("shared"),
            F.bool_or(is_top_item).alias("is_leader"),
        )
        pairs = self.allowed.keep(pairs)
        if not self.pairing.has_crowds:
            return pairs.drop("is_leader")
        if not is_wide and not self.pairing.items.crowded.is_small:
            pairs = self.bounds.contenders(pairs)
        return self._add_crowded(pairs.drop("is_leader"), is_wide)

    def _add_crowded(self, pairs: DataFrame, is_wide: bool) -> DataFrame:
        return self._sum_up(self.pairing.look_up_crowded(pairs, is_wide, "left"))

    def _add_quiet(self, pairs: SizedFrame) -> DataFrame:
        queries = only_keys(
            self.pairing.queries, pairs.frame.select(*self.by), pairs.rows
        )
        items = only_keys(
            self.pairing.items.quiet, pairs.frame.select("item_id"), pairs.rows
        )
        items = items.withColumn("copies", F.lit(1))
        return self.pairing.by_width(
            repartition_for_fan_out(
                pairs.frame, pairs.frame.columns, pairs.rows * self.k
            ),
            lambda subset, is_wide: self._sum_up(
                self.pairing.look_up(subset, is_wide, queries, items, "left")
            ),
        )

    def _sum_up(self, joined: DataFrame) -> DataFrame:
        """Add the entries present in both the query and the item to each pair's `total` and `shared`."""
        copies = F.when(F.col("weight").isNotNull(), F.col("copies"))
        pair_cols = joined.drop(
            "total", "shared", "feature", "weight", "value", "copies"
        ).columns
        return joined.groupBy(*pair_cols).agg(
            (F.max("total") + F.coalesce(F.sum(copies * self.term), F.lit(0.0))).alias(
                "total"
            ),
            (F.max("shared") + F.coalesce(F.sum(copies), F.lit(0))).alias("shared"),
        )


class _HotFeatureBounds:
    """Bounds on the hot features' contribution to a pair's total, computed without a per-pair lookup."""

    def __init__(self, pairing: Pairing, measure: Measure, k: int):
        self.pairing = pairing
        self.measure = measure
        self.k = k
        self.by = pairing.by
        self.figures = [
            name for name in _BAND_WIDTHS if name != "item_norm" or measure.normalise
        ]

    @cached_property
    def leaders(self) -> DataFrame:
        """The top items of each hot feature. Keeps 2 * k, since some may be excluded for a given query."""
        priority = (
            F.try_divide("mass", "item_norm")
            if self.measure.normalise
            else F.col("mass")
        )
        top_items = top_k(
            self._items, ["feature"], [priority.desc(), "item_id"], 2 * self.k, "place"
        )
        return self._once("leaders", lambda: checkpoint(top_items))

    def contenders(self, pairs: DataFrame) -> DataFrame:
        """Prune pairs that miss the top k regardless of hot-feature terms, to avoid shuffling them in the lookup."""
        pairs_with_margins = pairs.join(
            self.leeway.hint("shuffle_hash"), self.by, "left"
        ).fillna(0, ["gain", "loss"])
        has_lower_bound = ~F.col("is_leader") & (
            F.col("shared") >= self.measure.min_shared
        )
        bounded = pairs_with_margins.withColumn(
            "least", F.when(has_lower_bound, self.measure.level(F.expr("total - loss")))
        )
        running_window = (
            Window.partitionBy(*self.by)
            .orderBy(F.desc("least"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        bounded = bounded.withColumn(
            "floor", F.nth_value("least", self.k).over(running_window)
        )
        below_threshold = self.measure.level(F.expr("total + gain")) < F.col("floor")
        return bounded.filter(
            F.col("is_leader") | F.col("floor").isNull() | ~below_threshold
        ).select(*pairs.columns)

    def opened_bands(self, top_matches: DataFrame) -> DataFrame:
        """Return hot query entries with their threshold (`bar`, `bar_id`), one row per `band` that could meet it."""
        entries = self.pairing.crowded_queries
        kth_matches = top_matches.filter(F.col("rank") == self.k).join(
            entries.lookup, self.by, "left_semi"
        )
        thresholds = ensure_sized(
            kth_matches.selectExpr(*self.by, "level AS bar", "item_id AS bar_id"),
            entries.rows,
        )
        queries = self._queries.join(thresholds.lookup, self.by, "left")
        bands = self._once(
            "bands",
            lambda: ensure_sized(
                self._described("band"), self.pairing.items.crowded.rows
            ),
        )
        return (
            lookup_join(queries, bands, ["feature"])
            .filter(self._could_enter())
            .select(*queries.columns, "band")
        )

    def members_of(self, candidate_bands: SizedFrame) -> DataFrame:
        """Expand bands into the items whose upper bound meets the threshold, pruning by `kind` first."""

        def join_and_prune(
            entries: SizedFrame, candidates: DataFrame, *group_cols: str
        ) -> DataFrame:
            return join_in_blocks(
                entries, candidates, ["feature", *group_cols], self.pairing.crowd
            ).filter(self._could_enter())

        kinds = join_and_prune(
            candidate_bands, self._described("band", "kind"), "band"
        ).select(*candidate_bands.frame.columns, "kind")
        return join_and_prune(save(kinds), self._items, "band", "kind")

    def reaches_bar(self, total: Column, shared: Column) -> Column:
        """Check whether the score could round to the threshold, or above it if the item would lose the tie-break."""
        margin = (
            F.when(F.col("item_id") < F.col("bar_id"), -0.6).otherwise(0.4)
            / 10**self.measure.decimals
        )
        meets_threshold = F.col("bar").isNull() | (
            self.measure.score(total) >= F.col("bar") + margin
        )
        return (shared >= self.measure.min_shared) & meets_threshold

    def _once(self, name: str, build: Callable[[], Built]) -> Built:
        """Cache a query-independent result on the item index for reuse by later query batches."""
        return self.pairing.items.once((name, self.measure, self.k), build)

    def _described(self, *group_cols: str) -> DataFrame:
        """Aggregate each group of a feature's items into one row of best-case statistics."""
        stats = [
            (F.min if name == "item_norm" else F.max)(name).alias(name)
            for name in self.figures
        ]
        return self._items.groupBy("feature", *group_cols).agg(
            F.min("item_id").alias("item_id"), *stats
        )

    def _could_enter(self) -> Column:
        """Check whether a pair could meet the threshold, assuming this is its least frequent shared feature."""
        term = self.measure.term
        other_rows = F.least("other_rows", F.col("others") * F.col("other_copies"))
        feature_bound = F.col("copies") * term(F.col("size"), F.col("peak"))
        # The mean-based bounds are exact for duplicate accounts, which then tie with the threshold and lose on id.
        remaining_bound = F.least(
            other_rows * term(F.col("other_size"), F.col("other_peak")),
            F.col("others")
            * F.col("other_copies")
            * term(F.col("mean_size"), F.col("other_peak")),
            F.col("other_rows") * term(F.col("other_size"), F.col("other_mean")),
        )
        return self.reaches_bar(
            feature_bound + remaining_bound, F.col("copies") + other_rows
        )

    @cached_property
    def _queries(self) -> DataFrame:
        """Hot query entries with their absolute weight (`size`) and statistics of the query's more frequent ones."""
        hot_entries = self.pairing.crowded_queries
        window = more_frequent_entries_window(self.by)
        return repartition_for_fan_out(
            hot_entries.frame, self.by, hot_entries.rows * self.pairing.crowd
        ).select(
            *self.pairing.query_columns,
            "feature",
            F.abs("weight").alias("size"),
            F.count("*").over(window).alias("others"),
            F.coalesce(F.max(F.abs("weight")).over(window), F.lit(0.0)).alias(
                "other_size"
            ),
            F.coalesce(F.avg(F.abs("weight")).over(window), F.lit(0.0)).alias(
                "mean_size"
            ),
        )

    @cached_property
    def _items(self) -> DataFrame:
        """One row per item and hot feature, with statistics for that feature and the item's more frequent ones.

        Items with similar statistics share a `band`, and those with identical statistics share a `kind`.
        """
        hot_entries = self.pairing.items.crowded.frame
        window = more_frequent_entries_window(["item_id"])
        entries = hot_entries.groupBy(
            *self.pairing.item_columns, "feature", "audience", "first_id"
        ).agg(
            F.sum("copies").alias("copies"),
            F.max(F.abs("value")).alias("peak"),
            F.sum(F.col("copies") * F.abs("value")).alias("bulk"),
            F.min("value").alias("lowest"),
            F.sum(F.col("copies") * F.col("value")).alias("mass"),
        )
        entries = entries.withColumns(
            {
                "other_rows": F.coalesce(F.sum("copies").over(window), F.lit(0)),
                "other_copies": F.coalesce(F.max("copies").over(window), F.lit(0)),
                "other_peak": F.coalesce(F.max("peak").over(window), F.lit(0.0)),
                "other_mean": F.coalesce(
                    F.sum("bulk").over(window) / F.sum("copies").over(window),
                    F.lit(0.0),
                ),
            }
        )
        stat_buckets = [
            F.floor(F.log(_BAND_WIDTHS[name], F.col(name))) for name in self.figures
        ]
        id_bucket = F.floor(
            F.log(
                _ID_BAND_WIDTH,
                F.col("item_id").cast("double") - F.col("first_id") + self.k,
            )
        )
        # Cast to string so that a statistic of 0, whose bucket is null, hashes distinctly.
        band = F.xxhash64(F.array(*stat_buckets, id_bucket).cast("string"))
        entries = entries.withColumns({"band": band, "kind": F.xxhash64(*self.figures)})
        return self._once(
            "figures", lambda: checkpoint(entries.drop("audience", "first_id", "bulk"))
        )

    @cached_property
    def leeway(self) -> DataFrame:
        """Each query's maximum `gain` and `loss` from its hot features, for items outside their top items."""
        non_top_items = self._items.join(
            self.leaders, ["feature", "item_id"], "left_anti"
        ).groupBy("feature")
        extremes = non_top_items.agg(
            F.max("copies").alias("copies"),
            F.max("peak").alias("peak"),
            F.min("lowest").alias("lowest"),
        )
        feature_extremes = self._once("extremes", lambda: save(extremes))
        entries = lookup_join(
            self.pairing.crowded_queries.frame, feature_extremes, ["feature"]
        )
        upper_bound = F.col("copies") * self.measure.term(
            F.abs("weight"), F.col("peak")
        )
        endpoint_terms = [
            self.measure.term(F.col("weight"), F.col(column))
            for column in ("lowest", "peak")
        ]
        lower_bound = F.col("copies") * F.least(*endpoint_terms, F.lit(0.0))
        return entries.groupBy(*self.by).agg(
            F.sum(upper_bound).alias("gain"), F.sum(-lower_bound).alias("loss")
        )
