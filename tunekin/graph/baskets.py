"""Frequent itemset mining: find sets of artists that many users rate together."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.pairing import Pairing, find_shared_entries
from tunekin.operators.skew import lookup_join, with_row_index, repartition_for_fan_out
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    release_checkpoints,
    save,
)

MIN_USERS = 10


def frequent_itemsets(
    artist_ratings: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Return every set of two or more artists co-rated by at least `min_users` users, with `n_users` and `lift`.

    Each pass extends only the frequent itemsets by one artist, in ascending order of support. This order leaves the
    most popular artists with no extensions, and no basket is ever collected into a single row.
    """
    baskets = checkpoint(artist_ratings.select("user_id", "artist_id").distinct())
    user_count = baskets.select("user_id").distinct().count()
    artists = (
        baskets.groupBy("artist_id")
        .agg(F.count("*").alias("fans"))
        .filter(F.col("fans") >= min_users)
    )
    # An itemset is shuffled once per supporting user, so encode artists by their support rank until the final step.
    artists = save(
        with_row_index(artists, [], ["fans", "artist_id"], "artist").drop("group_total")
    )
    entries = lookup_join(baskets, artists, ["artist_id"], "fans").selectExpr(
        "artist", "user_id AS feature"
    )
    entries = checkpoint(entries).withColumn("weight", F.lit(1))
    pairing = Pairing(entries, entries.toDF("item_id", "feature", "value"), ["artist"])
    pairs = find_shared_entries(pairing, min_users, "artist < item_id")
    user_pairs = pairs.selectExpr(
        "feature AS user_id", "artist AS first", "item_id AS second"
    )
    itemsets = reduce(
        DataFrame.union, _itemsets_by_size(user_pairs, min_users)
    ).withColumn("artist", F.explode("places"))
    by_itemset = lookup_join(itemsets, artists, ["artist"]).groupBy("places", "n_users")
    return by_itemset.agg(
        F.expr("sort_array(collect_list(struct(fans, artist_id))) AS artists")
    ).selectExpr(
        "array_join(CAST(sort_array(artists.artist_id) AS array<string>), ',') AS artist_ids",
        "size(artists) AS set_size",
        "n_users",
        f"aggregate(artists, n_users / {user_count}, (lift, artist) -> lift * {user_count} / artist.fans) AS lift",
    )


def _itemsets_by_size(candidates: DataFrame, min_users: int) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size as `places` arrays, starting from one row per user and artist pair."""
    for size in count(2):
        item_cols = candidates.drop("user_id").columns
        counts = candidates.groupBy(*item_cols).agg(F.count("*").alias("n_users"))
        frequent = save(counts.filter(F.col("n_users") >= min_users))
        yield frequent.frame.select(F.array(*item_cols).alias("places"), "n_users")
        # A frequent itemset of the next size requires size + 1 frequent subsets of the current size.
        if frequent.rows < size + 1:
            return
        user_itemsets = save(
            lookup_join(candidates, frequent, item_cols, "n_users", how="left_semi")
        )
        release_checkpoints(candidates)
        # Generate candidates by joining a user's itemsets that differ only in their last artist.
        join_keys = ["user_id", *item_cols[:-1]]
        last_col = item_cols[-1]
        new_col = f"artist_{size}"
        extensions = SizedFrame(
            user_itemsets.frame.withColumnRenamed(last_col, new_col), user_itemsets.rows
        )
        repartitioned = repartition_for_fan_out(
            user_itemsets.frame, join_keys, user_itemsets.rows
        )
        candidates = checkpoint(
            repartitioned.join(extensions.lookup, join_keys).filter(
                F.col(last_col) < F.col(new_col)
            )
        )
