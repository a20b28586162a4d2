"""Jobs that analyse the structure of the rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunekin.graph import baskets, communities, components, copies, core
from tunekin.sources.inputs import read_input


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-track graph. Recommendations never cross component boundaries."""
    return components.rating_components(read_input(spark, data_dir, "track_ratings"))


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_links: int = core.MIN_LINKS
) -> DataFrame:
    """Return the ratings in the k-core, where every user and track has at least `min_links` ratings."""
    return core.k_core(read_input(spark, data_dir, "track_ratings"), min_links)


def copied_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts with near-duplicate track sets. These accounts crowd neighbour lists and inflate holdout hits."""
    return copies.find_duplicate_accounts(read_input(spark, data_dir, "track_ratings"))


def frequent_artist_sets(
    spark: SparkSession, data_dir: str, min_users: int = baskets.MIN_USERS
) -> DataFrame:
    """Mine frequent itemsets of artists co-rated by at least `min_users` users, to seed mixes and onboarding."""
    return baskets.frequent_itemsets(
        read_input(spark, data_dir, "artist_ratings"), min_users
    )


def taste_communities(
    spark: SparkSession, data_dir: str, min_gain: float = communities.MIN_GAIN
) -> DataFrame:
    """Detect communities in the user-track graph, stopping when a pass improves modularity by less than `min_gain`."""
    return communities.detect_communities(
        read_input(spark, data_dir, "track_ratings"), min_gain
    )
