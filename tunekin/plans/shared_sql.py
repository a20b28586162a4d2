"""CTEs shared by the `*_sql` modules. `run` distinguishes multiple recommendation lists for the same target user."""

LAST_RATINGS = """
last_ratings AS (
    SELECT * FROM track_ratings QUALIFY seq = max(seq) OVER (PARTITION BY user_id, track_id))"""

LAST_ARTIST_RATINGS = """
last_artist_ratings AS (
    SELECT * FROM artist_ratings QUALIFY seq = max(seq) OVER (PARTITION BY user_id, artist_id))"""

USABLE_EVENTS = """
usable_events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND rated_at IS NOT NULL
      AND (rating IS NULL OR isfinite(rating)))"""

SIMILAR_TRACKS = """
audience AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS size
    FROM (SELECT DISTINCT user_id, track_id FROM track_ratings)),
similar_tracks AS (
    SELECT a.track_id, b.track_id AS similar_track_id, count(*) AS common_users,
           count(*) / sqrt(a.size * b.size) AS similarity,
           row_number() OVER (PARTITION BY a.track_id ORDER BY round(similarity, 9) DESC, b.track_id) AS similar_rank
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.size, b.size HAVING count(*) >= 2 QUALIFY similar_rank <= 20)"""

EVEN_SEQ = "seq % 2 = 0"


def profiles_cte(
    holdout_predicate: str = "false",
    targets: str = "target_users",
    ratings: str = "track_ratings",
    runs: str = "[0]",
) -> str:
    """Build the `runs`, `profile` and `holdout` CTEs.

    A track is held out if any of the target's rows for it match `holdout_predicate`.
    """
    return f"""
runs AS (SELECT target_id, unnest({runs}) AS run FROM {targets}),
own_tracks AS (
    SELECT target_id, run, track_id, arg_max(rating, seq) AS target_rating, bool_or({holdout_predicate}) AS hidden
    FROM runs JOIN {ratings} ON user_id = target_id GROUP BY ALL),
profile AS (SELECT * EXCLUDE hidden FROM own_tracks WHERE NOT hidden),
holdout AS (SELECT * EXCLUDE hidden FROM own_tracks WHERE hidden)"""


def similarities_cte(ratings: str = "track_ratings") -> str:
    """Build the `similarities` CTE, scoring each profile against every other user who rated one of its tracks."""
    return f"""
similarities AS (
    SELECT target_id, run, user_id AS neighbour_id, round(sum(2 * least(rating, target_rating)), 6) AS similarity
    FROM profile JOIN {ratings} USING (track_id) WHERE user_id <> target_id GROUP BY ALL)"""


def neighbours_cte(k: str = "100", similarities: str = "similarities") -> str:
    """Build the `neighbours` CTE with the top `k` users by similarity for each target and run."""
    return f"""
neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY target_id, run ORDER BY similarity DESC, neighbour_id) AS neighbour_rank,
           least({k}, count(*) OVER (PARTITION BY target_id, run)) AS n_neighbours
    FROM {similarities} QUALIFY neighbour_rank <= {k})"""


def interleaved_lists_cte(
    ratings: str = "track_ratings",
    artist_ratings: str = "artist_ratings",
    keep: str = "true",
    n: int = 50,
) -> str:
    """Build the CTEs that interleave neighbours' tracks into recommendation lists.

    `affinities` holds the latest artist ratings, `cells` the candidate grid (neighbour rank by track rank),
    `firsts` the first occurrence of each track, and `lists` the top `n` tracks per target and run.
    """
    return f"""
affinities AS (
    SELECT user_id AS target_id, artist_id, arg_max(rating, seq) AS affinity FROM {artist_ratings} GROUP BY ALL),
ranked AS (
    SELECT n.*, r.track_id, r.artist_id, affinity, coalesce(affinity, 0) AS score,
           row_number() OVER (
               PARTITION BY n.target_id, run, neighbour_id ORDER BY coalesce(affinity, 0) DESC, seq) AS track_rank
    FROM neighbours n JOIN {ratings} r ON r.user_id = n.neighbour_id
    LEFT JOIN affinities a ON a.target_id = n.target_id AND a.artist_id = r.artist_id
    WHERE {keep}),
cells AS (
    SELECT *, (neighbour_rank + track_rank - 1) * (neighbour_rank + track_rank - 2) // 2 + neighbour_rank AS visit
    FROM ranked WHERE neighbour_rank + track_rank - 1 <= n_neighbours),
firsts AS (SELECT * FROM cells QUALIFY visit = min(visit) OVER (PARTITION BY target_id, run, track_id)),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY target_id, run ORDER BY visit) AS rec_rank
    FROM firsts QUALIFY rec_rank <= {n})"""


MARKED = """
marked AS (
    SELECT lists.*, holdout.track_id IS NOT NULL AS is_hit
    FROM lists LEFT JOIN holdout USING (target_id, run, track_id)),
hit_counts AS (
    SELECT target_id, run, coalesce(held_out, 0) AS held_out, coalesce(recommended, 0) AS recommended,
           coalesce(hits, 0) AS hits
    FROM runs
    LEFT JOIN (SELECT target_id, run, count(*) AS held_out FROM holdout GROUP BY ALL) USING (target_id, run)
    LEFT JOIN (
        SELECT target_id, run, count(*) AS recommended, count(*) FILTER (is_hit) AS hits FROM marked GROUP BY ALL
    ) USING (target_id, run))"""

NEIGHBOURS = f"{profiles_cte()}, {similarities_cte()}, {neighbours_cte()}"
LISTS = f"{NEIGHBOURS}, {interleaved_lists_cte()}"
HOLDOUT_NEIGHBOURS = (
    f"{profiles_cte(EVEN_SEQ)}, {similarities_cte()}, {neighbours_cte()}"
)
HOLDOUT_LISTS = f"{HOLDOUT_NEIGHBOURS}, {interleaved_lists_cte()}, {MARKED}"
