"""DuckDB reference queries for the jobs in `similarity`."""

from tunekin.plans.shared_sql import (
    EVEN_SEQ,
    HOLDOUT_LISTS,
    HOLDOUT_NEIGHBOURS,
    LAST_ARTIST_RATINGS,
    LAST_RATINGS,
    SIMILAR_TRACKS,
    profiles_cte,
)

TARGET_PROFILES = f"""
WITH {profiles_cte(EVEN_SEQ)}, {LAST_ARTIST_RATINGS}
SELECT target_id, 'track' AS kind, track_id AS item_id, target_rating AS rating FROM profile
UNION ALL
SELECT target_id, 'artist', artist_id, rating FROM target_users JOIN last_artist_ratings ON user_id = target_id"""

USER_HISTORIES = """
SELECT user_id, count(*) AS n_ratings, list(struct_pack(seq, track_id, artist_id, rating) ORDER BY seq) AS tracks
FROM track_ratings GROUP BY user_id"""

COMPLETED_ARTIST_PROFILES = f"""
WITH {LAST_RATINGS}, {LAST_ARTIST_RATINGS}
SELECT user_id, artist_id, rating AS stated, coalesce(tracks, 0) AS tracks, implied,
       coalesce(rating, implied) AS affinity
FROM (SELECT user_id, artist_id, count(*) AS tracks, avg(rating) AS implied FROM last_ratings GROUP BY ALL)
FULL JOIN last_artist_ratings USING (user_id, artist_id)"""

TOP_NEIGHBOURS = f"""
WITH {HOLDOUT_NEIGHBOURS}
SELECT target_id, neighbour_rank, neighbour_id, similarity, n_neighbours, co_raters
FROM neighbours JOIN (SELECT target_id, count(*) AS co_raters FROM similarities GROUP BY ALL) USING (target_id)"""

NEIGHBOUR_CO_RATINGS = f"""
WITH {HOLDOUT_NEIGHBOURS}
SELECT target_id, neighbour_id, seq, track_id, rating, target_rating, 2 * least(rating, target_rating) AS contribution
FROM neighbours JOIN track_ratings ON user_id = neighbour_id JOIN profile USING (target_id, track_id)"""

CANDIDATE_CELLS = f"""
WITH {HOLDOUT_LISTS} SELECT target_id, visit, neighbour_id, neighbour_rank, track_rank, track_id, score FROM cells"""

PEARSON_NEIGHBOURS = f"""
WITH {LAST_RATINGS},
pairs AS (
    SELECT target_id, b.user_id AS neighbour_id, count(*) AS shared_tracks, corr(a.rating, b.rating) AS correlation
    FROM target_users JOIN last_ratings a ON a.user_id = target_id
    JOIN last_ratings b ON b.track_id = a.track_id AND b.user_id <> target_id
    GROUP BY ALL HAVING count(*) >= 3 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating))
SELECT *, row_number() OVER (
    PARTITION BY target_id ORDER BY round(correlation, 9) DESC, shared_tracks DESC, neighbour_id) AS neighbour_rank
FROM pairs WHERE round(correlation, 9) > 0 QUALIFY neighbour_rank <= 100"""

TRACK_SIMILARITIES = f"WITH {SIMILAR_TRACKS} SELECT * FROM similar_tracks"

ARTIST_SIMILARITIES = f"""
WITH {LAST_ARTIST_RATINGS},
fans AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY artist_id)) AS norm
    FROM last_artist_ratings QUALIFY norm > 0)
SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS common_users,
       sum(a.rating * b.rating) / (max(a.norm) * max(b.norm)) AS similarity,
       row_number() OVER (PARTITION BY a.artist_id ORDER BY round(similarity, 9) DESC, b.artist_id) AS similar_rank
FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
GROUP BY a.artist_id, b.artist_id HAVING count(*) >= 2 QUALIFY similar_rank <= 20"""
