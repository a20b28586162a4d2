"""DuckDB SQL reference queries for the jobs in `evaluation`."""

from tunekin.plans.shared_sql import (
    EVEN_SEQ,
    HOLDOUT_LISTS,
    HOLDOUT_NEIGHBOURS,
    LAST_RATINGS,
    LISTS,
    MARKED,
    USABLE_EVENTS,
    interleaved_lists_cte,
    neighbours_cte,
    similarities_cte,
    profiles_cte,
)
from tunekin.plans.statistics_sql import SUSPICIOUS_RATERS

HOLDOUT_SPLIT = f"""
SELECT *, user_id IN (FROM target_users) AND bool_or({EVEN_SEQ}) OVER (PARTITION BY user_id, track_id) AS held_out
FROM track_ratings"""

MARKED_LISTS = (
    f"WITH {HOLDOUT_LISTS} SELECT target_id, rec_rank, track_id, is_hit FROM marked"
)

HOLDOUT_HITS = f"WITH {HOLDOUT_LISTS} SELECT target_id, held_out, recommended, hits FROM hit_counts"

RANKING_METRICS = f"""
WITH {HOLDOUT_LISTS},
cutoffs AS (SELECT unnest([5, 10, 20, 50]) AS cutoff),
per_target AS (
    SELECT cutoff, h.target_id, held_out, count(rec_rank) AS found, coalesce(1 / min(rec_rank), 0) AS reciprocal,
           coalesce(sum(1 / log2(rec_rank + 1)), 0) AS gain,
           list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(cutoff, held_out))]) AS best_gain
    FROM cutoffs JOIN hit_counts h ON held_out > 0
    LEFT JOIN marked m ON m.target_id = h.target_id AND is_hit AND rec_rank <= cutoff
    GROUP BY cutoff, h.target_id, held_out)
SELECT cutoff, count(target_id) AS targets, avg(found / cutoff) AS mean_precision, avg(found / held_out) AS mean_recall,
       avg(reciprocal) AS mrr, avg(gain / best_gain) AS ndcg
FROM cutoffs LEFT JOIN per_target USING (cutoff) GROUP BY cutoff"""

HITS_BY_SETTING = f"""
WITH {profiles_cte(EVEN_SEQ, runs="[5, 10, 20, 50, 100, 200]")}, {similarities_cte()}, {neighbours_cte(k="run")},
{interleaved_lists_cte(n=100)}, {MARKED},
settings AS (SELECT k, unnest([10, 50, 100]) AS n FROM (SELECT unnest([5, 10, 20, 50, 100, 200]) AS k))
SELECT k, n, count(rec_rank) AS recommended, count(*) FILTER (is_hit) AS hits,
       count(*) FILTER (rec_rank = n) AS full_lists
FROM settings LEFT JOIN marked ON run = k AND rec_rank <= n GROUP BY k, n"""

HITS_BY_FOLD = f"""
WITH {profiles_cte("(seq % 5 + 5) % 5 = run", runs="[0, 1, 2, 3, 4]")}, {similarities_cte()}, {neighbours_cte()}, {interleaved_lists_cte()}, {MARKED}
SELECT target_id, run AS fold, held_out, recommended, hits FROM hit_counts"""

LATER_HITS = f"""
WITH {LISTS}, {USABLE_EVENTS},
later AS (
    SELECT * FROM (
        SELECT user_id AS target_id, track_id, min(rated_at) AS rated_at
        FROM usable_events WHERE rating IS NOT NULL GROUP BY ALL)
    ANTI JOIN profile USING (target_id, track_id))
SELECT target_id, count(track_id) AS later_tracks, count(rec_rank) AS hits, min(rec_rank) AS best_rank,
       min(rated_at) FILTER (rec_rank IS NOT NULL) AS first_hit_at
FROM target_users LEFT JOIN later USING (target_id) LEFT JOIN lists USING (target_id, track_id) GROUP BY target_id"""

HITS_AGAINST_POPULARITY = f"""
WITH {HOLDOUT_LISTS},
popular AS (
    SELECT track_id FROM (SELECT user_id AS target_id, track_id FROM track_ratings
                          EXCEPT SELECT target_id, track_id FROM holdout)
    GROUP BY track_id ORDER BY count(*) DESC, track_id LIMIT 50),
per_target AS (
    SELECT *, (SELECT count(*) FROM profile p WHERE p.target_id = c.target_id) AS size,
           (SELECT count(*) FROM holdout h JOIN popular USING (track_id) WHERE h.target_id = c.target_id) AS found
    FROM hit_counts c)
SELECT CASE WHEN size >= 20 THEN 20 WHEN size >= 5 THEN 5 WHEN size >= 1 THEN 1 ELSE 0 END AS min_profile,
       count(*) AS targets, sum(held_out)::BIGINT AS held_out, sum(hits)::BIGINT AS hits,
       sum(found)::BIGINT AS popular_hits
FROM per_target GROUP BY ALL"""

HITS_BY_MEASURE = f"""
WITH {profiles_cte(EVEN_SEQ, runs="['overlap', 'jaccard', 'cosine']")}, {similarities_cte()}, {LAST_RATINGS},
own AS (
    SELECT target_id, run, count(*) AS own_size, sqrt(sum(target_rating * target_rating)) AS own_norm
    FROM profile GROUP BY ALL),
theirs AS (
    SELECT user_id AS neighbour_id, count(*) AS size, sqrt(sum(rating * rating)) AS norm
    FROM last_ratings GROUP BY ALL),
common AS (
    SELECT target_id, run, user_id AS neighbour_id, count(*) AS shared, sum(rating * target_rating) AS product
    FROM profile JOIN last_ratings USING (track_id) GROUP BY ALL),
measured AS (
    SELECT target_id, run, neighbour_id,
           CASE WHEN run = 'overlap' THEN similarity
                WHEN run = 'jaccard' THEN round(shared / (own_size + size - shared), 9)
                WHEN own_norm * norm = 0 THEN 0
                ELSE round(product / (own_norm * norm), 9) END AS similarity
    FROM similarities JOIN common USING (target_id, run, neighbour_id)
    JOIN own USING (target_id, run) JOIN theirs USING (neighbour_id)),
{neighbours_cte(similarities="measured")}, {interleaved_lists_cte()}, {MARKED},
kept AS (
    SELECT target_id, run, count(*) AS kept
    FROM neighbours SEMI JOIN (FROM neighbours WHERE run = 'overlap') USING (target_id, neighbour_id) GROUP BY ALL)
SELECT target_id, run AS measure, recommended, hits, coalesce(kept, 0) AS kept_neighbours
FROM hit_counts LEFT JOIN kept USING (target_id, run)"""

_COMPLETED_PROFILES = """
completed AS (
    SELECT user_id, artist_id, (1, seq) AS seq, rating FROM artist_ratings
    UNION ALL
    SELECT user_id, artist_id, (0, 0), round(avg(rating), 6)
    FROM profile JOIN last_ratings USING (track_id) WHERE user_id = target_id GROUP BY user_id, artist_id)"""

HITS_BY_ARTIST_PROFILE = f"""
SELECT *, 'stated' AS artist_profile FROM ({HOLDOUT_HITS})
UNION ALL (
    WITH {HOLDOUT_NEIGHBOURS}, {LAST_RATINGS}, {_COMPLETED_PROFILES},
    {interleaved_lists_cte(artist_ratings="completed")}, {MARKED}
    SELECT target_id, held_out, recommended, hits, 'completed' FROM hit_counts)"""

HITS_BY_NEIGHBOUR_POOL = f"""
SELECT *, 'anyone' AS neighbour_pool FROM ({HOLDOUT_HITS})
UNION ALL (
    WITH trusted AS (FROM track_ratings ANTI JOIN ({SUSPICIOUS_RATERS}) USING (user_id)),
    {profiles_cte(EVEN_SEQ)}, {similarities_cte("trusted")}, {neighbours_cte()}, {interleaved_lists_cte()}, {MARKED}
    SELECT target_id, held_out, recommended, hits, 'screened' FROM hit_counts)"""

HITS_BY_CELL = f"""
WITH {HOLDOUT_LISTS}
SELECT neighbour_rank, track_rank, count(*) AS supplied, count(*) FILTER (is_hit) AS hits, avg(is_hit::INT) AS hit_rate
FROM marked GROUP BY ALL"""

REMEASURED_NEIGHBOURS = f"""
WITH {HOLDOUT_NEIGHBOURS},
again AS (
    SELECT target_id, neighbour_id, round(sum(2 * least(rating, target_rating)), 6) AS holdout_similarity,
           row_number() OVER (PARTITION BY target_id ORDER BY holdout_similarity DESC, neighbour_id) AS holdout_rank
    FROM neighbours JOIN track_ratings ON user_id = neighbour_id JOIN holdout USING (target_id, track_id)
    GROUP BY target_id, neighbour_id)
SELECT target_id, neighbour_id, neighbour_rank, similarity, holdout_rank, holdout_similarity
FROM neighbours LEFT JOIN again USING (target_id, neighbour_id)"""

PREDICTED_RATINGS = f"""
WITH {HOLDOUT_NEIGHBOURS}, {LAST_RATINGS},
votes AS (
    SELECT target_id, track_id, count(*) AS voters, sum(similarity * rating) / sum(similarity) AS voted
    FROM neighbours JOIN last_ratings ON user_id = neighbour_id WHERE similarity > 0 GROUP BY ALL)
SELECT target_id, track_id, target_rating AS actual, coalesce(voters, 0) AS voters,
       coalesce(voted, own_mean) AS predicted
FROM holdout LEFT JOIN votes USING (target_id, track_id)
LEFT JOIN (SELECT target_id, avg(target_rating) AS own_mean FROM profile GROUP BY ALL) USING (target_id)"""
