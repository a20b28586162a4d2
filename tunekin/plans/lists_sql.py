"""DuckDB reference queries for the jobs in `lists`."""

from tunekin.plans.shared_sql import (
    LAST_ARTIST_RATINGS,
    LAST_RATINGS,
    LISTS,
    NEIGHBOURS,
    SIMILAR_TRACKS,
    USABLE_EVENTS,
    interleaved_lists_cte,
    neighbours_cte,
    similarities_cte,
    profiles_cte,
)

TARGET_LISTS = f"WITH {LISTS} SELECT target_id, rec_rank, track_id FROM lists"

ALL_USER_LISTS = f"""
WITH {profiles_cte(targets="(SELECT DISTINCT user_id AS target_id FROM track_ratings)")},
{similarities_cte()}, {neighbours_cte()}, {interleaved_lists_cte()}
SELECT target_id, rec_rank, track_id FROM lists"""

RANK_CHANGES = f"""
WITH {USABLE_EVENTS},
timeline AS (
    SELECT row_number() OVER (ORDER BY rated_at NULLS FIRST, id) AS seq, user_id, track_id, artist_id, rating
    FROM (SELECT rated_at, event_id AS id, user_id, track_id, artist_id, rating FROM usable_events
          UNION ALL SELECT NULL, seq, user_id, track_id, artist_id, rating FROM track_ratings)),
extended AS (
    SELECT * FROM timeline
    QUALIFY seq > coalesce(max(seq) FILTER (rating IS NULL) OVER (PARTITION BY user_id, track_id), 0)),
new_lists AS (
    WITH {profiles_cte(ratings="extended")}, {similarities_cte("extended")}, {neighbours_cte()}, {interleaved_lists_cte("extended")}
    SELECT target_id, rec_rank, track_id FROM lists)
SELECT target_id, track_id, old_lists.rec_rank AS old_rank, new_lists.rec_rank AS new_rank
FROM ({TARGET_LISTS}) old_lists FULL JOIN new_lists USING (target_id, track_id)"""

_UNHEARD = "NOT EXISTS (FROM profile p WHERE p.target_id = n.target_id AND p.track_id = r.track_id)"

UNHEARD_LISTS = f"WITH {NEIGHBOURS}, {interleaved_lists_cte(keep=_UNHEARD)} SELECT target_id, rec_rank, track_id FROM lists"

VARIED_LISTS = f"""
WITH {LISTS}
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY visit) AS rec_rank, track_id, artist_id
FROM (SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY target_id, artist_id ORDER BY visit) <= 3)
QUALIFY rec_rank <= 50"""

FILLED_LISTS = f"""
WITH {LISTS},
catalogue AS (
    SELECT track_id, arg_max(artist_id, seq) AS artist_id, count(DISTINCT user_id) AS raters
    FROM track_ratings GROUP BY ALL),
offers AS (SELECT * FROM target_users, catalogue)
SELECT * FROM (
    SELECT target_id,
           row_number() OVER (
               PARTITION BY target_id ORDER BY place NULLS LAST, coalesce(affinity, 0) DESC, raters DESC, track_id
           ) AS rec_rank,
           track_id, if(place IS NULL, 'fallback', 'neighbours') AS source
    FROM offers LEFT JOIN affinities USING (target_id, artist_id)
    LEFT JOIN (SELECT target_id, track_id, rec_rank AS place FROM lists) USING (target_id, track_id))
WHERE rec_rank <= 50"""

VOTED_TRACKS = f"""
WITH {NEIGHBOURS}, {LAST_RATINGS}
SELECT target_id, track_id, sum(similarity * rating) AS score, count(*) AS voters,
       row_number() OVER (PARTITION BY target_id ORDER BY round(score, 6) DESC, track_id) AS rec_rank
FROM neighbours JOIN last_ratings ON user_id = neighbour_id ANTI JOIN profile USING (target_id, track_id)
WHERE similarity > 0 GROUP BY target_id, track_id QUALIFY rec_rank <= 50"""

VOTED_ARTISTS = f"""
WITH {NEIGHBOURS}, {LAST_ARTIST_RATINGS},
known AS (
    SELECT user_id AS target_id, artist_id FROM track_ratings UNION SELECT user_id, artist_id FROM artist_ratings)
SELECT target_id, artist_id, sum(similarity * rating) AS score, count(*) AS voters,
       row_number() OVER (PARTITION BY target_id ORDER BY round(score, 6) DESC, artist_id) AS rec_rank
FROM neighbours JOIN last_artist_ratings ON user_id = neighbour_id ANTI JOIN known USING (target_id, artist_id)
WHERE similarity > 0 GROUP BY target_id, artist_id QUALIFY rec_rank <= 50"""

ITEM_BASED_LISTS = f"""
WITH {profiles_cte()}, {SIMILAR_TRACKS},
votes AS (
    SELECT target_id, similar_track_id AS track_id, similarity * target_rating AS vote
    FROM profile JOIN similar_tracks USING (track_id))
SELECT target_id, track_id, sum(vote) AS score, count(*) AS sources,
       row_number() OVER (PARTITION BY target_id ORDER BY round(score, 6) DESC, track_id) AS rec_rank
FROM votes ANTI JOIN profile USING (target_id, track_id) GROUP BY target_id, track_id QUALIFY rec_rank <= 50"""

RANDOM_WALK_LISTS = """
WITH links AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY user_id) AS to_track, 1 / count(*) OVER (PARTITION BY track_id) AS to_user
    FROM (SELECT DISTINCT user_id, track_id FROM track_ratings)),
one_step AS (SELECT target_id, track_id, to_track AS chance FROM target_users JOIN links ON user_id = target_id),
two_steps AS (
    SELECT target_id, user_id, sum(chance * to_user) AS chance FROM one_step JOIN links USING (track_id) GROUP BY ALL),
three_steps AS (
    SELECT target_id, track_id, sum(chance * to_track) AS probability
    FROM two_steps JOIN links USING (user_id) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY round(probability, 12) DESC, track_id) AS rec_rank
FROM three_steps ANTI JOIN one_step USING (target_id, track_id) QUALIFY rec_rank <= 50"""
