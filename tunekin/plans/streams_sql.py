"""DuckDB reference queries for the output of the jobs in `streams` after all available input is processed."""

from tunekin.plans.feed_sql import LATEST_EVENTS
from tunekin.plans.loading_sql import TRACK_FILES
from tunekin.plans.shared_sql import (
    LAST_RATINGS,
    USABLE_EVENTS,
    interleaved_lists_cte,
    neighbours_cte,
    similarities_cte,
    profiles_cte,
)

VALID_TRACK_LINES = f"""
WITH {TRACK_FILES}
SELECT file_name, line_no, user_id, track_id, artist_id, rating FROM track_lines WHERE bad_field IS NULL"""

CURRENT_PROFILES = f"""
WITH {LAST_RATINGS}, {LATEST_EVENTS}
SELECT user_id AS target_id, track_id, coalesce(e.rating, r.rating) AS rating, event_id
FROM last_ratings r FULL JOIN standing e USING (user_id, track_id)
WHERE user_id IN (FROM target_users) AND (event_id IS NULL OR e.rating IS NOT NULL)"""

CURRENT_NEIGHBOURS = f"""
WITH {USABLE_EVENTS},
all_rows AS (
    SELECT user_id, track_id, rating FROM track_ratings
    UNION ALL SELECT user_id, track_id, rating FROM usable_events WHERE rating IS NOT NULL),
{profiles_cte()}, {similarities_cte("all_rows")}, {neighbours_cte()}
SELECT target_id, neighbour_rank, neighbour_id, similarity FROM neighbours"""

RATING_SESSIONS = f"""
WITH {USABLE_EVENTS},
paused AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM usable_events),
placed AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM paused)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS events,
       count(DISTINCT track_id) AS tracks, avg(rating) AS mean_rating
FROM placed GROUP BY user_id, session"""

TRACK_SCORES = f"""
WITH {LATEST_EVENTS}
SELECT track_id, count(rating) AS raters, count(*) - count(rating) AS withdrawn, avg(rating) AS mean_rating
FROM standing GROUP BY track_id"""

TRENDING_CHARTS = f"""
WITH {USABLE_EVENTS},
windowed AS (
    SELECT to_timestamp((floor(epoch(rated_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start, *
    FROM usable_events WHERE rating IS NOT NULL)
SELECT window_start, track_id, count(DISTINCT user_id) AS raters,
       row_number() OVER (PARTITION BY window_start ORDER BY raters DESC, track_id) AS chart_rank
FROM windowed GROUP BY window_start, track_id QUALIFY chart_rank <= 50"""

_ANSWERS = f"""
requests AS (SELECT DISTINCT * FROM list_requests WHERE user_id IS NOT NULL),
{profiles_cte(targets="(SELECT DISTINCT user_id AS target_id FROM requests)")}, {similarities_cte()}, {neighbours_cte()}, {interleaved_lists_cte()},
answers AS (
    SELECT request_id, rec_rank, user_id, track_id FROM requests JOIN lists ON target_id = user_id
    WHERE list_size IS NULL OR rec_rank <= list_size)"""

REQUEST_ANSWERS = f"WITH {_ANSWERS} SELECT * FROM answers"

REQUEST_UPTAKE = f"""
WITH {_ANSWERS}, {USABLE_EVENTS},
followed AS (
    SELECT DISTINCT request_id, track_id FROM requests JOIN usable_events USING (user_id)
    WHERE rating IS NOT NULL AND epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND 3600000000)
SELECT request_id, user_id,
       (SELECT count(*) FROM answers WHERE request_id = r.request_id) AS served,
       (SELECT count(*) FROM followed WHERE request_id = r.request_id) AS rated,
       (SELECT count(*) FROM answers JOIN followed USING (request_id, track_id) WHERE request_id = r.request_id)
           AS taken
FROM requests r"""
