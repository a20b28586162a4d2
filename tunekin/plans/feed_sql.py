"""DuckDB SQL reference queries for the jobs in `feed`."""

from tunekin.plans.shared_sql import LAST_RATINGS, USABLE_EVENTS

LATEST_EVENTS = f"""{USABLE_EVENTS},
standing AS (
    SELECT * FROM usable_events
    QUALIFY row_number() OVER (PARTITION BY user_id, track_id ORDER BY rated_at DESC, event_id DESC) = 1)"""

CURRENT_RATINGS = f"""
WITH {LAST_RATINGS}, {LATEST_EVENTS}
SELECT user_id, track_id, coalesce(e.artist_id, r.artist_id) AS artist_id, coalesce(e.rating, r.rating) AS rating,
       rated_at
FROM last_ratings r FULL JOIN standing e USING (user_id, track_id) WHERE event_id IS NULL OR e.rating IS NOT NULL"""

RATING_PERIODS = f"""
WITH {USABLE_EVENTS},
moments AS (
    SELECT * FROM usable_events QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, track_id, rated_at)),
changes AS (
    SELECT * FROM moments
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, track_id ORDER BY rated_at))
SELECT user_id, track_id, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, track_id ORDER BY rated_at) AS valid_to, rating
FROM changes QUALIFY rating IS NOT NULL"""

DAILY_FEED_HEALTH = f"""
WITH {USABLE_EVENTS},
delays AS (SELECT event_id, epoch_us(received_at) - epoch_us(rated_at) AS delay FROM usable_events)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(*) AS deliveries,
       count(DISTINCT event_id) AS events, count(DISTINCT event_id) FILTER (delay IS NULL) AS unusable,
       count(DISTINCT event_id) FILTER (delay IS NOT NULL AND rating IS NULL) AS withdrawals,
       count(DISTINCT event_id) FILTER (delay > 3600000000) AS late, max(delay) AS max_delay_us
FROM rating_feed LEFT JOIN delays USING (event_id) GROUP BY ALL"""
