"""DuckDB SQL reference queries for the jobs in `audits`."""

from tunekin.plans.shared_sql import LISTS

EXPLAINED_LISTS = f"""
WITH {LISTS},
support AS (
    SELECT target_id, track_id, count(DISTINCT neighbour_id) AS supporters
    FROM neighbours JOIN track_ratings ON user_id = neighbour_id GROUP BY ALL)
SELECT target_id, rec_rank, track_id, neighbour_id, neighbour_rank, artist_id, affinity, supporters,
       target_rating IS NOT NULL AS already_rated
FROM lists JOIN support USING (target_id, track_id) LEFT JOIN profile USING (target_id, track_id)"""

CATALOGUE_COVERAGE = f"""
WITH {LISTS},
counted AS (
    SELECT count(target_id) AS c, row_number() OVER (ORDER BY c) AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT track_id FROM track_ratings) LEFT JOIN lists USING (track_id) GROUP BY track_id)
SELECT count(*) AS tracks, count(*) FILTER (c > 0) AS listed_tracks, coalesce(sum(c), 0)::BIGINT AS slots,
       listed_tracks / nullif(tracks, 0) AS coverage, sum((2 * r - n - 1) * c) / nullif(tracks * slots, 0) AS gini
FROM counted"""

LIST_DIVERSITY = f"""
WITH {LISTS},
entries AS (
    SELECT *, count(*) OVER (PARTITION BY target_id, artist_id) AS artist_tracks
    FROM lists LEFT JOIN profile USING (target_id, run, track_id)
    JOIN (SELECT track_id, count(DISTINCT user_id) AS raters FROM track_ratings GROUP BY ALL) USING (track_id))
SELECT target_id, count(*) AS recommended, count(DISTINCT artist_id) AS artists,
       max(artist_tracks) AS top_artist_tracks, count(target_rating) AS already_rated,
       avg(log2((SELECT count(DISTINCT user_id) FROM track_ratings) / raters)) AS novelty
FROM entries GROUP BY target_id"""

ARTIST_EXPOSURE = f"""
WITH {LISTS}
SELECT artist_id, rating_rows, count(target_id) AS slots, count(DISTINCT target_id) AS targets_reached,
       count(target_id) / nullif((SELECT count(*) FROM lists), 0)
           / (rating_rows / (SELECT count(*) FROM track_ratings)) AS exposure_ratio
FROM (SELECT artist_id, count(*) AS rating_rows FROM track_ratings GROUP BY ALL) LEFT JOIN lists USING (artist_id)
GROUP BY artist_id, rating_rows"""

NEIGHBOUR_INFLUENCE = f"""
WITH {LISTS}
SELECT neighbour_id AS user_id, (SELECT count(*) FROM track_ratings WHERE user_id = neighbour_id) AS rating_rows,
       count(*) AS neighbour_of, count(*) FILTER (neighbour_rank = 1) AS nearest_of,
       (SELECT count(*) FROM lists WHERE lists.neighbour_id = neighbours.neighbour_id) AS supplied
FROM neighbours GROUP BY neighbour_id"""
