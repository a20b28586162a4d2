"""DuckDB reference queries for the jobs in `statistics` that produce exact results."""

from tunekin.plans.shared_sql import LAST_RATINGS


def _summary_sql(source: str) -> str:
    table = f"{source}_ratings"
    item_col = f"{source}_id"
    return f"""
SELECT '{source}' AS source, rating_rows, n_users, n_items, n_pairs,
       (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY user_id, {item_col} HAVING count(DISTINCT rating) > 1))
           AS changed_pairs,
       n_pairs / nullif(n_users * n_items, 0) AS density,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY user_id)) AS max_user_rows,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {item_col})) AS max_item_rows,
       min_rating, median_rating, max_rating
FROM (SELECT count(*) AS rating_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT {item_col}) AS n_items,
             count(DISTINCT (user_id, {item_col})) AS n_pairs,
             min(rating) AS min_rating, median(rating) AS median_rating, max(rating) AS max_rating
      FROM {table})"""


MATRIX_SUMMARY = f"{_summary_sql('track')} UNION ALL {_summary_sql('artist')}"

ARTIST_CHARTS = f"""
WITH {LAST_RATINGS},
scores AS (
    SELECT artist_id, track_id, count(*) AS raters,
           (sum(rating) + 10 * (SELECT avg(rating) FROM last_ratings)) / (count(*) + 10) AS score
    FROM last_ratings GROUP BY artist_id, track_id)
SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY round(score, 9) DESC, track_id) AS chart_rank
FROM scores QUALIFY chart_rank <= 10"""

TRACK_CATALOGUE = """
WITH credited AS (SELECT *, count(*) OVER (PARTITION BY track_id, artist_id) AS credits FROM track_ratings)
SELECT track_id, first(artist_id ORDER BY credits DESC, seq DESC) AS artist_id, count(DISTINCT artist_id) AS artists,
       count(*) AS rating_rows, count(*) - max(credits) AS conflicting_rows
FROM credited GROUP BY track_id"""

SUSPICIOUS_RATERS = """
WITH users AS (
    SELECT user_id, count(*) AS rating_rows, count(DISTINCT track_id) AS tracks, max(repeats) >= 10 AS is_repeater,
           tracks >= 20 AND count(DISTINCT rating) = 1 AS is_flat
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, track_id) AS repeats FROM track_ratings) GROUP BY user_id)
SELECT * FROM (SELECT *, tracks > 20 * median(tracks) OVER () AS is_bulk FROM users)
WHERE is_bulk OR is_repeater OR is_flat"""
