"""DuckDB reference queries for the jobs in `graphs` that produce exact results."""

from tunekin.plans.shared_sql import LAST_RATINGS

# Label each node with the smallest node ID in its connected component. `edges` must contain both directions.
_MIN_LABEL_PROPAGATION = """
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM edges
    UNION ALL
    SELECT edges.other, min(changed.label)
    FROM labels changed JOIN edges USING (node) JOIN recurring.labels present ON present.node = edges.other
    WHERE changed.label < present.label GROUP BY edges.other)"""

RATING_COMPONENTS = f"""
WITH RECURSIVE links AS (SELECT DISTINCT user_id, track_id FROM track_ratings),
stars AS (SELECT user_id AS node, min(user_id) OVER (PARTITION BY track_id) AS other FROM links),
edges AS (SELECT node, other FROM stars UNION SELECT other, node FROM stars),
{_MIN_LABEL_PROPAGATION},
sizes AS (
    SELECT label, count(DISTINCT user_id) AS component_users, count(DISTINCT track_id) AS component_tracks
    FROM labels JOIN links ON user_id = node GROUP BY label)
SELECT node AS user_id, label AS component_id, component_users, component_tracks FROM labels JOIN sizes USING (label)"""

DENSE_CORE = f"""
WITH RECURSIVE {LAST_RATINGS},
peeled AS (
    SELECT user_id, track_id, rating, false AS is_final FROM last_ratings
    UNION ALL
    SELECT user_id, track_id, rating, is_stable FROM (
        SELECT *, bool_and(stays) OVER () AS is_stable FROM (
            SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY track_id)) >= 5 AS stays
            FROM peeled WHERE NOT is_final))
    WHERE stays)
SELECT user_id, track_id, rating FROM peeled WHERE is_final"""

COPIED_ACCOUNTS = f"""
WITH RECURSIVE entries AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, track_id FROM track_ratings) QUALIFY size >= 10),
edges AS (
    SELECT a.user_id AS node, b.user_id AS other
    FROM entries a JOIN entries b ON a.track_id = b.track_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
{_MIN_LABEL_PROPAGATION}
SELECT node AS user_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size, count(*) AS matches
FROM labels JOIN edges USING (node) GROUP BY node, label"""

FREQUENT_ARTIST_SETS = """
WITH RECURSIVE basket_count AS (SELECT count(DISTINCT user_id) FROM artist_ratings),
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) / (FROM basket_count) AS share
    FROM (SELECT DISTINCT user_id, artist_id FROM artist_ratings)),
holders AS (
    SELECT user_id, [artist_id] AS artists, share FROM baskets
    UNION ALL
    SELECT * FROM (
        SELECT user_id, list_append(artists, artist_id) AS grown, holders.share * baskets.share
        FROM holders JOIN baskets USING (user_id) WHERE artist_id > artists[-1])
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10)
SELECT array_to_string(artists, ',') AS artist_ids, len(artists)::INTEGER AS set_size, count(*) AS n_users,
       count(*) / (FROM basket_count) / max(share) AS lift
FROM holders WHERE len(artists) >= 2 GROUP BY artists"""
