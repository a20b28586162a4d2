"""DuckDB reference queries for the jobs that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH stripped AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS letters
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER longest_first AS keep_id, count(*) OVER (PARTITION BY letters) AS group_size,
       row_number() OVER longest_first = 1 AS kept, sha256(letters) AS text_sha256
FROM stripped
WINDOW longest_first AS (PARTITION BY letters ORDER BY code_points DESC, doc_id NULLS LAST)
"""
