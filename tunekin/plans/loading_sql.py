"""DuckDB reference queries for the jobs in `loading`."""

from collections.abc import Sequence

from tunekin.functions.parsing import ARTIST_FIELDS, TRACK_FIELDS
from tunekin.plans.shared_sql import (
    EVEN_SEQ,
    MARKED,
    interleaved_lists_cte,
    neighbours_cte,
    similarities_cte,
    profiles_cte,
)


def _parse_field_sql(position: int, name: str) -> str:
    text_expr = f"trim(string_split(line, ',')[{position}], ' ')"
    if name != "rating":
        return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN TRY_CAST({text_expr} AS BIGINT) END AS {name}"
    double_expr = f"TRY_CAST({text_expr} AS DOUBLE)"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({double_expr}) THEN {double_expr} END AS {name}"


def _files(source: str, fields: Sequence[str]) -> str:
    parsed_columns = ", ".join(
        _parse_field_sql(position, name) for position, name in enumerate(fields, 1)
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN {position}"
        for position, name in enumerate(fields, 1)
    )
    return f"""
{source}_lines AS (SELECT *, CASE {null_checks} END AS bad_field FROM (SELECT *, {parsed_columns} FROM {source}_rating_lines)),
{source}_rows AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, {", ".join(fields)} FROM {source}_lines
    WHERE file_name NOT IN (SELECT file_name FROM {source}_lines WHERE bad_field IS NOT NULL))"""


TRACK_FILES = _files("track", TRACK_FIELDS)
ARTIST_FILES = _files("artist", ARTIST_FIELDS)

LOADED_TRACK_RATINGS = f"WITH {TRACK_FILES} SELECT * FROM track_rows"

LOADED_ARTIST_RATINGS = f"WITH {ARTIST_FILES} SELECT * FROM artist_rows"

MALFORMED_LINES = f"""
WITH {TRACK_FILES}, {ARTIST_FILES},
faults AS (
    SELECT 'track' AS source, file_name, line_no, line, bad_field, {list(TRACK_FIELDS)}[bad_field] AS field
    FROM track_lines
    UNION ALL
    SELECT 'artist', file_name, line_no, line, bad_field, {list(ARTIST_FIELDS)}[bad_field] FROM artist_lines)
SELECT source, file_name, line_no, line, bad_field,
       CASE WHEN trim(line, ' ') = '' THEN 'the line is blank'
            WHEN len(string_split(line, ',')) < bad_field THEN field || ' is missing'
            WHEN trim(string_split(line, ',')[bad_field], ' ') = '' THEN field || ' is empty'
            WHEN field = 'rating' THEN 'rating is not a finite decimal number'
            ELSE field || ' is not a 64-bit integer' END AS reason
FROM faults WHERE bad_field IS NOT NULL"""

LIST_FROM_FILES = f"""
WITH {TRACK_FILES}, {ARTIST_FILES}, {profiles_cte(EVEN_SEQ, "(SELECT 30 AS target_id)", "track_rows")},
{similarities_cte("track_rows")}, {neighbours_cte()}, {interleaved_lists_cte("track_rows", "artist_rows")}, {MARKED}
SELECT rec_rank, track_id, is_hit, count(*) FILTER (is_hit) OVER () AS quality FROM marked"""
