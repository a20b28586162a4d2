"""Parse rating files: comma-separated fields, with no header and no quoting.

Spark's CSV reader is unsuitable: it accepts quotes and empty fields, skips blank lines and rejects extra fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunekin.functions.numbers import is_finite

# The leading fields of each record type. Any further fields are ignored.
TRACK_FIELDS = ("user_id", "track_id", "artist_id", "rating")
ARTIST_FIELDS = ("user_id", "artist_id", "rating")

# A cast alone would also accept tabs, "NaN", "5d" and hexadecimal numbers.
_ID_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_RATING_PATTERN = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def parse_fields(line: Column, fields: Sequence[str]) -> dict[str, Column]:
    """Parse a line into one typed column per field. Missing or invalid values become null."""
    raw_values = F.split(line, ",", len(fields) + 1)
    return {
        name: (_parse_rating if name == "rating" else _parse_id)(F.get(raw_values, i))
        for i, name in enumerate(fields)
    }


def first_bad_field(fields: Sequence[str]) -> Column:
    """Return the 1-based position of the first null among the parsed `fields`, or null for a valid line."""
    return F.coalesce(
        *[
            F.when(F.col(name).isNull(), position)
            for position, name in enumerate(fields, 1)
        ]
    )


def parse_error_reason(
    line: Column, bad_field: Column, fields: Sequence[str]
) -> Column:
    """Return a human-readable error message for a malformed line."""
    name = F.element_at(F.lit(list(fields)), bad_field)
    text = F.get(F.split(line, ",", len(fields) + 1), bad_field - 1)
    reason = (
        F.when(text.isNull(), "is missing")
        .when(F.trim(text) == "", "is empty")
        .when(name == "rating", "is not a finite decimal number")
        .otherwise("is not a 64-bit integer")
    )
    return F.when(F.trim(line) == "", "the line is blank").otherwise(
        F.concat_ws(" ", name, reason)
    )


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("long"))


def _parse_rating(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_RATING_PATTERN) & is_finite(number), number)
