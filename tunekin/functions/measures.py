"""Similarity measures between two sparse vectors, called the query and the item."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunekin.functions.numbers import round_half_up


@dataclass(frozen=True)
class Measure:
    """A similarity measure that sums `term(weight, value)` over the entries two vectors share.

    `normalise(total, query_norm, item_norm)`, if given, converts that sum into the score. Scores are rounded to
    `decimals` places for comparison, and pairs with fewer than `min_shared` shared entries are not scored.

    The search prunes pairs using score bounds, which requires three properties:

    1. The term is monotonic in `value`.
    2. The term is at most `term(|weight|, |value|)`, which is non-decreasing and concave in each argument.
    3. A normalised score increases with the total and does not increase with a positive item norm.

    `array_term` and `array_normalise` are the vectorised NumPy equivalents, which make large searches much cheaper.
    They must be lambdas or NumPy functions so they can be deserialised on executors without this package installed.
    """

    term: Callable[[Column, Column], Column]
    decimals: int
    normalise: Callable[[Column, Column, Column], Column] | None = None
    min_shared: int = 1
    array_term: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    array_normalise: Callable[[np.ndarray, float, np.ndarray], np.ndarray] | None = None

    def score(self, total: Column) -> Column:
        return (
            self.normalise(total, F.col("query_norm"), F.col("item_norm"))
            if self.normalise
            else total
        )

    def level(self, total: Column) -> Column:
        """Return the score rounded to `decimals` places for comparison."""
        return round_half_up(self.score(total), self.decimals)


def _overlap_term(weight: Column, value: Column) -> Column:
    return 2 * F.least(weight, value)


def _product(weight: Column, value: Column) -> Column:
    return weight * value


def _normalise_cosine(
    total: Column, query_length: Column, item_length: Column
) -> Column:
    return F.coalesce(F.try_divide(total, query_length * item_length), F.lit(0.0))


def _normalise_set_cosine(
    shared: Column, query_size: Column, item_size: Column
) -> Column:
    return shared / F.sqrt(query_size * item_size)


def _normalise_jaccard(shared: Column, query_size: Column, item_size: Column) -> Column:
    return shared / (query_size + item_size - shared)


# Twice the histogram intersection. It is not normalised, so it favours users with many ratings.
OVERLAP = Measure(
    _overlap_term,
    decimals=6,
    array_term=lambda weight, value: 2 * np.minimum(weight, value),
)
DOT_PRODUCT = Measure(_product, decimals=6, array_term=np.multiply)
# Uses Euclidean (L2) norms.
COSINE = replace(
    DOT_PRODUCT,
    decimals=9,
    normalise=_normalise_cosine,
    array_normalise=lambda total, query, item: np.where(
        query * item == 0, 0.0, total / (query * item)
    ),
)
# For the two set-based measures, weights and values are 1 and norms are set sizes.
SET_COSINE = replace(
    COSINE,
    normalise=_normalise_set_cosine,
    array_normalise=lambda shared, query, item: shared / np.sqrt(query * item),
)
JACCARD = replace(
    COSINE,
    normalise=_normalise_jaccard,
    array_normalise=lambda shared, query, item: shared / (query + item - shared),
)
