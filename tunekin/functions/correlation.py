"""Pearson correlation from partial moments that can be merged in a numerically stable way."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIDES = "xy"
_PRODUCTS = ("xx", "xy", "yy")


def moments(x: str, y: str) -> Column:
    """Aggregate two columns into a struct: count `n`, each column's mean, min and max, and sums of deviation products."""
    fields = {
        "n": F.count(x),
        "xx": F.var_pop(x),
        "xy": F.covar_pop(x, y),
        "yy": F.var_pop(y),
    }
    fields |= {product: fields[product] * fields["n"] for product in _PRODUCTS}
    for side, column in zip(_SIDES, (x, y)):
        fields |= {
            side: F.avg(column),
            f"low_{side}": F.min(column),
            f"high_{side}": F.max(column),
        }
    return _struct(fields)


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979). Either may be null or have a zero count."""
    fields = {"n": left["n"] + right["n"]}
    right_weight = F.try_divide(right["n"], fields["n"])
    deltas = {side: right[side] - left[side] for side in _SIDES}
    for product in _PRODUCTS:
        fields[product] = (
            left[product]
            + right[product]
            + deltas[product[0]] * deltas[product[1]] * left["n"] * right_weight
        )
    for side in _SIDES:
        low, high = f"low_{side}", f"high_{side}"
        fields[side] = left[side] + deltas[side] * right_weight
        fields |= {
            low: F.least(left[low], right[low]),
            high: F.greatest(left[high], right[high]),
        }
    return (
        F.when((left["n"] > 0) & (right["n"] > 0), _struct(fields))
        .when(left["n"] > 0, left)
        .otherwise(right)
    )


def correlation_from_moments(moments: Column) -> Column:
    """Return the Pearson correlation, or null if either variable is constant.

    Merging can leave a constant variable with a tiny non-zero variance, so its min and max are compared instead.
    """
    both_vary = (moments["low_x"] < moments["high_x"]) & (
        moments["low_y"] < moments["high_y"]
    )
    return F.when(
        both_vary,
        F.try_divide(moments["xy"], F.sqrt(moments["xx"]) * F.sqrt(moments["yy"])),
    )


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
