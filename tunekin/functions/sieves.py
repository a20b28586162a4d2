"""Small Bloom filters stored in a column. A filter of 100 ids has a false positive rate of about 2%."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_FILTER_WORDS = 16
_BITS_PER_ID = 4


def bloom_filter_agg(id_col: str) -> Column:
    """Aggregate a group's `id_col` values into a Bloom filter."""
    word_index, mask = _word_and_mask(id_col)
    return F.array(
        *[
            F.bit_or(F.when(word_index == i, mask).otherwise(0))
            for i in range(_FILTER_WORDS)
        ]
    )


def might_contain(filter_col: str, id_col: str) -> Column:
    word_index, mask = _word_and_mask(id_col)
    return F.get(filter_col, word_index).bitwiseAND(mask) == mask


def _word_and_mask(id_col: str) -> tuple[Column, Column]:
    """Return the index of the filter word that an id hashes to, and its bit mask within that word."""
    hash_expr = f"xxhash64(bigint({id_col}))"
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright({hash_expr}, {32 + 6 * bit}) & 63))")
        for bit in range(_BITS_PER_ID)
    ]
    return F.expr(f"int(pmod({hash_expr}, {_FILTER_WORDS}))"), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
