"""Column expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def rolling_hash(word_hashes: Sequence[Column]) -> Column:
    """Compute the cyclic polynomial hash (Cohen, 1997) of consecutive words from their 64-bit hashes.

    The hash satisfies `next = rotate(previous, 1) ^ rotate(outgoing, k) ^ incoming`. SQL has no cumulative
    scan over an array, so the recurrence is unrolled over the k words, without rereading their characters.
    """
    rotated = [
        _rotate_left(value, bits) for bits, value in enumerate(reversed(word_hashes))
    ]
    return reduce(lambda left, right: left.bitwiseXOR(right), rotated)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
