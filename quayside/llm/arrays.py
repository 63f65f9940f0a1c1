"""Helpers for building column expressions over arrays of words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced inside a lambda is re-evaluated for every array element, and Catalyst inlines
    projected columns into lambdas. Binding the value to a lambda variable avoids both.
    """
    return transform(array(value), lambda x: func(x))[0]


def ngram_hashes(words: Column, n: int) -> Column:
    """Return the 64-bit hash of every word n-gram, in order. Fewer than ``n`` words are hashed as a single n-gram."""

    def hash_ngrams(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - n, lit(0)))
        # Fetch elements individually, because a slice would copy the whole array each time.
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(tokens, start + offset) for offset in range(n))
            ),
        )

    return let(words, hash_ngrams)
