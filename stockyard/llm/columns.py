"""Column expressions over the words of a text, shared by operators that use SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    The optimizer may copy a column's expression to every place that names it, filters and lambda bodies included; a
    value that is bound to a lambda variable stays one value.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def window_hashes(text_words: Column, size: int, short: bool = False) -> Column:
    """A hash for every ``size`` consecutive words; with ``short``, fewer words make one window."""
    def hashed(own: Column) -> Column:
        count = F.greatest(F.size(own) - (size - 1), F.when(F.size(own) > 0, int(short)).otherwise(0))
        return F.slice(F.transform(own, lambda word, i: F.xxhash64(word, *(F.get(own, i + k) for k in range(1, size)))),
                       F.lit(1), count)

    return let(text_words, hashed)
