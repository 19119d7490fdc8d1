"""Words and word shingles as Spark expressions.

A word is a run of characters other than space and the ASCII control spaces
(tab to carriage return), compared without regard to the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_SPACES = "[\\x20\\x09-\\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of ``text`` in order; empty for null or blank text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, _SPACES), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash for each run of ``size`` words of ``text``, in order.

    Fewer words than ``size`` make one shingle of the whole sequence; no words
    make none.
    """
    def runs(words: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        hashed = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
        return F.when(F.size(words) > 0, hashed).otherwise(F.array().cast("array<bigint>"))
    return let(word_hashes(text), runs)


def shingle_set(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The distinct shingle hashes of ``text`` in ascending order."""
    return F.sort_array(F.array_distinct(shingle_hashes(text, size)))
