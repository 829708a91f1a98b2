"""Lookups of a large table into a smaller one.

A lookup side is broadcast only after its row count is measured and found below
a bound.  Above it the join shuffles, and adaptive execution splits partitions
that a hot key, or many copies of one row, make too large.  Rows without a key
match nothing, so they stay out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are broadcast (lookup rows are a key and a few short columns).
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Measure the row count, summed per task; broadcast only up to ``max_rows``."""
    return max_rows > 0 and df.count() <= max_rows


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_key: Column,
    small_key: Column,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key == small_key`` (NULL never matches).

    ``how`` is ``left`` (unmatched big rows stay) or ``inner``.  Several
    matching lookup rows multiply a big row, as in any join.
    """
    if fits_broadcast(small, max_rows=max_broadcast_rows):
        return big.join(F.broadcast(small), big_key == small_key, how)
    if big.isStreaming or how == "inner":
        return big.join(small, big_key == small_key, how)
    matched = big.where(big_key.isNotNull()).join(small, big_key == small_key, how)
    return matched.unionByName(big.where(big_key.isNull()), allowMissingColumns=True)
