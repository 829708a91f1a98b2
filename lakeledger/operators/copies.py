"""Exact copies of a row, collapsed to one row with a count and expanded back.

Range partitioning cannot split rows that are identical in every sort
column, so a group of copies holding a large share of a table would land in
one task of a sort.  Collapsing copies first is a partial aggregation (each
task forwards one row per distinct row), and expanding them back emits large
counts in fixed-size chunks that are spread over tasks before they expand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
# Copies beyond this many of one row are expanded by several tasks.
COPY_CHUNK = 1_000_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with ``_copies``, the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, index: str, chunk: int | None = None) -> DataFrame:
    """Each row ``_copies`` times, with ``index`` = 0 .. _copies - 1; ``_copies`` is kept."""
    chunk = chunk or COPY_CHUNK
    weight = F.col(COPIES).cast("long")
    few = df.where(weight <= chunk).withColumn(index, F.explode(F.sequence(F.lit(0).cast("long"), weight - 1)))
    many = df.where(weight > chunk).withColumn(
        "_copy_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((weight - 1) / chunk).cast("long")))
    )
    spread = many.repartition("_copy_chunk")
    first = F.col("_copy_chunk") * chunk
    last = F.least(first + chunk, weight) - 1
    expanded = spread.withColumn(index, F.explode(F.sequence(first, last))).drop("_copy_chunk")
    return few.unionByName(expanded)
