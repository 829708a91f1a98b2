"""Grouped sums whose labels group the way the source systems compare text.

Labels that differ only in letter case or trailing spaces form one group,
NULL forms a group of its own, and each group shows its smallest member by
code point.  Grouping is by the normalized label with ``min`` of the raw
label, so Spark aggregates partially before the shuffle and no group is ever
collected into one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.text import match_key


def collated_sums(
    df: DataFrame, labels: Sequence[str], measures: Mapping[str, Column | str]
) -> DataFrame:
    """One row per group of ``labels``; each measure is a BIGINT sum, NULLs skipped, NULL if all NULL.

    Sums are first taken per exact label combination, a hash aggregation that
    Spark also runs partially before the shuffle.  Only that small result is
    then merged across case and trailing-space variants, where ``min`` of the
    labels needs a sort-based aggregation.
    """
    partial = df.groupBy(*labels).agg(
        *[F.sum(F.col(m) if isinstance(m, str) else m).cast("long").alias(name) for name, m in measures.items()]
    )
    keys = [match_key(label).alias(f"_group_{i}") for i, label in enumerate(labels)]
    shown = [F.min(label).alias(label) for label in labels]
    sums = [F.sum(name).cast("long").alias(name) for name in measures]
    return partial.groupBy(*keys).agg(*shown, *sums).select(*labels, *measures.keys())


def largest_first(df: DataFrame, measure: str, labels: Sequence[str]) -> DataFrame:
    """Order by ``measure`` descending with NULL last, then labels ascending with NULL first."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_first(label) for label in labels])


def top_k(df: DataFrame, measure: str, labels: Sequence[str], k: int = 10) -> DataFrame:
    """The first ``k`` rows of :func:`largest_first`; ties never extend the list."""
    return largest_first(df, measure, labels).limit(k)
