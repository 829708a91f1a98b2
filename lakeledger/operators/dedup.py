"""Keep one row per key: the first under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that sorts first under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a group limit on both
    sides of the shuffle: each map task forwards only its best row per key, so
    a key holding a large share of the rows costs no more shuffle than any
    other key.  ``order`` should be total (end with tie-breakers) so that
    retries and reruns keep the same row.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
