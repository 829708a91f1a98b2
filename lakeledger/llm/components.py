"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged


def _to_smallest(links: DataFrame, keep: Column) -> DataFrame:
    """For every node ``a``, links its neighbours ``b`` that ``keep`` names to the smallest node around ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node that has a link; the component is its smallest node.

    Every round first ties the larger neighbours of each node to the smallest
    node around it, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the component's size.  Each round is
    written to the shared folder.  Links of a node with itself, repeated and
    reversed links change nothing; no links give no rows.
    """
    pairs = staged(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _to_smallest(both, F.col("b") > F.col("a")).where("a <> b").distinct()
        down = up.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        star = (
            _to_smallest(down, F.lit(True)).unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        )
        pairs = staged(star, "links")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
