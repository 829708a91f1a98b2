"""Validity ranges of versioned rows (type 2 slowly changing dimension).

A version ends the day before the next version of the same key starts.  The
window ``lead(start) OVER (PARTITION BY key ORDER BY start)`` puts every
version of a key into one task, which is right for ordinary keys and wrong
for a key holding a large share of the rows.  :func:`with_next_in_group`
first counts rows per key (a partial aggregation) and sends only keys above
``hot_group_rows`` down a second path: those rows are sorted by (key, order)
with range partitioning, which splits a large key over several partitions,
and each row takes the next row inside its partition.  Only the last row of a
partition needs the first row of the following partition; those first rows
are one per partition, so the lookup stays small whatever the data.  That
sorted placement is written once to the shared staging folder, because range
bounds are sampled and a second evaluation could place rows elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.copies import COPIES, collapse_copies, expand_copies
from lakeledger.session import new_staging_path

_PART = "_seq_part"
_POS = "_seq_pos"
_GROUP = "_seq_group"


# Keys with more rows than this are ordered across several tasks instead of one.
HOT_GROUP_ROWS = 1_000_000
# Hot-key lists up to this many keys are broadcast (there are at most rows / HOT_GROUP_ROWS of them).
HOT_LIST_BROADCAST_ROWS = 1_000_000


def with_next_in_group(
    df: DataFrame,
    group: Column,
    order: Sequence[Column],
    value: Column,
    out: str,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same group under ``order``, NULL for the last.

    ``group`` may be NULL; NULL groups form one group.  ``order`` should be
    total within a group (end with tie-breakers) so that the result does not
    depend on how ties fall.
    """
    keyed = df.withColumn(_GROUP, group).withColumn("_seq_value", value)
    sizes = keyed.groupBy(_GROUP).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > hot_group_rows).select(F.col(_GROUP).alias("_hot_group"))
    hot_count = hot.count()
    if hot_count == 0:
        return _finish(_next_by_window(keyed, order, out))
    hot_keys = hot.withColumn("_hot", F.lit(True))
    if hot_count <= HOT_LIST_BROADCAST_ROWS:
        hot_keys = F.broadcast(hot_keys)
    marked = keyed.join(hot_keys, keyed[_GROUP].eqNullSafe(hot_keys["_hot_group"]), "left").drop("_hot_group")
    ordinary = marked.where(F.col("_hot").isNull()).drop("_hot")
    large = marked.where(F.col("_hot")).drop("_hot")
    return _finish(_next_by_window(ordinary, order, out).unionByName(_next_by_sorted_split(large, order, out)))


def _finish(df: DataFrame) -> DataFrame:
    return df.drop(_GROUP, "_seq_value")


def _next_by_window(keyed: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Next value per group with one window task per group, for groups of bounded size."""
    return keyed.withColumn(out, F.lead("_seq_value").over(Window.partitionBy(_GROUP).orderBy(*order)))


def _next_by_sorted_split(keyed: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Next value per group with large groups split over range partitions.

    Exact copies are collapsed first (a sort cannot split them) and expanded at
    the end: every copy but the last is followed by another copy of itself.
    """
    spark = keyed.sparkSession
    keyed = collapse_copies(keyed)
    part = F.spark_partition_id()
    # The low 33 bits of monotonically_increasing_id are the record's index in its partition.
    pos = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    placed = keyed.orderBy(F.col(_GROUP).asc_nulls_first(), *order).select(
        "*", part.alias(_PART), pos.alias(_POS)
    )
    path = new_staging_path(spark, "next-in-group")
    placed.write.parquet(path)
    pinned = spark.read.parquet(path)

    # The first row of each partition, and for each partition the first row of the next non-empty one.
    firsts = pinned.where(F.col(_POS) == 0).select(_PART, F.col(_GROUP).alias("_first_group"),
                                                   F.col("_seq_value").alias("_first_value"))
    following = Window.orderBy(_PART)
    boundaries = firsts.select(
        _PART,
        F.lead(F.lit(True)).over(following).alias("_has_next"),
        F.lead("_first_group").over(following).alias("_next_group"),
        F.lead("_first_value").over(following).alias("_next_value"),
    )

    in_partition = Window.partitionBy(_PART).orderBy(_POS)
    next_group = F.lead(_GROUP).over(in_partition)
    next_value = F.lead("_seq_value").over(in_partition)
    is_last = F.lead(F.lit(True)).over(in_partition).isNull()
    stitched = pinned.join(F.broadcast(boundaries), _PART, "left").select(
        "*",
        F.when(~is_last, F.when(next_group.eqNullSafe(F.col(_GROUP)), next_value))
        .when(F.coalesce(F.col("_has_next"), F.lit(False)) & F.col("_next_group").eqNullSafe(F.col(_GROUP)),
              F.col("_next_value"))
        .alias(out),
    )
    distinct = stitched.drop(_PART, _POS, "_has_next", "_next_group", "_next_value")
    expanded = expand_copies(distinct, "_copy")
    followed_by_copy = F.col("_copy") < F.col(COPIES) - 1
    return expanded.withColumn(out, F.when(followed_by_copy, F.col("_seq_value")).otherwise(F.col(out))).drop(
        "_copy", COPIES
    )


def day_before_next_start(
    df: DataFrame, group: Column, start: str, order: Sequence[Column], end: str
) -> DataFrame:
    """Add ``end``: the calendar day before the next version of the group starts; NULL for the last.

    The end dates stored in the source are not used.
    """
    with_next = with_next_in_group(df, group, order, F.col(start), "_next_start")
    return with_next.withColumn(end, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")
