"""Dense surrogate keys 1..N in a global sort order, computed without a single-task stage.

``row_number()`` over a window with no partition moves every row into one
task.  Instead the rows are range-partitioned and sorted by the key order,
each row records its partition and its position inside it, and the result is
written once to the shared staging folder.  Range bounds are sampled, so a
second evaluation of the sort could place rows differently; the written copy
pins one placement.  Per-partition row counts then give each partition's
offset.  There is one count per partition of the sort, so the offsets are
bounded by the shuffle partition count, not by the data; they travel with
the query as a literal array, which keeps the numbered result a plain scan
and projection of the pinned copy.  Exact copies of a row, which a range sort
cannot split, are counted first and spread out again afterwards (see
:mod:`lakeledger.operators.copies`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.copies import COPIES, collapse_copies, expand_copies
from lakeledger.session import new_staging_path

_PART = "_number_part"
_POS = "_number_pos"


# Rows with more exact copies than this are numbered as one weighted row (see copies.py).
COPY_LIMIT = 1_000_000


def dense_keys(df: DataFrame, order: Sequence[Column], key: str, copy_limit: int = COPY_LIMIT) -> DataFrame:
    """Add ``key`` = the 1-based position of each row in ``order``, with no gaps or repeats.

    Rows equal in every ``order`` column take consecutive keys in an arbitrary
    but pinned order.  The returned frame reads a pinned copy, so using it
    several times always gives the same keys.

    ``df`` is evaluated once: its distinct rows with their copy counts are
    written first, and the sort reads that copy.  When some row has more than
    ``copy_limit`` exact copies, which a sort could not split, copies are
    numbered as one weighted row and expanded over several tasks.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "distinct-rows")
    collapse_copies(df).write.parquet(path)
    collapsed = spark.read.parquet(path)
    if (collapsed.agg(F.max(COPIES)).first()[0] or 0) > copy_limit:
        return _dense_keys_of_weighted_rows(collapsed, order, key)
    rows = expand_copies(collapsed, "_copy").drop("_copy", COPIES)
    pinned = _pin_sorted(rows, order)
    offset = _partition_offsets(pinned, F.count(F.lit(1)))
    return pinned.withColumn(key, (offset + F.col(_POS) + 1).cast("long")).drop(_PART, _POS)


def _pin_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort ``df``, record each row's partition and position, write it once and read it back."""
    spark = df.sparkSession
    part = F.spark_partition_id()
    # The low 33 bits of monotonically_increasing_id are the record's index in its partition.
    pos = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    placed = df.orderBy(*order).select("*", part.alias(_PART), pos.alias(_POS))
    path = new_staging_path(spark, "dense-keys")
    placed.write.parquet(path)
    return spark.read.parquet(path)


def _partition_offsets(pinned: DataFrame, size: Column) -> Column:
    """Per sort partition, the number of rows before it, as a column indexed by the row's partition.

    There is one value per partition, so the list collected here is bounded
    by the partition count, not by the data.
    """
    sizes = dict(pinned.groupBy(_PART).agg(size.alias("_size")).collect())
    offsets, running = [], 0
    for index in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(index, 0) or 0
    return F.array(*[F.lit(o).cast("long") for o in offsets])[F.col(_PART)] if offsets else F.lit(0)


def _dense_keys_of_weighted_rows(collapsed: DataFrame, order: Sequence[Column], key: str) -> DataFrame:
    """Dense keys where each distinct row stands for its copies: keys start..start + copies - 1."""
    spark = collapsed.sparkSession
    pinned = _pin_sorted(collapsed, order)
    offset = _partition_offsets(pinned, F.sum(COPIES))
    earlier = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    starts = pinned.withColumn(
        "_first_key", offset + F.coalesce(F.sum(COPIES).over(earlier), F.lit(0)) + 1
    )
    numbered = expand_copies(starts, "_copy").withColumn(key, (F.col("_first_key") + F.col("_copy")).cast("long"))
    path = new_staging_path(spark, "dense-keys")
    numbered.drop(_PART, _POS, COPIES, "_copy", "_first_key").write.parquet(path)
    return spark.read.parquet(path)
