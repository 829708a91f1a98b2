"""Finding the next larger key of another table, without an equality to join on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.session import new_staging_path


def first_above(keys: DataFrame, marks: DataFrame, key: str, mark: str) -> DataFrame:
    """Each row of ``keys`` with the ``mark`` of the smallest ``key`` in ``marks`` that is larger.

    ``keys`` holds distinct, non-NULL keys; ``mark`` is NULL where none is larger.
    Both tables are sorted together by key over many partitions, and a key looks
    for its mark within its partition.  Where that has none, the mark is the first
    one of the partitions after it: one row per partition tells that.  The sorted
    rows are written once, as sampled range bounds could differ the next time.
    """
    spark = keys.sparkSession
    together = marks.select(key, mark).unionByName(keys.select(key), allowMissingColumns=True)
    placed_path = new_staging_path(spark, "first-above")
    together.repartitionByRange(key).withColumn("_part", F.spark_partition_id()).write.parquet(placed_path)
    placed = spark.read.parquet(placed_path)

    # From the largest key down, keys before marks of the same key: only larger marks lie before a key.
    down = Window.partitionBy("_part").orderBy(F.col(key).desc(), F.col(mark).isNotNull())
    within = placed.withColumn("_above", F.last(mark, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, -1)))
    is_mark = F.col(mark).isNotNull()
    firsts = placed.groupBy("_part").agg(F.min_by(mark, F.when(is_mark, F.col(key))).alias("_first"))
    after = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select("_part", F.first("_first", ignorenulls=True).over(after).alias("_after"))
    return within.where(~is_mark).join(firsts, "_part").select(key, F.coalesce("_above", "_after").alias(mark))
