"""Surrogate keys of customers and products that stay the same when later deliveries bring new ones.

The keys are kept in a table in buckets by natural key (see :mod:`lakeledger.sources.buckets`).
Each extension numbers only what is new, after the highest key given so far, and
rewrites only the buckets that this touches.  Keys are never changed or given again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.keys import product_number
from lakeledger.functions.text import match_key
from lakeledger.operators.numbering import dense_keys
from lakeledger.session import RunClock, new_staging_path
from lakeledger.sources.buckets import BUCKET, BucketedTables, bucket_count, bucket_of, buckets_in
from lakeledger.sources.catalog import write_build

KEYS = "gold.dimension_keys"
COLUMNS = ("dimension", "natural_key", "surrogate_key", "first_batch_id")
DIMENSIONS = ("customer", "product")


def natural_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys of raw customers and products with the ``batch_id`` that each row came with.

    ``number`` orders customers, whose keys are numbers; products go by their text.
    """
    own = customers.select(
        F.lit("customer").alias("dimension"), F.col("cst_id").cast("string").alias("natural_key"), F.col("cst_id").alias("number"), "batch_id"
    )
    of_products = products.select(
        F.lit("product").alias("dimension"), match_key(product_number("prd_key")).alias("natural_key"),
        F.lit(None).cast("long").alias("number"), "batch_id",
    )
    return own.unionByName(of_products).where("natural_key IS NOT NULL")


def extend_keys(spark: SparkSession, rows: DataFrame, root: str, clock: RunClock) -> DataFrame:
    """Give a key to each natural key in ``rows`` that has none; returns all keys.

    Keys are 1 to N for each dimension, in order of the first batch (NULL before
    all others) and, within one, of the natural key.  Rows of several batches can come at once or one by
    one, in ascending order, and rows that came before change nothing.
    """
    tables = BucketedTables(spark, root, {KEYS: COLUMNS})
    first = rows.groupBy("dimension", "natural_key").agg(
        F.min(F.struct(F.col("batch_id").isNotNull(), F.col("batch_id").alias("batch_id")))["batch_id"].alias("first_batch_id"),
        F.min("number").alias("number"),
    )
    highest = {}
    if tables.exist():
        known, buckets = tables.read(KEYS), tables.buckets()
        highest = dict(known.groupBy("dimension").agg(F.max("surrogate_key")).collect())
        first = first.join(known, ["dimension", "natural_key"], "left_anti")
    first = write_build(first, new_staging_path(spark, "new-natural-keys"))
    if not tables.exist():
        buckets = bucket_count(first.count())
    order = [F.col(c).asc_nulls_first() for c in ("first_batch_id", "number", "natural_key")]
    new = None
    for dimension in DIMENSIONS:
        numbered = dense_keys(first.where(F.col("dimension") == dimension), order, "surrogate_key")
        numbered = numbered.withColumn("surrogate_key", F.col("surrogate_key") + highest.get(dimension, 0))
        new = numbered if new is None else new.unionByName(numbered)
    new = new.select(*COLUMNS, bucket_of(F.col("natural_key"), buckets).alias(BUCKET))
    touched = buckets_in(new) if tables.exist() else set(range(buckets))
    if touched:
        old = tables.read(KEYS, touched) if tables.exist() else new.limit(0)
        tables.write({KEYS: old.select(new.columns).unionByName(new)}, touched, buckets, clock.build_id)
    return tables.read(KEYS).select(*COLUMNS)
