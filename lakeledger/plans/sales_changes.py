"""Merging late and corrected order lines into silver sales and the fact that were already built.

A change states all that one order now holds of one product.  It replaces every
line of that order and product, or adds one.  The files that a build wrote stay as
they are: a merge moves the lines of the orders it changes into buckets by order (see
:mod:`lakeledger.sources.buckets`), and readers see the built lines of all other orders
beside them.  So a merge writes no more than the orders changed so far, and of these only
the buckets it touches.  Readers see both tables change in one step.

Orders move by the hash of their number, one integer for each in the list that the built
lines are compared with.  Orders that share a hash move together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions.text import match_key
from lakeledger.operators.joins import fits_broadcast
from lakeledger.plans.gold import FACT_COLUMNS, Star, fact_sales
from lakeledger.plans.silver import clean_sales
from lakeledger.session import RunClock, new_staging_path
from lakeledger.sources.buckets import BUCKET, BucketedTables, bucket_count, bucket_of, buckets_in
from lakeledger.sources.catalog import build_path, point_table, table_location
from lakeledger.sources.schemas import RAW_SCHEMAS

SILVER, FACT = "silver.crm_sales_details", "gold.fact_sales"
SALES_COLUMNS = (*RAW_SCHEMAS["crm_sales_details"].fieldNames(), "dwh_create_date")
# Lists of moved orders up to this length are broadcast: they are one integer an order.
BROADCAST_MOVED = 16_000_000


def _bucket(order: str, *otherwise: str, buckets: int):
    """Lines lie with their order; those without an order number are spread by other columns."""
    key = match_key(order)
    return F.when(key.isNotNull(), bucket_of(key, buckets)).otherwise(F.pmod(F.xxhash64(*otherwise), F.lit(buckets)).cast("int"))


def _order_hash(order: str) -> Column:
    """What orders move by; NULL without an order number, so that such a line never moves."""
    return F.when(F.col(order).isNotNull(), F.xxhash64(match_key(order)))


def _moved_orders(lines: DataFrame) -> DataFrame:
    return lines.select(_order_hash("sls_ord_num").alias("_moved")).where("_moved IS NOT NULL").distinct()


def _by_order(lines: DataFrame, order: str, moved: DataFrame, how: str) -> DataFrame:
    """``lines`` whose order is (``left_semi``) or isn't (``left_anti``) among ``moved``."""
    moved = F.broadcast(moved) if fits_broadcast(moved, BROADCAST_MOVED) else moved
    return lines.join(moved, _order_hash(order) == F.col("_moved"), how)


def _built_beside(table: str, columns: tuple[str, ...], order: str) -> str:
    """The query for the built lines of ``table`` whose orders no merge has moved."""
    return (
        f"SELECT {', '.join(columns)} FROM {table}_whole LEFT ANTI JOIN ("
        f"SELECT DISTINCT xxhash64(upper(rtrim(sls_ord_num))) AS moved FROM {SILVER}_buckets AS b LEFT SEMI JOIN {SILVER}_versions AS v "
        f"ON v.table_name = '{SILVER}' AND v.version = b.version AND v.{BUCKET} = b.{BUCKET} WHERE sls_ord_num IS NOT NULL"
        f") ON {order} IS NOT NULL AND xxhash64(upper(rtrim({order}))) = moved"
    )


BESIDE = {
    SILVER: _built_beside(SILVER, SALES_COLUMNS, "sls_ord_num"),
    FACT: _built_beside(FACT, FACT_COLUMNS, "order_number"),
}


def _keep_built(spark: SparkSession, root: str) -> None:
    """Name the files that the last build wrote, which readers go on seeing beside merged lines."""
    if spark.catalog.tableExists(f"{SILVER}_built"):
        raise ValueError(f"a stream adds lines to {SILVER}: changes can't be merged into it")
    build_id = spark.table("gold.current_star").agg(F.max("build_id")).first()[0]
    point_table(spark, f"{SILVER}_whole", table_location(spark, SILVER))
    point_table(spark, f"{FACT}_whole", build_path(root, "gold", "fact_sales", build_id))


def _built(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, f"{table}_whole"))


def _merged_facts(tables: BucketedTables) -> DataFrame:
    """The fact as it is now and stays in this frame."""
    built = _built(tables.spark, FACT).select(*FACT_COLUMNS)
    if not tables.exist():
        return built
    rest = _by_order(built, "order_number", _moved_orders(tables.read(SILVER)), "left_anti")
    return rest.unionByName(tables.read(FACT).select(*FACT_COLUMNS))


def merge_sales_changes(spark: SparkSession, changes: DataFrame, star: Star, root: str, clock: RunClock) -> DataFrame:
    """Merge an increment of ``changes`` into the published silver sales and fact; returns the fact after it.

    ``changes`` has ``change_id`` and the columns of a raw order line, and ``star`` the
    dimensions that the fact was built with.  Of several changes to one order
    and product the one with the highest ``change_id`` counts, whenever it arrives.
    Order and product numbers compare without case and trailing spaces.
    A change without either adds a line of its own, which no other replaces.
    Merging changes again, in any split, changes nothing.
    """
    tables = BucketedTables(spark, root, {SILVER: SALES_COLUMNS, FACT: FACT_COLUMNS}, BESIDE)
    merged_before = tables.exist()
    if not merged_before:
        _keep_built(spark, root)
    built = _built(spark, SILVER).select(*SALES_COLUMNS, F.lit(None).cast("long").alias("change_id"))
    buckets = tables.buckets() if merged_before else bucket_count(built.count())
    new = clean_sales(changes, clock, also=("change_id",)).withColumn(BUCKET, _bucket("sls_ord_num", "change_id", buckets=buckets))
    touched = buckets_in(new)
    if not touched:
        return _merged_facts(tables)

    lines, moving = new.withColumn("_new", F.lit(True)), _moved_orders(new)
    if merged_before:
        held = tables.read(SILVER, touched)
        lines = lines.unionByName(held.withColumn("_new", F.lit(False)))
        moving = moving.join(_moved_orders(held), "_moved", "left_anti")
    arriving = _by_order(built, "sls_ord_num", moving, "left_semi").withColumn(BUCKET, bucket_of(match_key("sls_ord_num"), buckets))
    lines = lines.unionByName(arriving.withColumn("_new", F.lit(False)))

    order, product = match_key("sls_ord_num"), match_key("sls_prd_key")
    same = Window.partitionBy(order, product, F.when(order.isNull() | product.isNull(), F.col("change_id")))
    latest = lines.withColumns({
        "_latest": F.max("change_id").over(same),
        "_place": F.row_number().over(same.orderBy(F.col("change_id").desc_nulls_last(), "_new")),
    })
    path = new_staging_path(spark, "merged-sales")
    latest.where("_latest IS NULL OR _place = 1").drop("_latest", "_place", "_new").write.parquet(path)
    left = spark.read.parquet(path)
    facts = fact_sales(left, star.dim_products, star.dim_customers, also=(BUCKET,))
    tables.write({SILVER: left, FACT: facts}, touched, buckets, clock.build_id)
    return _merged_facts(tables)
