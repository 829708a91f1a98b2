"""Merging increments of raw rows into silver tables.

A merged silver table lies in key buckets (see :mod:`lakeledger.sources.buckets`).
Each row keeps the raw row it was cleaned from, as ranking and version order
depend on raw values that cleaning discards.  A merge reads and rewrites only the
buckets of the keys it brings, and readers see all of it or nothing.

Increments are told apart by an id, such as a delivery number: equal rows of two
deliveries both count, and an increment that was merged before is skipped.  Rows of
several increments can be merged in one pass; they then name theirs in a column ``increment_id``.

A silver table that the batch build wrote has no raw rows.  The first merge
into it needs those it was built from, and puts the table into buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions import codes, dates, keys
from lakeledger.functions.text import match_key, trim_spaces
from lakeledger.operators.dedup import latest_per_key
from lakeledger.plans.silver import REBUILT_END, customer_rank_order, with_rebuilt_end_date
from lakeledger.session import RunClock
from lakeledger.sources.buckets import BUCKET, BucketedTables, bucket_count, bucket_of, buckets_in
from lakeledger.sources.schemas import RAW_SCHEMAS

CUSTOMER_COLUMNS = (
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date", "dwh_create_date",
)
PRODUCT_COLUMNS = (
    "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt", "dwh_create_date",
)


class MissingMergeState(RuntimeError):
    """Raised when a silver table exists, but not the raw rows that a merge has to rank against."""


def _merge(
    tables: BucketedTables,
    name: str,
    increment: DataFrame,
    increment_id: str | None,
    built_from: DataFrame | None,
    key: Column,
    clean: Callable[[DataFrame | None, DataFrame], DataFrame],
    clock: RunClock,
) -> DataFrame:
    """Merge new increments into ``name``: ``clean`` turns the rows stored in some buckets and the new ones into silver rows."""
    spark, raw_columns = tables.spark, RAW_SCHEMAS[name.split(".")[1]].fieldNames()
    named = increment if increment_id is None else increment.withColumn("increment_id", F.lit(increment_id))
    rows = named.select(*raw_columns, "increment_id").join(tables.increments(), "increment_id", "left_anti")
    if tables.exist():
        buckets = tables.buckets()
    else:
        if built_from is not None:
            rows = rows.unionByName(built_from.select(*raw_columns), allowMissingColumns=True)
        elif spark.catalog.tableExists(name):
            raise MissingMergeState(f"{name} was built as a whole: pass the raw rows it was built from")
        buckets = bucket_count(rows.count())
    new = rows.withColumn(BUCKET, bucket_of(key, buckets))
    touched = buckets_in(new) if tables.exist() else set(range(buckets))
    if touched:
        stored = tables.read(name, touched) if tables.exist() else None
        ids = new.select("increment_id").where("increment_id IS NOT NULL")
        tables.write({name: clean(stored, new)}, touched, buckets, clock.build_id, ids)
    return tables.read(name).select(*tables.columns[name])


def _source_row(table: str) -> Column:
    return F.struct(*RAW_SCHEMAS[table].fieldNames()).alias("source")


def upsert_customers(
    spark: SparkSession,
    increment: DataFrame,
    root: str,
    clock: RunClock,
    increment_id: str | None = None,
    database: str = "silver",
    built_from: DataFrame | None = None,
) -> DataFrame:
    """Merge raw customer rows into silver customers, keeping the newest row per id.

    A stored row is replaced only when an incoming row ranks higher (later
    create date, NULL oldest, then the smaller raw values); on a full tie the
    stored row stays, so replaying an increment changes nothing.  ``built_from``
    holds the raw rows of a silver table that was built as a whole; only the
    first merge into it needs them.  Returns the silver customers after the merge.
    """

    def clean(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new.withColumns({"dwh_create_date": clock.load_stamp(), "_incoming": F.lit(1)}).drop("increment_id")
        if stored is not None:
            rows = rows.unionByName(stored.select("source.*", BUCKET, "dwh_create_date", F.lit(0).alias("_incoming")))
        newest = latest_per_key(rows.where("cst_id IS NOT NULL"), ["cst_id"], [*customer_rank_order(), F.col("_incoming").asc()])
        return newest.select(
            "cst_id",
            "cst_key",
            trim_spaces("cst_firstname").alias("cst_firstname"),
            trim_spaces("cst_lastname").alias("cst_lastname"),
            codes.marital_status("cst_marital_status").alias("cst_marital_status"),
            codes.crm_gender("cst_gndr").alias("cst_gndr"),
            "cst_create_date",
            "dwh_create_date",
            _source_row("crm_cust_info"),
            BUCKET,
        )

    name = f"{database}.crm_cust_info"
    tables = BucketedTables(spark, root, {name: CUSTOMER_COLUMNS})
    return _merge(tables, name, increment, increment_id, built_from, F.col("cst_id"), clean, clock)


def version_group(prd_key: Column | str) -> Column:
    """The group a raw product key closes its versions in, never NULL (NULL keys form one group)."""
    k = match_key(prd_key)
    return F.concat(F.when(k.isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(k, F.lit("")))


def merge_product_versions(
    spark: SparkSession,
    increment: DataFrame,
    root: str,
    clock: RunClock,
    increment_id: str | None = None,
    database: str = "silver",
    built_from: DataFrame | None = None,
) -> DataFrame:
    """Add raw product versions to silver products and re-close the versions of the keys they touch.

    A row is stamped with this merge's time when it is new or its end date
    changed.  Repeated rows within and across increments are kept.
    ``built_from`` is as for customers.  Returns the silver products after the merge.
    """

    def clean(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new.drop("increment_id").withColumns(
            {"_old_stamp": F.lit(None).cast("timestamp_ntz"), "_old_end": F.lit(None).cast("date")}
        )
        if stored is not None:
            old = F.col("dwh_create_date").alias("_old_stamp"), F.col("prd_end_dt").alias("_old_end")
            rows = rows.unionByName(stored.select("source.*", BUCKET, *old))
        unchanged = F.col("_old_stamp").isNotNull() & F.col("_old_end").eqNullSafe(F.col(REBUILT_END))
        return with_rebuilt_end_date(rows).select(
            "prd_id",
            keys.category_id("prd_key").alias("cat_id"),
            keys.product_number("prd_key").alias("prd_key"),
            "prd_nm",
            F.coalesce("prd_cost", F.lit(0)).alias("prd_cost"),
            codes.product_line("prd_line").alias("prd_line"),
            dates.calendar_date("prd_start_dt").alias("prd_start_dt"),
            F.col(REBUILT_END).alias("prd_end_dt"),
            F.when(unchanged, F.col("_old_stamp")).otherwise(clock.load_stamp()).alias("dwh_create_date"),
            _source_row("crm_prd_info"),
            BUCKET,
        )

    name = f"{database}.crm_prd_info"
    tables = BucketedTables(spark, root, {name: PRODUCT_COLUMNS})
    return _merge(tables, name, increment, increment_id, built_from, version_group("prd_key"), clean, clock)
