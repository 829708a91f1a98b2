"""Merging loaded deliveries into a warehouse that is already built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.text import match_key
from lakeledger.plans import reports
from lakeledger.plans.incremental import merge_product_versions, upsert_customers
from lakeledger.plans.silver import SilverTables, clean_table
from lakeledger.plans.warehouse import build_silver_and_star, build_star, delivered_rows, raw_with_deliveries
from lakeledger.session import RunClock
from lakeledger.sources.catalog import write_and_publish
from lakeledger.sources.raw import RawTables

MERGES = {"crm_cust_info": upsert_customers, "crm_prd_info": merge_product_versions}


def merge_deliveries(
    spark: SparkSession, built: SilverTables, raw: RawTables, landed_root: str, root: str, clock: RunClock
) -> SilverTables:
    """The silver tables ``built`` from ``raw``, with every delivery loaded under ``landed_root`` merged in.

    All deliveries of customers and products not merged before are merged in one
    pass, which rewrites only the buckets they touch.  The other tables are what was built plus all delivered
    rows, cleaned, so a repeated merge adds nothing; categories are replaced by the
    newest list.  An impossible sales date becomes NULL.
    """
    merged = {}
    for table, merge in MERGES.items():
        rows = delivered_rows(spark, landed_root, table).withColumn("increment_id", F.concat(F.lit("delivery-"), "batch_id"))
        merged[table] = merge(spark, rows, root, clock, built_from=getattr(raw, table))
    with_deliveries = raw_with_deliveries(spark, RawTables(**{n: df.limit(0) for n, df in raw.as_dict().items()}), landed_root)
    appended = {
        table: getattr(built, table).unionByName(clean_table(with_deliveries, table, clock, strict_dates=False))
        for table in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101")
    }
    categories = clean_table(raw_with_deliveries(spark, raw, landed_root), "erp_px_cat_g1v2", clock)
    written = write_and_publish(spark, "silver", appended | {"erp_px_cat_g1v2": categories}, root, clock.build_id)
    return SilverTables(**merged, **written)


def refresh_warehouse(spark: SparkSession, raw: RawTables, landed_root: str, root: str) -> DataFrame:
    """Build the warehouse from ``raw``, merge the loaded deliveries in, and compare sales before and after.

    One row per gender and product line with sales in either state; a total is
    NULL where its state has none.
    """
    clock = RunClock.now()
    built, before = build_silver_and_star(spark, raw, root, clock)
    later = RunClock.now(clock.as_of)
    after = build_star(spark, merge_deliveries(spark, built, raw, landed_root, root, later), root, later)
    labels = ("gender", "product_line")
    totals = [
        reports.sales_by_gender_product_line(star).withColumnRenamed("total_sales", column)
        for star, column in ((before, "sales_before"), (after, "sales_after"))
    ]
    both = totals[0].unionByName(totals[1], allowMissingColumns=True)
    return both.groupBy(*(match_key(c).alias(f"_{c}") for c in labels)).agg(
        *(F.min(c).alias(c) for c in labels), *(F.max(c).alias(c) for c in ("sales_before", "sales_after"))
    ).select(*labels, "sales_before", "sales_after")
