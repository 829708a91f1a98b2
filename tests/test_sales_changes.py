"""Merged order lines against the fact computed anew in DuckDB from what the changes leave."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from lakeledger.plans import gold_sql
from lakeledger.plans.sales_changes import SALES_COLUMNS, merge_sales_changes
from lakeledger.plans.warehouse import build_silver_and_star
from lakeledger.session import RunClock
from lakeledger.sources.raw import RawTables

from support import assert_same_rows, data_set_dir, duckdb_over, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_changes_replace_lines_of_a_built_fact(spark, data_root, scratch_dir, data_set):
    source, root = data_set_dir(data_root, data_set), f"{scratch_dir}/changes-{data_set}"
    raw = RawTables.read(spark, source)
    _, star = build_silver_and_star(spark, raw, root, RunClock.now())
    changes = spark.read.parquet(f"{source}/sales_changes.parquet")
    built = star.fact_sales.count()
    built_files = set(glob.glob(f"{root}/*/*/v*/*.parquet"))
    newest_first = [changes.where(F.col("change_id") % 2 == part) for part in (1, 0, 1)]
    for increment in newest_first:
        facts = merge_sales_changes(spark, increment, star, root, RunClock.now())
    got, cols = rows_of_spark(facts)
    assert len(got) > built
    assert_same_rows(got, rows_of_sql(duckdb_over(source), gold_sql.MERGED_FACT_SALES_SQL, cols))
    assert_same_rows(rows_of_spark(spark.table("gold.fact_sales"))[0], got)
    assert spark.table("silver.crm_sales_details").columns == list(SALES_COLUMNS)

    # Merges write only the orders that they change; the other built lines are read where they are.
    assert set(glob.glob(f"{root}/*/*/v*/*.parquet")) == built_files
    changed = {str(order).rstrip(" ").upper() for (order,) in changes.select("sls_ord_num").distinct().collect()}
    stored = spark.table("gold.fact_sales_buckets").select("order_number").distinct().collect()
    assert {str(order).rstrip(" ").upper() for (order,) in stored} <= changed

    # One changed line rewrites one bucket of each table, and a new build starts from the raw tables again.
    files = lambda: set(glob.glob(f"{root}/*/*/buckets/*/*/*.parquet"))
    before = files()
    one = changes.where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL").limit(1).withColumn("change_id", F.lit(10**9).cast("long"))
    merge_sales_changes(spark, one, star, root, RunClock.now())
    assert len(files() - before) == 2
    build_silver_and_star(spark, raw, root, RunClock.now())
    assert spark.table("gold.fact_sales").count() == built
    assert spark.table("silver.crm_sales_details").count() == raw.crm_sales_details.count()
