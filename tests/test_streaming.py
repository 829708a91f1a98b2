"""Streams fed in several micro-batches, stopped half way and restarted from their checkpoints.

The source table is split into files by the test; the first run sees only
some of them, the restart sees all.  The final output must equal the batch
job exactly once: no row lost, none repeated.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.plans import warehouse
from lakeledger.plans.gold import Star
from lakeledger.plans.silver import SilverTables
from lakeledger.session import RunClock
from lakeledger.sources.raw import RawTables, read_extract_lines
from lakeledger.streaming import deliveries, sales

from support import assert_same_rows, rows_of_spark


def split_into_files(df, folder: str, parts: int, by) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders, one per value of ``by``."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}"
        df.where(by == i).write.parquet(path)
        paths.append(path)
    return paths


def test_clean_sales_stream_survives_restart(spark, data_root, scratch_dir):
    source = f"{data_root}/sf0.001"
    run = f"{scratch_dir}/stream-{uuid.uuid4().hex}"
    raw = RawTables.read(spark, source).crm_sales_details
    staged = f"{run}/staged"
    split_into_files(raw, staged, 4, F.pmod(F.xxhash64(*raw.columns), F.lit(4)))
    landing = f"{run}/landing"
    os.makedirs(landing)

    def land(i):
        os.rename(f"{staged}/part-{i:03d}", f"{landing}/part-{i:03d}")

    land(0)
    land(1)
    stream = sales.clean_sales_stream(sales.table_stream(spark, f"{landing}/*", "crm_sales_details", 1))
    sales.append_to_files(stream, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    first = spark.read.parquet(f"{run}/out").count()
    land(2)
    land(3)
    stream = sales.clean_sales_stream(sales.table_stream(spark, f"{landing}/*", "crm_sales_details", 1))
    sales.append_to_files(stream, f"{run}/out", f"{run}/checkpoint").awaitTermination()

    got, cols = rows_of_spark(spark.read.parquet(f"{run}/out"))
    expected, _ = rows_of_spark(jobs.clean_sales(spark, source).select(*cols))
    assert 0 < first < len(got)
    assert_same_rows(got, expected)
    stamps = spark.read.parquet(f"{run}/out").select("dwh_create_date").distinct().count()
    assert stamps >= 2


def test_totals_stream_survives_restart(spark, data_root, scratch_dir):
    source = f"{data_root}/sf0.001"
    run = f"{scratch_dir}/totals-{uuid.uuid4().hex}"
    raw_tables = RawTables.read(spark, source)
    star = Star.build(SilverTables.clean(raw_tables, RunClock.now()))
    raw = raw_tables.crm_sales_details
    staged = f"{run}/staged"
    split_into_files(raw, staged, 3, F.pmod(F.xxhash64(*raw.columns), F.lit(3)))
    landing = f"{run}/landing"
    os.makedirs(landing)
    os.rename(f"{staged}/part-000", f"{landing}/part-000")

    def run_once():
        totals = sales.country_category_totals_stream(
            sales.table_stream(spark, f"{landing}/*", "crm_sales_details", 1), star
        )
        sales.publish_totals(totals, f"{run}/totals", f"{run}/checkpoint").awaitTermination()

    run_once()
    os.rename(f"{staged}/part-001", f"{landing}/part-001")
    os.rename(f"{staged}/part-002", f"{landing}/part-002")
    run_once()

    got, cols = rows_of_spark(sales.latest_totals(spark, f"{run}/totals"))
    expected, _ = rows_of_spark(jobs.sales_by_country_category(spark, source).select(*cols))
    assert_same_rows(got, expected)


def test_delivery_stream_loads_each_delivery_once(spark, data_root, scratch_dir):
    source = f"{data_root}/sf0.01"
    run = f"{scratch_dir}/deliveries-{uuid.uuid4().hex}"
    lines = read_extract_lines(spark, source)
    files = sorted((r.batch_id, r.file_name) for r in lines.select("batch_id", "file_name").distinct().collect())
    landing = f"{run}/landing"
    # Each file of a delivery lands on its own, so files of one delivery arrive in different micro-batches.
    for i, (batch, name) in enumerate(files):
        lines.where((F.col("batch_id") == batch) & (F.col("file_name") == name)).write.parquet(f"{run}/staged/f{i}")
    os.makedirs(landing)
    half = max(1, len(files) // 2)
    for i in range(half):
        os.rename(f"{run}/staged/f{i}", f"{landing}/f{i}")

    def run_once():
        stream = deliveries.delivery_stream(spark, f"{landing}/*", 1)
        deliveries.load_deliveries_stream(spark, stream, f"{run}/warehouse", f"{run}/checkpoint").awaitTermination()

    run_once()
    for i in range(half, len(files)):
        os.rename(f"{run}/staged/f{i}", f"{landing}/f{i}")
    run_once()
    run_once()

    log = warehouse.load_log(spark, f"{run}/warehouse").select("batch_id", "file_name", "rows_loaded", "rows_rejected")
    expected = jobs.load_bronze(spark, source)
    assert_same_rows(rows_of_spark(log)[0], rows_of_spark(expected)[0])
    rejected = sum(r.rows_rejected for r in log.collect())
    assert spark.read.parquet(warehouse.rejects_path(f"{run}/warehouse")).count() == rejected
    loaded = warehouse.delivered_rows(spark, f"{run}/warehouse", "crm_sales_details").count()
    accepted = log.where(F.col("file_name") == "source_crm/sales_details.csv").agg(F.sum("rows_loaded")).first()[0]
    assert loaded == accepted


def test_a_run_goes_on_after_losing_a_step_to_another_run():
    errors = [StreamingQueryException("Race while writing batch 0"), None, StreamingQueryException("disk full")]

    class Query:
        def awaitTermination(self):
            if error := errors.pop(0):
                raise error

    sales.run_to_end(Query)
    assert len(errors) == 1
    with pytest.raises(StreamingQueryException, match="disk full"):
        sales.run_to_end(Query)


def test_stream_jobs_go_on_where_they_stopped(spark, data_root, scratch_dir):
    source = f"{scratch_dir}/source-{uuid.uuid4().hex}"
    os.symlink(f"{data_root}/sf0.001", source)
    batch_jobs = {
        jobs.stream_clean_sales: (jobs.clean_sales, "silver.crm_sales_details"),
        jobs.stream_fact_sales: (jobs.fact_sales, "gold.arriving_fact_sales"),
        jobs.stream_sales_by_country_category: (jobs.sales_by_country_category, None),
        jobs.stream_load_deliveries: (jobs.load_bronze, None),
    }
    for job, (batch_job, table) in batch_jobs.items():
        first, cols = rows_of_spark(job(spark, source))
        again, _ = rows_of_spark(job(spark, source))
        assert_same_rows(again, first)
        if table:
            assert_same_rows(rows_of_spark(spark.table(table).select(*cols))[0], first)
        own = [c for c in cols if c != "dwh_create_date"]
        assert_same_rows(
            rows_of_spark(job(spark, source).select(*own))[0], rows_of_spark(batch_job(spark, source).select(*own))[0]
        )
    accepted = warehouse.load_log(spark, jobs.warehouse_for(spark, source)).agg(F.sum("rows_loaded")).first()[0]
    assert sum(spark.table(f"bronze.{name}").count() for name in RawTables.read(spark, source).as_dict()) == accepted


def test_landed_sales_join_the_published_fact(spark, data_root, scratch_dir):
    source, run = f"{data_root}/sf0.001", f"{scratch_dir}/landed-{uuid.uuid4().hex}"
    raw, header = RawTables.read(spark, source), ",".join(RawTables.read(spark, source).crm_sales_details.columns)
    known = raw.crm_sales_details.join(raw.crm_cust_info, F.expr("sls_cust_id = cst_id")).first()
    line = f"SO1,{known.sls_prd_key},{known.sls_cust_id},20240105,20240106,20240230,20,2,10"
    other = line.replace("SO1", "SO2")
    # Made-up files: the first attempt at batch 2 has too many bad lines; a later attempt at batch 1 is not needed.
    files = [
        [(1, "source_crm/sales_details.csv", 1, f"{header}\n{line}\n{line}\nbad")],
        [(2, "source_crm/sales_details.csv", 1, "\n".join([header, other, *["bad"] * 11])), (1, "source_crm/cust_info.csv", 1, "x\n")],
        [(2, "source_crm/sales_details.csv", 2, f"{header}\n{other}"), (1, "source_crm/sales_details.csv", 2, f"{header}\n{other}")],
    ]

    def land(i):
        spark.createDataFrame(files[i], deliveries.LANDED_FILES_SCHEMA).write.parquet(f"{run}/landing/part-{i}")
        stream = deliveries.landed_file_stream(spark, f"{run}/landing/*", 1)
        deliveries.add_landed_sales_stream(spark, stream, run, f"{run}/checkpoint").awaitTermination()

    def added():
        facts = spark.table("gold.fact_sales")
        assert facts.count() == built + facts.where("order_number IN ('SO1', 'SO2')").count()
        assert spark.table("silver.crm_sales_details").where("sls_ord_num IN ('SO1', 'SO2')").count() == facts.count() - built
        return sorted(tuple(r) for r in facts.where("order_number IN ('SO1', 'SO2')").select("order_number", "due_date").collect())

    _, star = warehouse.build_silver_and_star(spark, raw, run, RunClock.now())
    built = star.fact_sales.count()
    keys = star.dim_customers.where(F.col("customer_id") == known.sls_cust_id).count()
    land(0)
    first = added()
    assert first and set(first) == {("SO1", None)}
    land(1)
    assert added() == first
    warehouse.build_silver_and_star(spark, raw, run, RunClock.now())  # a rebuild takes them in, once
    assert added() == first
    land(2)
    assert added() == sorted([*first, *[("SO2", None)] * (len(first) // 2)])
    warehouse.build_silver_and_star(spark, raw, run, RunClock.now())
    assert len(added()) == 3 * len(first) // 2
    facts = spark.table("gold.fact_sales").where("order_number = 'SO2'")
    assert keys and facts.where("customer_key IS NULL").count() == 0
    assert spark.table("bronze.extract_rejects").where("batch_id = 1").count() == 1
