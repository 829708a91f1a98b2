"""Merges of increments must end where the full batch cleaning ends, whatever the split and order.

The tests split raw tables into increments themselves, apply them out of
order, replay one, and compare with the batch rules' reference SQL.
"""

from __future__ import annotations

import dataclasses
import glob
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeledger.plans import incremental, silver_sql
from lakeledger.plans.silver import SilverTables
from lakeledger.session import RunClock
from lakeledger.sources import buckets
from lakeledger.sources.catalog import write_and_publish
from lakeledger.sources.raw import RawTables, read_raw_table

from support import assert_same_rows, data_set_dir, duckdb_over, rows_of_spark, rows_of_sql


def split(df, parts: int, order):
    """Increments that copies of one row are spread over."""
    copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(0)))
    numbered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns) % parts + copy, F.lit(parts)))
    return [numbered.where(F.col("_part") == i).drop("_part") for i in order]


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_upsert_customers_reaches_batch_result(spark, data_root, scratch_dir, data_set):
    source = data_set_dir(data_root, data_set)
    raw = read_raw_table(spark, source, "crm_cust_info")
    root, db = f"{scratch_dir}/merge-{uuid.uuid4().hex}", f"merge_{uuid.uuid4().hex[:12]}"
    increments = split(raw, 3, (2, 0, 1))
    for number, inc in enumerate(increments):
        out = incremental.upsert_customers(spark, inc, root, RunClock.now(), str(number), database=db)
    before = sorted(rows_of_spark(out, drop=())[0], key=repr)
    replay = incremental.upsert_customers(spark, increments[1], root, RunClock.now(), "1", database=db)
    assert sorted(rows_of_spark(replay, drop=())[0], key=repr) == before

    got, cols = rows_of_spark(out)
    expected = rows_of_sql(duckdb_over(source), silver_sql.CLEAN_CUSTOMERS_SQL, cols)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_merge_product_versions_reaches_batch_result(spark, data_root, scratch_dir, data_set):
    source = data_set_dir(data_root, data_set)
    raw = read_raw_table(spark, source, "crm_prd_info")
    root, db = f"{scratch_dir}/merge-{uuid.uuid4().hex}", f"merge_{uuid.uuid4().hex[:12]}"
    increments = split(raw, 3, (1, 2, 0))
    for number, inc in enumerate(increments):
        out = incremental.merge_product_versions(spark, inc, root, RunClock.now(), str(number), database=db)
    rows_before = out.count()
    replay = incremental.merge_product_versions(spark, increments[0], root, RunClock.now(), "0", database=db)
    assert replay.count() == rows_before

    got, cols = rows_of_spark(out)
    expected = rows_of_sql(duckdb_over(source), silver_sql.CLEAN_PRODUCTS_SQL, cols)
    assert_same_rows(got, expected)


def test_merge_restamps_only_reclosed_versions(spark, scratch_dir):
    # Made-up product versions: one key gets a later version in the second increment.
    schema = "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, " \
             "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    first = spark.sql(
        "SELECT * FROM VALUES (1L, 'BK-RD-R100', 'Racer', 100, 'R', TIMESTAMP_NTZ'2022-01-01 00:00:00', NULL), "
        "(2L, 'AC-HL-H300', 'Helmet', 5, 'S', TIMESTAMP_NTZ'2023-01-01 00:00:00', NULL) AS t(" +
        ", ".join(c.split()[0] for c in schema.split(", ")) + ")"
    )
    second = spark.sql(
        "SELECT 3L, 'bk-rd-r100 ', 'Racer', 120, 'r', TIMESTAMP_NTZ'2024-03-01 00:00:00', CAST(NULL AS TIMESTAMP_NTZ)"
    ).toDF(*first.columns)
    root, db = f"{scratch_dir}/merge-{uuid.uuid4().hex}", f"merge_{uuid.uuid4().hex[:12]}"
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    incremental.merge_product_versions(spark, first, root, RunClock.at(t1), "first", database=db)
    out = incremental.merge_product_versions(spark, second, root, RunClock.at(t2), "second", database=db)
    rows = {r.prd_id: r for r in out.collect()}
    assert rows[1].prd_end_dt == dt.date(2024, 2, 29) and rows[1].dwh_create_date == t2
    assert rows[2].prd_end_dt is None and rows[2].dwh_create_date == t1
    assert rows[3].prd_end_dt is None and rows[3].dwh_create_date == t2


@pytest.mark.parametrize(
    "table, merge, sql",
    [
        ("crm_cust_info", incremental.upsert_customers, silver_sql.CLEAN_CUSTOMERS_SQL),
        ("crm_prd_info", incremental.merge_product_versions, silver_sql.CLEAN_PRODUCTS_SQL),
    ],
)
def test_merge_into_a_table_built_as_a_whole(spark, data_root, scratch_dir, monkeypatch, table, merge, sql):
    source = data_set_dir(data_root, "sf0.001")
    raw = RawTables.read(spark, source)
    first, second = split(raw.as_dict()[table], 2, (0, 1))
    root, db = f"{scratch_dir}/merge-{uuid.uuid4().hex}", f"merge_{uuid.uuid4().hex[:12]}"
    built = SilverTables.clean(dataclasses.replace(raw, **{table: first}), RunClock.now()).as_dict()[table]
    write_and_publish(spark, db, {table: built}, root, "whole")
    with pytest.raises(incremental.MissingMergeState):
        merge(spark, second, root, RunClock.now(), "second", database=db)

    # A run that stops before the switch changes nothing, and the same increment can be merged again.
    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(buckets, "point_table", stop)
    with pytest.raises(InterruptedError):
        merge(spark, second, root, RunClock.now(), "second", database=db, built_from=first)
    monkeypatch.undo()
    assert spark.table(f"{db}.{table}").count() == built.count()
    for _ in range(2):
        got, cols = rows_of_spark(merge(spark, second, root, RunClock.now(), "second", database=db, built_from=first))
        assert_same_rows(got, rows_of_sql(duckdb_over(source), sql, cols))
    assert_same_rows(rows_of_spark(spark.table(f"{db}.{table}").select(*cols))[0], got)

    # A new build of the whole table takes the place of what was merged.
    write_and_publish(spark, db, {table: built}, root, "again")
    assert spark.table(f"{db}.{table}").count() == built.count()


def test_a_small_merge_rewrites_one_bucket(spark, data_root, scratch_dir):
    raw = read_raw_table(spark, data_set_dir(data_root, "sf0.001"), "crm_cust_info")
    root, db = f"{scratch_dir}/merge-{uuid.uuid4().hex}", f"merge_{uuid.uuid4().hex[:12]}"
    incremental.upsert_customers(spark, raw, root, RunClock.now(), "all", database=db)
    files = lambda: set(glob.glob(f"{root}/{db}/crm_cust_info/buckets/*/*/*.parquet"))
    names = {f.rsplit("/", 2)[1] for f in files()}
    before = files()
    assert len(names) == buckets.LEAST_BUCKETS
    one = raw.where("cst_id IS NOT NULL").limit(1).withColumn("cst_create_date", F.lit("2030-01-01").cast("date"))
    after = incremental.upsert_customers(spark, one, root, RunClock.now(), "one", database=db)
    assert len(files() - before) == 1
    assert after.where("cst_create_date = '2030-01-01'").count() == 1
    assert spark.table(f"{db}.crm_cust_info").count() == after.count() == raw.select("cst_id").na.drop().distinct().count()
