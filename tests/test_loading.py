"""Loading deliveries: rejects, failed files, catalog tables and exactly-once reruns."""

from __future__ import annotations

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.plans import gold_sql, warehouse
from lakeledger.session import RunClock
from lakeledger.sources import extracts_sql
from lakeledger.sources.raw import RawTables
from lakeledger.sources.schemas import RAW_SCHEMAS

from support import duckdb_over

PARSED_SQL = {
    "crm_cust_info": extracts_sql.PARSE_CUST_INFO_EXTRACT_SQL,
    "crm_prd_info": extracts_sql.PARSE_PRD_INFO_EXTRACT_SQL,
    "crm_sales_details": extracts_sql.PARSE_SALES_DETAILS_EXTRACT_SQL,
    "erp_cust_az12": extracts_sql.PARSE_CUST_AZ12_EXTRACT_SQL,
    "erp_loc_a101": extracts_sql.PARSE_LOC_EXTRACT_SQL,
    "erp_px_cat_g1v2": extracts_sql.PARSE_PX_CAT_EXTRACT_SQL,
}

CUST_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def delivery_lines(spark):
    # Made-up deliveries: batch 7 loads, its location file has too many bad lines and fails.
    rows = [(7, "source_crm/cust_info.csv", 1, CUST_HEADER)]
    rows += [(7, "source_crm/cust_info.csv", 2, "70001,CU70001,Ann,Lee,S,F,2024-05-01")]
    rows += [(7, "source_crm/cust_info.csv", 3, "70001,CU70001,Ann,Lee,S,F,2024-05-01")]
    rows += [(7, "source_crm/cust_info.csv", 4, "7000x,CU70002,Bad,Id,S,F,2024-05-01")]
    rows += [(7, "source_erp/LOC_A101.csv", 1, "CID,CNTRY\r")]
    rows += [(7, "source_erp/LOC_A101.csv", 2, "CU-70001,France\r")]
    rows += [(7, "source_erp/LOC_A101.csv", n, "too,many,fields\r") for n in range(3, 14)]
    return spark.createDataFrame(rows, "batch_id BIGINT, file_name STRING, line_no BIGINT, line STRING")


def test_failed_file_loads_nothing_and_reruns_load_once(spark, scratch_dir):
    root = f"{scratch_dir}/load-{uuid.uuid4().hex}"
    lines = delivery_lines(spark)
    with pytest.raises(warehouse.ExtractLoadError):
        warehouse.load_bronze(spark, lines, root, RunClock.now())

    log = {(r.file_name, r.status, r.rows_loaded, r.rows_rejected) for r in warehouse.load_log(spark, root).collect()}
    assert log == {("source_crm/cust_info.csv", "loaded", 2, 1), ("source_erp/LOC_A101.csv", "failed", 1, 11)}
    assert spark.table("bronze.crm_cust_info").count() == 2
    assert spark.table("bronze.erp_loc_a101").count() == 0
    assert spark.table("bronze.extract_rejects").where(F.col("batch_id") == 7).count() == 12

    again = warehouse.load_bronze(spark, lines, root, RunClock.now(), fail_on_rejected_file=False)
    assert {(r.file_name, r.rows_loaded) for r in again.collect()} == {
        ("source_crm/cust_info.csv", 2), ("source_erp/LOC_A101.csv", 1),
    }
    assert spark.table("bronze.crm_cust_info").count() == 2


def test_corrected_file_loads_after_it_failed(spark, scratch_dir):
    root, lines = f"{scratch_dir}/load-{uuid.uuid4().hex}", delivery_lines(spark)
    warehouse.load_bronze(spark, lines, root, RunClock.now(), fail_on_rejected_file=False)
    corrected = lines.where("NOT line LIKE 'too,many%'")
    warehouse.load_bronze(spark, corrected, root, RunClock.now(), retry_failed=True)
    assert spark.table("bronze.erp_loc_a101").count() == warehouse.delivered_rows(spark, root, "erp_loc_a101").count() == 1
    assert warehouse.delivered_rows(spark, root, "crm_cust_info").count() == 2


def test_overlapping_loads_keep_every_line_once(spark, scratch_dir, monkeypatch):
    """A second load starts and ends while the first has read the log but written nothing yet."""
    root = f"{scratch_dir}/load-{uuid.uuid4().hex}"
    lines = delivery_lines(spark).where("file_name = 'source_crm/cust_info.csv'")
    checked, second = warehouse.checked_lines, []

    def interrupted(new_lines):
        if not second:
            second.append(True)
            warehouse.load_bronze(spark, lines, root, RunClock.now())
            second.append(warehouse.delivered_rows(spark, root, "crm_cust_info"))
        return checked(new_lines)

    monkeypatch.setattr(warehouse, "checked_lines", interrupted)
    warehouse.load_bronze(spark, lines, root, RunClock.now())
    assert second[1].count() == 2  # what was read before the first load ended is still there
    assert warehouse.delivered_rows(spark, root, "crm_cust_info").count() == 2
    assert spark.table("bronze.crm_cust_info").count() == 2
    assert warehouse.load_log(spark, root).count() == 1


@pytest.mark.parametrize(
    "line", ["70001\r,CU1,A,B,S,F,2024-05-01", "70001,CU1,A,B,S,F,2024-05-01\r\r", "70001,CU1,A,B,S,F,2024-05-01\n"]
)
def test_line_ends_inside_fields_are_rejected(spark, line):
    # Made up: one carriage return at the end of a line belongs to the line, any other to a field.
    rows = [(1, "source_crm/cust_info.csv", 1, CUST_HEADER), (1, "source_crm/cust_info.csv", 2, line)]
    lines = spark.createDataFrame(rows, "batch_id BIGINT, file_name STRING, line_no BIGINT, line STRING")
    assert [r.reason for r in warehouse.checked_lines(lines).collect()] == ["value"]


def test_deliveries_reach_the_warehouse(spark, data_root):
    # These deliveries include a well-formed sales line with an impossible date (20230230).
    source = f"{data_root}/sf0.01"
    counts = {r.table_name: r.row_count for r in jobs.warehouse_from_deliveries(spark, source).collect()}
    plain = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, source).collect()}
    assert set(counts) == set(plain) | {"sales_by_country_category", "sales_by_gender_product_line", "top_products"}
    con = duckdb_over(source)
    for table, parsed in PARSED_SQL.items():
        columns = ", ".join(RAW_SCHEMAS[table].fieldNames())
        con.execute(f"CREATE TABLE delivered_{table} AS SELECT batch_id, {columns} FROM ({parsed})")
        kept = "" if table != "erp_px_cat_g1v2" else f"WHERE NOT EXISTS (FROM delivered_{table})"
        newest = "" if not kept else f"WHERE batch_id = (SELECT max(batch_id) FROM delivered_{table})"
        con.execute(
            f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM read_parquet('{source}/{table}.parquet') {kept} "
            f"UNION ALL SELECT {columns} FROM delivered_{table} {newest}"
        )
    for table in ("crm_cust_info", "crm_prd_info", "crm_sales_details"):
        assert counts[table] > plain[table]
    for table in ("dim_customers", "dim_products", "fact_sales"):
        assert counts[table] == con.sql(f"WITH {gold_sql.GOLD_CTES} SELECT count(*) FROM {table}").fetchall()[0][0]
    assert counts["top_products"] == 10


def test_a_failed_file_holds_up_no_warehouse(spark, data_root, scratch_dir):
    raw, root = RawTables.read(spark, f"{data_root}/sf0.001"), f"{scratch_dir}/load-{uuid.uuid4().hex}"
    for _ in range(2):
        found = warehouse.warehouse_from_deliveries(spark, raw, delivery_lines(spark), root, RunClock.now())
        counts = {r.table_name: r.row_count for r in found.collect()}
        assert len(counts) == 12
        assert counts["erp_loc_a101"] == raw.erp_loc_a101.count()
        assert counts["crm_cust_info"] == 1 + raw.crm_cust_info.select("cst_id").na.drop().distinct().count()


def test_a_load_adds_one_partition_and_log_file(spark, scratch_dir):
    root, lines = f"{scratch_dir}/load-{uuid.uuid4().hex}", delivery_lines(spark).where("file_name = 'source_crm/cust_info.csv'")
    for batch in range(3):
        warehouse.load_bronze(spark, lines.withColumn("batch_id", F.lit(batch).cast("long")), root, RunClock.now())
        assert spark.sql("SHOW PARTITIONS bronze.crm_cust_info_loads").count() == batch + 1
        assert len(glob.glob(f"{warehouse.load_log_path(root)}/*/*.parquet")) == batch + 1
    assert spark.table("bronze.crm_cust_info").count() == 6
    assert spark.table("bronze.load_log").count() == 3


def test_delivery_files_load_like_lines(spark, scratch_dir):
    import os

    lines = delivery_lines(spark).where("file_name = 'source_crm/cust_info.csv'")
    landing = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    os.makedirs(f"{landing}/batch_id=7/source_crm")
    with open(f"{landing}/batch_id=7/source_crm/cust_info.csv", "w", newline="") as out:
        out.write("".join(r.line + "\n" for r in lines.orderBy("line_no").collect()))
    root = f"{scratch_dir}/load-{uuid.uuid4().hex}"
    counts = warehouse.load_delivery_files(spark, landing, root, RunClock.now()).collect()
    assert [(r.batch_id, r.file_name, r.rows_loaded, r.rows_rejected) for r in counts] == [
        (7, "source_crm/cust_info.csv", 2, 1)
    ]


def test_loads_into_another_warehouse_repoint_the_catalog(spark, scratch_dir):
    lines = delivery_lines(spark).where("file_name = 'source_crm/cust_info.csv'")
    first, second = (f"{scratch_dir}/load-{uuid.uuid4().hex}" for _ in range(2))
    warehouse.load_bronze(spark, lines, first, RunClock.now())
    warehouse.load_bronze(spark, lines, second, RunClock.now())
    location = spark.sql("DESCRIBE TABLE EXTENDED bronze.crm_cust_info_loads").where("col_name = 'Location'").first()[1]
    assert location.rstrip("/").endswith(warehouse.delivery_table_path(second, "crm_cust_info"))
    assert spark.table("bronze.crm_cust_info").count() == 2
