"""Single-rule edge cases: each builds a few rows and checks one rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from lakeledger.functions import codes, dates, keys
from lakeledger.functions.amounts import repair_amount, repair_price
from lakeledger.functions.text import match_key, trim_spaces
from lakeledger.operators.grouping import collated_sums, top_k
from lakeledger.sources import extracts


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_repairs_read_raw_values(spark):
    # (sales, quantity, price) -> (repaired sales, repaired price)
    cases = [
        ((200, 2, 100), (200, 100)),
        ((None, 3, 100), (300, 100)),
        ((-50, 1, 50), (50, 50)),
        ((999, 2, 40), (80, 40)),
        ((25, 2, None), (25, 12)),
        ((90, 3, -10), (30, 30)),
        ((70, 0, None), (70, None)),
        ((40, 2, 0), (0, 20)),
        ((None, 1, None), (None, None)),
        ((-7, 2, None), (None, -3)),
        ((50, None, 10), (50, 10)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "s INT, q INT, p INT")
    out = df.select(repair_amount("s", "q", "p"), repair_price("s", "q", "p")).collect()
    assert [tuple(r) for r in out] == [e for _, e in cases]


def test_integer_dates(spark):
    df = one_column(spark, [20240131, 0, None, 2024011, 202401011, 20240229], "INT")
    out = [r[0] for r in df.select(dates.int_to_date("v")).collect()]
    assert out == [dt.date(2024, 1, 31), None, None, None, None, dt.date(2024, 2, 29)]


@pytest.mark.parametrize("bad", [20230230, -1234567])
def test_impossible_integer_date_fails_unless_lenient(spark, bad):
    df = one_column(spark, [bad], "INT")
    with pytest.raises(PySparkException):
        df.select(dates.int_to_date("v")).collect()
    assert df.select(dates.int_to_date("v", strict=False)).first()[0] is None


def test_birthdate_bound(spark):
    as_of = dt.date(2025, 1, 1)
    df = one_column(spark, [as_of, as_of + dt.timedelta(days=1), dt.date(1900, 1, 1)], "DATE")
    assert [r[0] for r in df.select(dates.null_if_after("v", as_of)).collect()] == [as_of, None, dt.date(1900, 1, 1)]


def test_only_spaces_are_trimmed(spark):
    df = one_column(spark, ["M\t", " m ", " F", " Male ", None], "STRING")
    out = [r[0] for r in df.select(codes.crm_gender("v")).collect()]
    assert out == ["n/a", "Male", "n/a", "n/a", "n/a"]
    names = one_column(spark, ["  Ada\t ", " Bo "], "STRING")
    assert [r[0] for r in names.select(trim_spaces("v")).collect()] == ["Ada\t", " Bo"]


def test_erp_gender_accepts_words(spark):
    df = one_column(spark, ["F", " female ", "MALE ", "m", "Unknown", " ", None], "STRING")
    assert [r[0] for r in df.select(codes.erp_gender("v")).collect()] == [
        "Female", "Female", "Male", "Male", "n/a", "n/a", "n/a",
    ]


def test_country_rule(spark):
    df = one_column(spark, ["de", " USA ", "us", "  ", None, "\tCanada", "N/A", " France "], "STRING")
    assert [r[0] for r in df.select(codes.country("v")).collect()] == [
        "Germany", "United States", "United States", "n/a", "n/a", "\tCanada", "N/A", "France",
    ]


def test_erp_keys(spark):
    df = one_column(spark, ["nasCU001", "NAS CU002", "CU003", "NA", None], "STRING")
    assert [r[0] for r in df.select(keys.demographics_customer_number("v")).collect()] == [
        "CU001", " CU002", "CU003", "NA", None,
    ]
    loc = one_column(spark, ["CU-001", "C-U-003", "cu-001 "], "STRING")
    out = [r[0] for r in loc.select(keys.location_customer_number("v")).collect()]
    assert out == ["CU001", "CU003", "cu001 "]
    # Keys equal after trailing spaces and case are dropped.
    assert loc.select(match_key(keys.location_customer_number("v"))).collect()[2][0] == "CU001"


def test_short_product_keys(spark):
    df = one_column(spark, ["AB", "BK-RD-R100", "BK-RD", None], "STRING")
    out = [tuple(r) for r in df.select(keys.category_id("v"), keys.product_number("v")).collect()]
    assert out == [("AB", ""), ("BK_RD", "R100"), ("BK_RD", ""), (None, None)]


def test_row_overflow_fails(spark):
    df = spark.createDataFrame([(None, 100_000, 100_000)], "s INT, q INT, p INT")
    with pytest.raises(PySparkException):
        df.select(repair_amount("s", "q", "p")).collect()


def test_sums_widen_to_bigint(spark):
    df = spark.createDataFrame([("x", 2_000_000_000), ("x", 2_000_000_000)], "label STRING, amount INT")
    assert collated_sums(df, ["label"], {"t": "amount"}).first()["t"] == 4_000_000_000


def test_top_k_cut_breaks_ties_by_name(spark):
    rows = [(f"n{i:02d}", 100 - i) for i in range(9)] + [("zeta", 50), ("alpha", 50), ("beta", 10)]
    df = spark.createDataFrame(rows, "name STRING, total BIGINT")
    out = [r[0] for r in top_k(df, "total", ["name"], 10).collect()]
    assert len(out) == 10 and out[-1] == "alpha"


def test_extract_line_rules(spark):
    # Made-up delivery lines, one per rule.
    lines = [
        (1, "source_erp/LOC_A101.csv", 1, "CID,CNTRY\r"),
        (1, "source_erp/LOC_A101.csv", 2, "CU-1,Germany\r"),
        (1, "source_erp/LOC_A101.csv", 3, 'CU-2,"Bosnia, and Herzegovina"\r'),
        (1, "source_erp/LOC_A101.csv", 4, ""),
        (1, "source_erp/LOC_A101.csv", 5, 'CU-3,"quoted"'),
        (1, "source_erp/LOC_A101.csv", 6, "CU-4," + "x" * 51),
        (1, "source_crm/cust_info.csv", 1, "id,key,first,last,marital,gender,created"),
        (1, "source_crm/cust_info.csv", 2, " 12 ,CU12,A,B,S,F,2024-01-31"),
        (1, "source_crm/cust_info.csv", 3, "5O,CU13,A,B,S,F,2024-01-31"),
        (1, "source_crm/cust_info.csv", 4, "14,CU14,A,B,S,F,2023-02-30"),
        (1, "source_crm/cust_info.csv", 5, "15,CU15,,,,,"),
        (1, "source_crm/sales_details.csv", 2, "SO1,P1,1,20230230,0,,10,1,99999999999"),
        (1, "source_crm/sales_details.csv", 3, "SO1,P1,1,20230230,0,,10,1,10"),
        (1, "source_crm/prd_info.csv", 2, "1,BK-RD-R100,Racer,100,R,2024-01-01 10:30:00,"),
        (1, "source_crm/prd_info.csv", 3, "2,BK-RD-R100,Racer,100,R,2024-01-01 25:30:00,"),
    ]
    df = spark.createDataFrame(lines, "batch_id BIGINT, file_name STRING, line_no BIGINT, line STRING")
    rejects = {(r.file_name, r.line_no): r.reason for r in extracts.extract_rejects(df).collect()}
    assert rejects == {
        ("source_erp/LOC_A101.csv", 3): "field_count",
        ("source_erp/LOC_A101.csv", 4): "field_count",
        ("source_erp/LOC_A101.csv", 6): "value",
        ("source_crm/cust_info.csv", 3): "value",
        ("source_crm/cust_info.csv", 4): "value",
        ("source_crm/sales_details.csv", 2): "value",
        ("source_crm/prd_info.csv", 3): "value",
    }
    loc = extracts.parse_extract(df, "erp_loc_a101").orderBy("line_no").collect()
    assert [(r.cid, r.cntry) for r in loc] == [("CU-1", "Germany"), ("CU-3", '"quoted"')]
    cust = extracts.parse_extract(df, "crm_cust_info").orderBy("line_no").collect()
    assert [(r.cst_id, r.cst_firstname, r.cst_create_date) for r in cust] == [
        (12, "A", dt.date(2024, 1, 31)), (15, None, None),
    ]
    sales = extracts.parse_extract(df, "crm_sales_details").first()
    assert (sales.sls_order_dt, sales.sls_ship_dt, sales.sls_due_dt) == (20230230, 0, None)
    prd = extracts.parse_extract(df, "crm_prd_info").first()
    assert prd.prd_start_dt == dt.datetime(2024, 1, 1, 10, 30) and prd.prd_end_dt is None


def test_empty_inputs_give_empty_results_with_schemas(spark):
    from lakeledger.plans import reports
    from lakeledger.plans.gold import Star
    from lakeledger.plans.silver import SilverTables
    from lakeledger.session import RunClock
    from lakeledger.sources.raw import RawTables
    from lakeledger.sources.schemas import RAW_SCHEMAS

    raw = RawTables(**{name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()})
    star = Star.build(SilverTables.clean(raw, RunClock.now()))
    report = reports.sales_by_country_category(star)
    assert report.columns == ["country", "category", "total_sales"] and report.count() == 0
    assert star.dim_customers.count() == 0 and star.fact_sales.count() == 0
