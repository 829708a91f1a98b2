"""A small hand-made warehouse with every rule's edge cases, checked row for row.

The inputs are invented for this test: three versions of one customer (one
undated), a NULL id, gaps in the ids, padded and lower-case codes, a product
with two versions and misleading source end dates, two products sharing a
name, each amount and price repair case, short, zero and NULL dates, and
orphan products and customers.  The expected rows were worked out by hand
from the rules.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lakeledger.plans import reports
from lakeledger.plans.gold import Star
from lakeledger.plans.silver import SilverTables
from lakeledger.session import RunClock
from lakeledger.sources.raw import RawTables
from lakeledger.sources.schemas import RAW_SCHEMAS

D = dt.date
T = dt.datetime

CUSTOMERS = [
    (1, "CU001", "Old", "Row", "S", "M", D(2024, 1, 1)),
    (1, "CU001", " Ada ", " Stone", " m ", "f", D(2024, 3, 1)),
    (1, "CU001", "Undated", "Row", "S", "M", None),
    (2, "CU002", "Bo", "Reed", "s", None, D(2024, 1, 2)),
    (3, "CU003", "Cy", "Vale", "X", "Male", D(2024, 1, 3)),
    (5, "CU005", "Di", "Moor", None, "M", None),
    (8, "CU008", "Ed", "Lake", "M", None, D(2024, 1, 8)),
    (None, "CU999", "No", "Key", "S", "F", D(2024, 1, 9)),
]
PRODUCTS = [
    (10, "BK-RD-R100", "Racer", 100, "R", T(2022, 1, 1), T(2021, 6, 1)),
    (11, "BK-RD-R100", "Racer", 120, "r ", T(2024, 3, 1), None),
    (12, "BK-MT-M200", "Climber", None, "M", T(2023, 1, 1), T(2023, 12, 31)),
    (13, "AC-HL-H300", "Helmet", 5, "S", T(2023, 1, 1), None),
    (14, "ZZ-ZZ-T400", "Racer", 7, "T", T(2023, 6, 1), None),
    (15, "AC-HL-X500", "Visor", 2, None, T(2023, 7, 1, 13, 30), None),
]
SALES = [
    ("SO01", "R100", 1, 20240105, 20240112, 20240117, 200, 2, 100),
    ("SO02", "R100", 2, 0, 20240112, 20240117, None, 3, 100),
    ("SO03", "M200", 1, 2024011, 20240112, 20240117, -50, 1, 50),
    ("SO04", "M200", 3, 20240229, 0, 202403011, 999, 2, 40),
    ("SO05", "H300", 5, None, None, None, 25, 2, None),
    ("SO06", "H300", 8, 20240301, 20240308, 20240313, 90, 3, -10),
    ("SO07", "T400", 2, 20240301, 20240308, 20240313, 70, 0, None),
    ("SO08", "H300", 1, 20240301, 20240308, 20240313, 40, 2, 0),
    ("SO09", "NOPE", 1, 20240301, 20240308, 20240313, 15, 1, 15),
    ("SO10", "M200", 99, 20240301, 20240308, 20240313, 60, 1, 60),
    ("SO11", "X500", 5, 20240301, 20240308, 20240313, None, 1, None),
    ("SO12", "H300", 2, 20240301, 20240308, 20240313, -7, 2, None),
]
LOCATIONS = [
    ("CU-001", "DE"), ("CU-002", " USA"), ("C-U-003", "  "), ("CU-005", " France "), ("CU-777", "US"), ("CU-778", None),
]
DEMOGRAPHICS = [
    ("NASCU001", D(1980, 5, 5), "Male"),
    ("CU002", D(2999, 1, 1), " female "),
    ("NASCU003", D(1975, 12, 31), None),
    ("NASCU005", None, "F"),
    ("NASCU777", D(1990, 1, 1), "M"),
]
CATEGORIES = [
    ("BK_RD", "Bikes", "Road Bikes", "Yes"),
    ("BK_MT", "Bikes", "Mountain Bikes", "Yes"),
    ("AC_HL", "Accessories", "Helmets", "No"),
]

CLOCK = RunClock.at(T(2025, 1, 1, 12, 0), as_of=D(2025, 1, 1))


@pytest.fixture(scope="module")
def star(spark):
    raw = RawTables(
        crm_cust_info=spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["crm_cust_info"]),
        crm_prd_info=spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["crm_prd_info"]),
        crm_sales_details=spark.createDataFrame(SALES, RAW_SCHEMAS["crm_sales_details"]),
        erp_cust_az12=spark.createDataFrame(DEMOGRAPHICS, RAW_SCHEMAS["erp_cust_az12"]),
        erp_loc_a101=spark.createDataFrame(LOCATIONS, RAW_SCHEMAS["erp_loc_a101"]),
        erp_px_cat_g1v2=spark.createDataFrame(CATEGORIES, RAW_SCHEMAS["erp_px_cat_g1v2"]),
    )
    silver = SilverTables.clean(raw, CLOCK)
    return silver, Star.build(silver)


def rows(df, drop=("dwh_create_date",)):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_silver_customers(star):
    silver, _ = star
    assert rows(silver.crm_cust_info) == sorted([
        (1, "CU001", "Ada", "Stone", "Married", "Female", D(2024, 3, 1)),
        (2, "CU002", "Bo", "Reed", "Single", "n/a", D(2024, 1, 2)),
        (3, "CU003", "Cy", "Vale", "n/a", "n/a", D(2024, 1, 3)),
        (5, "CU005", "Di", "Moor", "n/a", "Male", None),
        (8, "CU008", "Ed", "Lake", "Married", "n/a", D(2024, 1, 8)),
    ], key=repr)


def test_silver_products(star):
    silver, _ = star
    assert rows(silver.crm_prd_info) == sorted([
        (10, "BK_RD", "R100", "Racer", 100, "Road", D(2022, 1, 1), D(2024, 2, 29)),
        (11, "BK_RD", "R100", "Racer", 120, "Road", D(2024, 3, 1), None),
        (12, "BK_MT", "M200", "Climber", 0, "Mountain", D(2023, 1, 1), None),
        (13, "AC_HL", "H300", "Helmet", 5, "Other Sales", D(2023, 1, 1), None),
        (14, "ZZ_ZZ", "T400", "Racer", 7, "Touring", D(2023, 6, 1), None),
        (15, "AC_HL", "X500", "Visor", 2, "n/a", D(2023, 7, 1), None),
    ], key=repr)


def test_silver_sales(star):
    silver, _ = star
    m1, m8, m12 = D(2024, 3, 1), D(2024, 3, 8), D(2024, 3, 13)
    assert rows(silver.crm_sales_details) == sorted([
        ("SO01", "R100", 1, D(2024, 1, 5), D(2024, 1, 12), D(2024, 1, 17), 200, 2, 100),
        ("SO02", "R100", 2, None, D(2024, 1, 12), D(2024, 1, 17), 300, 3, 100),
        ("SO03", "M200", 1, None, D(2024, 1, 12), D(2024, 1, 17), 50, 1, 50),
        ("SO04", "M200", 3, D(2024, 2, 29), None, None, 80, 2, 40),
        ("SO05", "H300", 5, None, None, None, 25, 2, 12),
        ("SO06", "H300", 8, m1, m8, m12, 30, 3, 30),
        ("SO07", "T400", 2, m1, m8, m12, 70, 0, None),
        ("SO08", "H300", 1, m1, m8, m12, 0, 2, 20),
        ("SO09", "NOPE", 1, m1, m8, m12, 15, 1, 15),
        ("SO10", "M200", 99, m1, m8, m12, 60, 1, 60),
        ("SO11", "X500", 5, m1, m8, m12, None, 1, None),
        ("SO12", "H300", 2, m1, m8, m12, None, 2, -3),
    ], key=repr)


def test_silver_erp(star):
    silver, _ = star
    assert rows(silver.erp_loc_a101) == sorted([
        ("CU001", "Germany"), ("CU002", "United States"), ("CU003", "n/a"), ("CU005", "France"),
        ("CU777", "United States"), ("CU778", "n/a"),
    ], key=repr)
    assert rows(silver.erp_cust_az12) == sorted([
        ("CU001", D(1980, 5, 5), "Male"), ("CU002", None, "Female"), ("CU003", D(1975, 12, 31), "n/a"),
        ("CU005", None, "Female"), ("CU777", D(1990, 1, 1), "Male"),
    ], key=repr)


def test_dimensions_number_densely_over_gapped_ids(star):
    _, s = star
    assert rows(s.dim_customers, drop=()) == sorted([
        (1, 1, "CU001", "Ada", "Stone", "Germany", "Married", "Female", D(1980, 5, 5), D(2024, 3, 1)),
        (2, 2, "CU002", "Bo", "Reed", "United States", "Single", "Female", None, D(2024, 1, 2)),
        (3, 3, "CU003", "Cy", "Vale", "n/a", "n/a", "n/a", D(1975, 12, 31), D(2024, 1, 3)),
        (4, 5, "CU005", "Di", "Moor", "France", "n/a", "Male", None, None),
        (5, 8, "CU008", "Ed", "Lake", None, "Married", "n/a", None, D(2024, 1, 8)),
    ], key=repr)
    assert rows(s.dim_products, drop=()) == sorted([
        (1, 13, "H300", "Helmet", "AC_HL", "Accessories", "Helmets", "No", 5, "Other Sales", D(2023, 1, 1)),
        (2, 12, "M200", "Climber", "BK_MT", "Bikes", "Mountain Bikes", "Yes", 0, "Mountain", D(2023, 1, 1)),
        (3, 14, "T400", "Racer", "ZZ_ZZ", None, None, None, 7, "Touring", D(2023, 6, 1)),
        (4, 15, "X500", "Visor", "AC_HL", "Accessories", "Helmets", "No", 2, "n/a", D(2023, 7, 1)),
        (5, 11, "R100", "Racer", "BK_RD", "Bikes", "Road Bikes", "Yes", 120, "Road", D(2024, 3, 1)),
    ], key=repr)


def test_fact_keeps_orphans(star):
    _, s = star
    keys = sorted((r.order_number, r.product_key, r.customer_key) for r in s.fact_sales.collect())
    assert keys == [
        ("SO01", 5, 1), ("SO02", 5, 2), ("SO03", 2, 1), ("SO04", 2, 3), ("SO05", 1, 4), ("SO06", 1, 5),
        ("SO07", 3, 2), ("SO08", 1, 1), ("SO09", None, 1), ("SO10", 2, None), ("SO11", 4, 4), ("SO12", 1, 2),
    ]


def test_reports_in_order(star):
    _, s = star
    assert [tuple(r) for r in reports.sales_by_country_category(s).collect()] == [
        ("United States", "Bikes", 300), ("Germany", "Bikes", 250), ("n/a", "Bikes", 80),
        ("United States", None, 70), (None, "Accessories", 30), ("France", "Accessories", 25),
        ("Germany", "Accessories", 0), ("United States", "Accessories", None),
    ]
    assert [tuple(r) for r in reports.sales_by_gender_product_line(s).collect()] == [
        ("Female", "Road", 500), ("n/a", "Mountain", 80), ("Female", "Touring", 70), ("Female", "Mountain", 50),
        ("n/a", "Other Sales", 30), ("Male", "Other Sales", 25), ("Female", "Other Sales", 0), ("Male", "n/a", None),
    ]
    assert [tuple(r) for r in reports.top_products(s).collect()] == [
        ("Racer", 570, 5), ("Climber", 190, 4), ("Helmet", 55, 9), ("Visor", None, 1),
    ]


def test_materialized_fact_gives_the_same_reports(star):
    _, s = star
    fact_only = Star(dim_customers=s.dim_customers, dim_products=s.dim_products, fact_sales=s.fact_sales)
    for report in (reports.sales_by_country_category, reports.sales_by_gender_product_line, reports.top_products):
        assert report(fact_only).collect() == report(s).collect()


def test_shuffled_joins_give_the_same_star(spark):
    # Forcing the shuffle path (no broadcast) must not change a row.
    raw = RawTables(
        crm_cust_info=spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["crm_cust_info"]),
        crm_prd_info=spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["crm_prd_info"]),
        crm_sales_details=spark.createDataFrame(SALES * 5, RAW_SCHEMAS["crm_sales_details"]),
        erp_cust_az12=spark.createDataFrame(DEMOGRAPHICS, RAW_SCHEMAS["erp_cust_az12"]),
        erp_loc_a101=spark.createDataFrame(LOCATIONS, RAW_SCHEMAS["erp_loc_a101"]),
        erp_px_cat_g1v2=spark.createDataFrame(CATEGORIES, RAW_SCHEMAS["erp_px_cat_g1v2"]),
    )
    silver = SilverTables.clean(raw, CLOCK)
    broadcast = Star.build(silver)
    shuffled = Star.build(silver, max_broadcast_rows=0)
    assert rows(shuffled.fact_sales) == rows(broadcast.fact_sales)
    for report in (reports.sales_by_country_category, reports.sales_by_gender_product_line, reports.top_products):
        assert report(shuffled, max_broadcast_rows=0).collect() == report(broadcast).collect()
        fact_only = Star(shuffled.dim_customers, shuffled.dim_products, shuffled.fact_sales)
        assert report(fact_only, max_broadcast_rows=0).collect() == report(broadcast).collect()
