"""Each job against its reference SQL in DuckDB, over the same raw tables.

Two data sets: a regular scale and a small copy full of NULLs, repeated rows
and repeated keys.  Load stamps are left out of the comparison; reports whose
row order is part of the result are compared in order.
"""

from __future__ import annotations

import pytest

from lakeledger import jobs
from lakeledger.plans import gold_sql, quality_sql, silver_sql
from lakeledger.sources import extracts_sql

from support import assert_same_rows, data_set_dir, duckdb_over, rows_of_spark, rows_of_sql

CASES = {
    "parse_sales_dates": (jobs.parse_sales_dates, silver_sql.PARSE_SALES_DATES_SQL, False),
    "decode_customer_codes": (jobs.decode_customer_codes, silver_sql.DECODE_CUSTOMER_CODES_SQL, False),
    "split_product_keys": (jobs.split_product_keys, silver_sql.SPLIT_PRODUCT_KEYS_SQL, False),
    "latest_customer_rows": (jobs.latest_customer_rows, silver_sql.LATEST_CUSTOMER_ROWS_SQL, False),
    "product_version_ranges": (jobs.product_version_ranges, silver_sql.PRODUCT_VERSION_RANGES_SQL, False),
    "repair_sales_amounts": (jobs.repair_sales_amounts, silver_sql.REPAIR_SALES_AMOUNTS_SQL, False),
    "clean_customers": (jobs.clean_customers, silver_sql.CLEAN_CUSTOMERS_SQL, False),
    "clean_products": (jobs.clean_products, silver_sql.CLEAN_PRODUCTS_SQL, False),
    "clean_sales": (jobs.clean_sales, silver_sql.CLEAN_SALES_SQL, False),
    "clean_demographics": (jobs.clean_demographics, silver_sql.CLEAN_DEMOGRAPHICS_SQL, False),
    "clean_locations": (jobs.clean_locations, silver_sql.CLEAN_LOCATIONS_SQL, False),
    "clean_categories": (jobs.clean_categories, silver_sql.CLEAN_CATEGORIES_SQL, False),
    "build_silver": (jobs.build_silver, silver_sql.BUILD_SILVER_COUNTS_SQL, False),
    "dim_customers": (jobs.dim_customers, gold_sql.DIM_CUSTOMERS_SQL, False),
    "dim_products": (jobs.dim_products, gold_sql.DIM_PRODUCTS_SQL, False),
    "fact_sales": (jobs.fact_sales, gold_sql.FACT_SALES_SQL, False),
    "build_warehouse": (jobs.build_warehouse, gold_sql.BUILD_WAREHOUSE_COUNTS_SQL, False),
    "customer_surrogate_keys": (jobs.customer_surrogate_keys, gold_sql.CUSTOMER_SURROGATE_KEYS_SQL, False),
    "product_surrogate_keys": (jobs.product_surrogate_keys, gold_sql.PRODUCT_SURROGATE_KEYS_SQL, False),
    "sales_by_country_category": (jobs.sales_by_country_category, gold_sql.SALES_BY_COUNTRY_CATEGORY_SQL, True),
    "sales_by_gender_product_line": (
        jobs.sales_by_gender_product_line, gold_sql.SALES_BY_GENDER_PRODUCT_LINE_SQL, True,
    ),
    "top_products": (jobs.top_products, gold_sql.TOP_PRODUCTS_SQL, True),
    "sales_by_order_month": (jobs.sales_by_order_month, gold_sql.SALES_BY_ORDER_MONTH_SQL, False),
    "margin_by_product_line": (jobs.margin_by_product_line, gold_sql.MARGIN_BY_PRODUCT_LINE_SQL, False),
    "customer_lifetime_sales": (jobs.customer_lifetime_sales, gold_sql.CUSTOMER_LIFETIME_SALES_SQL, False),
    "customer_retention": (jobs.customer_retention, gold_sql.CUSTOMER_RETENTION_SQL, False),
    "products_bought_together": (jobs.products_bought_together, gold_sql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "sales_star_lines": (jobs.sales_star_lines, gold_sql.SALES_STAR_LINES_SQL, False),
    "report_totals_reconcile": (jobs.report_totals_reconcile, gold_sql.REPORT_TOTALS_RECONCILE_SQL, False),
    "duplicate_customer_ids": (jobs.duplicate_customer_ids, quality_sql.DUPLICATE_CUSTOMER_IDS_SQL, False),
    "unwanted_spaces": (jobs.unwanted_spaces, quality_sql.UNWANTED_SPACES_SQL, False),
    "sales_date_issues": (jobs.sales_date_issues, quality_sql.SALES_DATE_ISSUES_SQL, False),
    "sales_date_order": (jobs.sales_date_order, quality_sql.SALES_DATE_ORDER_SQL, False),
    "sales_value_issues": (jobs.sales_value_issues, quality_sql.SALES_VALUE_ISSUES_SQL, False),
    "product_issues": (jobs.product_issues, quality_sql.PRODUCT_ISSUES_SQL, False),
    "current_product_conflicts": (jobs.current_product_conflicts, quality_sql.CURRENT_PRODUCT_CONFLICTS_SQL, False),
    "silver_range_anomalies": (jobs.silver_range_anomalies, quality_sql.SILVER_RANGE_ANOMALIES_SQL, False),
    "fact_orphans": (jobs.fact_orphans, quality_sql.FACT_ORPHANS_SQL, False),
    "conform_erp_customer_keys": (jobs.conform_erp_customer_keys, quality_sql.CONFORM_ERP_CUSTOMER_KEYS_SQL, False),
    "duplicate_erp_keys": (jobs.duplicate_erp_keys, quality_sql.DUPLICATE_ERP_KEYS_SQL, False),
    "unmatched_erp_keys": (jobs.unmatched_erp_keys, quality_sql.UNMATCHED_ERP_KEYS_SQL, False),
    "code_value_profile": (jobs.code_value_profile, quality_sql.CODE_VALUE_PROFILE_SQL, False),
    "extract_rejects": (jobs.extract_rejects, extracts_sql.EXTRACT_REJECTS_SQL, False),
    "load_bronze": (jobs.load_bronze, extracts_sql.LOAD_BRONZE_COUNTS_SQL, False),
    "parse_cust_info_extract": (jobs.parse_cust_info_extract, extracts_sql.PARSE_CUST_INFO_EXTRACT_SQL, False),
    "parse_prd_info_extract": (jobs.parse_prd_info_extract, extracts_sql.PARSE_PRD_INFO_EXTRACT_SQL, False),
    "parse_sales_details_extract": (
        jobs.parse_sales_details_extract, extracts_sql.PARSE_SALES_DETAILS_EXTRACT_SQL, False,
    ),
    "parse_loc_extract": (jobs.parse_loc_extract, extracts_sql.PARSE_LOC_EXTRACT_SQL, False),
    "parse_cust_az12_extract": (jobs.parse_cust_az12_extract, extracts_sql.PARSE_CUST_AZ12_EXTRACT_SQL, False),
    "parse_px_cat_extract": (jobs.parse_px_cat_extract, extracts_sql.PARSE_PX_CAT_EXTRACT_SQL, False),
}

DATA_SETS = ("sf0.01", "odd")


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, data_set, name):
    job, sql, ordered = CASES[name]
    folder = data_set_dir(data_root, data_set)
    got, columns = rows_of_spark(job(spark, folder))
    expected = rows_of_sql(duckdb_over(folder), sql, columns)
    assert_same_rows(got, expected, ordered=ordered)
