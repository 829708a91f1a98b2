"""Reference SQL for the quality checks, for DuckDB over the raw tables as views."""

from __future__ import annotations

from lakeledger.plans.gold_sql import GOLD_CTES
from lakeledger.plans.silver_sql import (
    COUNTRY_SQL,
    CRM_GENDER_SQL,
    DEMOGRAPHICS_KEY_SQL,
    ERP_GENDER_SQL,
    LOCATION_KEY_SQL,
    MARITAL_SQL,
    PRODUCT_LINE_SQL,
    SILVER_CTES,
    int_date_sql,
)
from lakeledger.sources.schemas import RAW_SCHEMAS
from pyspark.sql.types import StringType

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS row_count
FROM crm_cust_info
GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

UNWANTED_SPACES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND {f.name} <> trim({f.name}, ' ')) AS padded_values "
    f"FROM {table}"
    for table, schema in RAW_SCHEMAS.items()
    for f in schema.fields
    if isinstance(f.dataType, StringType)
)

SALES_DATE_ISSUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL) AS null_values,
       count(*) FILTER (WHERE {c} = 0) AS zero_values,
       count(*) FILTER (WHERE {c} <> 0 AND length(CAST({c} AS VARCHAR)) <> 8) AS bad_length_values,
       count(*) FILTER (WHERE length(CAST({c} AS VARCHAR)) = 8 AND ({c} < 19000101 OR {c} > 20500101))
           AS out_of_range_values
FROM crm_sales_details"""
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
)

SALES_DATE_ORDER_SQL = f"""
SELECT * FROM (
    SELECT sls_ord_num, sls_prd_key,
           {int_date_sql('sls_order_dt')} AS order_date,
           {int_date_sql('sls_ship_dt')} AS ship_date,
           {int_date_sql('sls_due_dt')} AS due_date
    FROM crm_sales_details
) WHERE order_date > ship_date OR order_date > due_date
"""

_VALUE_ISSUES = {
    "sales_null": "sls_sales IS NULL",
    "sales_not_positive": "sls_sales <= 0",
    "sales_mismatch": "sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL "
    "AND sls_sales > 0 AND sls_sales <> sls_quantity * abs(sls_price)",
    "price_null": "sls_price IS NULL",
    "price_not_positive": "sls_price <= 0",
    "quantity_null": "sls_quantity IS NULL",
    "quantity_not_positive": "sls_quantity <= 0",
}
SALES_VALUE_ISSUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{issue}' AS issue, count(*) FILTER (WHERE {cond}) AS row_count FROM crm_sales_details"
    for issue, cond in _VALUE_ISSUES.items()
)

_PRODUCT_ISSUES = {
    "cost_null": "prd_cost IS NULL",
    "cost_negative": "prd_cost < 0",
    "start_null": "prd_start_dt IS NULL",
    "end_before_start": "prd_start_dt IS NOT NULL AND prd_end_dt IS NOT NULL AND prd_end_dt < prd_start_dt",
    "key_short": "prd_key IS NULL OR length(prd_key) < 7",
    "line_unknown": "NOT coalesce(upper(trim(prd_line, ' ')) IN ('M', 'R', 'S', 'T'), false)",
    "category_unknown": "NOT known_category",
}
PRODUCT_ISSUES_SQL = "WITH p AS (SELECT *, coalesce(upper(rtrim(replace(substr(prd_key, 1, 5), '-', '_'), ' ')) IN " \
    "(SELECT upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2 WHERE id IS NOT NULL), false) AS known_category " \
    "FROM crm_prd_info)\n" + "\nUNION ALL\n".join(
        f"SELECT '{issue}' AS issue, count(*) FILTER (WHERE {cond}) AS row_count FROM p"
        for issue, cond in _PRODUCT_ISSUES.items()
    )

CURRENT_PRODUCT_CONFLICTS_SQL = f"""
WITH {SILVER_CTES}
SELECT min(prd_key) AS product_number, count(*) AS current_rows, count(DISTINCT cat_id) AS category_ids
FROM silver_products
WHERE prd_end_dt IS NULL
GROUP BY upper(rtrim(prd_key, ' '))
HAVING count(*) > 1
"""

SILVER_RANGE_ANOMALIES_SQL = f"""
WITH {SILVER_CTES}
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt
FROM silver_products
WHERE prd_end_dt < prd_start_dt
"""

FACT_ORPHANS_SQL = f"""
WITH {GOLD_CTES},
flagged AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           coalesce(upper(rtrim(sls_prd_key, ' ')) IN (
               SELECT upper(rtrim(product_number, ' ')) FROM dim_products WHERE product_number IS NOT NULL
           ), false) AS has_product,
           coalesce(sls_cust_id IN (
               SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL
           ), false) AS has_customer
    FROM silver_sales
)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       CASE WHEN NOT has_product AND NOT has_customer THEN 'both'
            WHEN NOT has_product THEN 'product' ELSE 'customer' END AS missing
FROM flagged
WHERE NOT has_product OR NOT has_customer
"""

ERP_KEYS_CTE = f"""
erp AS (
    SELECT 'erp_cust_az12' AS source, cid, {DEMOGRAPHICS_KEY_SQL.format(c='cid')} AS customer_number
    FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101' AS source, cid, {LOCATION_KEY_SQL.format(c='cid')} AS customer_number
    FROM erp_loc_a101
),
erp_groups AS (
    SELECT source, upper(rtrim(customer_number, ' ')) AS k, min(customer_number) AS customer_number,
           count(*) AS row_count
    FROM erp
    WHERE customer_number IS NOT NULL
    GROUP BY source, upper(rtrim(customer_number, ' '))
)
"""

CONFORM_ERP_CUSTOMER_KEYS_SQL = f"""
WITH {ERP_KEYS_CTE}
SELECT source, cid, customer_number,
       coalesce(upper(rtrim(customer_number, ' ')) IN (
           SELECT upper(rtrim(cst_key, ' ')) FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL
       ), false) AS matched
FROM erp
"""

DUPLICATE_ERP_KEYS_SQL = f"""
WITH {ERP_KEYS_CTE}
SELECT source, customer_number, row_count FROM erp_groups WHERE row_count > 1
"""

UNMATCHED_ERP_KEYS_SQL = f"""
WITH {SILVER_CTES}, {ERP_KEYS_CTE}
SELECT source, customer_number, row_count
FROM erp_groups
WHERE k NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers WHERE cst_key IS NOT NULL)
"""

_PROFILED = (
    ("crm_cust_info", "cst_marital_status", MARITAL_SQL),
    ("crm_cust_info", "cst_gndr", CRM_GENDER_SQL),
    ("crm_prd_info", "prd_line", PRODUCT_LINE_SQL),
    ("erp_cust_az12", "gen", ERP_GENDER_SQL),
    ("erp_loc_a101", "cntry", COUNTRY_SQL),
    ("erp_px_cat_g1v2", "maintenance", "{c}"),
)
CODE_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, "
    f"count(*) AS row_count, {rule.format(c=column)} AS standard_value FROM {table} GROUP BY {column}"
    for table, column, rule in _PROFILED
)
