"""Reference SQL for the silver rules, written for DuckDB over the raw tables as views.

Used by the tests to check the Spark jobs.  ``SILVER_CTES`` defines the six
silver tables (without their load stamps) as common table expressions that
the gold, report and quality SQL build on.  DuckDB notes: ``trim(x, ' ')``
strips only spaces, ``//`` truncates toward zero, and NULL ordering is
always spelled out.
"""

from __future__ import annotations


def int_date_sql(column: str) -> str:
    """SQL turning an integer yyyyMMdd code into a date (NULL for NULL, 0 or a wrong length)."""
    return (
        f"CASE WHEN {column} IS NULL OR {column} = 0 OR length(CAST({column} AS VARCHAR)) <> 8 THEN NULL "
        f"ELSE CAST(strptime(CAST({column} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


MARITAL_SQL = (
    "CASE upper(trim({c}, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END"
)
CRM_GENDER_SQL = "CASE upper(trim({c}, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END"
PRODUCT_LINE_SQL = (
    "CASE upper(trim({c}, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
    "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END"
)
ERP_GENDER_SQL = (
    "CASE WHEN upper(trim({c}, ' ')) IN ('F', 'FEMALE') THEN 'Female' "
    "WHEN upper(trim({c}, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END"
)
COUNTRY_SQL = (
    "CASE WHEN upper(trim({c}, ' ')) = 'DE' THEN 'Germany' "
    "WHEN upper(trim({c}, ' ')) IN ('US', 'USA') THEN 'United States' "
    "WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN 'n/a' ELSE trim({c}, ' ') END"
)
DEMOGRAPHICS_KEY_SQL = "CASE WHEN upper(substr({c}, 1, 3)) = 'NAS' THEN substr({c}, 4) ELSE {c} END"
LOCATION_KEY_SQL = "replace({c}, '-', '')"

LATEST_CUSTOMER_ROWS_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) WHERE rn = 1
"""

PRODUCT_NEXT_START_SQL = (
    "lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt ASC NULLS FIRST, "
    "prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, "
    "prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)"
)

SILVER_CTES = f"""
silver_customers AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           {MARITAL_SQL.format(c='cst_marital_status')} AS cst_marital_status,
           {CRM_GENDER_SQL.format(c='cst_gndr')} AS cst_gndr,
           cst_create_date
    FROM ({LATEST_CUSTOMER_ROWS_SQL})
),
silver_products AS (
    SELECT prd_id,
           replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
           substr(prd_key, 7) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           {PRODUCT_LINE_SQL.format(c='prd_line')} AS prd_line,
           CAST(prd_start_dt AS DATE) AS prd_start_dt,
           CAST({PRODUCT_NEXT_START_SQL} AS DATE) - 1 AS prd_end_dt
    FROM crm_prd_info
),
silver_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           {int_date_sql('sls_order_dt')} AS sls_order_dt,
           {int_date_sql('sls_ship_dt')} AS sls_ship_dt,
           {int_date_sql('sls_due_dt')} AS sls_due_dt,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
           sls_quantity,
           CASE WHEN sls_price IS NULL OR sls_price <= 0
                THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
    FROM crm_sales_details
),
silver_demographics AS (
    SELECT {DEMOGRAPHICS_KEY_SQL.format(c='cid')} AS cid,
           CASE WHEN bdate > current_date THEN NULL ELSE bdate END AS bdate,
           {ERP_GENDER_SQL.format(c='gen')} AS gen
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT {LOCATION_KEY_SQL.format(c='cid')} AS cid, {COUNTRY_SQL.format(c='cntry')} AS cntry
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
)
"""

CLEAN_CUSTOMERS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_customers"
CLEAN_PRODUCTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_products"
CLEAN_SALES_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_sales"
CLEAN_DEMOGRAPHICS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_demographics"
CLEAN_LOCATIONS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_locations"
CLEAN_CATEGORIES_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_categories"

BUILD_SILVER_COUNTS_SQL = f"""
WITH {SILVER_CTES}
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM silver_customers) AS row_count
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
"""

DECODE_CUSTOMER_CODES_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS first_name,
       trim(cst_lastname, ' ') AS last_name,
       {MARITAL_SQL.format(c='cst_marital_status')} AS marital_status,
       {CRM_GENDER_SQL.format(c='cst_gndr')} AS gender
FROM crm_cust_info
"""

PRODUCT_VERSION_RANGES_SQL = f"""
SELECT prd_id, prd_key, valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS valid_from,
           CAST({PRODUCT_NEXT_START_SQL} AS DATE) - 1 AS valid_to
    FROM crm_prd_info
)
"""

SPLIT_PRODUCT_KEYS_SQL = """
SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS product_number
FROM crm_prd_info
"""

PARSE_SALES_DATES_SQL = f"""
SELECT sls_ord_num,
       {int_date_sql('sls_order_dt')} AS order_date,
       {int_date_sql('sls_ship_dt')} AS ship_date,
       {int_date_sql('sls_due_dt')} AS due_date
FROM crm_sales_details
"""

REPAIR_SALES_AMOUNTS_SQL = """
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sales_amount,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS price
FROM crm_sales_details
"""
