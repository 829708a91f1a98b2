"""Reference SQL for the star schema and the reports, for DuckDB over the raw tables as views.

``GOLD_CTES`` extends the silver expressions with the two dimensions, numbered
by a global ``row_number`` (fine for a single-node check), and the fact.
"""

from __future__ import annotations

from lakeledger.plans.silver_sql import SILVER_CTES

GOLD_CTES = f"""
{SILVER_CTES},
dim_customers AS (
    SELECT row_number() OVER (
               ORDER BY c.cst_id ASC NULLS FIRST, d.bdate ASC NULLS FIRST, d.gen ASC NULLS FIRST,
                        l.cntry ASC NULLS FIRST) AS customer_key,
           c.cst_id AS customer_id,
           c.cst_key AS customer_number,
           c.cst_firstname AS first_name,
           c.cst_lastname AS last_name,
           l.cntry AS country,
           c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
dim_products AS (
    SELECT row_number() OVER (
               ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_key ASC NULLS FIRST, p.prd_id ASC NULLS FIRST,
                        k.cat ASC NULLS FIRST, k.subcat ASC NULLS FIRST, k.maintenance ASC NULLS FIRST
           ) AS product_key,
           p.prd_id AS product_id,
           p.prd_key AS product_number,
           p.prd_nm AS product_name,
           p.cat_id AS category_id,
           k.cat AS category,
           k.subcat AS subcategory,
           k.maintenance AS maintenance,
           p.prd_cost AS cost,
           p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
    WHERE p.prd_end_dt IS NULL
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number,
           p.product_key,
           c.customer_key,
           s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date,
           s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity,
           s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"

# The fact after all changes: the newest change to an order and product replaces the lines it had.
MERGED_FACT_SALES_SQL = f"""
WITH changes AS (
    SELECT *, upper(rtrim(sls_ord_num, ' ')) AS ord, upper(rtrim(sls_prd_key, ' ')) AS prd FROM main.sales_changes
),
crm_sales_details AS (
    SELECT s.* FROM main.crm_sales_details s
    WHERE NOT EXISTS (
        SELECT 1 FROM changes c WHERE c.ord = upper(rtrim(s.sls_ord_num, ' ')) AND c.prd = upper(rtrim(s.sls_prd_key, ' ')))
    UNION ALL
    SELECT c.* EXCLUDE (change_id, ord, prd) FROM changes c
    WHERE c.ord IS NULL OR c.prd IS NULL
       OR c.change_id = (SELECT max(o.change_id) FROM changes o WHERE o.ord = c.ord AND o.prd = c.prd)
),
{GOLD_CTES}
SELECT * FROM fact_sales
"""

BUILD_WAREHOUSE_COUNTS_SQL = f"""
WITH {GOLD_CTES}
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM silver_customers) AS row_count
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
"""

CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY cst_id) AS customer_key
FROM (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
"""

PRODUCT_SURROGATE_KEYS_SQL = f"""
WITH {SILVER_CTES}
SELECT prd_id AS product_id, prd_key AS product_number, prd_start_dt AS start_date,
       row_number() OVER (ORDER BY prd_start_dt ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                                   prd_id ASC NULLS FIRST) AS product_key
FROM silver_products
WHERE prd_end_dt IS NULL
"""

_STAR_JOIN = """
FROM fact_sales f
JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_products p ON f.product_key = p.product_key
"""


def _two_label_report(customer_label: str, product_label: str) -> str:
    return f"""
WITH {GOLD_CTES}
SELECT * FROM (
    SELECT min(c.{customer_label}) AS {customer_label},
           min(p.{product_label}) AS {product_label},
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    {_STAR_JOIN}
    GROUP BY upper(rtrim(c.{customer_label}, ' ')), upper(rtrim(p.{product_label}, ' '))
) ORDER BY total_sales DESC NULLS LAST, {customer_label} ASC NULLS FIRST, {product_label} ASC NULLS FIRST
"""


SALES_BY_COUNTRY_CATEGORY_SQL = _two_label_report("country", "category")
SALES_BY_GENDER_PRODUCT_LINE_SQL = _two_label_report("gender", "product_line")

TOP_PRODUCTS_SQL = f"""
WITH {GOLD_CTES}
SELECT * FROM (
    SELECT min(p.product_name) AS product_name,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold
    FROM fact_sales f
    JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY upper(rtrim(p.product_name, ' '))
) ORDER BY total_sales DESC NULLS LAST, product_name ASC NULLS FIRST
LIMIT 10
"""

SALES_STAR_LINES_SQL = f"""
WITH {GOLD_CTES}
SELECT f.order_number, f.order_date, c.customer_number, c.country, c.gender, p.product_number,
       p.product_name, p.category, p.product_line, f.sales_amount, f.quantity, f.price
{_STAR_JOIN}
"""

REPORT_TOTALS_RECONCILE_SQL = f"""
WITH {GOLD_CTES}
SELECT count(*) AS fact_rows,
       count(*) FILTER (WHERE product_key IS NOT NULL AND customer_key IS NOT NULL) AS star_rows,
       count(*) FILTER (WHERE product_key IS NOT NULL) AS product_rows,
       CAST(sum(sales_amount) AS BIGINT) AS fact_sales_total,
       CAST(sum(sales_amount) FILTER (WHERE product_key IS NOT NULL AND customer_key IS NOT NULL) AS BIGINT)
           AS star_sales_total,
       CAST(sum(sales_amount) FILTER (WHERE product_key IS NOT NULL) AS BIGINT) AS product_sales_total
FROM fact_sales
"""

SALES_BY_ORDER_MONTH_SQL = f"""
WITH {GOLD_CTES},
lines AS (
    SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, f.sales_amount, f.quantity,
           min(p.category) OVER (PARTITION BY upper(rtrim(p.category, ' '))) AS category
    FROM fact_sales f
    JOIN dim_products p ON f.product_key = p.product_key
)
SELECT order_month, category, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM lines
GROUP BY order_month, category
"""

CUSTOMER_LIFETIME_SALES_SQL = f"""
WITH {GOLD_CTES}
SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT upper(rtrim(order_number, ' '))) AS orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales
WHERE customer_key IS NOT NULL
GROUP BY customer_key
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {SILVER_CTES},
dated AS (
    SELECT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, sls_sales FROM silver_sales
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
),
cohorts AS (SELECT sls_cust_id, min(month) AS cohort_month FROM dated GROUP BY sls_cust_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later,
       count(DISTINCT sls_cust_id) AS customers, CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM dated JOIN cohorts USING (sls_cust_id)
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {SILVER_CTES},
held AS (
    SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS ord, upper(rtrim(sls_prd_key, ' ')) AS product_number
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND upper(rtrim(sls_prd_key, ' ')) IN (
        SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_key IS NOT NULL)
),
pairs AS (
    SELECT a.product_number, b.product_number AS companion_number, count(*) AS orders_together
    FROM held a JOIN held b USING (ord) WHERE a.product_number <> b.product_number GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_number ORDER BY orders_together DESC, companion_number) AS place FROM pairs
)
SELECT product_number, CAST(place AS INT) AS place, companion_number, orders_together,
       (SELECT count(*) FROM held h WHERE h.product_number = placed.product_number) AS product_orders
FROM placed WHERE place <= 10
"""

MARGIN_BY_PRODUCT_LINE_SQL = f"""
WITH {GOLD_CTES},
numbered AS (SELECT *, row_number() OVER () AS line FROM silver_sales),
valued AS (
    SELECT s.line, s.sls_order_dt, s.sls_sales, s.sls_quantity, p.prd_cost, p.prd_line,
           row_number() OVER (PARTITION BY s.line ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST,
                              p.prd_cost DESC, p.prd_line DESC) AS choice
    FROM numbered s JOIN silver_products p
      ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' ')) AND p.prd_start_dt <= s.sls_order_dt
)
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, prd_line AS product_line,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS BIGINT) AS total_cost,
       CAST(sum(sls_sales) - sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS BIGINT) AS margin
FROM valued WHERE choice = 1
GROUP BY ALL
"""
