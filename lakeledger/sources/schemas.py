"""Schemas of the raw (bronze), clean (silver) and star (gold) tables, and the source files.

Every column is nullable: the sources declare no keys or constraints.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` using the types above."""
    fields = []
    for column in columns.split(","):
        name, type_name = column.split()
        fields.append(StructField(name, _TYPES[type_name], nullable=True))
    return StructType(fields)

# Raw tables, typed as they land from the CRM and ERP extracts.
RAW_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Source file of each raw table inside a delivery.
SOURCE_FILES: dict[str, str] = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}
TABLE_OF_FILE: dict[str, str] = {f: t for t, f in SOURCE_FILES.items()}

LOAD_STAMP = "dwh_create_date TIMESTAMP_NTZ"

SILVER_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        f"cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, {LOAD_STAMP}"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        f"prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, {LOAD_STAMP}"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        f"{LOAD_STAMP}"
    ),
    "erp_cust_az12": _schema(f"cid STRING, bdate DATE, gen STRING, {LOAD_STAMP}"),
    "erp_loc_a101": _schema(f"cid STRING, cntry STRING, {LOAD_STAMP}"),
    "erp_px_cat_g1v2": _schema(
        f"id STRING, cat STRING, subcat STRING, maintenance STRING, {LOAD_STAMP}"
    ),
}

GOLD_SCHEMAS: dict[str, StructType] = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, "
        "birthdate DATE, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
}

# Longest text value a raw table column accepts.
MAX_TEXT_LENGTH = 50
