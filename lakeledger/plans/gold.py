"""Gold layer: the star schema of two dimensions and one fact.

Dimension keys are dense 1..N numbers in a business order, computed by
:func:`lakeledger.operators.numbering.dense_keys` so that no stage runs in one
task.  Joins compare keys the way the source systems compare text and never
deduplicate: a repeated ERP key or a product filed under two categories
multiplies rows, exactly as the source model does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.codes import prefer_source
from lakeledger.functions.text import match_key
from lakeledger.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from lakeledger.operators.numbering import dense_keys
from lakeledger.functions.dates import calendar_date
from lakeledger.functions.keys import product_number
from lakeledger.plans.silver import REBUILT_END, SilverTables, with_rebuilt_end_date

DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
)
DIM_PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
)
FACT_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
)


def customer_rows(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations, before numbering."""
    demo = demographics.select(
        F.col("cid").alias("_demo_cid"), F.col("bdate").alias("birthdate"), F.col("gen").alias("_erp_gender")
    )
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry").alias("country"))
    joined = lookup_join(
        customers, demo, match_key("cst_key"), match_key("_demo_cid"), "left", max_broadcast_rows
    )
    joined = lookup_join(joined, loc, match_key("cst_key"), match_key("_loc_cid"), "left", max_broadcast_rows)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        "country",
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "_erp_gender").alias("gender"),
        "birthdate",
        F.col("cst_create_date").alias("create_date"),
        "_erp_gender",
    )


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The customer dimension, numbered by id, then birthdate, ERP gender and country."""
    rows = customer_rows(customers, demographics, locations, max_broadcast_rows)
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "birthdate", "_erp_gender", "country")]
    return dense_keys(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def product_rows(
    products: DataFrame, categories: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Current silver product versions with their category hierarchy, before numbering."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(
        F.col("id").alias("_cat_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )
    joined = lookup_join(current, cats, match_key("cat_id"), match_key("_cat_id"), "left", max_broadcast_rows)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        "category",
        "subcategory",
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "category", "subcategory", "maintenance")


def dim_products(
    products: DataFrame, categories: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The product dimension: current versions numbered by start date and product number."""
    rows = product_rows(products, categories, max_broadcast_rows)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER]
    return dense_keys(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Silver sales with natural keys swapped for surrogate keys; orphans keep a NULL key.

    Columns of ``sales`` named in ``also`` are kept as they are.
    """
    prod = products.select(F.col("product_number").alias("_product_number"), "product_key")
    cust = customers.select(F.col("customer_id").alias("_customer_id"), "customer_key")
    joined = lookup_join(
        sales, prod, match_key("sls_prd_key"), match_key("_product_number"), "left", max_broadcast_rows
    )
    joined = lookup_join(
        joined, cust, F.col("sls_cust_id"), F.col("_customer_id"), "left", max_broadcast_rows
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *also,
    )


@dataclass(frozen=True)
class Star:
    """The star schema: two numbered dimensions and the fact built against them.

    ``sales`` is the silver sales table the fact was built from, kept while the
    fact is not materialized: report lines can then join the sales to the
    dimensions once by natural key instead of twice (once to build the fact,
    once by surrogate key).  Both give the same rows, as surrogate keys are
    unique in their dimension.
    """

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame | None
    sales: DataFrame | None = None

    @classmethod
    def build(cls, silver: SilverTables, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "Star":
        customers = dim_customers(
            silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101, max_broadcast_rows
        )
        products = dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2, max_broadcast_rows)
        fact = fact_sales(silver.crm_sales_details, products, customers, max_broadcast_rows)
        return cls(dim_customers=customers, dim_products=products, fact_sales=fact, sales=silver.crm_sales_details)

    @classmethod
    def unnumbered(cls, silver: SilverTables, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "Star":
        """The star for reports straight from silver, which join by natural key.

        Numbering the dimensions would sort and write them for keys that no such
        report reads.  Here a key is 1 in every dimension row, so a fact built from
        them only tells which lines have a product and a customer.
        """
        found = F.lit(1).cast("long")
        customers = customer_rows(
            silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101, max_broadcast_rows
        ).withColumn("customer_key", found)
        products = product_rows(silver.crm_prd_info, silver.erp_px_cat_g1v2, max_broadcast_rows)
        products = products.withColumn("product_key", found)
        return cls(dim_customers=customers, dim_products=products, fact_sales=None, sales=silver.crm_sales_details)

    def as_dict(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products, "fact_sales": self.fact_sales}


def customer_surrogate_keys(raw_customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids numbered 1..N in ascending order."""
    ids = raw_customers.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("customer_id")).distinct()
    return dense_keys(ids, [F.col("customer_id").asc()], "customer_key").select("customer_id", "customer_key")


def product_surrogate_keys(raw_products: DataFrame) -> DataFrame:
    """Current product versions numbered 1..N by start date, product number and id.

    A version is current when no later version of the same full raw key starts
    after it (its rebuilt end date is NULL).
    """
    current = with_rebuilt_end_date(raw_products).where(F.col(REBUILT_END).isNull()).select(
        F.col("prd_id").alias("product_id"),
        product_number("prd_key").alias("product_number"),
        calendar_date("prd_start_dt").alias("start_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_number", "product_id")]
    return dense_keys(current, order, "product_key").select("product_id", "product_number", "start_date", "product_key")
