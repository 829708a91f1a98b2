"""Silver layer: the six raw extracts cleaned, one DataFrame per table.

Each function is a pure transformation of a raw DataFrame; writing is left to
:mod:`lakeledger.plans.warehouse`.  Only customers shuffle (one newest row per
id) and products shuffle (versions close within their key); sales, the
largest table, is one narrow projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import amounts, codes, dates, keys
from lakeledger.functions.text import match_key, trim_spaces
from lakeledger.operators.dedup import latest_per_key
from lakeledger.operators.versions import day_before_next_start
from lakeledger.session import RunClock
from lakeledger.sources.raw import RawTables

# Raw columns that settle a tie between customer rows with the same create date.
CUSTOMER_TIE_BREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_rank_order() -> list[Column]:
    """Newest create date first (NULL oldest), then the smallest raw values, NULL first."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK
    ]


def latest_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """Raw customer rows reduced to the newest one per non-NULL id, columns unchanged."""
    with_id = raw_customers.where(F.col("cst_id").isNotNull())
    return latest_per_key(with_id, ["cst_id"], customer_rank_order())


def decoded_customer_columns() -> dict[str, Column]:
    """Trimmed names and decoded codes of a raw customer row."""
    return {
        "first_name": trim_spaces("cst_firstname"),
        "last_name": trim_spaces("cst_lastname"),
        "marital_status": codes.marital_status("cst_marital_status"),
        "gender": codes.crm_gender("cst_gndr"),
    }


def decode_customer_codes(raw_customers: DataFrame) -> DataFrame:
    """Every raw customer row with trimmed names and decoded codes; nothing dropped."""
    cols = decoded_customer_columns()
    return raw_customers.select("cst_id", "cst_key", *[c.alias(n) for n, c in cols.items()])


def clean_customers(raw_customers: DataFrame, clock: RunClock) -> DataFrame:
    """Silver customers: newest row per id, trimmed names, decoded marital status and gender."""
    cols = decoded_customer_columns()
    return latest_customer_rows(raw_customers).select(
        "cst_id",
        "cst_key",
        cols["first_name"].alias("cst_firstname"),
        cols["last_name"].alias("cst_lastname"),
        cols["marital_status"].alias("cst_marital_status"),
        cols["gender"].alias("cst_gndr"),
        "cst_create_date",
        clock.load_stamp().alias("dwh_create_date"),
    )


def version_order() -> list[Column]:
    """Order of the versions of one product key: start, then id, NULL first, then the rest."""
    return [
        F.col(c).asc_nulls_first()
        for c in ("prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")
    ]


REBUILT_END = "_rebuilt_end"


def with_rebuilt_end_date(raw_products: DataFrame, out: str = REBUILT_END) -> DataFrame:
    """Add ``out``: the calendar day before the next version of the same full raw key starts.

    Keys group as the source compares them (case and trailing spaces ignored);
    NULL keys form one group.  The source end date is ignored.  Versions are
    ordered without a per-key window, so one key with very many versions does
    not become one task (see :mod:`lakeledger.operators.versions`).
    """
    return day_before_next_start(raw_products, match_key("prd_key"), "prd_start_dt", version_order(), out)


def product_version_ranges(raw_products: DataFrame) -> DataFrame:
    """Each raw product version with its rebuilt validity range and whether it is current."""
    ranged = with_rebuilt_end_date(raw_products).select(
        "prd_id",
        "prd_key",
        dates.calendar_date("prd_start_dt").alias("valid_from"),
        F.col(REBUILT_END).alias("valid_to"),
    )
    return ranged.withColumn("is_current", F.col("valid_to").isNull())


def split_product_keys(raw_products: DataFrame) -> DataFrame:
    """Category id and product number of every raw product key, split by position."""
    return raw_products.select(
        "prd_id",
        "prd_key",
        keys.category_id("prd_key").alias("cat_id"),
        keys.product_number("prd_key").alias("product_number"),
    )


def clean_products(raw_products: DataFrame, clock: RunClock) -> DataFrame:
    """Silver products: every version, key split, cost filled, line decoded, end date rebuilt.

    The end date is computed on the full raw key before the key is shortened.
    """
    return with_rebuilt_end_date(raw_products).select(
        "prd_id",
        keys.category_id("prd_key").alias("cat_id"),
        keys.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        codes.product_line("prd_line").alias("prd_line"),
        dates.calendar_date("prd_start_dt").alias("prd_start_dt"),
        F.col(REBUILT_END).alias("prd_end_dt"),
        clock.load_stamp().alias("dwh_create_date"),
    )


SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def parse_sales_dates(raw_sales: DataFrame, strict: bool = True) -> DataFrame:
    """The three integer date codes of every order line as dates."""
    return raw_sales.select(
        "sls_ord_num",
        *[
            dates.int_to_date(c, strict).alias(out)
            for c, out in zip(SALES_DATE_COLUMNS, ("order_date", "ship_date", "due_date"))
        ],
    )


def repair_sales_amounts(raw_sales: DataFrame) -> DataFrame:
    """Raw amount, quantity and price of every line beside the repaired amount and price."""
    return raw_sales.select(
        "sls_ord_num",
        "sls_sales",
        "sls_quantity",
        "sls_price",
        amounts.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_amount"),
        amounts.repair_price("sls_sales", "sls_quantity", "sls_price").alias("price"),
    )


def clean_sales_columns(strict: bool = True) -> list[Column]:
    """The silver sales columns computed from one raw row, in table order (stamp excluded)."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        *[dates.int_to_date(c, strict).alias(c) for c in SALES_DATE_COLUMNS],
        amounts.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        amounts.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def clean_sales(raw_sales: DataFrame, clock: RunClock, strict: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Silver sales: dates parsed, amount and price repaired from raw values, no row dropped.

    One projection, so both repairs see the raw row and nothing shuffles.  Columns
    named in ``also`` are kept as they are.
    """
    return raw_sales.select(*clean_sales_columns(strict), clock.load_stamp().alias("dwh_create_date"), *also)


def clean_demographics(raw_demographics: DataFrame, clock: RunClock) -> DataFrame:
    """Silver demographics: key in CRM form, future birthdates NULL, gender synonyms decoded."""
    return raw_demographics.select(
        keys.demographics_customer_number("cid").alias("cid"),
        dates.null_if_after("bdate", clock.as_of).alias("bdate"),
        codes.erp_gender("gen").alias("gen"),
        clock.load_stamp().alias("dwh_create_date"),
    )


def clean_locations(raw_locations: DataFrame, clock: RunClock) -> DataFrame:
    """Silver locations: key without hyphens, country standardized."""
    return raw_locations.select(
        keys.location_customer_number("cid").alias("cid"),
        codes.country("cntry").alias("cntry"),
        clock.load_stamp().alias("dwh_create_date"),
    )


def clean_categories(raw_categories: DataFrame, clock: RunClock) -> DataFrame:
    """Silver categories: the four columns copied unchanged, with the load stamp."""
    return raw_categories.select(
        "id", "cat", "subcat", "maintenance", clock.load_stamp().alias("dwh_create_date")
    )


# The cleaning of each raw table, by table name.
CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def clean_table(raw: RawTables, name: str, clock: RunClock, strict_dates: bool = True) -> DataFrame:
    """The silver table ``name`` cleaned from its raw table.

    With ``strict_dates`` an 8-digit sales date that is no calendar date fails
    the job; without it such a date becomes NULL.
    """
    if name == "crm_sales_details":
        return clean_sales(raw.crm_sales_details, clock, strict=strict_dates)
    return CLEANERS[name](getattr(raw, name), clock)


@dataclass(frozen=True)
class SilverTables:
    """The six silver tables as DataFrames, named like the raw tables they clean."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def clean(cls, raw: RawTables, clock: RunClock, strict_dates: bool = True) -> "SilverTables":
        return cls(**{name: clean_table(raw, name, clock, strict_dates) for name in CLEANERS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}
