"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

The folder holds one Parquet file per raw table (``crm_cust_info.parquet``,
...) and the raw CSV delivery lines (``extract_lines.parquet``).  Jobs that
write tables write under the session's warehouse folder, in a warehouse of
their own per source folder, and return what they wrote as read back from
storage; the other jobs return a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans import gold, quality, reports, silver, warehouse
from lakeledger.plans.gold import Star
from lakeledger.plans.silver import SilverTables
from lakeledger.session import RunClock, warehouse_root
from lakeledger.sources import extracts
from lakeledger.sources.catalog import publish_growing, write_and_publish
from lakeledger.sources.raw import RawTables, read_extract_lines, read_raw_table
from lakeledger.streaming import deliveries as streaming_deliveries
from lakeledger.streaming import sales as streaming_sales


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder that serves one source folder, under the session's warehouse."""
    name = re.sub(r"[^A-Za-z0-9]+", "-", source_dir.rstrip("/").rsplit("/", 1)[-1]).strip("-") or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/lakeledger/{name}-{digest}"


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables.read(spark, source_dir)


def _star(spark: SparkSession, source_dir: str, clock: RunClock | None = None) -> Star:
    return Star.build(SilverTables.clean(_raw(spark, source_dir), clock or RunClock.now()))


def _report_star(spark: SparkSession, source_dir: str) -> Star:
    return Star.unnumbered(SilverTables.clean(_raw(spark, source_dir), RunClock.now()))


# Column rules, one raw table each.

def parse_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three integer dates of every order line as dates; invalid codes give NULL."""
    return silver.parse_sales_dates(read_raw_table(spark, source_dir, "crm_sales_details"))


def decode_customer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer row with trimmed names and decoded marital status and gender."""
    return silver.decode_customer_codes(read_raw_table(spark, source_dir, "crm_cust_info"))


def split_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product key split by position into category id and product number."""
    return silver.split_product_keys(read_raw_table(spark, source_dir, "crm_prd_info"))


def latest_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest raw row of each customer id, unchanged."""
    return silver.latest_customer_rows(read_raw_table(spark, source_dir, "crm_cust_info"))


def product_version_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with the validity range rebuilt from the next version's start."""
    return silver.product_version_ranges(read_raw_table(spark, source_dir, "crm_prd_info"))


def repair_sales_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line's raw amount and price beside the repaired ones."""
    return silver.repair_sales_amounts(read_raw_table(spark, source_dir, "crm_sales_details"))


def conform_erp_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ERP customer key in CRM form, flagged with whether a CRM customer has it."""
    return quality.conform_erp_customer_keys(_raw(spark, source_dir))


# Silver tables, each written and published on its own.

def _clean_one(spark: SparkSession, source_dir: str, table: str, as_of=None) -> DataFrame:
    clock = RunClock.now(as_of)
    raw = _raw(spark, source_dir)
    frame = silver.clean_table(raw, table, clock)
    written = write_and_publish(spark, "silver", {table: frame}, warehouse_for(spark, source_dir), clock.build_id)
    return written[table]


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver customers: newest row per id, names trimmed, codes decoded."""
    return _clean_one(spark, source_dir, "crm_cust_info")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver products: every version, key split, cost filled, line decoded, end date rebuilt."""
    return _clean_one(spark, source_dir, "crm_prd_info")


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver sales: dates parsed, amounts and prices repaired from raw values."""
    return _clean_one(spark, source_dir, "crm_sales_details")


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver demographics: keys conformed, future birthdates removed, gender decoded."""
    return _clean_one(spark, source_dir, "erp_cust_az12")


def clean_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver locations: keys without hyphens, countries standardized."""
    return _clean_one(spark, source_dir, "erp_loc_a101")


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver categories: copied unchanged with a load stamp."""
    return _clean_one(spark, source_dir, "erp_px_cat_g1v2")


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all six silver tables in one run; rows written per table."""
    clock = RunClock.now()
    return warehouse.build_silver(spark, _raw(spark, source_dir), warehouse_for(spark, source_dir), clock)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver and gold and publish the star schema; rows written per table."""
    clock = RunClock.now()
    return warehouse.build_warehouse(spark, _raw(spark, source_dir), warehouse_for(spark, source_dir), clock)


# Gold.

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with dense surrogate keys."""
    s = SilverTables.clean(_raw(spark, source_dir), RunClock.now())
    return gold.dim_customers(s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of current versions with dense surrogate keys."""
    s = SilverTables.clean(_raw(spark, source_dir), RunClock.now())
    return gold.dim_products(s.crm_prd_info, s.erp_px_cat_g1v2)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact: every cleaned order line with surrogate keys; orphans keep NULL keys."""
    return _star(spark, source_dir).fact_sales


def customer_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer ids numbered 1..N in id order."""
    return gold.customer_surrogate_keys(read_raw_table(spark, source_dir, "crm_cust_info"))


def product_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product versions numbered 1..N by start date and product number."""
    return gold.product_surrogate_keys(read_raw_table(spark, source_dir, "crm_prd_info"))


# Reports.

def sales_by_order_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales and quantity by order month and product category."""
    return reports.sales_by_order_month(_report_star(spark, source_dir))


def customer_lifetime_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date, orders and total sales of every customer with sales."""
    return reports.customer_lifetime_sales(_star(spark, source_dir))


def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales by customer country and product category, largest first."""
    return reports.sales_by_country_category(_report_star(spark, source_dir))


def sales_by_gender_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales by customer gender and product line, largest first."""
    return reports.sales_by_gender_product_line(_report_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling product names."""
    return reports.top_products(_report_star(spark, source_dir))


def sales_star_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact line with the customer and product attributes reports use."""
    return reports.sales_star_lines(_report_star(spark, source_dir))


def report_totals_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and sales covered by each report join, as one row."""
    return reports.report_totals_reconcile(_report_star(spark, source_dir))


def margin_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, cost and margin per product line, at the cost valid on each order date."""
    s = SilverTables.clean(_raw(spark, source_dir), RunClock.now())
    return reports.margin_by_product_line(s.crm_sales_details, s.crm_prd_info)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each month's new customers order again in later months, and for how much."""
    raw = _raw(spark, source_dir)
    return reports.customer_retention(silver.clean_sales(raw.crm_sales_details, RunClock.now()), raw.crm_cust_info)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product the ten others most often in the same order."""
    raw = _raw(spark, source_dir)
    return reports.products_bought_together(raw.crm_sales_details, silver.split_product_keys(raw.crm_prd_info).select(
        F.col("product_number").alias("prd_key")
    ))


# Quality checks.

def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer ids that are NULL or on more than one raw row."""
    return quality.duplicate_customer_ids(read_raw_table(spark, source_dir, "crm_cust_info"))


def unwanted_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw text column, the values with leading or trailing spaces."""
    return quality.unwanted_spaces(_raw(spark, source_dir))


def sales_date_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, zero, malformed and implausible integer dates per sales date column."""
    return quality.sales_date_issues(read_raw_table(spark, source_dir, "crm_sales_details"))


def sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines ordered after they shipped or fell due."""
    return quality.sales_date_order(read_raw_table(spark, source_dir, "crm_sales_details"))


def sales_value_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of order lines with missing, non-positive or inconsistent values."""
    return quality.sales_value_issues(read_raw_table(spark, source_dir, "crm_sales_details"))


def product_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of raw product versions with cost, date, key, line or category problems."""
    raw = _raw(spark, source_dir)
    return quality.product_issues(raw.crm_prd_info, raw.erp_px_cat_g1v2)


def current_product_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers with more than one current version after cleaning."""
    products = silver.clean_products(read_raw_table(spark, source_dir, "crm_prd_info"), RunClock.now())
    return quality.current_product_conflicts(products)


def silver_range_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product versions whose validity range ends before it starts."""
    products = silver.clean_products(read_raw_table(spark, source_dir, "crm_prd_info"), RunClock.now())
    return quality.silver_range_anomalies(products)


def fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines whose product or customer is missing from the dimensions."""
    s = SilverTables.clean(_raw(spark, source_dir), RunClock.now())
    star = Star.unnumbered(s)
    return quality.fact_orphans(s.crm_sales_details, star)


def duplicate_erp_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed ERP customer keys on more than one row of their table."""
    return quality.duplicate_erp_keys(_raw(spark, source_dir))


def unmatched_erp_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed ERP customer keys that no silver customer has."""
    raw = _raw(spark, source_dir)
    return quality.unmatched_erp_keys(raw, silver.clean_customers(raw.crm_cust_info, RunClock.now()))


def code_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw code value with its count and standard value."""
    return quality.code_value_profile(_raw(spark, source_dir))


# CSV deliveries.

def extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery line that cannot be loaded, with the reason."""
    return extracts.extract_rejects(read_extract_lines(spark, source_dir))


def _parse(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return extracts.parse_extract(read_extract_lines(spark, source_dir), table)


def parse_cust_info_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the CRM customer file of every delivery; bad lines set aside."""
    return _parse(spark, source_dir, "crm_cust_info")


def parse_prd_info_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the CRM product file of every delivery; bad lines set aside."""
    return _parse(spark, source_dir, "crm_prd_info")


def parse_sales_details_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the CRM sales file of every delivery; bad lines set aside."""
    return _parse(spark, source_dir, "crm_sales_details")


def parse_loc_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the ERP location file of every delivery; bad lines set aside."""
    return _parse(spark, source_dir, "erp_loc_a101")


def parse_cust_az12_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the ERP demographics file of every delivery; bad lines set aside."""
    return _parse(spark, source_dir, "erp_cust_az12")


def parse_px_cat_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the ERP category file of every delivery; bad lines set aside."""
    return _parse(spark, source_dir, "erp_px_cat_g1v2")


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery not loaded before into the raw tables; counts per delivery and file, failed ones too."""
    return warehouse.load_bronze(
        spark, read_extract_lines(spark, source_dir), warehouse_for(spark, source_dir), RunClock.now(), fail_on_rejected_file=False
    )


def warehouse_from_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load new deliveries, then rebuild silver, gold and the reports; rows written per table."""
    return warehouse.warehouse_from_deliveries(
        spark,
        _raw(spark, source_dir),
        read_extract_lines(spark, source_dir),
        warehouse_for(spark, source_dir),
        RunClock.now(),
    )


# Streams.  Each keeps its output and its progress in a folder of its own in the
# source's warehouse.  A run processes what arrived since the last one, stops and
# returns all that the stream has written so far.

def _stream_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_for(spark, source_dir)}/streams/{name}"


def _sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    path = streaming_sales.exact_path_glob(f"{source_dir.rstrip('/')}/crm_sales_details.parquet")
    return streaming_sales.table_stream(spark, path, "crm_sales_details")


def _append_stream(spark: SparkSession, stream: DataFrame, folder: str, layer: str, table: str) -> DataFrame:
    """Append what arrived to ``layer.table``, which shows every micro-batch as soon as it is written."""
    publish_growing(spark, layer, table, f"{folder}/{table}", stream.schema)
    streaming_sales.run_to_end(
        lambda: streaming_sales.append_to_files(stream, f"{folder}/{table}", f"{folder}/checkpoint")
    )
    spark.catalog.refreshTable(f"{layer}.{table}")
    return spark.read.parquet(f"{folder}/{table}")


def stream_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines as they arrive and append them to silver sales.

    ``silver.crm_sales_details`` then shows the lines of the stream, until a batch build replaces them.
    """
    cleaned = streaming_sales.clean_sales_stream(_sales_stream(spark, source_dir))
    folder = _stream_folder(spark, source_dir, "clean_sales")
    return _append_stream(spark, cleaned, folder, "silver", "crm_sales_details")


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn arriving order lines into fact rows against the dimensions of the stream's first run.

    They are appended to ``gold.arriving_fact_sales``: a batch build numbers its dimensions
    anew, so its fact table can't take rows with the keys of earlier ones.
    """
    folder = _stream_folder(spark, source_dir, "fact_sales")
    star = streaming_sales.fixed_dimensions(spark, f"{folder}/dimensions", lambda: _star(spark, source_dir))
    facts = streaming_sales.fact_stream(_sales_stream(spark, source_dir), star)
    return _append_stream(spark, facts, folder, "gold", "arriving_fact_sales")


def stream_sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running sales totals by country and category, republished after every micro-batch."""
    # Not the folder of earlier versions: Spark can't resume from their state, which was kept by other groups.
    folder = _stream_folder(spark, source_dir, "sales_by_country_category_labels")
    star = _report_star(spark, source_dir)
    totals = streaming_sales.country_category_totals_stream(_sales_stream(spark, source_dir), star)
    streaming_sales.run_to_end(
        lambda: streaming_sales.publish_totals(totals, f"{folder}/totals", f"{folder}/checkpoint")
    )
    return streaming_sales.latest_totals(spark, f"{folder}/totals")


def stream_load_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load CSV deliveries into the raw tables as they arrive; counts per delivery and file.

    The tables are those of :func:`load_bronze`, and neither job loads what the other did.
    """
    root = warehouse_for(spark, source_dir)
    lines = streaming_deliveries.delivery_stream(
        spark, streaming_sales.exact_path_glob(f"{source_dir.rstrip('/')}/extract_lines.parquet")
    )
    checkpoint = f"{_stream_folder(spark, source_dir, 'load_deliveries')}/checkpoint"
    streaming_sales.run_to_end(lambda: streaming_deliveries.load_deliveries_stream(spark, lines, root, checkpoint))
    return warehouse.load_log(spark, root).select("batch_id", "file_name", "rows_loaded", "rows_rejected")


def stream_landed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then add landed order lines to its published fact as they arrive; returns the fact.

    The warehouse is one of its own.  Lines that arrived in earlier runs are in the new build.
    """
    root = f"{warehouse_for(spark, source_dir)}/streamed"
    warehouse.build_silver_and_star(spark, _raw(spark, source_dir), root, RunClock.now())
    path = streaming_sales.exact_path_glob(f"{source_dir.rstrip('/')}/landing_files.parquet")
    files = streaming_deliveries.landed_file_stream(spark, path)
    checkpoint = f"{_stream_folder(spark, source_dir, 'landed_sales')}/checkpoint"
    streaming_sales.run_to_end(lambda: streaming_deliveries.add_landed_sales_stream(spark, files, root, checkpoint))
    return spark.table("gold.fact_sales")
