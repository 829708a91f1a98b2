"""Data quality checks over the raw, silver and gold tables.

Counting checks scan their table once and compute every count in one
aggregation, then turn the single result row into one row per issue.  Listing
checks return the offending rows themselves.  Key lookups go against
de-duplicated key sets, so a repeated key never multiplies the checked rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeledger.functions import codes, dates, keys
from lakeledger.functions.text import code, is_padded, match_key
from lakeledger.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from lakeledger.operators.nearest import first_above
from lakeledger.plans.gold import Star
from lakeledger.sources.raw import RawTables


def counts_as_rows(df: DataFrame, counts: Mapping[str, Column], name_column: str, value_column: str) -> DataFrame:
    """One aggregation computing every count, unpivoted to one row per count (zeros kept)."""
    aggregated = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in counts.items()])
    return aggregated.unpivot([], list(counts), name_column, value_column).select(
        name_column, F.col(value_column).cast("long").alias(value_column)
    )


def key_set(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Distinct non-NULL match keys of a table, as a one-column lookup."""
    return df.select(key.alias(name)).where(F.col(name).isNotNull()).distinct()


def flag_matches(
    df: DataFrame, key: Column, lookup_keys: DataFrame, flag: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` is in the one-column ``lookup_keys``; NULL never is."""
    name = lookup_keys.columns[0]
    marked = lookup_keys.withColumn(f"_{flag}_hit", F.lit(True))
    joined = lookup_join(df, marked, key, F.col(name), "left", max_broadcast_rows)
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))).drop(name, f"_{flag}_hit")


def duplicate_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """CRM customer ids on more than one raw row, and the NULL id if any row has it."""
    counts = raw_customers.groupBy("cst_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col("cst_id").isNull())


def unwanted_spaces(raw: RawTables) -> DataFrame:
    """Per text column of each raw table, the values with leading or trailing spaces."""
    parts = []
    for table, df in raw.as_dict().items():
        text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        counted = counts_as_rows(df, {c: is_padded(c) for c in text_columns}, "column_name", "padded_values")
        parts.append(counted.select(F.lit(table).alias("table_name"), "column_name", "padded_values"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Integer dates outside this range are implausible for the business.
PLAUSIBLE_DATE_CODES = (19000101, 20500101)


def sales_date_issues(raw_sales: DataFrame) -> DataFrame:
    """Per integer date column: NULL, zero, wrong-length and implausible values."""
    low, high = PLAUSIBLE_DATE_CODES
    columns = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    kinds = ("null_values", "zero_values", "bad_length_values", "out_of_range_values")
    counts = []
    for c in columns:
        v = F.col(c)
        conditions = (
            v.isNull(),
            v == 0,
            (v != 0) & ~dates.has_eight_digits(v),
            dates.has_eight_digits(v) & ((v < low) | (v > high)),
        )
        counts += [F.count(F.when(cond, 1)).alias(f"{c}__{k}") for k, cond in zip(kinds, conditions)]
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").cast("long").alias(k) for k in kinds])
            for c in columns
        ]
    )
    return raw_sales.agg(*counts).select(F.inline(per_column))


def sales_date_order(raw_sales: DataFrame) -> DataFrame:
    """Order lines whose order date is after their ship date or their due date."""
    parsed = raw_sales.select(
        "sls_ord_num",
        "sls_prd_key",
        *[dates.int_to_date(c).alias(out) for c, out in
          (("sls_order_dt", "order_date"), ("sls_ship_dt", "ship_date"), ("sls_due_dt", "due_date"))],
    )
    late = (F.col("order_date") > F.col("ship_date")) | (F.col("order_date") > F.col("due_date"))
    return parsed.where(late)


def sales_value_issues(raw_sales: DataFrame) -> DataFrame:
    """Counts of missing, non-positive or inconsistent amounts, prices and quantities."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    counts = {
        "sales_null": s.isNull(),
        "sales_not_positive": s <= 0,
        "sales_mismatch": s.isNotNull() & q.isNotNull() & p.isNotNull() & (s > 0) & (s != q.cast("long") * F.abs(p.cast("long"))),
        "price_null": p.isNull(),
        "price_not_positive": p <= 0,
        "quantity_null": q.isNull(),
        "quantity_not_positive": q <= 0,
    }
    return counts_as_rows(raw_sales, counts, "issue", "row_count")


def product_issues(
    raw_products: DataFrame, raw_categories: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Counts of raw product versions with cost, date, key, line or category problems."""
    known = key_set(raw_categories, match_key("id"), "_known_category")
    flagged = flag_matches(
        raw_products, match_key(keys.category_id("prd_key")), known, "_category_known", max_broadcast_rows
    )
    start, end = F.col("prd_start_dt"), F.col("prd_end_dt")
    counts = {
        "cost_null": F.col("prd_cost").isNull(),
        "cost_negative": F.col("prd_cost") < 0,
        "start_null": start.isNull(),
        "end_before_start": start.isNotNull() & end.isNotNull() & (end < start),
        "key_short": F.col("prd_key").isNull() | (F.length("prd_key") < keys.PRODUCT_NUMBER_START),
        "line_unknown": ~F.coalesce(code("prd_line").isin(list(codes.PRODUCT_LINE)), F.lit(False)),
        "category_unknown": ~F.col("_category_known"),
    }
    return counts_as_rows(flagged, counts, "issue", "row_count")


def current_product_conflicts(silver_products: DataFrame) -> DataFrame:
    """Product numbers with more than one current version after cleaning."""
    current = silver_products.where(F.col("prd_end_dt").isNull())
    grouped = current.groupBy(match_key("prd_key").alias("_number")).agg(
        F.min("prd_key").alias("product_number"),
        F.count(F.lit(1)).alias("current_rows"),
        F.countDistinct("cat_id").alias("category_ids"),
    )
    return grouped.where(F.col("current_rows") > 1).select(
        "product_number", "current_rows", F.col("category_ids").cast("long")
    )


def silver_range_anomalies(silver_products: DataFrame) -> DataFrame:
    """Cleaned product versions whose rebuilt range ends before it starts."""
    return silver_products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def fact_orphans(
    silver_sales: DataFrame, star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Cleaned order lines whose product or customer is missing from the dimensions."""
    products = key_set(star.dim_products, match_key("product_number"), "_product_known_key")
    customers = key_set(star.dim_customers, F.col("customer_id"), "_customer_known_key")
    flagged = flag_matches(silver_sales, match_key("sls_prd_key"), products, "_has_product", max_broadcast_rows)
    flagged = flag_matches(flagged, F.col("sls_cust_id"), customers, "_has_customer", max_broadcast_rows)
    missing = (
        F.when(~F.col("_has_product") & ~F.col("_has_customer"), "both")
        .when(~F.col("_has_product"), "product")
        .when(~F.col("_has_customer"), "customer")
    )
    return flagged.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        missing.alias("missing"),
    ).where(F.col("missing").isNotNull())


def conformed_erp_keys(raw: RawTables) -> DataFrame:
    """Every ERP customer row with its source, raw key and key in CRM customer number form."""
    demographics = raw.erp_cust_az12.select(
        F.lit("erp_cust_az12").alias("source"), "cid",
        keys.demographics_customer_number("cid").alias("customer_number"),
    )
    locations = raw.erp_loc_a101.select(
        F.lit("erp_loc_a101").alias("source"), "cid",
        keys.location_customer_number("cid").alias("customer_number"),
    )
    return demographics.unionByName(locations)


def conform_erp_customer_keys(raw: RawTables, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every ERP key in CRM form, flagged with whether a CRM customer (with an id) has it."""
    crm = key_set(raw.crm_cust_info.where(F.col("cst_id").isNotNull()), match_key("cst_key"), "_crm_key")
    flagged = flag_matches(conformed_erp_keys(raw), match_key("customer_number"), crm, "matched", max_broadcast_rows)
    return flagged.select("source", "cid", "customer_number", "matched")


def grouped_erp_keys(raw: RawTables) -> DataFrame:
    """Non-NULL conformed ERP keys grouped per source as the source compares text."""
    conformed = conformed_erp_keys(raw).where(F.col("customer_number").isNotNull())
    return conformed.groupBy("source", match_key("customer_number").alias("_key")).agg(
        F.min("customer_number").alias("customer_number"), F.count(F.lit(1)).alias("row_count")
    )


def duplicate_erp_keys(raw: RawTables) -> DataFrame:
    """Conformed ERP keys on more than one row of their table."""
    return grouped_erp_keys(raw).where(F.col("row_count") > 1).select("source", "customer_number", "row_count")


def unmatched_erp_keys(
    raw: RawTables, silver_customers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Conformed ERP keys that no silver customer has, per ERP table."""
    crm = key_set(silver_customers, match_key("cst_key"), "_crm_key")
    flagged = flag_matches(grouped_erp_keys(raw), F.col("_key"), crm, "_matched", max_broadcast_rows)
    return flagged.where(~F.col("_matched")).select("source", "customer_number", "row_count")


def code_value_profile(raw: RawTables) -> DataFrame:
    """Every distinct raw value of each code column, its count and the standard value it maps to."""
    columns = [
        ("crm_cust_info", "cst_marital_status", codes.marital_status),
        ("crm_cust_info", "cst_gndr", codes.crm_gender),
        ("crm_prd_info", "prd_line", codes.product_line),
        ("erp_cust_az12", "gen", codes.erp_gender),
        ("erp_loc_a101", "cntry", codes.country),
        ("erp_px_cat_g1v2", "maintenance", lambda c: F.col(c)),
    ]
    parts = []
    for table, column, rule in columns:
        counted = getattr(raw, table).groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        parts.append(
            counted.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                "row_count",
                rule("raw_value").alias("standard_value"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_order_lines(delivered_sales: DataFrame) -> DataFrame:
    """Sales lines that arrived after a line with a later order number, and how many deliveries late.

    ``delivered_sales`` has the delivery (``batch_id``, ascending in time), line
    number and order number of every loaded line.  A delivery that raised the
    highest order number so far overtakes all smaller numbers still to come.
    Deliveries are ranked in one task, as one row each.
    """
    lines = delivered_sales.select(
        "batch_id", "line_no", F.col("sls_ord_num").alias("order_number"), match_key("sls_ord_num").alias("_order")
    )
    arrival = Window.orderBy("batch_id")
    before = arrival.rowsBetween(Window.unboundedPreceding, -1)
    deliveries = lines.groupBy("batch_id").agg(F.max("_order").alias("_highest")).select(
        "batch_id", "_highest", F.row_number().over(arrival).alias("_place"), F.max("_highest").over(before).alias("_reached")
    )
    late = lines.join(deliveries.drop("_highest"), "batch_id").where(F.col("_order") < F.col("_reached"))
    raised = deliveries.where("_highest > _reached OR (_reached IS NULL AND _highest IS NOT NULL)").select(
        F.col("_highest").alias("_order"), F.struct("batch_id", "_place").alias("_overtaken")
    )
    found = first_above(late.select("_order").distinct(), raised, "_order", "_overtaken")
    return late.join(found, "_order").select(
        "batch_id",
        "line_no",
        "order_number",
        F.col("_overtaken.batch_id").alias("overtaken_in"),
        (F.col("_place") - F.col("_overtaken._place")).cast("long").alias("batches_late"),
    )
