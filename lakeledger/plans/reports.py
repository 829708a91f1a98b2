"""Sales reports over the star schema.

The first two reports keep only sales with both a known product and a known
customer; the top-products report needs only the product, so sales to unknown
customers still count there.  Labels group the way the source systems compare
text (see :mod:`lakeledger.operators.grouping`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StructField, StructType

from lakeledger.functions.text import match_key
from lakeledger.operators.grouping import collated_sums, largest_first, top_k
from lakeledger.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, lookup_join
from lakeledger.plans.gold import Star


# Lines that one task groups by customer.
LINES_PER_TASK = 500_000

# A dimension too large to broadcast can still be sent as one small number a customer: so many
# customers take the place of one lookup row.  They go in blocks, with a limited number of labels.
CUSTOMERS_PER_LOOKUP_ROW = 25
BLOCK_BITS = 15
MAX_CUSTOMER_LABELS = 1_000

# Fact columns as they are named in silver sales.
SALES_COLUMN_OF_FACT = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


def star_lines(
    star: Star,
    customer_columns: Sequence[str],
    product_columns: Sequence[str],
    fact_columns: Sequence[str],
    with_customers: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows inner-joined to the dimensions they need, with the asked-for columns.

    Rows lacking a needed key drop out.  A surrogate key is unique in its
    dimension, so these joins never multiply rows.
    """
    if star.sales is not None:
        return _lines_from_sales(star, customer_columns, product_columns, fact_columns, with_customers,
                                 max_broadcast_rows)
    fact = star.fact_sales.where(F.col("product_key").isNotNull())
    if with_customers:
        fact = fact.where(F.col("customer_key").isNotNull())
    products = star.dim_products.select(F.col("product_key").alias("_product_key"), *product_columns)
    lines = lookup_join(
        fact, products, F.col("product_key"), F.col("_product_key"), "inner", max_broadcast_rows
    )
    if with_customers:
        customers = star.dim_customers.select(F.col("customer_key").alias("_customer_key"), *customer_columns)
        lines = lookup_join(
            lines, customers, F.col("customer_key"), F.col("_customer_key"), "inner", max_broadcast_rows
        )
    return lines.select(*fact_columns, *customer_columns, *product_columns)


def _lines_from_sales(
    star: Star,
    customer_columns: Sequence[str],
    product_columns: Sequence[str],
    fact_columns: Sequence[str],
    with_customers: bool,
    max_broadcast_rows: int,
) -> DataFrame:
    """The same lines joined straight from silver sales by natural key."""
    sales = star.sales.select(*[F.col(SALES_COLUMN_OF_FACT[c]).alias(c) for c in fact_columns],
                              "sls_prd_key", "sls_cust_id")
    customers = star.dim_customers.select(F.col("customer_id").alias("_customer_id"), *customer_columns)
    if not (with_customers or customer_columns):
        customers = _repeated(customers, "_customer_id")
    # Customers are the larger dimension.  Where their join shuffles the lines, these don't carry product texts yet.
    lines = lookup_join(
        sales, customers, F.col("sls_cust_id"), F.col("_customer_id"),
        "inner" if with_customers else "left", max_broadcast_rows,
    )
    products = star.dim_products.select(F.col("product_number").alias("_product_number"), *product_columns)
    lines = lookup_join(
        lines, products, match_key("sls_prd_key"), match_key("_product_number"), "inner", max_broadcast_rows
    )
    return lines.select(*fact_columns, *customer_columns, *product_columns)


def _repeated(customers: DataFrame, key: str) -> DataFrame:
    """Only the customer ids on several dimension rows, as often as they occur.

    These repeat their sales in the fact.  A left join leaves the lines of all others as
    they are, so reports that show no customer need no larger lookup.
    """
    several = customers.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("_times")).where(F.col(key).isNotNull() & (F.col("_times") > 1))
    return several.select(key, F.explode(F.array_repeat(F.lit(True), F.col("_times"))).alias("_row")).select(key)


def sales_star_lines(star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each fact line with the customer and product attributes the reports use."""
    lines = star_lines(
        star,
        ["customer_number", "country", "gender"],
        ["product_number", "product_name", "category", "product_line"],
        ["order_number", "order_date", "sales_amount", "quantity", "price"],
        max_broadcast_rows=max_broadcast_rows,
    )
    return lines.select(
        "order_number", "order_date", "customer_number", "country", "gender", "product_number",
        "product_name", "category", "product_line", "sales_amount", "quantity", "price",
    )


def _customer_lookup(star: Star, customer_columns: Sequence[str]) -> tuple[DataFrame, str, str]:
    """The customer side of the report joins, the line column it joins on and its own key column."""
    if star.sales is not None:
        lookup = star.dim_customers.select(F.col("customer_id").alias("_customer_id"), *customer_columns)
        return lookup, "sls_cust_id", "_customer_id"
    lookup = star.dim_customers.select(F.col("customer_key").alias("_customer_key"), *customer_columns)
    return lookup, "customer_key", "_customer_key"


def _product_lines(star: Star, product_columns: Sequence[str], measures: Sequence[str], customer_column: str,
                   max_broadcast_rows: int) -> DataFrame:
    """Lines with a known product, with product labels, measures and the customer join column."""
    if star.sales is not None:
        sales = star.sales.select(*[F.col(SALES_COLUMN_OF_FACT[m]).alias(m) for m in measures],
                                  "sls_prd_key", "sls_cust_id")
        products = star.dim_products.select(F.col("product_number").alias("_product_number"), *product_columns)
        lines = lookup_join(
            sales, products, match_key("sls_prd_key"), match_key("_product_number"), "inner", max_broadcast_rows
        )
    else:
        fact = star.fact_sales.where(F.col("product_key").isNotNull())
        products = star.dim_products.select(F.col("product_key").alias("_product_key"), *product_columns)
        lines = lookup_join(fact, products, F.col("product_key"), F.col("_product_key"), "inner", max_broadcast_rows)
    return lines.select(customer_column, *product_columns, *measures)


def _customer_kinds(star: Star, labels: Sequence[str], max_broadcast_rows: int) -> tuple[DataFrame, DataFrame] | None:
    """The labels of all customers as lists of small numbers, and what each number stands for.

    Surrogate keys run from 1 without gaps, so a customer's place in the lists follows from
    the key.  None if the star has no such keys, or too many customers or labels.
    """
    if star.sales is not None:
        return None
    customers = star.dim_customers.select("customer_key", *labels)
    count, first, last = customers.agg(F.count(F.lit(1)), F.min("customer_key"), F.max("customer_key")).first()
    if (first, last) != (1, count) or count > CUSTOMERS_PER_LOOKUP_ROW * max_broadcast_rows:
        return None
    different = customers.select(*labels).distinct()
    rows = different.limit(MAX_CUSTOMER_LABELS + 1).collect()
    if len(rows) > MAX_CUSTOMER_LABELS:
        return None
    schema = StructType([StructField("_kind", ShortType()), *different.schema])
    kinds = customers.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
    same = [customers[label].eqNullSafe(kinds[label]) for label in labels]
    place = F.col("customer_key") - 1
    numbered = customers.join(F.broadcast(kinds), same).select(F.shiftright(place, BLOCK_BITS).alias("_block"), place.alias("_place"), "_kind")
    in_order = F.array_sort(F.collect_list(F.struct("_place", "_kind")))
    return numbered.groupBy("_block").agg(F.transform(in_order, lambda c: c["_kind"]).alias("_kinds")), kinds


def label_totals(
    star: Star,
    customer_labels: Sequence[str],
    product_labels: Sequence[str],
    measures: Mapping[str, str],
    with_customers: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """BIGINT sums of fact ``measures`` (output name -> fact column) per group of labels.

    With ``with_customers`` only lines with a known product and customer count;
    otherwise lines with a known product count, each as often as its customer
    id appears in the customer dimension.  When the customer dimension fits a
    broadcast, lines are joined and summed in one pass.  When it does not, but
    has surrogate keys and few different labels, lines find these in a compact list
    (see :func:`_customer_kinds`) and no line is shuffled.  Otherwise the
    lines are first summed per customer and product label, a hash aggregation
    that runs partially before its shuffle, and only those partial sums meet
    the customer dimension: the shuffle join moves one row per customer and
    label instead of one per order line.  Sums distribute over the join, so
    both ways give the same totals.
    """
    labels = [*customer_labels, *product_labels]
    customers, line_key, lookup_key = _customer_lookup(star, customer_labels)
    if not (with_customers or customer_labels):
        customers = _repeated(customers, lookup_key)
    if fits_broadcast(customers, max_broadcast_rows):
        lines = star_lines(star, customer_labels, product_labels, list(measures.values()),
                           with_customers=with_customers, max_broadcast_rows=max_broadcast_rows)
        return collated_sums(lines, labels, measures)
    fact_columns = sorted(set(measures.values()))
    lines = _product_lines(star, product_labels, fact_columns, line_key, max_broadcast_rows)
    if with_customers:
        lines = lines.where(F.col(line_key).isNotNull())
    coded = _customer_kinds(star, customer_labels, max_broadcast_rows) if with_customers and customer_labels else None
    if coded is not None:
        blocks, kinds = coded
        place = F.col(line_key) - 1
        found = lines.join(F.broadcast(blocks), F.shiftright(place, BLOCK_BITS) == F.col("_block"))
        kind = F.get("_kinds", place.bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")).alias("_kind")
        sums = found.groupBy(kind, *product_labels).agg(*[F.sum(c).cast("long").alias(c) for c in fact_columns])
        return collated_sums(sums.join(F.broadcast(kinds), "_kind"), labels, measures)
    partial = lines.groupBy(line_key, *product_labels).agg(
        *[F.sum(c).cast("long").alias(c) for c in fact_columns]
    )
    joined = lookup_join(
        partial, customers, F.col(line_key), F.col(lookup_key), "inner" if with_customers else "left",
        max_broadcast_rows,
    )
    return collated_sums(joined, labels, measures)


def sales_by(
    star: Star, customer_label: str, product_label: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Total sales per (customer label, product label), largest first."""
    totals = label_totals(star, [customer_label], [product_label], {"total_sales": "sales_amount"},
                          max_broadcast_rows=max_broadcast_rows)
    return largest_first(totals, "total_sales", [customer_label, product_label])


def sales_by_country_category(star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Total sales by customer country and product category, largest first."""
    return sales_by(star, "country", "category", max_broadcast_rows)


def sales_by_gender_product_line(star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Total sales by customer gender and product line, largest first."""
    return sales_by(star, "gender", "product_line", max_broadcast_rows)


def top_products(star: Star, k: int = 10, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The ``k`` best-selling product names with total sales and quantity.

    Products sharing a name merge; sales to unknown customers count.
    """
    totals = label_totals(
        star, [], ["product_name"], {"total_sales": "sales_amount", "total_quantity_sold": "quantity"},
        with_customers=False, max_broadcast_rows=max_broadcast_rows,
    )
    return top_k(totals, "total_sales", ["product_name"], k)


def report_totals_reconcile(star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows and sales of the fact that each report join covers, as one row, from the star's sales.

    ``star_sales_total`` equals the grand total of both two-label reports.

    Lines are summed per customer id first, so that what meets the customer
    dimension is one narrow row per id, not every fact row.
    """
    products = star.dim_products.select(F.col("product_number").alias("_product_number"), F.lit(True).alias("_sold"))
    sales = star.sales.select("sls_prd_key", "sls_cust_id", F.col("sls_sales").cast("long").alias("_amount"))
    lines = lookup_join(sales, products, match_key("sls_prd_key"), match_key("_product_number"), "left", max_broadcast_rows)
    per_customer = lines.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("_sold").alias("_product_rows"),
        F.sum("_amount").alias("_total"),
        F.sum(F.when(F.col("_sold"), F.col("_amount"))).alias("_product_total"),
    )
    customers = star.dim_customers.select(F.col("customer_id").alias("_customer_id"), F.lit(True).alias("_known"))
    joined = lookup_join(per_customer, customers, F.col("sls_cust_id"), F.col("_customer_id"), "left", max_broadcast_rows)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return joined.agg(
        count(F.col("_rows")).alias("fact_rows"),
        count(F.when(F.col("_known"), F.col("_product_rows"))).alias("star_rows"),
        count(F.col("_product_rows")).alias("product_rows"),
        F.sum("_total").alias("fact_sales_total"),
        F.sum(F.when(F.col("_known"), F.col("_product_total"))).alias("star_sales_total"),
        F.sum("_product_total").alias("product_sales_total"),
    )


def sales_by_order_month(star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Total sales and quantity per order month and product category; lines without a date form a NULL month.

    A category shows the same label in every month: the smallest one it has.
    """
    measures = ["sales_amount", "quantity"]
    lines = star_lines(star, [], ["category"], ["order_date", *measures], with_customers=False, max_broadcast_rows=max_broadcast_rows)
    month = F.trunc("order_date", "month").alias("order_month")
    sums = lines.groupBy(month, "category").agg(*(F.sum(m).alias(m) for m in measures))
    # One row per month and label by now.
    shown = sums.withColumn("_group", match_key("category")).withColumn("_label", F.min("category").over(Window.partitionBy("_group")))
    return shown.groupBy("order_month", F.col("_label").alias("category")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"), F.sum("quantity").cast("long").alias("total_quantity")
    )


def customer_lifetime_sales(star: Star) -> DataFrame:
    """Each customer's first and last order date, number of different orders and total sales."""
    return star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct(match_key("order_number")).alias("orders"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
    )


def margin_by_product_line(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per order year and product line, from silver sales and silver products.

    A line takes the product version with the latest start on or before its order
    date; versions of one product that start together yield to the highest id,
    then cost, then line.  Lines without a date or such a version drop out.

    Lines are summed per product and day first, so a best-seller meets its
    versions as one row per day, not as one per line.
    """
    started = products.where(F.col("prd_start_dt").isNotNull()).groupBy(
        match_key("prd_key").alias("_version_of"), F.col("prd_start_dt").alias("_from")
    ).agg(F.max(F.struct("prd_id", "prd_cost", "prd_line")).alias("_version"))
    by_start = Window.partitionBy("_version_of").orderBy("_from")
    versions = started.withColumn("_until", F.lead("_from").over(by_start))
    days = sales.where(F.col("sls_order_dt").isNotNull()).groupBy(
        match_key("sls_prd_key").alias("_product"), F.col("sls_order_dt").alias("_day")
    ).agg(F.sum("sls_sales").alias("_sales"), F.sum("sls_quantity").alias("_quantity"))
    valid = (F.col("_day") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("_day") < F.col("_until")))
    lines = days.join(versions, (F.col("_product") == F.col("_version_of")) & valid)
    return lines.groupBy(F.year("_day").alias("order_year"), F.col("_version.prd_line").alias("product_line")).agg(
        F.sum("_sales").alias("total_sales"),
        F.sum(F.col("_quantity") * F.col("_version.prd_cost")).alias("total_cost"),
    ).withColumn("margin", F.col("total_sales") - F.col("total_cost"))


def customer_retention(sales: DataFrame, raw_customers: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """How many of each month's new customers order in that and later months, and for how much.

    A customer belongs to the month of their first order.  Lines without an order
    date or of unknown customers drop out.  Lines are summed per customer and month
    first, so a customer with very many lines is a few rows from there on.
    """
    customers = raw_customers.select(F.col("cst_id").alias("sls_cust_id")).distinct()
    dated = sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
    dated = dated.select("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"), "sls_sales")
    # As many tasks as the lines need: what one of them holds doesn't grow with the table.
    tasks = -(-sales.count() // lines_per_task) or 1
    months = dated.repartition(tasks, "sls_cust_id", "month").groupBy("sls_cust_id", "month").agg(F.sum("sls_sales").alias("sales"))
    months = months.repartition(tasks, "sls_cust_id").join(customers, "sls_cust_id", "left_semi")
    begun = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    later = F.expr("(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)").cast("int")
    return begun.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast("long").alias("total_sales")
    )


def products_bought_together(raw_sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that share most orders with it, ties by product number.

    An order counts once, however many lines it has of a product.  Lines without an
    order number or of products not in silver ``products`` drop out.
    """
    known = products.select(match_key("prd_key").alias("product_number")).distinct()
    held = raw_sales.select(match_key("sls_ord_num").alias("_order"), match_key("sls_prd_key").alias("product_number"))
    held = held.where("_order IS NOT NULL").join(known, "product_number", "left_semi").distinct()
    other = held.withColumnRenamed("product_number", "companion_number")
    pairs = held.join(other, "_order").where("product_number <> companion_number")
    together = pairs.groupBy("product_number", "companion_number").agg(F.count(F.lit(1)).alias("orders_together"))
    order = Window.partitionBy("product_number").orderBy(F.desc("orders_together"), "companion_number")
    best = together.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    totals = held.groupBy("product_number").agg(F.count(F.lit(1)).alias("product_orders"))
    return best.join(totals, "product_number").select(
        "product_number", "place", "companion_number", "orders_together", "product_orders"
    )
