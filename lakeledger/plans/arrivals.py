"""Order lines that a stream adds to a built warehouse, shown beside the rows of the build.

They are kept in a table of their own, which only grows.  ``silver.crm_sales_details``
is then a view of the built lines and these.  ``gold.fact_sales`` is a view of the built fact
and of those lines that came after the build, with keys looked up as they are read.
So the next build, which takes all lines in, can number its dimensions anew at any
moment without losing or doubling one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans.silver import clean_sales
from lakeledger.session import RunClock
from lakeledger.sources.catalog import (
    build_query,
    create_layers,
    folder_exists,
    is_view,
    point_table,
    register_load,
    show_as_view,
    table_location,
)
from lakeledger.sources.extracts import typed_rows
from lakeledger.sources.loads import LOAD_LOG_SCHEMA, LOAD_LOG_SQL, load_log, load_log_path, write_load
from lakeledger.sources.schemas import RAW_SCHEMAS, SOURCE_FILES

SALES = "silver.crm_sales_details"
SALES_FILE = SOURCE_FILES["crm_sales_details"]
COLUMNS = (*RAW_SCHEMAS["crm_sales_details"].fieldNames(), "dwh_create_date")
ARRIVED_SCHEMA = (
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_ship_dt DATE, sls_due_dt DATE, "
    "sls_sales INT, sls_quantity INT, sls_price INT, dwh_create_date TIMESTAMP_NTZ, batch_id BIGINT"
)
# Fact rows of the lines that are in no build yet.
LATE_FACTS_SQL = """
SELECT a.sls_ord_num, p.product_key, c.customer_key, a.sls_order_dt, a.sls_ship_dt, a.sls_due_dt, a.sls_sales, a.sls_quantity, a.sls_price
FROM silver.arrived_sales AS a
LEFT ANTI JOIN gold.current_star AS s ON s.batch_id = a.batch_id
LEFT JOIN gold.dim_products AS p ON upper(rtrim(a.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN gold.dim_customers AS c ON a.sls_cust_id = c.customer_id
"""


def loads_root(root: str) -> str:
    """Where the loads of a warehouse's stream lie, apart from its other deliveries."""
    return f"{root.rstrip('/')}/arrived"


def _rows_path(root: str) -> str:
    return f"{loads_root(root)}/silver/crm_sales_details"


def arrived_sales(spark: SparkSession, root: str) -> DataFrame | None:
    """Cleaned lines that a stream has added to the warehouse at ``root``, with their ``batch_id``; None if no stream ever ran."""
    if not folder_exists(spark, _rows_path(root)):
        return None
    counting = load_log(spark, loads_root(root)).where((F.col("status") == "loaded") & (F.col("file_name") == SALES_FILE))
    rows = spark.read.schema(f"{ARRIVED_SCHEMA}, load_id STRING").parquet(_rows_path(root))
    return rows.join(counting.select("load_id", "batch_id"), ["load_id", "batch_id"], "left_semi").select(*COLUMNS, "batch_id")


def add_arrivals(spark: SparkSession, root: str, clock: RunClock) -> Callable[[DataFrame], None]:
    """Writes the cleaned order lines of a load; they count once the load is logged.

    A date of eight digits that is no calendar date becomes NULL.
    """

    def write(checked: DataFrame) -> None:
        cleaned = clean_sales(typed_rows(checked, "crm_sales_details"), clock, strict=False, also=("batch_id",))
        write_load(cleaned, _rows_path(root), clock.build_id)
        register_arrivals(spark, root, clock.build_id)

    return write


def register_arrivals(spark: SparkSession, root: str, load_id: str | None = None) -> None:
    """Make ``silver.arrived_sales`` show all lines that arrived at ``root``, and those of a load that is about to be logged."""
    create_layers(spark)
    register_load(spark, "silver.arrived_sales_loads", _rows_path(root), ARRIVED_SCHEMA, load_id)
    register_load(spark, "silver.arrived_sales_log", load_log_path(loads_root(root)), LOAD_LOG_SCHEMA, load_id)
    show_as_view(
        spark, "silver.arrived_sales",
        f"SELECT {', '.join(COLUMNS)}, a.batch_id FROM silver.arrived_sales_loads AS a "
        f"LEFT SEMI JOIN ({LOAD_LOG_SQL.format(entries='silver.arrived_sales_log')}) AS l "
        f"ON l.load_id = a.load_id AND l.batch_id = a.batch_id AND l.file_name = '{SALES_FILE}' AND l.status = 'loaded'",
    )


def show_arrivals(spark: SparkSession) -> None:
    """Make the published silver sales and fact show arriving lines beside the build.

    Changes merged into the sales (see :mod:`lakeledger.plans.sales_changes`) lie in other tables:
    such a warehouse has to be built anew first.
    """
    built = f"{SALES}_built"
    if is_view(spark, SALES) and not spark.catalog.tableExists(built):
        raise ValueError(f"{SALES} has changes merged into it: build the warehouse anew before a stream adds to it")
    if not is_view(spark, SALES):
        point_table(spark, built, table_location(spark, SALES))
        both = " UNION ALL ".join(f"SELECT {', '.join(COLUMNS)} FROM {name}" for name in (built, "silver.arrived_sales"))
        show_as_view(spark, SALES, both)
    query = build_query(spark, "gold", "fact_sales", "current_star")
    spark.sql(f"CREATE OR REPLACE VIEW gold.fact_sales AS {query} UNION ALL {LATE_FACTS_SQL}")
