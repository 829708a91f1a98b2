"""Structured Streaming jobs over arriving order lines.

Order lines are cleaned one row at a time, so the silver and fact streams are
plain projections and stream-static lookups written through Spark's file sink,
which commits each micro-batch exactly once and resumes from its checkpoint
after a stop.  Running totals keep one state row per report group in the
state store and republish the whole (small) totals table after every
micro-batch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.functions.text import match_key
from lakeledger.operators.grouping import collated_sums
from lakeledger.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from lakeledger.plans.gold import FACT_COLUMNS, Star
from lakeledger.plans.silver import clean_sales_columns
from lakeledger.session import RunClock
from lakeledger.sources.catalog import build_path, read_if_exists, write_build
from lakeledger.sources.schemas import RAW_SCHEMAS


# What Spark reports where another run of the same stream has taken the same step first.
TAKEN = ("CONCURRENT_STREAM_LOG_UPDATE", "Race while writing batch", "SparkConcurrentModificationException")


def run_to_end(start: Callable[[], StreamingQuery], tries: int = 10) -> None:
    """Process all the input there is, also while another run of the same stream does.

    Spark lets only one of them commit a micro-batch and stops the other, which
    starts again here from what is committed.
    """
    for left in reversed(range(tries)):
        try:
            start().awaitTermination()
            return
        except (StreamingQueryException, Py4JJavaError) as err:
            if not left or not any(sign in str(err) for sign in TAKEN):
                raise
            time.sleep(1)


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path``, so that a single file can feed a stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a raw table as they land under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def clean_sales_stream(raw_sales: DataFrame) -> DataFrame:
    """Silver sales rows of a stream; the load stamp is the processing time of the micro-batch."""
    return raw_sales.select(*clean_sales_columns(), F.localtimestamp().alias("dwh_create_date"))


def fixed_dimensions(spark: SparkSession, folder: str, build: Callable[[], Star]) -> Star:
    """The dimensions that a fact stream looks its keys up in, kept in ``folder``.

    They are built and written when the stream first runs.  Restarts read them
    again, so that all its facts carry keys of the same dimensions.  A one-row
    table written last names them: a first run that stops before has no effect.
    """
    def named() -> str | None:
        return read_if_exists(spark, f"{folder}/current", "build_id STRING").agg(F.min("build_id")).first()[0]

    build_id = named()
    if build_id is None:
        star, build_id = build(), RunClock.now().build_id
        for name in ("dim_customers", "dim_products"):
            write_build(getattr(star, name), build_path(folder, "gold", name, build_id))
        spark.range(1).select(F.lit(build_id).alias("build_id")).write.mode("append").parquet(f"{folder}/current")
        build_id = named()
    customers, products = (
        spark.read.parquet(build_path(folder, "gold", name, build_id)) for name in ("dim_customers", "dim_products")
    )
    return Star(dim_customers=customers, dim_products=products, fact_sales=None)


def fact_stream(
    raw_sales: DataFrame, star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Fact rows of a stream: cleaned lines looked up in fixed dimensions, orphans kept."""
    sales = raw_sales.select(*clean_sales_columns())
    prod = star.dim_products.select(F.col("product_number").alias("_product_number"), "product_key")
    cust = star.dim_customers.select(F.col("customer_id").alias("_customer_id"), "customer_key")
    joined = lookup_join(
        sales, prod, match_key("sls_prd_key"), match_key("_product_number"), "left", max_broadcast_rows
    )
    joined = lookup_join(joined, cust, F.col("sls_cust_id"), F.col("_customer_id"), "left", max_broadcast_rows)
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
    ).select(*FACT_COLUMNS)


def country_category_totals_stream(
    raw_sales: DataFrame, star: Star, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Running sales totals per exact (country, category) of a stream.

    Lines lacking a product or a customer are left out, as in the batch report.
    Variants of a label merge when the totals are published (see :func:`publish_totals`):
    here they would need their smallest member, for which Spark sorts all lines of a task in memory.
    """
    sales = raw_sales.select(*clean_sales_columns())
    prod = star.dim_products.select(F.col("product_number").alias("_product_number"), "category")
    cust = star.dim_customers.select(F.col("customer_id").alias("_customer_id"), "country")
    lines = lookup_join(
        sales, prod, match_key("sls_prd_key"), match_key("_product_number"), "inner", max_broadcast_rows
    )
    lines = lookup_join(lines, cust, F.col("sls_cust_id"), F.col("_customer_id"), "inner", max_broadcast_rows)
    return lines.groupBy("country", "category").agg(F.sum("sls_sales").cast("long").alias("total_sales"))


def append_to_files(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every micro-batch to the Parquet folder ``target``, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def publish_totals(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals in the state store and write them to a new ``target/v<batch>-...`` after every micro-batch.

    Labels group as the source compares them.  Readers take the newest version; a replayed micro-batch writes another
    version with the same totals.
    """

    def write_version(totals: DataFrame, batch_id: int) -> None:
        merged = collated_sums(totals, ["country", "category"], {"total_sales": "total_sales"})
        merged.write.parquet(f"{target}/v{batch_id:012d}-{uuid.uuid4().hex}")

    writer = stream.writeStream.outputMode("complete").foreachBatch(write_version)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, target: str) -> DataFrame:
    """The most recently published totals under ``target``.

    Versions are named by zero-padded micro-batch id, so the newest is the
    largest name; finding it reads only file paths.
    """
    paths = spark.read.parquet(f"{target}/v*").select(F.col("_metadata.file_path").alias("_file"))
    newest = paths.agg(F.max(F.regexp_extract("_file", r"/(v\d+-\w+)/", 1)).alias("v")).first()["v"]
    if not newest:
        return spark.createDataFrame([], "country STRING, category STRING, total_sales BIGINT")
    return spark.read.parquet(f"{target}/{newest}")
