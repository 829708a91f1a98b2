"""End-to-end warehouse runs: load deliveries, refresh silver, rebuild and publish gold.

Runs read their input, write every table of the run as a new build and
publish the builds together.  The dimensions are written before the fact and
the fact is built from the written dimensions, so the surrogate keys in the
fact are exactly those readers find in the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.operators.joins import DEFAULT_BROADCAST_ROWS
from lakeledger.plans import reports
from lakeledger.plans.arrivals import LATE_FACTS_SQL, arrived_sales, register_arrivals, show_arrivals
from lakeledger.plans.gold import Star, dim_customers, dim_products, fact_sales
from lakeledger.plans.silver import SilverTables
from lakeledger.session import RunClock, new_staging_path
from lakeledger.sources.catalog import (
    build_path,
    create_layers,
    publish_together,
    read_if_exists,
    row_counts,
    write_and_publish,
    write_build,
)
from lakeledger.sources.delivery_files import read_delivery_files
from lakeledger.sources.extracts import FILE_ATTEMPT, checked_lines, load_counts, typed_rows
from lakeledger.sources.loads import (
    BY_DELIVERY_FILE,
    LOAD_LOG_SCHEMA,
    delivered_rows,
    delivery_table_path,
    load_log,
    load_log_path,
    rejects_path,
    show_load,
    write_load,
)
from lakeledger.sources.raw import RawTables
from lakeledger.sources.schemas import RAW_SCHEMAS, SOURCE_FILES

# A file with more rejected lines than this fails and loads nothing.
DEFAULT_MAX_REJECTS = 10

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


class ExtractLoadError(RuntimeError):
    """Raised after a load in which some files had too many bad lines to be loaded."""


def build_silver(spark: SparkSession, raw: RawTables, root: str, clock: RunClock) -> DataFrame:
    """Refresh the six silver tables with one load time; rows written per table."""
    written = write_and_publish(spark, "silver", SilverTables.clean(raw, clock).as_dict(), root, clock.build_id)
    return row_counts(spark, written)


def build_star(
    spark: SparkSession,
    silver: SilverTables,
    root: str,
    clock: RunClock,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> Star:
    """Write both dimensions, then the fact from the written dimensions, then publish all three.

    The fact also holds the order lines that a stream added to the warehouse (see :mod:`lakeledger.plans.arrivals`).
    """
    paths = {name: build_path(root, "gold", name, clock.build_id) for name in GOLD_TABLES}
    customers = write_build(
        dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101, max_broadcast_rows),
        paths["dim_customers"],
    )
    products = write_build(
        dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2, max_broadcast_rows), paths["dim_products"]
    )
    sales, arrived, taken, late = silver.crm_sales_details, arrived_sales(spark, root), None, {}
    if arrived is not None:
        # Lines that arrive from here on are not in this build; readers see them beside it.
        batches = new_staging_path(spark, "arrived-batches")
        taken = write_build(arrived.select("batch_id").distinct(), batches)
        sales = sales.unionByName(arrived.join(taken, "batch_id", "left_semi").drop("batch_id"))
        register_arrivals(spark, root)
        late = {"fact_sales": LATE_FACTS_SQL}
    fact = write_build(fact_sales(sales, products, customers, max_broadcast_rows), paths["fact_sales"])
    publish_together(spark, "gold", paths, clock.build_id, "current_star", taken, late)
    if arrived is not None:
        show_arrivals(spark)
    return Star(dim_customers=customers, dim_products=products, fact_sales=fact)


def build_warehouse(
    spark: SparkSession,
    raw: RawTables,
    root: str,
    clock: RunClock,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rebuild silver and gold from the raw tables and publish the star; rows written per table."""
    silver, star = build_silver_and_star(spark, raw, root, clock, max_broadcast_rows)
    return row_counts(spark, {**silver.as_dict(), **star.as_dict()})


def build_silver_and_star(
    spark: SparkSession, raw: RawTables, root: str, clock: RunClock, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    strict_dates: bool = True,
) -> tuple[SilverTables, Star]:
    """Write and publish the silver tables, then the star built from them."""
    create_layers(spark)
    cleaned = SilverTables.clean(raw, clock, strict_dates).as_dict()
    silver = SilverTables(**write_and_publish(spark, "silver", cleaned, root, clock.build_id))
    return silver, build_star(spark, silver, root, clock, max_broadcast_rows)


def load_bronze(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    clock: RunClock,
    max_rejects: int = DEFAULT_MAX_REJECTS,
    fail_on_rejected_file: bool = True,
    retry_failed: bool = False,
    also_load: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Load every delivery not loaded before into the six raw tables; counts per delivery and file.

    Accepted lines go to the raw table of their file, rejected lines to the
    quarantine with their reason.  A file with more than ``max_rejects``
    rejected lines loads none of its rows and is logged as failed; the run
    then raises :class:`ExtractLoadError` after loading everything else.
    With ``retry_failed``, files that failed before are loaded again, as when
    they were corrected.

    Every load writes to folders of its own and logs its files last, and readers
    take each file from one logged load.  A load that stops half way is never
    seen, and loads that overlap neither double a line nor disturb each other.

    ``lines`` may carry an ``attempt`` number per file, as files that land again
    have.  The first attempt within the limit is loaded and later ones are ignored.

    ``also_load`` gets the checked lines of all files that are loaded, and can write
    further tables from them that count with this load, as the log is written after it.
    """
    create_layers(spark)
    if "attempt" not in lines.columns:
        lines = lines.withColumn("attempt", F.lit(1))
    logged = read_if_exists(spark, load_log_path(root), LOAD_LOG_SCHEMA)
    new_lines = lines.join(logged.where("status = 'loaded'"), list(BY_DELIVERY_FILE), "left_anti")
    if not retry_failed:
        new_lines = new_lines.join(logged.where("status = 'failed'"), list(FILE_ATTEMPT), "left_anti")

    # Checked lines feed seven writes and their counts two joins; pin both once.
    staged = new_staging_path(spark, "checked-lines")
    checked_lines(new_lines).write.parquet(staged)
    checked = spark.read.parquet(staged)
    status = F.when(F.col("rows_rejected") > max_rejects, "failed").otherwise("loaded")
    staged_counts = new_staging_path(spark, "load-counts")
    attempts = load_counts(checked, new_lines).withColumn("status", status)
    first_good = F.min(F.when(F.col("status") == "loaded", F.col("attempt"))).over(Window.partitionBy(*BY_DELIVERY_FILE))
    attempts = attempts.withColumn("_first_good", first_good).where("_first_good IS NULL OR attempt <= _first_good")
    attempts.drop("_first_good").write.parquet(staged_counts)
    log_rows = spark.read.parquet(staged_counts)
    good = checked.join(log_rows.where("status = 'loaded'"), list(FILE_ATTEMPT), "left_semi")

    for table in SOURCE_FILES:
        rows = typed_rows(good, table).select(*RAW_SCHEMAS[table].fieldNames(), "line_no", "batch_id")
        write_load(rows, delivery_table_path(root, table), clock.build_id)
    taken = checked.join(log_rows, list(FILE_ATTEMPT), "left_semi")
    rejected = taken.where(F.col("reason").isNotNull()).select(
        "attempt", "line_no", "line", "reason", F.lit(clock.load_ts).alias("quarantined_at"), "batch_id", "file_name"
    )
    write_load(rejected, rejects_path(root), clock.build_id)
    entries = log_rows.select("batch_id", "file_name", "attempt", "rows_loaded", "rows_rejected", "status")
    if also_load is not None:
        also_load(good)
    show_load(spark, root, clock.build_id)
    write_load(entries.coalesce(1), load_log_path(root), clock.build_id)
    spark.sql("REFRESH TABLE bronze.load_log_entries")

    present = lines.select("batch_id", "file_name").distinct()
    result = load_log(spark, root).join(present, ["batch_id", "file_name"], "left_semi")
    failed = result.where(F.col("status") == "failed")
    if fail_on_rejected_file and (total := failed.count()):
        names = [f"{r.batch_id}:{r.file_name}" for r in failed.orderBy("batch_id", "file_name").limit(20).collect()]
        raise ExtractLoadError(
            f"{total} files over {max_rejects} rejected lines, not loaded; bronze.load_log lists all, these are the first: {names}"
        )
    return result.select("batch_id", "file_name", "rows_loaded", "rows_rejected")


def raw_with_deliveries(spark: SparkSession, raw: RawTables, root: str) -> RawTables:
    """The raw tables extended with every row loaded from deliveries; categories are replaced by the newest list."""
    frames = {}
    for table, df in raw.as_dict().items():
        delivered = delivered_rows(spark, root, table).select(*RAW_SCHEMAS[table].fieldNames())
        frames[table] = df.unionByName(delivered)
    frames["erp_px_cat_g1v2"] = newest_categories(spark, root, raw.erp_px_cat_g1v2)
    return RawTables(**frames)


def newest_categories(spark: SparkSession, root: str, otherwise: DataFrame) -> DataFrame:
    """Rows of the newest category file with any, as each is the complete list; ``otherwise`` if none was loaded."""
    delivered = delivered_rows(spark, root, "erp_px_cat_g1v2")
    newest = delivered.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return otherwise
    return delivered.where(F.col("batch_id") == newest).select(*RAW_SCHEMAS["erp_px_cat_g1v2"].fieldNames())


def warehouse_from_deliveries(
    spark: SparkSession,
    raw: RawTables,
    lines: DataFrame,
    root: str,
    clock: RunClock,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    strict_dates: bool = False,
) -> DataFrame:
    """Load new deliveries, rebuild silver and gold from all raw rows, then write the three reports.

    Deliveries may carry well-formed lines whose 8-digit integer dates are no
    calendar date (``20230230``); by default such dates become NULL in silver
    sales instead of failing the rebuild (``strict_dates=True`` fails it).
    A file with too many rejected lines loads nothing and holds up no other.
    Returns rows written per table, reports included.
    """
    load_bronze(spark, lines, root, clock, fail_on_rejected_file=False)
    full_raw = raw_with_deliveries(spark, raw, root)
    silver, star = build_silver_and_star(spark, full_raw, root, clock, max_broadcast_rows, strict_dates)
    report_frames = {
        "sales_by_country_category": reports.sales_by_country_category(star, max_broadcast_rows),
        "sales_by_gender_product_line": reports.sales_by_gender_product_line(star, max_broadcast_rows),
        "top_products": reports.top_products(star, max_broadcast_rows=max_broadcast_rows),
    }
    written_reports = write_and_publish(spark, "gold", report_frames, root, clock.build_id)
    return row_counts(spark, {**silver.as_dict(), **star.as_dict(), **written_reports})


def load_landing_files(
    spark: SparkSession, landing_root: str, root: str, clock: RunClock, max_rejects: int = DEFAULT_MAX_REJECTS
) -> DataFrame:
    """Load the files that landed as ``landing_root/batch_id=<n>/attempt=<n>/<system>/<FILE>.csv``.

    A corrected file lands as the next attempt, before or after the load that
    logged the failure.  One row per delivery and file: the attempt loaded (NULL
    if all failed), the failed ones before it, and the lines loaded and rejected.
    """
    lines = read_delivery_files(spark, landing_root, attempts=True)
    load_bronze(spark, lines, root, clock, max_rejects, fail_on_rejected_file=False)
    loaded = F.col("status") == "loaded"
    return load_log(spark, root).select(
        "batch_id",
        "file_name",
        F.when(loaded, F.col("attempt")).alias("loaded_attempt"),
        "failed_attempts",
        F.when(loaded, F.col("rows_loaded")).otherwise(0).alias("rows_loaded"),
        "rows_rejected",
    )


def load_delivery_files(
    spark: SparkSession,
    landing_root: str,
    root: str,
    clock: RunClock,
    max_rejects: int = DEFAULT_MAX_REJECTS,
) -> DataFrame:
    """Load the CSV files under ``landing_root/batch_id=<n>/<system>/<FILE>.csv`` into the raw tables."""
    return load_bronze(spark, read_delivery_files(spark, landing_root), root, clock, max_rejects)
