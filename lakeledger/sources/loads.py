"""Rows loaded from deliveries: one folder for each load and table, and a log that says which loads count.

A load writes its rows first and logs its files last.  Readers take each file from one
logged load, so a load that stops half way is never seen, and loads that overlap
neither double a line nor disturb each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.sources.catalog import read_if_exists, register_load, show_as_view
from lakeledger.sources.schemas import RAW_SCHEMAS, SOURCE_FILES


def delivery_table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/bronze/loads/{table}"


def load_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/bronze/loads/load_log"


def rejects_path(root: str) -> str:
    return f"{root.rstrip('/')}/bronze/loads/extract_rejects"


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write a load's rows to a folder of its own, which no other load ever changes."""
    # Registering a partition may have made its folder already.
    df.write.mode("append").parquet(f"{path}/load_id={load_id}")


LOAD_LOG_SCHEMA = "batch_id BIGINT, file_name STRING, attempt INT, rows_loaded BIGINT, rows_rejected BIGINT, status STRING"
REJECTS_SCHEMA = (
    "batch_id BIGINT, file_name STRING, attempt INT, line_no BIGINT, line STRING, reason STRING, quarantined_at TIMESTAMP"
)
BY_DELIVERY_FILE = ("batch_id", "file_name")

# Loads that overlap may both have loaded a file: the earlier one counts.  A load that succeeded
# counts before any that failed, and of failed attempts the last counts.
LOAD_LOG_SQL = """
SELECT batch_id, file_name, entry.*, failed_attempts FROM (
    SELECT batch_id, file_name,
           min_by(struct(attempt, rows_loaded, rows_rejected, status, load_id),
                  struct(status <> 'loaded', if(status <> 'loaded', -attempt, NULL), load_id)) AS entry,
           count(DISTINCT if(status <> 'loaded', attempt, NULL)) AS failed_attempts
    FROM {entries} GROUP BY batch_id, file_name)
"""


def delivered_columns_ddl(table: str) -> str:
    """Columns of a raw table loaded from deliveries: its own, the line number and the delivery."""
    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[table].fields)
    return f"{own}, line_no BIGINT, batch_id BIGINT"


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """Every file of every delivery, with the load that counts for it, its attempt, counts and status.

    ``failed_attempts`` are those before the loaded one, or all.
    """
    return spark.sql(LOAD_LOG_SQL, entries=read_if_exists(spark, load_log_path(root), f"{LOAD_LOG_SCHEMA}, load_id STRING"))


def delivered_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows loaded from deliveries into the raw table ``table``."""
    rows = read_if_exists(spark, delivery_table_path(root, table), f"{delivered_columns_ddl(table)}, load_id STRING")
    counting = load_log(spark, root).where((F.col("status") == "loaded") & (F.col("file_name") == SOURCE_FILES[table]))
    return rows.join(counting.select("load_id", "batch_id"), ["load_id", "batch_id"], "left_semi").drop("load_id")


def show_load(spark: SparkSession, root: str, load_id: str) -> None:
    """Add a load to the catalog: one partition in each table, however many loads and files there were before.

    The raw tables are views of all loads that keep to what the log counts.
    """
    register_load(spark, "bronze.load_log_entries", load_log_path(root), LOAD_LOG_SCHEMA, load_id)
    register_load(spark, "bronze.extract_rejects", rejects_path(root), REJECTS_SCHEMA, load_id)
    show_as_view(spark, "bronze.load_log", LOAD_LOG_SQL.format(entries="bronze.load_log_entries"))
    for table, file_name in SOURCE_FILES.items():
        register_load(spark, f"bronze.{table}_loads", delivery_table_path(root, table), delivered_columns_ddl(table), load_id)
        columns = ", ".join([*RAW_SCHEMAS[table].fieldNames(), "line_no", "batch_id"])
        show_as_view(
            spark, f"bronze.{table}",
            f"SELECT {columns} FROM bronze.{table}_loads AS r LEFT SEMI JOIN bronze.load_log AS l "
            f"ON l.load_id = r.load_id AND l.batch_id = r.batch_id AND l.file_name = '{file_name}' AND l.status = 'loaded'",
        )
