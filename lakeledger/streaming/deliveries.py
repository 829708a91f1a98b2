"""Structured Streaming load of CSV deliveries into the raw tables.

Delivery lines arrive as rows (one per text line, each delivery and file
whole within one micro-batch).  Every micro-batch runs the batch load:
lines are checked, accepted rows are added to the raw tables and rejected lines
go to the quarantine.  The load log skips
deliveries already loaded and the stream's checkpoint skips micro-batches
already committed, so each delivery lands exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeledger.plans.arrivals import SALES_FILE, add_arrivals, loads_root, show_arrivals
from lakeledger.plans.warehouse import DEFAULT_MAX_REJECTS, load_bronze
from lakeledger.session import RunClock
from lakeledger.sources.delivery_files import lines_of_contents

LANDED_FILES_SCHEMA = "batch_id BIGINT, file_name STRING, attempt INT, content STRING"
EXTRACT_LINES_SCHEMA = "batch_id BIGINT, file_name STRING, line_no BIGINT, line STRING"


def delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delivery lines from the Parquet files landing under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(EXTRACT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def load_deliveries_stream(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    checkpoint: str,
    max_rejects: int = DEFAULT_MAX_REJECTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Load each micro-batch of delivery lines into the raw tables under ``root``.

    A file over ``max_rejects`` rejected lines loads nothing and is logged as
    failed; the stream keeps running for the other files.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_bronze(spark, batch, root, RunClock.now(), max_rejects, fail_on_rejected_file=False)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed files, one row with the whole text each, from the Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(LANDED_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def add_landed_sales_stream(
    spark: SparkSession, files: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Add the order lines of landed files to the warehouse built at ``root``, where readers see every micro-batch at once.

    The first attempt at a file that is within the limit of bad lines is taken, and rejected lines go to
    the quarantine.  Attempts at one file arrive in order.  Other landed files are ignored.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        clock = RunClock.now()
        lines = lines_of_contents(batch.where(batch["file_name"] == SALES_FILE))
        load_bronze(spark, lines, loads_root(root), clock, fail_on_rejected_file=False, also_load=add_arrivals(spark, root, clock))
        spark.sql("REFRESH TABLE silver.arrived_sales_log")
        show_arrivals(spark)

    writer = files.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
