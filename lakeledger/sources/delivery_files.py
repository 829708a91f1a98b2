"""Reading CSV delivery files from a landing folder into delivery lines.

Deliveries land as ``<root>/batch_id=<n>/<system>/<FILE>.csv``.  Each text
line becomes one row ``(batch_id, file_name, line_no, line)``, the form the
loader checks and types (see :mod:`lakeledger.sources.extracts`).

Spark's text reader splits large files into blocks and returns no line
numbers.  Rows are written once with their block and their place in the read,
so the line number of a row is rebuilt exactly: lines are counted per
block (one small row per block), summed over the earlier blocks of the same
file, and the row's position inside its block is added.  Lines end at ``\\n``;
a carriage return before it stays in the line, as the loader expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from lakeledger.session import new_staging_path
from lakeledger.sources.catalog import write_build

# How files lie under the landing folder, and where a file can land again, corrected.
FILE_PATH = r"/batch_id=[^/]*/[^/]+/[^/]+$"
ATTEMPT_PATH = r"/batch_id=[^/]*/attempt=[^/]*/[^/]+/[^/]+$"


def read_delivery_files(
    spark: SparkSession, root: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, attempts: bool = False
) -> DataFrame:
    """Every line of every delivery file under ``root`` with its delivery, file name and line number.

    With ``attempts`` files lie one folder deeper, under the number of their
    attempt, and the lines carry it.  An empty file gives an empty header line.
    """
    # Folders of deliveries are listed as a whole: naming each file would list every one by itself.
    def files(source: str) -> DataFrameReader:
        return spark.read.format(source).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")

    deliveries = f"{root.rstrip('/')}/batch_id=*"
    named = F.col("_path").rlike(ATTEMPT_PATH if attempts else FILE_PATH)
    file_columns = {
        "batch_id": F.regexp_extract("_path", r"/batch_id=(\d+)/", 1).cast("long"),
        "file_name": F.concat_ws("/", F.slice(F.split("_path", "/"), -2, 2)),
    }
    if attempts:
        file_columns["attempt"] = F.regexp_extract("_path", r"/attempt=(\d+)/", 1).cast("int")

    # Every file is opened once: row numbers and contents are read from this copy.  Spark puts the
    # largest files into the first tasks, so lines are spread again.
    rows = write_build(
        files("text").option("lineSep", "\n").load(deliveries).select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        ).repartition("_path", "_block"),
        new_staging_path(spark, "delivery-lines"),
    )
    blocks = rows.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # What a path says is worked out once a block, not once a line.
    offsets = blocks.where(named).select(
        F.col("_path").alias("_offset_path"),
        F.col("_block").alias("_offset_block"),
        "_first_row",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines_before"),
        *(c.alias(name) for name, c in file_columns.items()),
    )
    numbered = lookup_join(
        rows,
        offsets,
        F.struct("_path", "_block"),
        F.struct("_offset_path", "_offset_block"),
        "inner",
        max_broadcast_rows,
    )
    line_no = F.col("_lines_before") + F.col("_row") - F.col("_first_row") + 1
    # Only names and lengths are read here, no contents.
    empty = files("binaryFile").load(deliveries).where("length = 0").withColumnRenamed("path", "_path").where(named)
    return numbered.select(*file_columns, line_no.alias("line_no"), "line").unionByName(
        empty.select(
            *(c.alias(name) for name, c in file_columns.items()), F.lit(1).cast("long").alias("line_no"), F.lit("").alias("line")
        )
    )


def lines_of_contents(files: DataFrame) -> DataFrame:
    """Every line of files that came as one row each, with the whole text in ``content``; other columns stay."""
    lines = F.split(F.regexp_replace("content", r"\n\z", ""), "\n")
    return files.select(*[c for c in files.columns if c != "content"], F.posexplode(lines).alias("line_no", "line")).withColumn(
        "line_no", (F.col("line_no") + 1).cast("long")
    )
