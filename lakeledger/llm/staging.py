"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakeledger.session import new_staging_path

# Tables staged inside each of the open blocks, the innermost last.
_BLOCKS: ContextVar[tuple[list[str], ...]] = ContextVar("staged_tables", default=())


def staged(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and returns the written table.

    Later steps then read the same rows however often they run, also after an
    executor is lost, and Spark knows the table's size when it picks a join.  With ``keep``
    the table outlives the innermost block of :func:`short_lived_tables`.
    """
    spark: SparkSession = df.sparkSession
    path = new_staging_path(spark, purpose)
    blocks = _BLOCKS.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end the tables that were staged inside it; what was read from them must be written by then."""
    made: list[str] = []
    token = _BLOCKS.set((*_BLOCKS.get(), made))
    try:
        yield
    finally:
        _BLOCKS.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
