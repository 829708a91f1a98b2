"""Tables cut into buckets by key, so that a merge rewrites only the buckets it touches.

Every bucket of a table is a folder, and so is every later version of it.  A small
list names the version that counts for each bucket; readers see the table through
a view that follows the list.  A merge writes new versions of the buckets it
touches and then points the list at a new copy of itself: readers see all of
the merge, in all tables that share the list, or nothing of it.  The list also names
the increments merged so far, so that none is merged twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.sources.catalog import create_layers, is_view, point_table, register_partitioned, table_location

BUCKET = "key_bucket"
LIST_SCHEMA = f"table_name STRING, version STRING, {BUCKET} INT, buckets INT, increment_id STRING"
LEAST_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000


def bucket_count(rows: int) -> int:
    """Buckets for a table of so many rows."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def buckets_in(df: DataFrame) -> set[int]:
    """The buckets that rows of ``df`` belong to; there are no more than the table has."""
    return {row[0] for row in df.select(BUCKET).distinct().collect()}


@dataclass(frozen=True)
class BucketedTables:
    """Tables that are merged into together, by qualified name, with the columns that readers see.

    ``beside`` has queries for rows that a table shows beside those in its buckets.
    """

    spark: SparkSession
    root: str
    columns: Mapping[str, Sequence[str]]
    beside: Mapping[str, str] = field(default_factory=dict)

    @property
    def list_name(self) -> str:
        return f"{next(iter(self.columns))}_versions"

    def exist(self) -> bool:
        """Whether the tables are in buckets under ``root``; one that was built anew as a whole is not."""
        first, exists = next(iter(self.columns)), self.spark.catalog.tableExists
        if not (is_view(self.spark, first) and exists(self.list_name)) or exists(f"{first}_built"):
            return False
        return f"{self._folder(first)}-versions/" in table_location(self.spark, self.list_name)

    def increments(self) -> DataFrame:
        """``increment_id`` of all increments merged so far."""
        if not self.exist():
            return self.spark.createDataFrame([], "increment_id STRING")
        return self.spark.table(self.list_name).where("increment_id IS NOT NULL").select("increment_id")

    def _versions(self) -> list:
        """The version of each bucket of each table: as many rows as there are buckets."""
        return self.spark.table(self.list_name).where(f"{BUCKET} IS NOT NULL").collect() if self.exist() else []

    def buckets(self) -> int:
        return self.spark.table(self.list_name).agg(F.max("buckets")).first()[0]

    def read(self, table: str, only: Iterable[int] | None = None) -> DataFrame:
        """All rows and columns of ``table``, or those of some buckets, as they are now and stay in this frame."""
        current = [r for r in self._versions() if r.table_name == table and (only is None or r[BUCKET] in only)]
        schema = self.spark.table(f"{table}_buckets").schema
        if not current:
            return self.spark.createDataFrame([], schema).drop("version")
        versions = self.spark.createDataFrame([(r.version, r[BUCKET]) for r in current], f"version STRING, {BUCKET} INT")
        folders = sorted({f"{self._folder(table)}/version={r.version}" for r in current})
        stored = self.spark.read.schema(schema).option("basePath", self._folder(table)).parquet(*folders)
        stored = stored.where(F.col(BUCKET).isin({r[BUCKET] for r in current}))
        return stored.join(F.broadcast(versions), ["version", BUCKET], "left_semi").drop("version")

    def write(
        self, frames: Mapping[str, DataFrame], touched: Iterable[int], buckets: int, version: str, increments: DataFrame | None = None
    ) -> None:
        """Replace the ``touched`` buckets of all tables by the rows of ``frames``, which name theirs, in one step."""
        touched, before = sorted(touched), self._versions()
        kept = [tuple(r) for r in before if r[BUCKET] not in touched]
        now = kept + [(table, version, bucket, buckets, None) for table in frames for bucket in touched]
        create_layers(self.spark, tuple({table.split(".")[0] for table in frames}))
        for table, df in frames.items():
            folder = self._folder(table)
            df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{folder}/version={version}")
            ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name != BUCKET)
            # Queries that began before the switch go on reading the versions before it.
            shown = {f"version={r[1]}/{BUCKET}={r[2]}" for r in [*before, *now] if r[0] == table}
            register_partitioned(self.spark, f"{table}_buckets", folder, ddl, f"version STRING, {BUCKET} INT", shown)
        merged = self.increments()
        if increments is not None:
            merged = merged.unionByName(increments.select("increment_id").distinct())
        rows = self.spark.createDataFrame(now, LIST_SCHEMA).unionByName(merged, allowMissingColumns=True)
        path = f"{self._folder(next(iter(self.columns)))}-versions/{version}"
        rows.coalesce(1).write.parquet(path)
        first = not self.exist()
        point_table(self.spark, self.list_name, path)
        if first:
            for table in self.columns:
                self._show(table)

    def _folder(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table.replace('.', '/')}/buckets"

    def _show(self, table: str) -> None:
        """Make ``table`` the view of its current buckets, in place of a table that was built as a whole."""
        if self.spark.catalog.tableExists(table) and not is_view(self.spark, table):
            self.spark.sql(f"DROP TABLE {table}")  # external: its files stay
        also = f"{self.beside[table]} UNION ALL " if table in self.beside else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS {also}SELECT {', '.join(self.columns[table])} FROM {table}_buckets AS b "
            f"LEFT SEMI JOIN {self.list_name} AS v ON v.table_name = '{table}' AND v.version = b.version AND v.{BUCKET} = b.{BUCKET}"
        )
