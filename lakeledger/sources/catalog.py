"""Warehouse tables in the session catalog, backed by Parquet folders.

Each build of a table is written to a folder of its own and only then is the
catalog table pointed at it.  A rerun therefore replaces a table instead of
appending to it, and a stopped run leaves the published tables untouched.
Tables that readers join are switched in one step, so that nobody sees a mix of
two builds.  Earlier build folders are kept; they
belong to whoever runs the warehouse to retire.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")


def create_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    """Create the warehouse namespaces that do not exist yet."""
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")


def build_path(root: str, layer: str, name: str, build_id: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}/v{build_id}"


def is_view(spark: SparkSession, qualified_name: str) -> bool:
    return spark.catalog.tableExists(qualified_name) and spark.catalog.getTable(qualified_name).tableType == "VIEW"


def point_table(spark: SparkSession, qualified_name: str, path: str) -> None:
    """Make the catalog table ``qualified_name`` read the Parquet folder ``path``; it may have been a view before."""
    if is_view(spark, qualified_name):
        spark.sql(f"DROP VIEW {qualified_name}")
    if spark.catalog.tableExists(qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified_name}")
    else:
        spark.sql(f"CREATE TABLE {qualified_name} USING parquet LOCATION '{path}'")


def write_build(df: DataFrame, path: str) -> DataFrame:
    """Write one build of a table to its own folder and return the written rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table folder; before the first write it does not exist yet and reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def publish_growing(spark: SparkSession, layer: str, name: str, path: str, schema: StructType) -> None:
    """Make ``layer.name`` read the folder ``path`` that a stream appends to, which may still be empty."""
    create_layers(spark, (layer,))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({columns}) USING parquet LOCATION '{path}'")
    point_table(spark, f"{layer}.{name}", path)


def publish(spark: SparkSession, layer: str, paths: Mapping[str, str]) -> None:
    """Point the catalog tables of ``layer`` at already written builds, all together."""
    create_layers(spark, (layer,))
    for name, path in paths.items():
        built = f"{layer}.{name}_built"
        if spark.catalog.tableExists(built):
            if _same_folder(table_location(spark, built).rsplit("/", 1)[0], path.rsplit("/", 1)[0]):
                point_table(spark, built, path)
                continue
            spark.sql(f"DROP TABLE {built}")  # of another warehouse
        point_table(spark, f"{layer}.{name}", path)


def build_query(spark: SparkSession, layer: str, name: str, switch: str) -> str:
    """The rows of ``name`` in the build that ``switch`` names."""
    columns = [c for c in spark.table(f"{layer}.{name}_builds").columns if c != "build_id"]
    return f"SELECT {', '.join(columns)} FROM {layer}.{name}_builds WHERE build_id = (SELECT max(build_id) FROM {layer}.{switch})"


def publish_together(
    spark: SparkSession, layer: str, paths: Mapping[str, str], build_id: str, switch: str,
    taken: DataFrame | None = None, late: Mapping[str, str] = {},
) -> None:
    """Make the tables of ``layer`` read the builds at ``paths``, all in one step.

    Builds lie side by side as partitions of ``<name>_builds``.  The readers'
    tables are views of the build that the small table ``switch`` names, so
    pointing that at a new one switches all of them, and a stop before it none.

    ``late`` has queries for rows that a table shows beside its build.  ``taken`` lists the
    ``batch_id`` of rows that came late before, but are in this build; ``switch`` names them too.
    """
    create_layers(spark, (layer,))
    for name, path in paths.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layer}.{name}_builds ({columns}, build_id STRING) "
            f"USING parquet PARTITIONED BY (build_id) LOCATION '{path.rsplit('/', 1)[0]}'"
        )
        spark.sql(f"ALTER TABLE {layer}.{name}_builds ADD PARTITION (build_id = '{build_id}') LOCATION '{path}'")
    row_path = f"{next(iter(paths.values()))}-{switch}"
    rows = spark.range(1).selectExpr(f"'{build_id}' AS build_id", "CAST(NULL AS BIGINT) AS batch_id")
    if taken is not None:
        rows = rows.unionByName(taken.selectExpr(f"'{build_id}' AS build_id", "batch_id"))
    rows.write.parquet(row_path)

    def show_builds() -> None:
        for name in paths:
            also = f" UNION ALL {late[name]}" if name in late else ""
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {build_query(spark, layer, name, switch)}{also}")

    if spark.catalog.tableExists(f"{layer}.{switch}"):
        show_builds()  # a table that was merged into shows its build again before all of them switch
        point_table(spark, f"{layer}.{switch}", row_path)
    else:
        point_table(spark, f"{layer}.{switch}", row_path)
        show_builds()


def write_and_publish(
    spark: SparkSession, layer: str, frames: Mapping[str, DataFrame], root: str, build_id: str
) -> dict[str, DataFrame]:
    """Write every frame as a new build, then publish them; return the written tables.

    What was merged into a table before is not in its new build.
    """
    paths = {name: build_path(root, layer, name, build_id) for name in frames}
    written = {name: write_build(df, paths[name]) for name, df in frames.items()}
    publish(spark, layer, paths)
    return written


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``."""
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


def show_as_view(spark: SparkSession, qualified_name: str, query: str) -> None:
    """Make ``qualified_name`` the view of ``query``, unless it is a view already."""
    if not is_view(spark, qualified_name):
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.sql(f"CREATE VIEW {qualified_name} AS {query}")


def register_load(spark: SparkSession, qualified_name: str, path: str, columns_ddl: str, load_id: str | None) -> None:
    """Add one load to a catalog table over ``path``, which has a folder ``load_id=<id>`` for each.

    A table that is new in the catalog, or lay over another folder, takes in all loads written so far.
    """
    known = spark.catalog.tableExists(qualified_name)
    if known and not _same_folder(table_location(spark, qualified_name), path):
        spark.sql(f"DROP TABLE {qualified_name}")
        known = False
    if not known:
        spark.sql(f"CREATE TABLE {qualified_name} ({columns_ddl}, load_id STRING) USING parquet PARTITIONED BY (load_id) LOCATION '{path}'")
        if folder_exists(spark, path):
            spark.sql(f"ALTER TABLE {qualified_name} RECOVER PARTITIONS")
    if load_id is not None:
        spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS PARTITION (load_id = '{load_id}')")
    spark.sql(f"REFRESH TABLE {qualified_name}")


def register_partitioned(
    spark: SparkSession, qualified_name: str, path: str, columns_ddl: str, partition: str, shown: set[str]
) -> None:
    """Make ``qualified_name`` a catalog table over the partitioned Parquet folder ``path``.

    The table is created once (its folder may still be empty).  It shows the
    partitions in ``shown``, given as folder names such as ``a=1/b=2``.  A table registered over another folder is re-registered; it
    is external, so dropping its definition leaves every file in place.
    """
    if spark.catalog.tableExists(qualified_name) and not _same_folder(table_location(spark, qualified_name), path):
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet "
        f"PARTITIONED BY ({partition}) LOCATION '{path}'"
    )
    now = {row[0] for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()}
    spec = lambda folder: "(" + ", ".join("{}='{}'".format(*part.split("=", 1)) for part in folder.split("/")) + ")"
    if shown - now:
        added = " ".join(f"PARTITION {spec(folder)}" for folder in sorted(shown - now))
        spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {added}")
    if now - shown:
        dropped = ", ".join(f"PARTITION {spec(folder)}" for folder in sorted(now - shown))
        spark.sql(f"ALTER TABLE {qualified_name} DROP IF EXISTS {dropped}")
    spark.sql(f"REFRESH TABLE {qualified_name}")


def table_location(spark: SparkSession, qualified_name: str) -> str | None:
    """The folder a catalog table reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/") if rows else None


def _same_folder(location: str | None, path: str) -> bool:
    """Whether a recorded table location (which carries a file system scheme) is ``path``."""
    return location is not None and location.rstrip("/").endswith(path.rstrip("/"))
