"""Reading the raw tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeledger.sources.schemas import RAW_SCHEMAS


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw text lines of the CSV deliveries."""
    return spark.read.schema(
        "batch_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
    ).parquet(f"{source_dir.rstrip('/')}/extract_lines.parquet")


@dataclass(frozen=True)
class RawTables:
    """The six raw extracts as DataFrames."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        return cls(**{name: read_raw_table(spark, source_dir, name) for name in RAW_SCHEMAS})

    @classmethod
    def from_tables(cls, spark: SparkSession, database: str = "bronze") -> "RawTables":
        """Read the raw tables from the catalog, keeping only their declared columns."""
        return cls(
            **{
                name: spark.table(f"{database}.{name}").select(*RAW_SCHEMAS[name].fieldNames())
                for name in RAW_SCHEMAS
            }
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_SCHEMAS}
