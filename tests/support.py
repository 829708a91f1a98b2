"""Helpers shared by the tests: DuckDB views over a data set and row comparisons."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

RAW_TABLE_FILES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "extract_lines",
    "sales_changes",
)


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLE_FILES:
        path = f"{source_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_spark(df, drop=("dwh_create_date",)):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()], cols


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    keep = [names.index(c) for c in columns]
    return [tuple(row[i] for i in keep) for row in rel.fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered=False):
    if ordered:
        assert spark_rows == sql_rows
    else:
        missing = Counter(sql_rows) - Counter(spark_rows)
        extra = Counter(spark_rows) - Counter(sql_rows)
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"


def data_set_dir(data_root: str, name: str) -> str:
    """The folder of one data set: beside sf0.001 and the others, or one level up."""
    for path in (f"{data_root}/{name}", f"{os.path.dirname(data_root)}/{name}"):
        if os.path.isdir(path):
            return path
    pytest.skip(f"no {name} data set")
