"""Parsing of raw CSV deliveries, held as one row per text line, into typed raw rows.

The extracts are simple comma-separated files: line 1 of each file is a
header, one trailing carriage return is dropped, every comma separates fields
(quotes are ordinary characters), fields bind by position and an empty field
is NULL.  A line whose field count or values do not fit its table is set
aside with a reason instead of being loaded.

Every rule is a column expression, so one projection checks and types the
lines of all six files at once, in parallel over any number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampNTZType

from lakeledger.sources.schemas import MAX_TEXT_LENGTH, RAW_SCHEMAS, SOURCE_FILES, TABLE_OF_FILE

# A file of a delivery can land again, corrected: each landing is an attempt, numbered from 1.
FILE_ATTEMPT = ("batch_id", "file_name", "attempt")

HEADER_LINE = 1
FIELD_SEPARATOR = ","

REASON_FIELD_COUNT = "field_count"
REASON_VALUE = "value"

# "\z" is the very end; "$" would also match before a line end.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def line_text() -> Column:
    """The line without one trailing carriage return."""
    line = F.col("line")
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def typed_field(field: Column, data_type) -> Column:
    """The typed value of one field; NULL when empty or when it does not fit the type."""
    if isinstance(data_type, (IntegerType, LongType)):
        typed = F.when(field.rlike(_INTEGER), F.trim(field).try_cast(data_type))
    elif isinstance(data_type, DateType):
        typed = F.when(field.rlike(_DATE), field.try_cast(data_type))
    elif isinstance(data_type, TimestampNTZType):
        typed = F.when(field.rlike(_TIMESTAMP), field.try_cast(data_type))
    elif isinstance(data_type, StringType):
        typed = F.when(F.length(field) <= MAX_TEXT_LENGTH, field)
    else:
        raise TypeError(f"no extract rule for {data_type}")
    return F.when(field != "", typed)


def field_is_valid(field: Column, data_type) -> Column:
    """An empty field is NULL and valid; any other field must give a typed value."""
    return (field == "") | typed_field(field, data_type).isNotNull()


def reject_reason(table: str, fields: Column) -> Column:
    """Why a line of ``table`` cannot be loaded, or NULL when it can."""
    schema = RAW_SCHEMAS[table]
    valid = F.lit(True)
    for i, f in enumerate(schema.fields):
        valid = valid & field_is_valid(F.get(fields, i), f.dataType)
    return (
        F.when(F.size(fields) != len(schema.fields), F.lit(REASON_FIELD_COUNT))
        .when(~valid, F.lit(REASON_VALUE))
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines (headers removed) with their fields split and the reason each is rejected.

    ``reason`` is NULL for a line that loads.  Lines of files that belong to no
    raw table are left out.
    """
    data = lines.where(
        (F.col("line_no") != HEADER_LINE) & F.col("file_name").isin(list(TABLE_OF_FILE))
    )
    fields = F.split(line_text(), FIELD_SEPARATOR, -1)
    with_fields = data.withColumn("fields", fields)
    reason = None
    for file_name, table in TABLE_OF_FILE.items():
        cond = F.col("file_name") == file_name
        rule = reject_reason(table, F.col("fields"))
        reason = F.when(cond, rule) if reason is None else reason.when(cond, rule)
    return with_fields.withColumn("reason", reason)


def typed_rows(checked: DataFrame, table: str) -> DataFrame:
    """Accepted lines of ``table``'s file as typed raw rows, with their batch and line number."""
    schema = RAW_SCHEMAS[table]
    accepted = checked.where((F.col("file_name") == SOURCE_FILES[table]) & F.col("reason").isNull())
    return accepted.select(
        "batch_id",
        "line_no",
        *[typed_field(F.get(F.col("fields"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )


def parse_extract(lines: DataFrame, table: str) -> DataFrame:
    """Parse the delivery lines of one raw table's file into typed rows; bad lines give none."""
    file_lines = lines.where(F.col("file_name") == SOURCE_FILES[table])
    return typed_rows(checked_lines(file_lines), table)


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Every data line that cannot be loaded, with the reason: the load's quarantine."""
    return checked_lines(lines).where(F.col("reason").isNotNull()).select(
        "batch_id", "file_name", "line_no", "line", "reason"
    )


def load_counts(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted and rejected data lines per attempt at a file; files with only a header count zero."""
    present = lines.where(F.col("file_name").isin(list(TABLE_OF_FILE))).select(*FILE_ATTEMPT).distinct()
    counts = checked.groupBy(*FILE_ATTEMPT).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected"),
    )
    joined = present.join(counts, list(FILE_ATTEMPT), "left")
    return joined.select(
        *FILE_ATTEMPT,
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
    )
