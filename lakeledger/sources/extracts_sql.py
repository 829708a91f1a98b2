"""Reference SQL for the CSV delivery rules, for DuckDB over ``extract_lines`` as a view."""

from __future__ import annotations

from pyspark.sql.types import DateType, IntegerType, LongType, TimestampNTZType

from lakeledger.sources.schemas import MAX_TEXT_LENGTH, RAW_SCHEMAS, SOURCE_FILES

_SQL_TYPES = {IntegerType: "INTEGER", LongType: "BIGINT", DateType: "DATE", TimestampNTZType: "TIMESTAMP"}


def _typed(field: str, data_type) -> str:
    """SQL for the typed value of one field, NULL when empty or not of the type."""
    if isinstance(data_type, (IntegerType, LongType)):
        sql_type = _SQL_TYPES[type(data_type)]
        value = f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({field}, ' ') AS {sql_type}) END"
    elif isinstance(data_type, DateType):
        value = f"CASE WHEN regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({field} AS DATE) END"
    elif isinstance(data_type, TimestampNTZType):
        value = (
            f"CASE WHEN regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN TRY_CAST({field} AS TIMESTAMP) END"
        )
    else:
        value = f"CASE WHEN length({field}) <= {MAX_TEXT_LENGTH} THEN {field} END"
    return f"CASE WHEN {field} <> '' THEN {value} END"


def _valid(field: str, data_type) -> str:
    return f"({field} = '' OR ({_typed(field, data_type)}) IS NOT NULL)"


SPLIT_LINES_CTE = """
split_lines AS (
    SELECT batch_id, file_name, line_no, line,
           string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
    FROM extract_lines
    WHERE line_no <> 1
)
"""


def _reason(table: str) -> str:
    fields = RAW_SCHEMAS[table].fields
    valid = " AND ".join(_valid(f"f[{i + 1}]", field.dataType) for i, field in enumerate(fields))
    return f"CASE WHEN len(f) <> {len(fields)} THEN 'field_count' WHEN NOT ({valid}) THEN 'value' END"


CHECKED_LINES_CTE = SPLIT_LINES_CTE + ",\nchecked AS (\n    SELECT *, CASE " + " ".join(
    f"WHEN file_name = '{file_name}' THEN {_reason(table)}" for table, file_name in SOURCE_FILES.items()
) + " END AS reason\n    FROM split_lines\n    WHERE file_name IN (" + ", ".join(
    f"'{f}'" for f in SOURCE_FILES.values()
) + ")\n)\n"

EXTRACT_REJECTS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT batch_id, file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

LOAD_BRONZE_COUNTS_SQL = f"""
WITH {CHECKED_LINES_CTE},
present AS (
    SELECT DISTINCT batch_id, file_name FROM extract_lines
    WHERE file_name IN ({", ".join(f"'{f}'" for f in SOURCE_FILES.values())})
)
SELECT p.batch_id, p.file_name,
       count(c.line_no) FILTER (WHERE c.reason IS NULL) AS rows_loaded,
       count(c.line_no) FILTER (WHERE c.reason IS NOT NULL) AS rows_rejected
FROM present p LEFT JOIN checked c ON p.batch_id = c.batch_id AND p.file_name = c.file_name
GROUP BY p.batch_id, p.file_name
"""


def parse_extract_sql(table: str) -> str:
    """SQL for the typed rows of one raw table's file in every delivery."""
    fields = RAW_SCHEMAS[table].fields
    columns = ", ".join(
        f"CAST({_typed(f'f[{i + 1}]', field.dataType)} AS {_SQL_TYPES.get(type(field.dataType), 'VARCHAR')}) AS {field.name}"
        for i, field in enumerate(fields)
    )
    return f"""
WITH {CHECKED_LINES_CTE}
SELECT batch_id, line_no, {columns}
FROM checked
WHERE file_name = '{SOURCE_FILES[table]}' AND reason IS NULL
"""


PARSE_CUST_INFO_EXTRACT_SQL = parse_extract_sql("crm_cust_info")
PARSE_PRD_INFO_EXTRACT_SQL = parse_extract_sql("crm_prd_info")
PARSE_SALES_DETAILS_EXTRACT_SQL = parse_extract_sql("crm_sales_details")
PARSE_LOC_EXTRACT_SQL = parse_extract_sql("erp_loc_a101")
PARSE_CUST_AZ12_EXTRACT_SQL = parse_extract_sql("erp_cust_az12")
PARSE_PX_CAT_EXTRACT_SQL = parse_extract_sql("erp_px_cat_g1v2")
