"""DuckDB reference queries for the cleaned inputs, used in tests to validate the Spark readers."""

from gridloom.catalog import CORE_LAYOUTS, INDEX_COLUMNS
from gridloom.functions.sql import nan_to_null_sql, trim_sql, to_integer_sql

NORMALIZED_BASE_PARAMS = f"""
SELECT line_id, param, region_code, technology, fuel, emission, timeslice,
       {to_integer_sql("b.op_mode")} AS op_mode, {to_integer_sql("b.model_year")} AS model_year,
       {nan_to_null_sql("val")} AS val,
       b.op_mode IS NOT NULL AND {to_integer_sql("b.op_mode")} IS NULL
           OR b.model_year IS NOT NULL AND {to_integer_sql("b.model_year")} IS NULL AS unreadable
FROM base_params b"""


def _null_unless_indexed(column: str) -> str:
    params_without_column = [
        name for name, index in CORE_LAYOUTS.items() if column not in index
    ]
    return (
        f"CASE WHEN param NOT IN {params_without_column} THEN {column} END AS {column}"
    )


BASE_LINES = f"""
SELECT param, {", ".join(map(_null_unless_indexed, INDEX_COLUMNS))}, val, line_id
FROM ({NORMALIZED_BASE_PARAMS})"""

NATIONAL_LINES = (
    f"SELECT * REPLACE ({nan_to_null_sql('val')} AS val) FROM national_params"
)

BASE_SET_MEMBERS = f"""
SELECT set_name, code,
       row_number() OVER (PARTITION BY set_name ORDER BY min(line_id)) AS member_no,
       count(*) AS n_lines
FROM (SELECT line_id, {trim_sql("raw_line")} AS code,
             CASE set_name WHEN 'COMMODITY' THEN 'FUEL' ELSE set_name END AS set_name
      FROM base_sets)
WHERE code NOT IN ('', 'VALUE')
GROUP BY set_name, code"""
