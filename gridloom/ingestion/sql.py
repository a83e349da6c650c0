"""DuckDB statements of what ingestion accepts and rejects, which tests compare the jobs with."""

from gridloom.catalog import CORE_LAYOUTS, column_heading
from gridloom.functions.sql import to_double_sql, to_integer_sql
from gridloom.translation.sql import TRANSLATED_PARAMETERS

_TABLES = ", ".join(
    f"('{name}', {[column_heading(column) for column in (*index, 'val')]})"
    for name, index in CORE_LAYOUTS.items()
)


def _split_fields_sql(line: str) -> str:
    return f"""
        CASE WHEN len(string_split({line}, '"')) % 2 = 1 THEN
            [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all({line} || ',', '((?:[^,"]|"[^"]*")*),', 1)] END"""


def _field_value_sql(heading: str) -> str:
    return (
        f"CASE WHEN '{heading}' IN needed "
        f"THEN nullif(fields[list_position(headings, '{heading}')], '') END"
    )


VALIDATED_FILES = rf"""
SELECT *, CASE WHEN needed IS NULL THEN 'unknown_table'
               WHEN list_sort([h FOR h IN headings IF h IN needed])
                    IS DISTINCT FROM list_sort(needed) THEN 'bad_header' END AS reason
FROM (SELECT *, {_split_fields_sql("regexp_replace(lines[1], '^' || chr(65279), '')")} AS headings
      FROM (SELECT file_id, file_path, sent_at, string_split_regex(body, '\r?\n') AS lines,
                   split_part(file_path, '/', 2) AS country,
                   regexp_extract(file_path, '^[^/]+/[^/]+/([^/]+)\.csv$', 1) AS param
            FROM national_files))
LEFT JOIN (VALUES {_TABLES}) tables(param, needed) USING (param)"""

_VALIDATED_LINES = f"""
SELECT *, CASE WHEN len(fields) IS DISTINCT FROM len(headings) THEN 'field_count'
               WHEN year_text IS NOT NULL AND {to_integer_sql("year_text")} IS NULL
                 OR mode_text IS NOT NULL AND {to_integer_sql("mode_text")} IS NULL THEN 'bad_integer'
               WHEN val_text <> 'NaN' AND {to_double_sql("val_text")} IS NULL THEN 'bad_value'
          END AS reason
FROM (SELECT *, {_field_value_sql("YEAR")} AS year_text, {_field_value_sql("MODE_OF_OPERATION")} AS mode_text,
             {_field_value_sql("VALUE")} AS val_text
      FROM (SELECT *, {_split_fields_sql("raw_line")} AS fields
            FROM (SELECT * EXCLUDE (reason, lines), unnest(lines) AS raw_line,
                         generate_subscripts(lines, 1)::INT AS line_no
                  FROM ({VALIDATED_FILES}) WHERE reason IS NULL)
            WHERE line_no > 1 AND raw_line <> ''))"""

INGESTED_ROWS = f"""
SELECT file_id, line_no, country, param, {_field_value_sql("REGION")} AS region_code,
       {_field_value_sql("TECHNOLOGY")} AS technology, {_field_value_sql("FUEL")} AS fuel,
       {_field_value_sql("EMISSION")} AS emission, {_field_value_sql("TIMESLICE")} AS timeslice,
       {to_integer_sql("mode_text")} AS op_mode, {to_integer_sql("year_text")} AS model_year,
       {to_double_sql("val_text")} AS val
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

QUARANTINE = f"""
SELECT file_id, line_no, file_path, reason, raw_line FROM ({_VALIDATED_LINES})
WHERE reason IS NOT NULL
UNION ALL SELECT file_id, 0, file_path, reason, NULL FROM ({VALIDATED_FILES}) WHERE reason IS NOT NULL
"""

LATEST_FILES = f"""
SELECT country, param, file_id, count(*) OVER (PARTITION BY country, param) AS n_versions
FROM ({VALIDATED_FILES}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY country, param
                           ORDER BY sent_at DESC NULLS LAST, file_id DESC) = 1"""

COLLECTED_ROWS = f"""
SELECT * EXCLUDE (file_id, line_no) FROM ({INGESTED_ROWS})
WHERE file_id IN (SELECT file_id FROM ({LATEST_FILES}))"""

TRANSLATED_DELIVERIES = f"""
WITH national_params AS (
    SELECT *, NULL AS sent_at FROM ({INGESTED_ROWS})
    WHERE file_id IN (SELECT file_id FROM ({LATEST_FILES})))
{TRANSLATED_PARAMETERS}"""
