"""DuckDB reference queries that tests use to verify the streaming jobs' final results."""

from gridloom.ingestion.sql import INGESTED_ROWS, LATEST_FILES
from gridloom.sources.sql import NATIONAL_LINES
from gridloom.translation.sql import KEY_COLUMNS, TRANSLATED_PARAMS

CURRENT_FILES = f"""
SELECT country, param, file_id, n_versions, coalesce(n_rows, 0) AS n_rows, total
FROM ({LATEST_FILES})
LEFT JOIN (SELECT file_id, count(*) AS n_rows, sum(val) AS total FROM ({INGESTED_ROWS})
           GROUP BY file_id) USING (file_id)"""

LATEST_REVISIONS = f"""
SELECT country, {KEY_COLUMNS}, val, line_id, sent_at AT TIME ZONE 'UTC' AS sent_at FROM ({NATIONAL_LINES}) n
QUALIFY row_number() OVER (PARTITION BY country, {KEY_COLUMNS}
                           ORDER BY n.sent_at DESC NULLS LAST, line_id DESC) = 1"""

DELIVERY_PROGRESS = f"""
WITH lines AS (SELECT *, (sent_at AT TIME ZONE 'UTC')::DATE AS sent_day FROM ({NATIONAL_LINES})
               WHERE sent_at IS NOT NULL),
firsts AS (SELECT country, param, min(sent_day) AS first_day FROM lines
           WHERE param IN {TRANSLATED_PARAMS} GROUP BY ALL),
days AS (SELECT country, sent_day, count(*) AS n_lines, count(*) - count(val) AS n_missing
         FROM lines GROUP BY ALL)
SELECT days.*, count(param)::INT AS params_so_far, count(param) = 9 AS is_ready
FROM days LEFT JOIN firsts ON firsts.country = days.country AND first_day <= sent_day
GROUP BY ALL"""
