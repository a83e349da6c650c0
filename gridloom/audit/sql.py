"""DuckDB reference queries that tests use to verify the Spark audit jobs."""

from string import ascii_lowercase, ascii_uppercase

from gridloom.catalog import DIMENSIONS
from gridloom.plans.sql import ASSEMBLED_DATASET
from gridloom.sources.sql import BASE_LINES, NATIONAL_LINES
from gridloom.structure.sql import MERGED_SETS, NETWORK_EDGES
from gridloom.translation.sql import (
    DEMAND_COMMODITIES,
    FLAT_CROSSWALK,
    KEY_COLUMNS,
    MAX_CAPACITY,
    NATIONAL_ROWS,
    RESIDUAL_CAPACITY,
    TECHNOLOGY_MAPPING,
    TRANSLATED_PARAMS,
    YEARLESS_PARAMS,
)

_CROSSWALK_TECHNOLOGIES = (
    f"FROM ({FLAT_CROSSWALK}) WHERE tech_class <> 'SpecifiedDemand'"
)

SCOPE_MISMATCH = """
SELECT country, if(scope.country IS NULL, 'crosswalk', 'scope') AS only_in
FROM (SELECT DISTINCT left(node, greatest(length(node) - 2, 0)) AS country FROM crosswalk) mapped
FULL JOIN (SELECT DISTINCT country FROM country_nodes) scope USING (country)
WHERE mapped.country IS NULL OR scope.country IS NULL"""

MISSING_TABLES = f"""
SELECT *, CASE WHEN n_lines = 0 THEN 'absent'
               WHEN absent_years > 0 OR n_missing = n_lines THEN 'partial'
               ELSE 'complete' END AS verdict
FROM (SELECT country, param, count(line_id) AS n_lines, count(line_id) - count(val) AS n_missing,
             if(param IN {YEARLESS_PARAMS}, 0, 29 - count(DISTINCT model_year) FILTER (
                 val IS NOT NULL AND model_year BETWEEN 2022 AND 2050))::INT AS absent_years
      FROM (SELECT DISTINCT left(node, 3) AS country, unnest(list_value{TRANSLATED_PARAMS}) AS param
            FROM crosswalk)
      LEFT JOIN ({NATIONAL_LINES}) USING (country, param) GROUP BY country, param)"""

UNMAPPED_CODES = f"""
SELECT country, technology, count(*) AS n_lines, count(DISTINCT param)::INT AS n_params,
       coalesce(sum(val) FILTER (param = 'ResidualCapacity' AND model_year = 2022), 0) capacity_2022
FROM ({NATIONAL_LINES}) ANTI JOIN ({TECHNOLOGY_MAPPING}) USING (country, technology)
WHERE technology IS NOT NULL GROUP BY ALL"""


def _normalize_code(code_expr: str) -> str:
    return (
        f"translate(trim({code_expr}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
    )


def _to_single_byte_chars(code_expr: str) -> str:
    """Map multibyte characters to distinct control characters, as DuckDB counts edits in bytes."""
    return f"translate({code_expr}, wide, array_to_string([chr(i::INT) FOR i IN range(1, 32)], ''))"


DANGLING_CODES = f"""
WITH known AS (SELECT DISTINCT country, technology FROM national_params WHERE technology NOTNULL),
dangling AS (
    SELECT country, source_code, count(DISTINCT node) AS n_nodes FROM ({_CROSSWALK_TECHNOLOGIES}) listed
    ANTI JOIN known ON known.country = listed.country AND technology = source_code GROUP BY ALL),
pairs AS (
    SELECT *, regexp_replace(a || b, '[[:ascii:]]', '', 'g') AS wide
    FROM (SELECT *, {_normalize_code("source_code")} AS a, {_normalize_code("technology")} AS b
          FROM dangling JOIN known USING (country))),
nearest AS (
    SELECT country, source_code, technology AS suggestion,
           levenshtein({_to_single_byte_chars("a")}, {_to_single_byte_chars("b")})::INT AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY country, source_code ORDER BY distance, technology) = 1)
FROM dangling LEFT JOIN nearest USING (country, source_code)"""

CONFLICTING_KEYS = f"""
SELECT country, {KEY_COLUMNS}, count(*) AS n_lines, count(DISTINCT val) AS n_values, min(val) AS low_val,
       max(val) AS high_val, last(val ORDER BY line_id) AS last_val
FROM ({NATIONAL_LINES}) GROUP BY ALL HAVING n_lines > 1"""

UNBALANCED_PROFILES = f"""
SELECT country, fuel, model_year, coalesce(sum(val), 0) AS total, count(*) AS n_lines,
       count(DISTINCT timeslice) AS n_timeslices, count(*) - count(val) AS n_missing
FROM ({NATIONAL_LINES})
WHERE param = 'SpecifiedDemandProfile' AND fuel IS NOT NULL AND model_year IS NOT NULL
GROUP BY ALL HAVING abs(total - 1) > 0.00125"""

COST_OUTLIERS = f"""
SELECT line_id, tech_class, target_code, country, param, technology, model_year, val,
       median(val) OVER peers AS peer_median, count(*) OVER peers AS n_peers
FROM ({NATIONAL_LINES})
JOIN (SELECT DISTINCT country, source_code AS technology, tech_class, target_code {_CROSSWALK_TECHNOLOGIES})
USING (country, technology)
WHERE param IN ('CapitalCost', 'FixedCost', 'VariableCost') AND model_year NOTNULL AND val NOTNULL
WINDOW peers AS (PARTITION BY param, tech_class, target_code, model_year)
QUALIFY n_peers >= 5 AND peer_median > 0 AND (val > 10 * peer_median OR val < peer_median / 10)"""

CHANGE_LOG = f"""
SELECT * EXCLUDE (fuel) FROM (
    SELECT unnest(spot),
           CASE WHEN written.spot IS NULL THEN 'clipped' WHEN base.spot IS NULL THEN 'added'
                ELSE 'replaced' END AS outcome,
           coalesce(n_lines, 0) AS n_base_lines, old_val, val AS new_val
    FROM (SELECT struct_pack({KEY_COLUMNS}) AS spot, count(*) n_lines, last(val ORDER BY line_id) old_val
          FROM ({BASE_LINES}) WHERE param IN {TRANSLATED_PARAMS} GROUP BY ALL) base
    FULL JOIN (SELECT struct_pack({KEY_COLUMNS}) AS spot, val FROM ({NATIONAL_ROWS})) written USING (spot))
WHERE outcome <> 'clipped'
   OR param NOT IN {YEARLESS_PARAMS} AND coalesce(model_year, 0) NOT BETWEEN 2022 AND 2050"""

RECONCILIATION = f"""
SELECT country, param, model_year, count(*) AS n_lines, count(*) FILTER (k = 0) AS n_unmapped,
       count(*) FILTER (k > 1) AS n_shared, sum(amount) AS national_total,
       sum(if(k = 0, amount, 0)) AS unmapped_total, sum(amount * k) AS regional_total
FROM (SELECT line_id, country, param, model_year, coalesce(val, 0) AS amount,
             count(regional_code) AS k
      FROM ({NATIONAL_LINES}) LEFT JOIN ({TECHNOLOGY_MAPPING}) USING (country, technology)
      GROUP BY ALL)
WHERE model_year BETWEEN 2022 AND 2050 AND param IN (
    'CapitalCost', 'FixedCost', 'VariableCost', 'ResidualCapacity', 'TotalAnnualMaxCapacity')
GROUP BY ALL"""

_CODE_USES = f"""
SELECT param, set_name, code, count(*) AS n_rows
FROM (FROM (SELECT param, region_code AS "REGION", technology AS "TECHNOLOGY", fuel AS "FUEL",
                   emission AS "EMISSION", timeslice AS "TIMESLICE",
                   op_mode::VARCHAR AS "MODE_OF_OPERATION", model_year::VARCHAR AS "YEAR"
            FROM ({ASSEMBLED_DATASET}))
      UNPIVOT (code FOR set_name IN (COLUMNS(* EXCLUDE (param)))))
GROUP BY ALL"""

UNDECLARED_CODES = (
    f"FROM ({_CODE_USES}) ANTI JOIN ({MERGED_SETS}) USING (set_name, code)"
)

UNUSED_MEMBERS = f"""
SELECT set_name, code FROM ({MERGED_SETS}) WHERE set_name IN {list(DIMENSIONS)}
EXCEPT SELECT set_name, code FROM ({_CODE_USES})"""

REPEATED_KEYS = f"""
SELECT {KEY_COLUMNS}, count(*) AS n_rows, count(DISTINCT [val]) > 1 AS differs
FROM ({ASSEMBLED_DATASET}) GROUP BY ALL HAVING n_rows > 1"""

ORPHAN_COMMODITIES = f"""
WITH flows AS (
    SELECT fuel, count(DISTINCT technology) FILTER (gives) AS n_out,
           count(DISTINCT technology) FILTER (NOT gives) AS n_in
    FROM (SELECT side = 'out' AS gives, technology, fuel, val FROM ({NETWORK_EDGES})
          UNION ALL SELECT param = 'OutputActivityRatio', technology, fuel, val FROM ({BASE_LINES})
                    WHERE param IN ('InputActivityRatio', 'OutputActivityRatio'))
    WHERE technology IS NOT NULL AND fuel IS NOT NULL AND val > 0 GROUP BY fuel)
SELECT fuel, if(n_out > 0, 'no_use', 'no_producer') AS problem, coalesce(n_out, 0) AS n_producers,
       coalesce(n_in, 0) AS n_consumers, demands.fuel IS NOT NULL AS is_demand
FROM flows FULL JOIN ({DEMAND_COMMODITIES}) demands USING (fuel)
WHERE n_producers = 0 OR n_consumers = 0 AND NOT is_demand"""

CAPACITY_LIMIT_CONFLICTS = f"""
SELECT region_code, technology, min(model_year) AS first_year, max(model_year) AS last_year,
       max(excess) AS worst_excess
FROM (SELECT region_code, technology, model_year, existing.val - allowed.val AS excess,
             model_year - row_number() OVER (PARTITION BY region_code, technology
                                             ORDER BY model_year) AS run
      FROM ({RESIDUAL_CAPACITY}) existing
      JOIN ({MAX_CAPACITY}) allowed USING (region_code, technology, model_year)
      WHERE excess > 0.000001)
GROUP BY region_code, technology, run"""
