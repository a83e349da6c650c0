"""DuckDB reference queries for the output of the full-dataset jobs, used as test oracles."""

from gridloom.catalog import CORE_LAYOUTS, INDEX_COLUMNS
from gridloom.land import sql as land
from gridloom.sources.sql import BASE_LINES, BASE_SET_MEMBERS
from gridloom.structure import sql as structure
from gridloom.topology.sql import depths_sql
from gridloom.translation.sql import (
    AVERAGED_PARAMS,
    MAPPED_LINES,
    KEY_COLUMNS,
    TRANSLATED_PARAMS,
    UNIFORM_DEMAND_PROFILE,
    translated_parameters_sql,
)

_MAX_BASE_LINE_ID = "(SELECT coalesce(max(line_id), 0) FROM base_params)"

_FARM_LINES = f"""
SELECT 'ResidualCapacity' AS param, * EXCLUDE (code),
       {_MAX_BASE_LINE_ID} + rank() OVER (ORDER BY code) AS line_id FROM ({structure.RETIRING_ASSETS})
UNION ALL
SELECT 'CapitalCost', * EXCLUDE (entry_id), {_MAX_BASE_LINE_ID} + rank() OVER (ORDER BY entry_id)
FROM ({structure.COSTED_ASSETS})"""

FRESH_MODEL = f"""
{structure.ratio_rows_sql(structure.FRESH_NETWORK_EDGES)}
UNION ALL BY NAME SELECT * EXCLUDE (line_id) FROM ({_FARM_LINES})"""

_APPENDED_LINES = f"""
FROM ({BASE_LINES}) WHERE param <> 'CapacityToActivityUnit'
UNION ALL BY NAME {structure.ratio_rows_sql(structure.NETWORK_EDGES)}
UNION ALL BY NAME FROM ({_FARM_LINES})
UNION ALL BY NAME
SELECT 'CapacityToActivityUnit' AS param, * FROM ({structure.DEFAULT_CAPACITY_UNITS})"""

BASE_WITH_STRUCTURE = f"SELECT {KEY_COLUMNS}, val FROM ({_APPENDED_LINES})"


def _translated_dataset_sql(base_sql: str) -> str:
    return f"""
    WITH underlying AS ({base_sql})
    FROM ({translated_parameters_sql("FROM underlying")})
    UNION ALL BY NAME SELECT 'SpecifiedDemandProfile' AS param, * FROM ({UNIFORM_DEMAND_PROFILE})
    UNION ALL BY NAME SELECT {KEY_COLUMNS}, val FROM underlying
                      WHERE param NOT IN {TRANSLATED_PARAMS}
                        AND param <> 'SpecifiedDemandProfile'"""


TRANSLATED_DATASET = _translated_dataset_sql(BASE_LINES)
ASSEMBLED_DATASET = _translated_dataset_sql(_APPENDED_LINES)

_WATER_BALANCES = f"""
(FROM ({land.CROP_WATER_BALANCE}) UNION ALL BY NAME FROM ({land.LAND_COVER_WATER_BALANCE}))"""
_WATER_EDGES = f"""
SELECT if(figure IN ('WTRPRC', 'AGRWAT'), 'in', 'out') AS side, technology,
       figure || country AS fuel, op_mode, val
FROM {_WATER_BALANCES} UNPIVOT (val FOR figure IN (
    precip AS WTRPRC, irrigation AS AGRWAT, evap AS WTREVT, groundwater AS WTRGRC, runoff AS WTRSUR
))"""
_ALL_EDGES = " UNION ALL ".join(
    f"SELECT side, technology, fuel, op_mode, val FROM ({edges_sql}) WHERE val <> 0"
    for edges_sql in (
        structure.NETWORK_EDGES,
        structure.GRID_PLANT_EDGES,
        structure.TRANSFORMATION_EDGES,
        land.LAND_SUPPLY_EDGES,
        land.WATER_SUPPLY_EDGES,
        land.CLUSTER_LAND_INPUTS,
        land.CROP_YIELD_RATIOS,
        land.COOLING_WATER_EDGES,
        _WATER_EDGES,
    )
)

LAND_WATER_RATIOS = f"""
SELECT param, technology, fuel, op_mode, val, count(*) AS n_rows
FROM ({structure.ratio_rows_sql(_ALL_EDGES)}) GROUP BY ALL"""

EXPORTED_LINES = f"""
SELECT param,
       row_number() OVER (PARTITION BY param ORDER BY
           {", ".join(f"{column} NULLS FIRST" for column in INDEX_COLUMNS)}, line_id) AS line_no,
       {", ".join(INDEX_COLUMNS)}, val
FROM (SELECT param, nullif(COLUMNS('region_code|technology|fuel|emission|timeslice'), ''),
             op_mode, model_year, val, line_id
      FROM ({BASE_LINES}) WHERE param IN {list(CORE_LAYOUTS)})"""

LATE_FIGURES = f"""
SELECT param, technology, model_year, count(*) FILTER (is_late) AS n_late,
       CASE WHEN param IN {AVERAGED_PARAMS} THEN avg(val) FILTER (NOT is_late)
            ELSE sum(coalesce(val, 0)) FILTER (NOT is_late) END AS old_val,
       CASE WHEN param IN {AVERAGED_PARAMS} THEN avg(val) ELSE sum(coalesce(val, 0)) END AS new_val
FROM (SELECT *, coalesce(sent_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00', false) AS is_late
      FROM ({MAPPED_LINES}))
GROUP BY param, technology, model_year HAVING n_late > 0"""

POOL_DATASETS = f"""
WITH pools AS (
    SELECT grid, list(country) AS countries
    FROM (FROM country_nodes QUALIFY row_number() OVER (PARTITION BY country ORDER BY entry_id) = 1)
    WHERE grid IS NOT NULL GROUP BY grid),
named AS (
    SELECT *, CASE WHEN param IN ('SpecifiedAnnualDemand', 'SpecifiedDemandProfile')
                       THEN [if(fuel LIKE 'ELC%', fuel[4:6], fuel[7:9])]
                   WHEN technology[:3] IN ('PWR', 'RNW', 'SUP') THEN [technology[7:9]]
                   WHEN technology[:3] = 'DEM' THEN [technology[10:12]]
                   WHEN technology[:3] = 'TRN' THEN [technology[4:6], technology[9:11]]
                   WHEN technology[:3] = 'LND' THEN [left(right(technology, 5), 3)]
                   ELSE [] END AS its_countries
    FROM ({ASSEMBLED_DATASET}))
SELECT grid, {KEY_COLUMNS}, val FROM named JOIN pools ON list_has_all(countries, its_countries)"""

_DEAD_TECHNOLOGIES_CTE = f"""
WITH RECURSIVE assembled AS MATERIALIZED ({ASSEMBLED_DATASET}),
edges AS MATERIALIZED (
    SELECT DISTINCT if(param = 'InputActivityRatio', 'in', 'out') AS side, technology, fuel, op_mode
    FROM assembled
    WHERE param IN ('InputActivityRatio', 'OutputActivityRatio') AND val > 0
      AND technology NOTNULL AND fuel NOTNULL AND op_mode NOTNULL),
unmet AS (FROM edges ANTI JOIN ({depths_sql("FROM edges")}) USING (fuel) WHERE side = 'in'),
running AS MATERIALIZED (FROM edges ANTI JOIN unmet USING (technology, op_mode)),
useful AS (
    SELECT technology, op_mode FROM running
    WHERE technology LIKE 'EXP%' OR side = 'out' AND fuel IN (
        SELECT fuel FROM assembled
        WHERE param IN ('SpecifiedAnnualDemand', 'SpecifiedDemandProfile'))
    UNION
    SELECT giver.technology, giver.op_mode
    FROM useful JOIN running taker USING (technology, op_mode)
    JOIN running giver ON giver.fuel = taker.fuel AND giver.side = 'out' AND taker.side = 'in'),
dead AS (
    SELECT DISTINCT technology,
           if(technology IN (SELECT technology FROM running), 'serves_no_demand', 'cannot_run')
               AS reason
    FROM edges ANTI JOIN useful USING (technology))"""

DEAD_TECHNOLOGIES = f"{_DEAD_TECHNOLOGIES_CTE} FROM dead"
PRUNED_DATASET = (
    f"{_DEAD_TECHNOLOGIES_CTE} FROM assembled ANTI JOIN dead USING (technology)"
)

_NEW_CODES = f"""
WITH merged AS (
    SELECT map(list(node), list(country || 'XX')) AS node_of
    FROM ({structure.NUMBERED_NODES}) WHERE length(node) = 5)
SELECT set_name, code, CASE
    WHEN set_name = 'TECHNOLOGY' AND code LIKE 'TRN%' AND length(code) = 13 THEN CASE
        WHEN node_of[code[4:8]] = node_of[code[9:13]] THEN NULL
        ELSE 'TRN' || coalesce(node_of[code[4:8]], code[4:8])
                   || coalesce(node_of[code[9:13]], code[9:13]) END
    WHEN set_name = 'TECHNOLOGY' AND code LIKE 'MIN%' OR length(code) < 8 THEN code
    WHEN node_of[code[-5:]] NOTNULL THEN code[:-6] || node_of[code[-5:]]
    WHEN code[-2:] IN ('01', '02') AND node_of[code[-7:-3]] NOTNULL
        THEN code[:-8] || node_of[code[-7:-3]] || code[-2:]
    ELSE code END AS new_code
FROM merged,
     (SELECT 'TECHNOLOGY' AS set_name, technology AS code FROM ({BASE_LINES})
      UNION SELECT 'FUEL', fuel FROM ({BASE_LINES})
      UNION SELECT set_name, code FROM ({BASE_SET_MEMBERS})
            WHERE set_name IN ('TECHNOLOGY', 'FUEL'))"""

COLLAPSED_CODES = f"FROM ({_NEW_CODES}) WHERE code IS DISTINCT FROM new_code"

COLLAPSED_DATASET = f"""
WITH codes AS ({_NEW_CODES}),
counted AS (
    FROM ({BASE_LINES}) QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY line_id DESC) = 1)
SELECT param, region_code, t.new_code AS technology, f.new_code AS fuel, emission, timeslice,
       op_mode, model_year,
       if(param IN ('ResidualCapacity', 'TotalAnnualMaxCapacity', 'SpecifiedAnnualDemand'),
          sum(val), avg(val)) AS val
FROM counted
LEFT JOIN codes t ON t.set_name = 'TECHNOLOGY' AND t.code = counted.technology
LEFT JOIN codes f ON f.set_name = 'FUEL' AND f.code = counted.fuel
WHERE counted.technology IS NULL OR t.new_code IS NOT NULL
GROUP BY param, region_code, t.new_code, f.new_code, emission, timeslice, op_mode, model_year"""
