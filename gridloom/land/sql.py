"""DuckDB reference queries for the land and water structure, used to verify the Spark jobs."""

from gridloom.functions.sql import (
    to_double_sql,
    nan_to_null_sql,
    trim_sql,
    round_significant_sql,
)
from gridloom.structure.sql import LAND_REGIONS, edges_sql

_LINES = f"""
SELECT line_id, country, file_kind,
       [{trim_sql("field")} FOR field IN string_split(raw_line, ',')] AS fields,
       line_id = min(line_id) OVER (PARTITION BY country, file_kind) AS is_header
FROM cluster_lines WHERE country IN (SELECT country FROM country_nodes)"""

_CLUSTER_LINES = f"""
SELECT country, file_kind, cluster_id, arg_max(fields, line_id) AS fields
FROM (SELECT *, if(length(fields[1]) = 1, '0', '') || fields[1] AS cluster_id FROM ({_LINES}))
WHERE NOT is_header AND cluster_id <> '' GROUP BY ALL"""

_CROP_COLUMNS = f"""
SELECT country, file_kind, min(at_field) AS place, array_to_string(words[:-3], ' ') AS crop,
       array_to_string(words[:-3], ' ') || words[-1][1] || words[-2][1] AS combo
FROM (SELECT *, regexp_extract_all(heading, '[^ ]+') AS words
      FROM (SELECT *, unnest(fields) AS heading, generate_subscripts(fields, 1) AS at_field
            FROM ({_LINES}) WHERE is_header))
WHERE len(words) >= 3 AND file_kind IN ('yield', 'evap', 'deficit')
  AND at_field > if(file_kind = 'yield', 10, 1)
GROUP BY ALL"""

CLUSTER_CELLS = f"""
SELECT country, file_kind, cluster_id, combo, crop, {to_double_sql("fields[place]")} AS val
FROM ({_CLUSTER_LINES}) JOIN ({_CROP_COLUMNS}) USING (country, file_kind)
UNION ALL
SELECT country, file_kind, cluster_id, NULL, NULL, {to_double_sql("fields[2]")}
FROM ({_CLUSTER_LINES}) WHERE file_kind = 'precip'"""

CLUSTER_MEASURES = f"""
WITH cells AS ({CLUSTER_CELLS})
SELECT country, cluster_id, y.combo, y.crop, 'LNDAGR' || country || 'C' || cluster_id AS technology,
       y.combo[-2] AS intensity, y.combo[-1] AS water_kind,
       y.val AS crop_yield, p.val AS precip, e.val AS evap, d.val AS deficit
FROM (FROM cells WHERE file_kind = 'yield') y
LEFT JOIN (FROM cells WHERE file_kind = 'evap') e USING (country, cluster_id, combo)
LEFT JOIN (FROM cells WHERE file_kind = 'deficit') d USING (country, cluster_id, combo)
LEFT JOIN (FROM cells WHERE file_kind = 'precip') p USING (country, cluster_id)"""

CLUSTER_GAPS = f"""
WITH measures AS ({CLUSTER_MEASURES})
SELECT country, count(DISTINCT cluster_id) AS n_clusters, count(combo) AS n_modes,
       count(combo) - count(crop_yield) AS no_yield, count(combo) - count(precip) AS no_precip,
       count(combo) - count(evap) AS no_evap,
       count(*) FILTER (combo NOT LIKE '%R' AND deficit IS NULL) AS no_deficit
FROM ({LAND_REGIONS}) LEFT JOIN measures USING (country) GROUP BY country"""

LAND_MODES = f"""
SELECT row_number() OVER (ORDER BY kind, first_seen, code)::INT AS op_mode, kind, code, descr
FROM (SELECT 'crop' AS kind, combo AS code, combo AS descr, min([entry_id, place]) AS first_seen
      FROM ({_CROP_COLUMNS}) JOIN ({LAND_REGIONS}) USING (country)
      WHERE file_kind = 'yield' GROUP BY combo
      UNION ALL SELECT list_name, code, descr, NULL FROM model_spec WHERE list_name = 'land_use')"""

_ALLOCATIONS = edges_sql(
    f"({LAND_MODES})",
    "'in', 'LND' || code || 'TOT', 'LTOT', 1, 1",
    "'out', 'LND' || code || 'TOT', 'L' || code || 'TOT', 1, 1",
)
LAND_SUPPLY_EDGES = f"{_ALLOCATIONS} UNION SELECT 'out', 'MINLNDTOT', 'LTOT', 1, 1"

_WATER_SUPPLY = edges_sql(
    f"({LAND_REGIONS}), (VALUES ('AGR', 'AGR'), ('PUB', 'COM')) users(sector, power)",
    "'out', 'MINPRC' || country, 'WTRPRC' || country, 1, 1",
    "'in', 'DEM' || sector || 'SUR' || country, 'WTRSUR' || country, 1, 1",
    "'out', 'DEM' || sector || 'SUR' || country, sector || 'WAT' || country, 1, 1",
    "'in', 'DEM' || sector || 'GWT' || country, power || 'ELC' || grid || '02', 1, 0.0173",
    "'out', 'DEM' || sector || 'GWT' || country, sector || 'WAT' || country, 1, 1",
)
WATER_SUPPLY_EDGES = f"{_WATER_SUPPLY} WHERE fuel IS NOT NULL"

COOLING_WATER_EDGES = edges_sql(
    f"""grid_plants JOIN (SELECT grid, arg_min(country, entry_id) AS r FROM ({LAND_REGIONS})
                          GROUP BY grid) ON grid = plant[7:7]""",
    f"'in', plant, 'PWRWAT' || r, 1, {nan_to_null_sql('water_in')}",
    f"'out', plant, 'WTRSUR' || r, 1, {nan_to_null_sql('water_out')}",
    "'in', 'DEMPWRSUR' || r, 'WTRSUR' || r, 1, 1",
    "'out', 'DEMPWRSUR' || r, 'PWRWAT' || r, 1, 1",
)

_CROP_ROWS = f"""
FROM ({CLUSTER_MEASURES}) JOIN ({LAND_MODES}) ON kind = 'crop' AND code = combo"""

_COVER_ROWS = f"""
SELECT country, 'LNDAGR' || country || 'C' || cluster_id AS technology, op_mode, code, val AS rain,
       {nan_to_null_sql("evap_share")} AS evap_share, {nan_to_null_sql("groundwater_share")} AS groundwater_share
FROM (FROM ({_CLUSTER_LINES}) WHERE file_kind = 'yield')
LEFT JOIN (FROM ({CLUSTER_CELLS}) WHERE file_kind = 'precip') USING (country, cluster_id),
     (FROM model_spec JOIN ({LAND_MODES}) m USING (code)
      WHERE list_name = 'land_use' AND m.kind = 'land_use')"""

CLUSTER_LAND_INPUTS = edges_sql(
    f"""(SELECT technology, code, op_mode FROM ({_CROP_ROWS})
         UNION ALL SELECT technology, code, op_mode FROM ({_COVER_ROWS}))""",
    "'in', technology, 'L' || code || 'TOT', op_mode, 1",
)

CROP_YIELD_RATIOS = f"""
SELECT 'out' AS side, technology, 'CRP' || crop AS fuel, op_mode,
       {round_significant_sql("crop_yield * ratio")} AS val
FROM ({_CROP_ROWS}) JOIN model_spec f ON list_name = 'yield_factor' AND f.code = crop[1:3]
WHERE crop_yield * {nan_to_null_sql("ratio")} IS NOT NULL"""

CROP_WATER_BALANCE = f"""
SELECT *, {round_significant_sql("(precip + irrigation - evap) * 0.051::DOUBLE")} AS groundwater,
       {round_significant_sql("(precip + irrigation - evap) * (1 - 0.051::DOUBLE)")} AS runoff
FROM (SELECT country, technology, op_mode, {round_significant_sql("precip")} AS precip,
             CASE WHEN combo LIKE '%R' OR {round_significant_sql("deficit")} < 0.0001::DOUBLE THEN 0
                  ELSE {round_significant_sql("deficit")} END AS irrigation,
             {round_significant_sql("evap")} AS evap
      FROM ({_CROP_ROWS}))"""

LAND_COVER_WATER_BALANCE = f"""
SELECT country, technology, op_mode, precip, evap,
       {round_significant_sql("(precip - evap) * groundwater_share")} AS groundwater,
       {round_significant_sql("(precip - evap) * (1 - groundwater_share)")} AS runoff
FROM (SELECT *, {round_significant_sql("precip * evap_share")} AS evap
      FROM (SELECT *, {round_significant_sql("rain")} AS precip FROM ({_COVER_ROWS})))"""
