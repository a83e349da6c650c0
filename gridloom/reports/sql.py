"""DuckDB reference queries for the exact reports, used as test oracles for the Spark jobs."""

from gridloom.sources.sql import BASE_LINES
from gridloom.translation.sql import (
    ANNUAL_DEMAND,
    HOURS_OF_THE_YEAR,
    REMAPPED_TIMESLICES,
    TRANSLATED_PARAMETERS,
)

_PLANT_ROWS = f"""
FROM ({TRANSLATED_PARAMETERS})
WHERE region_code = 'GLOBAL' AND val NOTNULL AND length(technology) = 13
  AND technology LIKE 'PWR%01'"""

CAPACITY_MIX = f"""
SELECT area_level, area, technology[4:6] AS fuel, model_year, sum(val) AS capacity,
       sum(val) / nullif(sum(sum(val)) OVER (PARTITION BY area_level, area, model_year), 0)
           AS fuel_share
FROM (SELECT *, unnest(['node', 'country', 'model']) AS area_level,
             unnest([technology[7:11], technology[7:9], 'GLOBAL']) AS area
      FROM ({_PLANT_ROWS}) WHERE param = 'ResidualCapacity')
GROUP BY area_level, area, technology[4:6], model_year"""

GENERATION_ADEQUACY = f"""
WITH plants AS ({_PLANT_ROWS}),
generation AS (
    SELECT technology[7:11] AS node, model_year,
           sum(val * coalesce(factor, 1) * coalesce(unit, 31.536)) AS made
    FROM plants
    LEFT JOIN (SELECT technology, model_year, avg(val) AS factor FROM plants
               WHERE param = 'CapacityFactor' GROUP BY ALL) USING (technology, model_year)
    LEFT JOIN (SELECT technology, val AS unit FROM plants
               WHERE param = 'CapacityToActivityUnit') USING (technology)
    WHERE param = 'ResidualCapacity' GROUP BY ALL),
load AS (
    SELECT fuel[7:11] AS node, model_year, sum(val) AS needed FROM ({ANNUAL_DEMAND})
    WHERE val NOTNULL AND length(fuel) = 13 AND fuel[4:6] = 'ELC' AND fuel LIKE '%02' GROUP BY ALL)
SELECT node, model_year, coalesce(made, 0) AS supply, coalesce(needed, 0) AS demand,
       supply / nullif(demand, 0) AS coverage
FROM generation FULL JOIN load USING (node, model_year)"""

PEAK_LOADS = f"""
WITH plants AS MATERIALIZED ({_PLANT_ROWS}),
remapped AS MATERIALIZED ({REMAPPED_TIMESLICES}),
slices AS (
    SELECT regional AS timeslice, sum(n_days) AS n_hours FROM ({HOURS_OF_THE_YEAR}) GROUP BY ALL),
loads AS (
    SELECT fuel[7:11] AS node, model_year, timeslice,
           sum(demands.val * coalesce(remapped.val, if(has_profile, 0, 0.125)))
               / (31.536 * any_value(n_hours) / 8760) AS power
    FROM (FROM ({ANNUAL_DEMAND}), slices) demands
    LEFT JOIN remapped USING (fuel, model_year, timeslice)
    LEFT JOIN (SELECT DISTINCT fuel, model_year, true AS has_profile FROM remapped)
    USING (fuel, model_year)
    WHERE demands.val NOTNULL AND length(fuel) = 13 AND fuel[4:6] = 'ELC' AND fuel LIKE '%02'
    GROUP BY 1, 2, 3),
peaks AS (
    SELECT node, model_year, min(timeslice) AS timeslice, peak_load
    FROM (SELECT *, max(power) OVER (PARTITION BY node, model_year) AS peak_load FROM loads)
    WHERE peak_load - power <= 1e-9 * abs(peak_load) GROUP BY ALL)
SELECT node, model_year, timeslice, peak_load,
       coalesce(sum(capacity * coalesce(remapped.val, flat, 1)), 0) AS available_capacity,
       available_capacity / nullif(peak_load, 0) AS coverage
FROM peaks
LEFT JOIN (SELECT technology, technology[7:11] AS node, model_year, val AS capacity FROM plants
           WHERE param = 'ResidualCapacity') USING (node, model_year)
LEFT JOIN remapped USING (technology, timeslice, model_year)
LEFT JOIN (SELECT technology, timeslice, model_year, val AS flat FROM plants
           WHERE param = 'CapacityFactor') USING (technology, timeslice, model_year)
GROUP BY node, model_year, timeslice, peak_load"""

TECHNOLOGY_DATA_SHEET = f"""
WITH figures AS (FROM ({TRANSLATED_PARAMETERS}) WHERE region_code = 'GLOBAL' AND technology NOTNULL)
FROM (SELECT technology, model_year,
             max(val) FILTER (param = 'CapitalCost') AS capital_cost,
             max(val) FILTER (param = 'FixedCost') AS fixed_cost,
             avg(val) FILTER (param = 'VariableCost') AS variable_cost,
             max(val) FILTER (param = 'ResidualCapacity') AS residual_capacity,
             max(val) FILTER (param = 'TotalAnnualMaxCapacity') AS max_capacity,
             avg(val) FILTER (param = 'CapacityFactor') AS capacity_factor,
             avg(val) FILTER (param = 'EmissionActivityRatio' AND emission = 'CO2') AS co2_ratio
      FROM figures WHERE model_year IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT technology, max(val) FILTER (param = 'OperationalLife') AS operational_life,
                  max(val) FILTER (param = 'CapacityToActivityUnit') AS capacity_to_activity
           FROM figures GROUP BY ALL) USING (technology)"""

LEVELIZED_COSTS = f"""
WITH lines AS (FROM ({BASE_LINES}) WHERE region_code = 'GLOBAL'),
discount AS (
    SELECT coalesce(last(val ORDER BY line_id), 0.05) AS r FROM lines WHERE param = 'DiscountRate'),
availability AS (
    SELECT technology, model_year, last(val ORDER BY line_id) AS available
    FROM lines WHERE param = 'AvailabilityFactor' GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY node, model_year ORDER BY round(unit_cost, 6))::INT AS merit
FROM (SELECT technology[7:11] AS node, technology, model_year,
             (capital_cost / if(r = 0, operational_life, (1 - pow(1 + r, -operational_life)) / r)
                 + coalesce(fixed_cost, 0)) / yearly + coalesce(variable_cost, 0) AS unit_cost
      FROM (SELECT *, coalesce(capacity_factor, 1) * coalesce(capacity_to_activity, 31.536)
                          * coalesce(available, 1) AS yearly
            FROM ({TECHNOLOGY_DATA_SHEET}) LEFT JOIN availability USING (technology, model_year)),
           discount
      WHERE length(technology) = 13 AND technology LIKE 'PWR%01'
        AND capital_cost IS NOT NULL AND operational_life > 0 AND yearly > 0)"""
