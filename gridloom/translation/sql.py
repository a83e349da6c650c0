"""DuckDB reference queries that tests use to validate the Spark translation jobs."""

from gridloom.catalog import CORE_LAYOUTS
from gridloom.functions.sql import TIMESLICES, YEARS
from gridloom.sources.sql import BASE_LINES, NATIONAL_LINES

KEY_COLUMNS = (
    "param, region_code, technology, fuel, emission, timeslice, op_mode, model_year"
)
YEARLESS_PARAMS = "('CapacityToActivityUnit', 'OperationalLife')"
AVERAGED_PARAMS = (
    "('CapacityFactor', 'CapacityToActivityUnit', 'EmissionActivityRatio')"
)
TRANSLATED_PARAMS = """('CapacityFactor', 'CapacityToActivityUnit', 'CapitalCost', 'FixedCost',
    'VariableCost', 'EmissionActivityRatio', 'ResidualCapacity', 'OperationalLife',
    'TotalAnnualMaxCapacity')"""

_ENTRIES_WITH_REGIONAL_CODE = """
SELECT *, CASE tech_class WHEN 'PowerPlants' THEN 'PWR' WHEN 'SupplyTechs' THEN 'SUP'
                          WHEN 'FinalTechs' THEN 'DEM' WHEN 'SpecifiedDemand' THEN '' END
          || target_code || node
          || CASE WHEN tech_class = 'PowerPlants' THEN '01'
                  WHEN tech_class <> 'SupplyTechs' AND target_code LIKE '%ELC' THEN '02'
                  ELSE '' END AS regional_code
FROM crosswalk WHERE regional_code IS NOT NULL"""

FLAT_CROSSWALK = f"""
SELECT DISTINCT left(node, 3) AS country, node, tech_class, target_code, source_code, regional_code
FROM ({_ENTRIES_WITH_REGIONAL_CODE}), unnest(source_codes) listed(source_code)
WHERE source_code IS NOT NULL"""

TECHNOLOGY_MAPPING = f"""
SELECT DISTINCT country, source_code AS technology, tech_class, regional_code
FROM ({FLAT_CROSSWALK}) WHERE tech_class <> 'SpecifiedDemand'"""

DEMAND_COMMODITIES = f"""
SELECT DISTINCT regional_code AS fuel FROM ({_ENTRIES_WITH_REGIONAL_CODE})
WHERE tech_class = 'SpecifiedDemand'"""

MAPPED_LINES = f"""
SELECT param, regional_code AS technology,
       CASE WHEN param NOT IN {YEARLESS_PARAMS} THEN n.model_year END AS model_year, val, sent_at
FROM ({NATIONAL_LINES}) n JOIN ({TECHNOLOGY_MAPPING}) USING (country, technology)
WHERE param IN {TRANSLATED_PARAMS} AND (param <> 'CapacityFactor' OR tech_class = 'PowerPlants')
  AND (param IN {YEARLESS_PARAMS} OR n.model_year BETWEEN 2022 AND 2050)"""

NATIONAL_ROWS = f"""
SELECT param, 'GLOBAL' AS region_code, technology, NULL::VARCHAR AS fuel,
       CASE WHEN param = 'EmissionActivityRatio' THEN 'CO2' END AS emission,
       timeslice, op_mode, model_year, val
FROM (SELECT param, technology, model_year,
             CASE WHEN param IN {AVERAGED_PARAMS} THEN avg(val) ELSE coalesce(sum(val), 0) END AS val
      FROM ({MAPPED_LINES}) GROUP BY param, technology, model_year)
LEFT JOIN {TIMESLICES} ON param = 'CapacityFactor'
LEFT JOIN (VALUES (1), (2)) modes(op_mode) ON param IN ('VariableCost', 'EmissionActivityRatio')
WHERE param <> 'CapacityFactor' OR val IS NOT NULL"""


def translated_parameters_sql(base_query: str) -> str:
    """Build a query that upserts translated national rows into the base rows.

    Duplicate keys in the base rows resolve to the row with the highest ``line_id``.
    """
    return f"""
    SELECT {KEY_COLUMNS}, val
    FROM (SELECT *, 1 AS layer FROM ({NATIONAL_ROWS})
          UNION ALL BY NAME SELECT *, 0 AS layer FROM ({base_query}) WHERE param IN {TRANSLATED_PARAMS})
    WHERE param IN {YEARLESS_PARAMS} OR model_year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY layer DESC, line_id DESC) = 1"""


TRANSLATED_PARAMETERS = (
    f"SELECT * EXCLUDE (fuel) FROM ({translated_parameters_sql(BASE_LINES)})"
)


def _parameter_sql(name: str) -> str:
    columns = ", ".join(CORE_LAYOUTS[name])
    return (
        f"SELECT {columns}, val FROM ({TRANSLATED_PARAMETERS}) WHERE param = '{name}'"
    )


CAPACITY_FACTOR = _parameter_sql("CapacityFactor")
CAPACITY_TO_ACTIVITY = _parameter_sql("CapacityToActivityUnit")
CAPITAL_COST = _parameter_sql("CapitalCost")
FIXED_COST = _parameter_sql("FixedCost")
VARIABLE_COST = _parameter_sql("VariableCost")
EMISSION_RATIO = _parameter_sql("EmissionActivityRatio")
RESIDUAL_CAPACITY = _parameter_sql("ResidualCapacity")
OPERATIONAL_LIFE = _parameter_sql("OperationalLife")
MAX_CAPACITY = _parameter_sql("TotalAnnualMaxCapacity")

UNIFORM_DEMAND_PROFILE = f"""
SELECT 'GLOBAL' AS region_code, fuel, timeslice, model_year, 0.125::DOUBLE AS val
FROM ({DEMAND_COMMODITIES}), {TIMESLICES}, {YEARS}"""

ANNUAL_DEMAND = f"""
SELECT 'GLOBAL' AS region_code, regional_code AS fuel, model_year, avg(val) AS val
FROM ({NATIONAL_LINES})
JOIN (SELECT DISTINCT country, source_code AS fuel, regional_code FROM ({FLAT_CROSSWALK})
      WHERE tech_class = 'SpecifiedDemand') USING (country, fuel)
WHERE param = 'SpecifiedAnnualDemand' AND model_year BETWEEN 2022 AND 2050
GROUP BY regional_code, model_year"""

CAPACITY_WEIGHTED_COSTS = f"""
WITH lines AS (FROM ({NATIONAL_LINES}) WHERE model_year BETWEEN 2022 AND 2050 AND val IS NOT NULL),
costs AS (SELECT country, technology, param, model_year, avg(val) AS cost FROM lines
          WHERE param IN ('CapitalCost', 'FixedCost') GROUP BY ALL),
weights AS (SELECT country, technology, model_year, sum(val) AS weight FROM lines
            WHERE param = 'ResidualCapacity' GROUP BY ALL HAVING weight > 0)
SELECT param, regional_code AS technology, model_year,
       coalesce(sum(cost * weight) / sum(weight), avg(cost)) AS val,
       count(*) AS n_sources, coalesce(sum(weight), 0) AS capacity
FROM costs LEFT JOIN weights USING (country, technology, model_year)
JOIN ({TECHNOLOGY_MAPPING}) USING (country, technology)
GROUP BY param, regional_code, model_year"""

APPORTIONED_CAPACITY = f"""
SELECT 'GLOBAL' AS region_code, regional_code AS technology, model_year, sum(share) AS val
FROM (SELECT *, coalesce(val, 0) / count(*) OVER (PARTITION BY line_id) AS share
      FROM ({NATIONAL_LINES}) JOIN ({TECHNOLOGY_MAPPING}) USING (country, technology))
WHERE param = 'ResidualCapacity' AND model_year BETWEEN 2022 AND 2050
GROUP BY regional_code, model_year"""

EMISSIONS_BY_SPECIES = f"""
SELECT 'GLOBAL' AS region_code, regional_code AS technology, emission,
       unnest([1, 2]) AS op_mode, model_year, avg(val) AS val
FROM ({NATIONAL_LINES}) JOIN ({TECHNOLOGY_MAPPING}) USING (country, technology)
WHERE param = 'EmissionActivityRatio' AND emission IS NOT NULL
  AND model_year BETWEEN 2022 AND 2050
GROUP BY regional_code, emission, model_year"""

_SERIES_KEY = (
    "country, param, region_code, technology, fuel, emission, timeslice, op_mode"
)

INTERPOLATED_YEARS = f"""
WITH known AS (
    SELECT {_SERIES_KEY}, model_year AS to_year, avg(val) AS to_val,
           lag(model_year) OVER series AS from_year, lag(avg(val)) OVER series AS from_val
    FROM ({NATIONAL_LINES}) WHERE val IS NOT NULL AND model_year IS NOT NULL
    GROUP BY {_SERIES_KEY}, model_year
    WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY model_year))
SELECT {_SERIES_KEY}, model_year,
       from_val + (to_val - from_val) * (model_year::DOUBLE - from_year)
                / (to_year::DOUBLE - from_year) AS val,
       from_year, to_year
FROM known JOIN {YEARS} ON model_year > from_year AND model_year < to_year"""

DEMAND_TREND = f"""
WITH points AS (
    SELECT country, fuel, model_year, ln(avg(val)) AS level FROM national_params
    WHERE param = 'SpecifiedAnnualDemand' AND fuel IS NOT NULL AND model_year IS NOT NULL
      AND val > 0 AND isfinite(val)
    GROUP BY ALL),
fits AS (
    SELECT country, fuel, regr_slope(level, model_year) AS slope, max(model_year) AS last_year,
           regr_intercept(level, model_year) AS intercept, count(*)::INT AS n_points
    FROM points GROUP BY ALL HAVING n_points >= 3)
SELECT country, fuel, model_year, exp(intercept + slope * model_year) AS val,
       exp(slope) AS growth_factor, n_points
FROM fits JOIN {YEARS} ON model_year > last_year"""

HOURS_OF_THE_YEAR = """
SELECT m, h, day(last_day(make_date(2023, m, 1))) AS n_days,
       'S' || (m + 5) // 6 || 'D' || (h + 5) // 6 AS regional
FROM range(1, 13) months(m), range(1, 25) hours(h)"""

REMAPPED_TIMESLICES = f"""
WITH covered AS (
    SELECT DISTINCT node, timeslice, m, h, n_days, regional
    FROM (SELECT *, coalesce(start_hour, 1) AS a, coalesce(end_hour, 25) AS b
          FROM national_timeslices), ({HOURS_OF_THE_YEAR})
    WHERE (coalesce(len(months), 0) = 0 OR list_contains(months, m))
      AND if(b < a, h >= a OR h < b, h >= a AND h < b)),
common AS (
    SELECT node, timeslice, regional, sum(n_days) AS shared,
           sum(sum(n_days)) OVER (PARTITION BY node, timeslice) AS whole
    FROM covered GROUP BY node, timeslice, regional),
means AS (
    SELECT country, param, if(param = 'CapacityFactor', technology, fuel) AS source_code,
           if(param = 'CapacityFactor', 'PowerPlants', 'SpecifiedDemand') AS tech_class,
           if(param = 'SpecifiedAnnualDemand', NULL, timeslice) AS timeslice, model_year,
           avg(val) AS v
    FROM ({NATIONAL_LINES}) WHERE val NOTNULL AND model_year BETWEEN 2022 AND 2050
    GROUP BY 1, 2, 3, 4, 5, 6),
given AS (
    SELECT param, regional_code, model_year, country, node, source_code, regional,
           if(param = 'CapacityFactor', sum(v * shared) / sum(shared), sum(v * shared / whole)) AS x
    FROM means JOIN ({FLAT_CROSSWALK}) USING (country, tech_class, source_code)
    JOIN common USING (node, timeslice)
    WHERE param IN ('CapacityFactor', 'SpecifiedDemandProfile') GROUP BY 1, 2, 3, 4, 5, 6, 7),
weighed AS (
    SELECT given.*, greatest(coalesce(v, 0), 0) AS weight
    FROM given LEFT JOIN (FROM means WHERE param = 'SpecifiedAnnualDemand')
    USING (country, source_code, model_year)),
totals AS (
    SELECT param, regional_code, model_year, sum(weight) AS total, count(*) AS n_sources
    FROM (SELECT DISTINCT * EXCLUDE (regional, x) FROM weighed) GROUP BY ALL)
SELECT param, 'GLOBAL' AS region_code,
       if(param = 'CapacityFactor', regional_code, NULL) AS technology,
       if(param = 'CapacityFactor', NULL, regional_code) AS fuel, regional AS timeslice, model_year,
       CASE WHEN param = 'CapacityFactor' THEN avg(x) WHEN total > 0 THEN sum(x * weight) / total
            ELSE sum(x) / n_sources END AS val
FROM weighed JOIN totals USING (param, regional_code, model_year)
GROUP BY param, regional_code, regional, model_year, total, n_sources"""
