"""DuckDB reference queries for the generated model structure, used to test the Spark jobs."""

from gridloom.functions.sql import YEARS, nan_to_null_sql
from gridloom.sources.sql import BASE_SET_MEMBERS

NUMBERED_NODES = """
WITH mentions AS (
    SELECT entry_id, country, nodes IS NULL AS is_default, country_order,
           unnest(listed) AS node, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, coalesce(nodes, [country || 'XX']) AS listed,
                 min(entry_id) OVER (PARTITION BY country) AS country_order FROM country_nodes))
SELECT node, country, is_default,
       row_number() OVER (ORDER BY country_order, entry_id, place) AS node_no
FROM (FROM mentions WHERE node IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY node ORDER BY entry_id, place) = 1)"""

LAND_REGIONS = """
SELECT country, entry_id, grid FROM country_nodes
QUALIFY row_number() OVER (PARTITION BY country ORDER BY entry_id) = 1"""


def edges_sql(source: str, *edge_exprs: str) -> str:
    """Build a query for distinct edges from ``side, technology, fuel, mode, ratio`` select lists."""
    union_sql = " UNION ALL ".join(
        f"SELECT {edge_expr}::DOUBLE FROM {source}" for edge_expr in edge_exprs
    )
    return f"SELECT DISTINCT * FROM ({union_sql}) edges(side, technology, fuel, op_mode, val)"


_MINING_EDGE_EXPRS = (
    "'out', 'MIN' || f || c, f, 1, 1",
    "'out', 'MIN' || f || c, f || c, 2, 1",
    "'in', 'MIN' || f || 'INT', f, 1, 1",
    "'out', 'MIN' || f || 'INT', f || 'INT', 1, 1",
)
_DEMAND = edges_sql(
    "nodes, uses",
    "'in', 'DEM' || s || f || n || tail, f || n || tail, 1, 1",
    "'out', 'DEM' || s || f || n || tail, s || f || n || tail, 1, 1",
)
_SUPPLY = edges_sql(
    "nodes, uses WHERE f <> 'ELC'",
    "'in', 'SUP' || f || n, f || 'INT', 1, 1",
    "'in', 'SUP' || f || n, f || c, 2, 1",
    "'out', 'SUP' || f || n, f || n, 1, 1",
    "'out', 'SUP' || f || n, f || n, 2, 1",
)
_EXTRACTION = edges_sql(
    "nodes, uses WHERE node_no = 1 AND f <> 'ELC' AND f NOT IN (FROM known_fuels)",
    *_MINING_EDGE_EXPRS,
)
_RENEWABLE = edges_sql(
    "new_plants WHERE kind = 'RNW'",
    "'in', plant, f || n, 1, ratio",
    "'out', plant, 'ELC' || n || '01', 1, 1",
    "'out', 'RNW' || f || n, f || n, 1, 1",
)
_THERMAL = edges_sql(
    "new_plants WHERE kind IS DISTINCT FROM 'RNW'",
    "'in', plant, f || 'INT', 1, ratio",
    "'in', plant, f || c, 2, ratio",
    "'out', plant, 'ELC' || n || '01', 1, 1",
    "'out', plant, 'ELC' || n || '01', 2, 1",
    *_MINING_EDGE_EXPRS,
)
_TRADE = edges_sql("roles", "if(prefix = 'EXP', 'in', 'out'), prefix || f, f, 1, 1")


def _network_sql(statement: str, over_base: bool = True) -> str:
    """Prefix a statement with the CTEs that generate the chains missing from the base model.

    If ``over_base`` is false, the base is treated as empty and all chains are generated.
    """
    return f"""
    WITH base AS (FROM ({BASE_SET_MEMBERS}) WHERE {over_base}),
    known AS (SELECT code AS technology FROM base WHERE set_name = 'TECHNOLOGY'),
    known_fuels AS (SELECT code FROM base WHERE set_name = 'FUEL'),
    nodes AS (SELECT node AS n, country AS c, node_no FROM ({NUMBERED_NODES})),
    listed AS (SELECT list_name, code, f FROM model_spec, unnest(fuels) items(f)
               WHERE f IS NOT NULL),
    uses AS (SELECT code AS s, f, if(f = 'ELC', '02', '') AS tail FROM listed
             WHERE list_name = 'end_use'),
    roles AS (FROM listed JOIN (VALUES ('import', 'IMP', 1), ('mining', 'MIN', 2),
                                       ('renewable', 'RNW', 3), ('export', 'EXP', 4)
                               ) r(code, prefix, rank) USING (code)
              WHERE list_name = 'fuel_role'),
    new_plants AS (
        SELECT *, 'PWR' || f || n || '01' AS plant
        FROM nodes, (SELECT code[4:6] AS f, kind, {nan_to_null_sql("ratio")} AS ratio FROM model_spec
                     WHERE list_name = 'plant'
                     QUALIFY row_number() OVER (PARTITION BY code[4:6] ORDER BY entry_id) = 1)
        WHERE plant NOT IN (FROM known)),
    wanted AS (
        SELECT 'demand' AS chain, * FROM ({_DEMAND})
        UNION ALL SELECT 'supply', * FROM ({_SUPPLY})
        UNION ALL SELECT 'extraction', * FROM ({_EXTRACTION})
        UNION ALL SELECT 'renewable', * FROM ({_RENEWABLE})
        UNION ALL SELECT 'thermal', * FROM ({_THERMAL})
        UNION ALL SELECT 'trade', * FROM ({_TRADE})),
    made AS (FROM wanted ANTI JOIN known USING (technology)),
    named AS (
        SELECT 'TECHNOLOGY' AS set_name, technology AS code FROM made
        UNION SELECT 'FUEL', fuel FROM made
        UNION SELECT 'FUEL', fuel FROM wanted WHERE chain IN ('demand', 'supply', 'trade')
        EXCEPT SELECT 'FUEL', 'ELC' || n || unnest(['01', '02']) FROM nodes)
    {statement}"""


def _chain_sql(chain_name: str) -> str:
    return _network_sql(
        f"SELECT * EXCLUDE (chain) FROM made WHERE chain = '{chain_name}'"
    )


DEMAND_EDGES = _chain_sql("demand")
SUPPLY_EDGES = _chain_sql("supply")
EXTRACTION_EDGES = _chain_sql("extraction")
RENEWABLE_PLANT_EDGES = _chain_sql("renewable")
THERMAL_PLANT_EDGES = _chain_sql("thermal")
TRADE_EDGES = _chain_sql("trade")

_NONZERO_EDGES = "SELECT DISTINCT * EXCLUDE (chain) FROM made WHERE val <> 0"
NETWORK_EDGES = _network_sql(_NONZERO_EDGES)
FRESH_NETWORK_EDGES = _network_sql(_NONZERO_EDGES, over_base=False)

FRESH_SETS = _network_sql(
    f"""
    SELECT set_name, code,
           if(set_name = 'TECHNOLOGY' AND code IN (
                  SELECT 'DEM' || s || f || n || tail FROM nodes, uses WHERE f = 'ELC'),
              'Demand technology for ', '') AS descr,
           '#000000' AS color
    FROM named
    UNION ALL SELECT 'YEAR', model_year::VARCHAR, NULL, '#000000' FROM {YEARS}
    UNION ALL SELECT upper(list_name), code, descr, color FROM model_spec
              WHERE list_name IN ('emission', 'timeslice', 'region')""",
    over_base=False,
)

MERGED_SETS = _network_sql("""
    SELECT set_name, code, min(origin) AS origin
    FROM (SELECT set_name, code, 'base' AS origin FROM base
          UNION ALL SELECT set_name, code, 'generated' FROM named
          UNION ALL SELECT 'EMISSION', code, 'generated' FROM model_spec
                    WHERE list_name = 'emission')
    GROUP BY ALL""")

UNDECLARED_FUELS = _network_sql("""
    SELECT f AS fuel, arg_min(code, rank) AS fuel_role FROM roles
    WHERE f NOT IN (FROM known_fuels) AND f NOT IN (SELECT fuel FROM made WHERE chain <> 'trade')
    GROUP BY f""")

DEFAULT_CAPACITY_UNITS = f"""
SELECT 'GLOBAL' AS region_code, code AS technology, 31.536::DOUBLE AS val FROM ({MERGED_SETS})
WHERE set_name = 'TECHNOLOGY' AND code LIKE 'PWR%'"""

TRANSFORMATION_EDGES = f"""
WITH entries AS (
    SELECT *, first_value(descr) OVER (PARTITION BY technology ORDER BY entry_id) AS first_descr,
           technology NOT IN (SELECT code FROM ({BASE_SET_MEMBERS})
                              WHERE set_name = 'TECHNOLOGY') AS is_new
    FROM transformations)
SELECT entry_id, side, technology, fuel, coalesce(op_mode, 1) AS op_mode, {nan_to_null_sql("ratio")} AS val,
       is_new, CASE WHEN is_new THEN first_descr END AS descr
FROM (SELECT *, 'in' AS side, in_fuel AS fuel, input_ratio AS ratio FROM entries
      UNION ALL SELECT *, 'out', out_fuel, output_ratio FROM entries)
WHERE fuel <> ''"""

GRID_PLANT_EDGES = edges_sql(
    "grid_plants",
    f"'in', plant, 'PWR' || plant[4:6], 1, {nan_to_null_sql('input_ratio')}",
    "'out', plant, 'ELC' || plant[7:7] || '01', 1, 1",
)

FLAT_SPEC = f"""
WITH items AS (
    SELECT entry_id, fuel, min(place) AS place
    FROM (SELECT entry_id, unnest(fuels) AS fuel, generate_subscripts(fuels, 1) AS place
          FROM model_spec WHERE list_name IN ('end_use', 'fuel_role'))
    WHERE fuel IS NOT NULL GROUP BY ALL
    UNION ALL SELECT entry_id, NULL, 0 FROM model_spec
              WHERE list_name NOT IN ('end_use', 'fuel_role'))
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY entry_id, place)::INT item_no,
       code, fuel, descr, color, kind, {nan_to_null_sql("ratio")} AS ratio,
       {nan_to_null_sql("evap_share")} AS evap_share, {nan_to_null_sql("groundwater_share")} AS groundwater_share
FROM items JOIN model_spec USING (entry_id)"""

_CLEAN_CODE = r"regexp_replace(code, '[ ''\[\]]', '', 'g')"

RETIRING_ASSETS = f"""
SELECT 'GLOBAL' AS region_code, 'LND' || {_CLEAN_CODE} AS technology, model_year,
       {nan_to_null_sql("amount")} * (2032 - model_year) / 10 AS val, code
FROM (FROM farm_assets WHERE list_name = 'capacity'
      QUALIFY entry_id = max(entry_id) OVER (PARTITION BY code))
JOIN {YEARS} ON model_year < 2032"""
LINEAR_RETIREMENT = f"SELECT * EXCLUDE (code) FROM ({RETIRING_ASSETS})"

COSTED_ASSETS = f"""
SELECT 'GLOBAL' AS region_code, {_CLEAN_CODE} AS technology, model_year,
       {nan_to_null_sql("amount")} AS val, entry_id
FROM farm_assets, {YEARS} WHERE list_name = 'cost'"""
CONSTANT_CAPITAL_COST = f"SELECT * EXCLUDE (entry_id) FROM ({COSTED_ASSETS})"


def ratio_rows_sql(edges_query: str) -> str:
    """Build a query that expands edges into activity ratio rows for every model year."""
    return f"""
    SELECT if(side = 'in', 'InputActivityRatio', 'OutputActivityRatio') AS param,
           'GLOBAL' AS region_code, technology, fuel, op_mode, model_year, val
    FROM ({edges_query}), {YEARS}"""
