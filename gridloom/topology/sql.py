"""DuckDB reference queries for the graph analysis, used to test the Spark jobs."""

from gridloom.functions.sql import YEARS
from gridloom.sources.sql import BASE_LINES
from gridloom.structure.sql import NETWORK_EDGES, NUMBERED_NODES, TRANSFORMATION_EDGES
from gridloom.translation.sql import DEMAND_COMMODITIES

COUNTED_EDGES = f"""
SELECT side, technology, fuel, op_mode, max(val) AS val
FROM (FROM ({NETWORK_EDGES})
      UNION ALL SELECT side, technology, fuel, op_mode, val FROM ({TRANSFORMATION_EDGES})
      UNION ALL SELECT if(param = 'InputActivityRatio', 'in', 'out'), technology, fuel, op_mode, val
                FROM ({BASE_LINES}) WHERE param IN ('InputActivityRatio', 'OutputActivityRatio'))
WHERE technology NOTNULL AND fuel NOTNULL AND op_mode NOTNULL AND val > 0 GROUP BY ALL"""


def depths_sql(edges_query: str) -> str:
    """Build a recursive query for the production depth of each producible commodity.

    Each iteration adds the outputs of the processes whose inputs are all already producible.
    """
    return f"""
    WITH RECURSIVE flows AS MATERIALIZED ({edges_query}),
    made(fuel, depth) USING KEY (fuel) AS (
        SELECT fuel, 1
        FROM flows ANTI JOIN (FROM flows WHERE side = 'in') USING (technology, op_mode)
        UNION ALL
        SELECT fuel, min(stage)
        FROM (SELECT technology, op_mode, max(depth) + 1 AS stage
              FROM flows LEFT JOIN recurring.made USING (fuel) WHERE side = 'in'
              GROUP BY technology, op_mode HAVING count(depth) = count(*))
        JOIN flows USING (technology, op_mode)
        WHERE fuel NOT IN (SELECT fuel FROM recurring.made) GROUP BY fuel)
    FROM made"""


PRODUCIBLE_COMMODITIES = f"""
SELECT fuel, depth IS NOT NULL AS producible, depth
FROM (SELECT DISTINCT fuel FROM ({COUNTED_EDGES}))
LEFT JOIN ({depths_sql(COUNTED_EDGES)}) USING (fuel)"""

_EDGES_WITHOUT_IMPORTS = (
    f"FROM ({COUNTED_EDGES}) WHERE NOT regexp_matches(technology, '^IMP|^MIN(.*IN)?T$')"
)

IMPORT_DEPENDENCE = f"""
SELECT fuel, CASE WHEN closed.depth NOTNULL THEN 'domestic' WHEN whole.depth NOTNULL
                  THEN 'import_only' ELSE 'unserved' END AS verdict,
       whole.depth AS open_depth, closed.depth AS closed_depth
FROM ({DEMAND_COMMODITIES})
LEFT JOIN ({depths_sql(COUNTED_EDGES)}) whole USING (fuel)
LEFT JOIN ({depths_sql(_EDGES_WITHOUT_IMPORTS)}) closed USING (fuel)"""

_STEP_CTES = f"""
edges AS MATERIALIZED ({COUNTED_EDGES}),
inputs AS (FROM edges WHERE side = 'in'),
steps AS MATERIALIZED (
    SELECT technology, op_mode, i.fuel AS in_fuel, o.fuel AS out_fuel, o.val / i.val AS gain
    FROM (FROM inputs QUALIFY count(*) OVER (PARTITION BY technology, op_mode) = 1) i
    JOIN edges o USING (technology, op_mode) WHERE o.side = 'out')"""

BEST_YIELDS = f"""
WITH RECURSIVE {_STEP_CTES},
reached(fuel, n_steps, best_yield) USING KEY (fuel) AS (
    SELECT fuel, 0, 1::DOUBLE FROM edges ANTI JOIN inputs USING (technology, op_mode)
    UNION ALL
    SELECT out_fuel, min(n_steps) + 1, max(best_yield * gain)
    FROM reached JOIN steps ON in_fuel = fuel
    WHERE out_fuel NOT IN (SELECT fuel FROM recurring.reached) GROUP BY out_fuel)
FROM reached"""

GAINING_LOOPS = f"""
WITH RECURSIVE {_STEP_CTES},
walks AS (
    SELECT *, out_fuel AS here, 1 AS n_steps, gain AS loop_gain FROM steps WHERE gain > 1
    UNION ALL
    SELECT w.technology, w.op_mode, w.in_fuel, w.out_fuel, w.gain,
           s.out_fuel, n_steps + 1, max(loop_gain * s.gain)
    FROM walks w JOIN steps s ON s.in_fuel = here WHERE n_steps < 6 GROUP BY ALL)
SELECT * EXCLUDE (here) FROM walks WHERE here = in_fuel AND loop_gain > 1.000001
QUALIFY row_number() OVER (PARTITION BY technology, op_mode, out_fuel ORDER BY n_steps) = 1"""

GRID_ISLANDS = f"""
WITH RECURSIVE nodes AS MATERIALIZED ({NUMBERED_NODES}),
links AS MATERIALIZED (
    SELECT DISTINCT model_year, unnest([technology[4:8], technology[9:13]]) AS reached,
           unnest([technology[9:13], technology[4:8]]) AS onward
    FROM ({BASE_LINES})
    WHERE param = 'OutputActivityRatio' AND val > 0 AND technology LIKE 'TRN__________'),
reach AS (
    SELECT node, model_year, node AS reached FROM nodes, {YEARS}
    UNION
    SELECT node, model_year, onward FROM reach JOIN links USING (model_year, reached)
    WHERE onward IN (SELECT node FROM nodes))
SELECT reach.node, model_year, min(reached) AS island, count(*) AS n_nodes,
       count(DISTINCT country) AS n_countries
FROM reach JOIN nodes ON nodes.node = reached GROUP BY ALL"""
