"""Detect conversion loops that produce more than they consume, giving a solver free energy.

A candidate is a conversion step whose own gain is above one. Each candidate needs the maximum-gain
walk of each length from its output back to its input. These are found by bidirectional search, so
a loop of six steps needs walks of three steps forward and two backward.

Expanding every candidate through a high-degree commodity (a *hub*) would multiply the number of
candidates by the hub's degree. Instead, each hub is searched once in both directions, and walks
through it are assembled from those halves. Candidates expand only hub-free walks, whose number per
candidate is bounded. A search from a hub costs as much as one from a candidate, so when there are
fewer candidates than hubs, as in a dense network with few data errors, no commodity is treated as
a hub and candidates expand all of their walks directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, greatest, least, lit

from gridloom.operators.joins import Lookup, join_lookup
from gridloom.operators.relational import union_all
from gridloom.topology.network import PROCESS, conversion_steps
from gridloom.workspace import materialize, delete_materialized, run_concurrently

_STEP_COLUMNS = [*PROCESS, "in_fuel", "out_fuel", "gain"]
_ENDPOINT_COLUMNS = ["in_fuel", "out_fuel"]

# Prune again only if a pass keeps less than this fraction of the steps. Pruning does not affect the
# result, and a long chain would lose only its two end steps per pass.
_PRUNE_AGAIN_THRESHOLD = 0.5


def _compute_degrees(steps: DataFrame) -> DataFrame:
    """Return the min (``fewer``) and max (``more``) of each ``fuel``'s in-degree and out-degree."""
    endpoints = steps.selectExpr(
        "stack(2, in_fuel, true, out_fuel, false) AS (fuel, leaves)"
    )
    degrees = (count_if("leaves"), count_if(~col("leaves")))
    return endpoints.groupBy("fuel").agg(
        least(*degrees).alias("fewer"), greatest(*degrees).alias("more")
    )


def _join_on_endpoints(steps: DataFrame, fuels: Lookup, how: str) -> DataFrame:
    for endpoint in _ENDPOINT_COLUMNS:
        steps = fuels.derive(fuels.rows.toDF(endpoint)).attach_to(
            steps, [endpoint], PROCESS, how
        )
    return steps


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Iteratively drop steps with no predecessor or no successor, until a pass removes too few."""
    steps = materialize(conversion_steps(edges).filter("in_fuel IS NOT NULL"))
    n_before = steps.count()
    while True:
        intermediate_fuels = Lookup(
            _compute_degrees(steps).filter("fewer > 0").select("fuel")
        )
        previous_steps = steps
        steps = materialize(_join_on_endpoints(steps, intermediate_fuels, "left_semi"))
        delete_materialized(previous_steps, intermediate_fuels.rows)
        if (n_steps := steps.count()) >= _PRUNE_AGAIN_THRESHOLD * n_before:
            return steps
        n_before = n_steps


def _find_max_gain_walks(
    origins: DataFrame, transitions: DataFrame, max_length: int
) -> DataFrame:
    """Return the maximum gain ``product`` per ``search``, ``origin``, ``here`` and ``length``.

    ``here`` is the last commodity of the walk. Each origin's ``reach`` limits its walk length.
    """
    frontier = Lookup(
        origins.selectExpr("*", "origin AS here", "0 AS length", "1D AS product")
    )
    walks_by_length = [frontier.rows]
    for length in range(1, max_length + 1):
        active_walks = frontier.derive(frontier.rows.filter(col("reach") >= length))
        frontier = Lookup(
            active_walks.attach_to(transitions, ["search", "here"], ["there"])
            .groupBy("search", "origin", "reach", col("there").alias("here"))
            .agg(lit(length).alias("length"), expr("max(product * gain) AS product"))
        )
        walks_by_length.append(frontier.rows)
    return union_all(walks_by_length).drop("reach")


def _find_hubs(steps: DataFrame, endpoints: DataFrame, hub_degree: int) -> Lookup:
    """Return the high-degree commodities, or an empty lookup unless candidates outnumber them."""
    high_degree_fuels = (
        _compute_degrees(steps).filter(col("more") > hub_degree).select("fuel")
    )
    n_high_degree, n_candidates = run_concurrently(
        steps.sparkSession, high_degree_fuels.count, endpoints.count
    )
    return Lookup(high_degree_fuels.filter(lit(n_high_degree < n_candidates)))


def _find_candidate_walks(
    steps: DataFrame, endpoints: DataFrame, max_length: int, hub_degree: int
) -> DataFrame:
    """Return the maximum-gain walks of the forward and backward searches.

    ``search`` is ``ahead`` or ``behind`` for candidates, and ``from_hub`` or ``to_hub`` for hubs.
    """
    hubs = _find_hubs(steps, endpoints, hub_degree)
    bidirectional_template = "stack(2, '{}', in_fuel, out_fuel, '{}', out_fuel, in_fuel) (search, here, there)"
    hub_free_steps = _join_on_endpoints(steps, hubs, "left_anti")
    transitions = hub_free_steps.selectExpr(
        bidirectional_template.format("ahead", "behind"), "gain"
    ).union(
        steps.selectExpr(bidirectional_template.format("from_hub", "to_hub"), "gain")
    )
    candidate_searches = f"'ahead', out_fuel, {(max_length + 1) // 2}, 'behind', in_fuel, {max_length // 2}"
    hub_searches = f"'from_hub', fuel, {max_length}, 'to_hub', fuel, {max_length}"
    origins = union_all(
        df.selectExpr(f"stack(2, {searches}) AS (search, origin, reach)")
        for df, searches in ((endpoints, candidate_searches), (hubs.rows, hub_searches))
    )
    best_transitions = materialize(
        transitions.groupBy("search", "here", "there").agg(expr("max(gain) gain"))
    )
    walks = _find_max_gain_walks(origins.distinct(), best_transitions, max_length)
    delete_materialized(best_transitions, hubs.rows)
    return walks


def _find_return_walks(endpoints: DataFrame, walks: DataFrame) -> DataFrame:
    """Return the maximum ``product`` per ``length`` of walks from ``out_fuel`` back to ``in_fuel``."""
    half_walks = walks.withColumn("via_hub", col("search").endswith("hub")).selectExpr(
        "search IN ('ahead', 'to_hub') AS is_first",
        "via_hub",
        "IF(via_hub, origin, here) AS middle",
        "IF(via_hub, here, origin) AS fuel",
        "struct(length, product) AS half",
    )
    midpoint_keys = ["via_hub", "middle"]
    first_halves = half_walks.filter("is_first").selectExpr(
        *midpoint_keys, "fuel AS out_fuel", "half AS there"
    )
    second_halves = half_walks.filter("NOT is_first").selectExpr(
        *midpoint_keys, "fuel AS in_fuel", "half AS back"
    )
    return (
        join_lookup(endpoints, second_halves, ["in_fuel"], ["out_fuel"])
        .join(first_halves, ["out_fuel", *midpoint_keys])
        .groupBy(*_ENDPOINT_COLUMNS, expr("there.length + back.length AS length"))
        .agg(expr("max(there.product * back.product) AS product"))
    )


def find_gaining_loops(
    edges: DataFrame,
    max_steps: int = 6,
    threshold: float = 1.000001,
    hub_degree: int = 32,
) -> DataFrame:
    """Return the candidate steps on a loop of at most ``max_steps`` with gain above ``threshold``.

    A loop's gain is the product of its steps' gains. ``n_steps`` is the length of the candidate's
    shortest such loop, and ``loop_gain`` is the maximum gain at that length. ``hub_degree`` affects
    only performance, never the result.
    """
    steps = _prune_dead_ends(edges)
    candidates = steps.filter("gain > 1")
    endpoints = candidates.select(*_ENDPOINT_COLUMNS).distinct()
    return_walks = _find_return_walks(
        endpoints, _find_candidate_walks(steps, endpoints, max_steps - 1, hub_degree)
    )
    return (
        candidates.join(return_walks, _ENDPOINT_COLUMNS)
        .filter(f"length < {max_steps} AND gain * product > double({threshold})")
        .groupBy(*_STEP_COLUMNS)
        .agg(
            expr("min(length) + 1 n_steps"),
            expr("min_by(gain * product, length) loop_gain"),
        )
    )
