"""Derive model nodes and land regions from the country table.

The table has columns ``entry_id``, ``country``, ``nodes`` and ``grid``. A country may have
multiple entries, and each country is also a land region.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from gridloom.operators.joins import join_lookup
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import first_seen


def land_regions(entries: DataFrame) -> DataFrame:
    """Return each ``country`` with the ``entry_id`` and ``grid`` of its first entry."""
    return first_seen(
        entries.select("country", "entry_id", "grid"), ["country"], "entry_id"
    )


def model_nodes(entries: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with the ``country`` of the first entry that lists it.

    A null ``nodes`` array yields the default node ``{country}XX``; an empty array yields no nodes.
    """
    exploded_nodes = entries.selectExpr(
        "entry_id",
        "country",
        "nodes IS NULL AS is_default",
        "posexplode(coalesce(nodes, array(country || 'XX'))) AS (place, node)",
    )
    return first_seen(
        exploded_nodes.filter("node IS NOT NULL"), ["node"], struct("entry_id", "place")
    )


def _country_order(entries: DataFrame) -> DataFrame:
    return entries.groupBy("country").agg(F.min("entry_id").alias("country_order"))


def numbered_nodes(entries: DataFrame) -> DataFrame:
    """Return the nodes with ``node_no`` assigned by country order, then by first occurrence."""
    nodes = join_lookup(
        model_nodes(entries), _country_order(entries), ["country"], ["node"]
    )
    numbered = number_rows(nodes, [], ["country_order", "entry_id", "place"], "node_no")
    return numbered.select("node", "country", "is_default", "node_no")


def get_first_country(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the first ``country`` with a node as a single row, or no rows if there are no nodes."""
    return (
        _country_order(entries)
        .join(nodes.select("country").distinct(), "country")
        .agg(min_by("country", "country_order").alias("country"))
        .filter("country IS NOT NULL")
    )
