"""Find grid islands: the connected components of the transmission network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct

from gridloom.catalog import OUTPUT_RATIO
from gridloom.operators.components import connected_components
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import filter_to_horizon, explode_values
from gridloom.settings import DEFAULT_SETTINGS, Settings


def transmission_links(
    params: DataFrame, nodes: Lookup, settings: Settings
) -> DataFrame:
    """Return the endpoints ``a`` and ``b`` of each ``TRN{a}{b}`` link between model nodes.

    Each link has one row per year in which its output ratio is positive.
    """
    links = (
        filter_to_horizon(params, settings.horizon)
        .filter(f"param = '{OUTPUT_RATIO}' AND val > 0")
        .filter("startswith(technology, 'TRN') AND length(technology) = 13")
        .selectExpr(
            "model_year",
            "substring(technology, 4, 5) a",
            "substring(technology, 9, 5) b",
        )
        .distinct()
    )
    for endpoint in ("a", "b"):
        endpoint_lookup = nodes.derive(nodes.rows.selectExpr(f"node AS {endpoint}"))
        links = endpoint_lookup.attach_to(links, [endpoint], links.columns, "left_semi")
    return links


def grid_islands(
    params: DataFrame, nodes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each node's ``island`` per year, with the island's node and country counts.

    An island is identified by its smallest node code.
    """
    node_lookup = Lookup(nodes.select("node", "country"))
    links = transmission_links(params, node_lookup, settings).withColumnRenamed(
        "model_year", "layer"
    )
    components = connected_components(links).toDF("model_year", "node", "leader")
    labeled_nodes = (
        explode_values(node_lookup.rows, "model_year", settings.years)
        .join(components, ["model_year", "node"], "left")
        .withColumn("leader", coalesce("leader", "node"))
    )
    islands = labeled_nodes.groupBy("model_year", "leader").agg(
        F.min("node").alias("island"),
        count("*").alias("n_nodes"),
        count_distinct("country").alias("n_countries"),
    )
    return (
        Lookup(islands)
        .attach_to(labeled_nodes, ["model_year", "leader"], ["node"])
        .select("node", "model_year", "island", "n_nodes", "n_countries")
    )
