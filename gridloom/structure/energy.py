"""Generate the energy network: extraction, trade, power plants, fuel supply and final demand.

Each generator returns links (see :mod:`gridloom.structure.chains`). ``base_sets`` holds the base
dataset's set members, or is ``None`` for a new model. Technologies already in the base are never
regenerated, so generation is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, map_from_arrays

from gridloom.functions.codes import ELECTRICITY, compose_code
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import estimate_partitions, union_all
from gridloom.structure.chains import (
    Technology,
    declared_members,
    drop_zero_ratios,
    edges,
    flag_new_technologies,
    output_flow,
    expand_templates,
    input_flow,
    exclude_set_members,
)
from gridloom.structure.geography import get_first_country, model_nodes
from gridloom.structure.spec import StructureSpec
from gridloom.workspace import materialize, run_concurrently

_DEMAND = Technology(
    "DEM{sector}{fuel}{node}{level}",
    [input_flow("{fuel}{node}{level}"), output_flow("{sector}{fuel}{node}{level}")],
    descr=f"IF(fuel = '{ELECTRICITY}', 'Demand technology for ', '')",
)
_SUPPLY = Technology(
    "SUP{fuel}{node}",
    [
        input_flow("{fuel}INT", mode=1),
        output_flow("{fuel}{node}", mode=1),
        input_flow("{fuel}{country}", mode=2),
        output_flow("{fuel}{node}", mode=2),
    ],
)
_EXTRACTION = Technology(
    "MIN{fuel}{country}",
    [output_flow("{fuel}"), output_flow("{fuel}{country}", mode=2)],
)
_MARKET = Technology("MIN{fuel}INT", [input_flow("{fuel}"), output_flow("{fuel}INT")])
_RESOURCE = Technology("RNW{fuel}{node}", [output_flow("{fuel}{node}")])
_RENEWABLE_PLANT = Technology(
    "{plant}", [input_flow("{fuel}{node}", ratio="ratio"), output_flow("ELC{node}01")]
)
_THERMAL_PLANT = Technology(
    "{plant}",
    [
        input_flow("{fuel}INT", mode=1, ratio="ratio"),
        output_flow("ELC{node}01", mode=1),
        input_flow("{fuel}{country}", mode=2, ratio="ratio"),
        output_flow("ELC{node}01", mode=2),
    ],
)
_TRADE = Technology("{prefix}{fuel}", [output_flow("{fuel}")])
_TRADE_PREFIXES = {
    "import": "IMP",
    "mining": "MIN",
    "renewable": "RNW",
    "export": "EXP",
}


def _drop_existing_edges(links: DataFrame, base_sets: DataFrame | None) -> DataFrame:
    """Null out ``side`` for existing technologies, so their links only declare set members."""
    flagged = flag_new_technologies(links, base_sets)
    return flagged.withColumn("side", expr("IF(is_new, side, NULL)")).drop("is_new")


def demand_chains(
    nodes: DataFrame, spec: StructureSpec, base_sets: DataFrame | None
) -> DataFrame:
    """Generate a final demand technology for each node, sector and fuel.

    Electricity is consumed at level ``02``, downstream of the local grid.
    """
    end_uses = spec.end_uses().withColumn(
        "level", expr(f"IF(fuel = '{ELECTRICITY}', '02', '')")
    )
    node_end_uses = spec.lookup(end_uses).apply_to_all(nodes)
    return _drop_existing_edges(expand_templates(node_end_uses, _DEMAND), base_sets)


def supply_chains(
    nodes: DataFrame, spec: StructureSpec, base_sets: DataFrame | None
) -> DataFrame:
    """Generate a supply technology per node and fuel: imported in mode 1, domestic in mode 2."""
    node_fuels = spec.lookup(spec.supplied_fuels()).apply_to_all(nodes)
    return _drop_existing_edges(expand_templates(node_fuels, _SUPPLY), base_sets)


def extraction_chains(
    producers: DataFrame, spec: StructureSpec, base_sets: DataFrame | None
) -> DataFrame:
    """Generate extraction in the given countries and a world market for fuels not in the base."""
    producer_fuels = spec.lookup(spec.supplied_fuels()).apply_to_all(producers)
    links = expand_templates(
        exclude_set_members(producer_fuels, "fuel", base_sets, "FUEL"),
        _EXTRACTION,
        _MARKET,
    )
    return exclude_set_members(links, "technology", base_sets)


def _find_missing_plants(
    nodes: DataFrame, plant_types: Lookup, base_sets: DataFrame | None
) -> DataFrame:
    plants = plant_types.apply_to_all(nodes).withColumn(
        "plant", compose_code("PWR{fuel}{node}01")
    )
    return exclude_set_members(plants, "plant", base_sets)


def renewable_plants(
    nodes: DataFrame, spec: StructureSpec, base_sets: DataFrame | None
) -> DataFrame:
    """Generate each node's missing renewable plants and their local resources."""
    plants = _find_missing_plants(
        nodes, spec.lookup(spec.plant_types(renewable=True)), base_sets
    )
    return exclude_set_members(
        expand_templates(plants, _RENEWABLE_PLANT, _RESOURCE), "technology", base_sets
    )


def thermal_plants(
    nodes: DataFrame, spec: StructureSpec, base_sets: DataFrame | None
) -> DataFrame:
    """Generate each node's missing thermal plants and the extraction and markets they require."""
    plants = _find_missing_plants(
        nodes, spec.lookup(spec.plant_types(renewable=False)), base_sets
    )
    # Deduplicate first: all plants of a fuel share one market, which would skew the join.
    links = expand_templates(plants, _THERMAL_PLANT, _EXTRACTION, _MARKET).distinct()
    return exclude_set_members(links, "technology", base_sets)


def trade_chains(spec: StructureSpec, base_sets: DataFrame | None) -> DataFrame:
    """Generate model-wide import, mining, renewable and export technologies for listed fuels."""
    prefix_by_role = map_from_arrays(
        lit([*_TRADE_PREFIXES]), lit([*_TRADE_PREFIXES.values()])
    )
    fuel_roles = spec.fuel_roles().withColumn("prefix", prefix_by_role[col("role")])
    links = expand_templates(fuel_roles, _TRADE).withColumn(
        "side", expr("IF(startswith(technology, 'EXP'), 'in', side)")
    )
    return _drop_existing_edges(links, base_sets)


@dataclass(frozen=True)
class EnergyNetwork:
    """A model's nodes and the links of all its chains; ``is_trade`` flags model-wide links."""

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def generate(
        cls,
        countries: DataFrame,
        spec: StructureSpec,
        base_sets: DataFrame | None = None,
    ) -> "EnergyNetwork":
        """Generate all chains for the given countries and structure settings."""
        # Repartition, or the nodes would fit in one small file and each chain would run as one task.
        node_countries = model_nodes(countries).select("node", "country")
        nodes = materialize(
            node_countries.repartition(estimate_partitions(countries), "node")
        )
        chains = run_concurrently(
            countries.sparkSession,
            lambda: demand_chains(nodes, spec, base_sets),
            lambda: supply_chains(nodes, spec, base_sets),
            lambda: extraction_chains(
                get_first_country(countries, nodes), spec, base_sets
            ),
            lambda: renewable_plants(nodes, spec, base_sets),
            lambda: thermal_plants(nodes, spec, base_sets),
        )
        nodal_links = union_all(chains).withColumn("is_trade", lit(False))
        trade_links = trade_chains(spec, base_sets)
        return cls(
            nodes,
            nodal_links.unionByName(trade_links.withColumn("is_trade", lit(True))),
        )

    def materialized(self) -> "EnergyNetwork":
        """Return the network with its links materialized for reuse."""
        return EnergyNetwork(self.nodes, materialize(self.links))

    def nodal_links(self) -> DataFrame:
        return self.links.filter("NOT is_trade")

    def edges(self) -> DataFrame:
        """Return the distinct edges, excluding those with a zero or null ratio."""
        return drop_zero_ratios(edges(self.links)).distinct()

    def members(self) -> DataFrame:
        """Return the declared set members, except grid electricity, which the base defines."""
        grid_codes = array(compose_code("ELC{node}01"), compose_code("ELC{node}02"))
        grid_fuels = self.nodes.select(
            lit("FUEL").alias("set_name"), explode(grid_codes).alias("code")
        )
        return declared_members(self.links).join(
            grid_fuels, ["set_name", "code"], "left_anti"
        )
