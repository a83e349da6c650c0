"""Queries that generate model structure from a folder of Parquet tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridloom.sinks.csv_folders import write_report, write_sets
from gridloom.sinks.revisions import Revisions
from gridloom.sources.tables import Tables
from gridloom.structure import energy, geography, listed, sets
from gridloom.structure.chains import declared_members, edges
from gridloom.structure.spec import StructureSpec
from gridloom.structure.spec import flatten_spec as flatten_spec_table
from gridloom.workspace import materialize, resolve_output_dir, run_concurrently


def load_spec(tables: Tables) -> StructureSpec:
    """Load the structure settings from the ``model_spec`` table."""
    return StructureSpec(tables["model_spec"])


def build_network_over_base(
    tables: Tables, spec: StructureSpec
) -> energy.EnergyNetwork:
    """Generate the parts of the energy network that are missing from the base dataset."""
    return energy.EnergyNetwork.generate(
        tables["country_nodes"], spec, tables.base_sets()
    )


def declare(links: DataFrame, output: str | None) -> DataFrame:
    """Write the set members declared by the links, with descriptions, and return the edges."""
    spark = links.sparkSession
    with Revisions(
        spark, resolve_output_dir(spark, output, "members")
    ).drafting() as draft:
        write_report(declared_members(links), draft, "declared_members")
    return edges(links)


def _build_nodal_edges(
    spark: SparkSession, sf_dir: str, generate_links: Callable
) -> DataFrame:
    tables = Tables(spark, sf_dir)
    nodes = geography.model_nodes(tables["country_nodes"])
    return edges(
        generate_links(nodes, load_spec(tables), tables.base_sets())
    ).distinct()


def _build_merged_sets(tables: Tables) -> DataFrame:
    spec = load_spec(tables)
    base_sets = materialize(tables.base_sets())
    network = energy.EnergyNetwork.generate(tables["country_nodes"], spec, base_sets)
    return sets.extend_sets(base_sets, network.materialized().members(), spec)


def resolve_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the numbered model nodes, with a default node for entries without a node list."""
    return geography.numbered_nodes(Tables(spark, sf_dir)["country_nodes"])


def demand_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of new final demand technologies for each node, sector and fuel."""
    return _build_nodal_edges(spark, sf_dir, energy.demand_chains)


def fuel_supply_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of each node's new imported and domestic fuel supplies."""
    return _build_nodal_edges(spark, sf_dir, energy.supply_chains)


def fuel_extraction_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first country's extraction edges and the world market edges for new fuels."""
    tables = Tables(spark, sf_dir)
    countries = tables["country_nodes"]
    producer = geography.get_first_country(countries, geography.model_nodes(countries))
    links = energy.extraction_chains(producer, load_spec(tables), tables.base_sets())
    return edges(links).distinct()


def renewable_plants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of each node's missing renewable plants and their resources."""
    return _build_nodal_edges(spark, sf_dir, energy.renewable_plants)


def thermal_plants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of each node's missing thermal plants and the extraction they require."""
    return _build_nodal_edges(spark, sf_dir, energy.thermal_plants)


def fuel_trade_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of new import, mining, renewable and export technologies."""
    tables = Tables(spark, sf_dir)
    return edges(energy.trade_chains(load_spec(tables), tables.base_sets()))


def energy_network_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct energy network edges missing from the base, excluding zero ratios."""
    tables = Tables(spark, sf_dir)
    return build_network_over_base(tables, load_spec(tables)).edges()


def transformation_chain(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the extended sets and an implicit fuels report, and return the transformation edges."""
    tables = Tables(spark, sf_dir)
    entries = tables["transformations"]
    base_sets = tables.base_sets()
    extended_sets = sets.extend_sets(
        base_sets, declared_members(listed.transformation_links(entries))
    )
    with Revisions(
        spark, resolve_output_dir(spark, output, "conversion-sets")
    ).drafting() as draft:
        enriched_edges, _, _ = run_concurrently(
            spark,
            lambda: listed.describe_transformations(entries, base_sets),
            lambda: write_sets(extended_sets, ["TECHNOLOGY", "FUEL"], draft),
            lambda: write_report(
                listed.created_fuels(entries, base_sets), draft, "created_fuels"
            ),
        )
    return enriched_edges


def grid_plant_chain(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the set members declared by named plants and return their fuel and grid edges."""
    return declare(
        listed.grid_plant_links(Tables(spark, sf_dir)["grid_plants"]), output
    )


def flatten_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the structure settings as ordered dimension rows."""
    return flatten_spec_table(Tables(spark, sf_dir)["model_spec"])


def build_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the six sets of a new model, with descriptions and colours."""
    tables = Tables(spark, sf_dir)
    spec = load_spec(tables)
    network = energy.EnergyNetwork.generate(tables["country_nodes"], spec)
    return sets.build_fresh_sets(network.members(), spec).drop("position")


def merge_sets(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge generated members into the base sets and write each set with base members first."""
    merged_sets = materialize(_build_merged_sets(Tables(spark, sf_dir)))
    with Revisions(
        spark, resolve_output_dir(spark, output, "merged-sets")
    ).drafting() as draft:
        write_sets(merged_sets, None, draft)
    return merged_sets.drop("position")


def default_capacity_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default capacity-to-activity unit for each base or generated power technology."""
    return sets.default_capacity_units(_build_merged_sets(Tables(spark, sf_dir))).drop(
        "param"
    )
