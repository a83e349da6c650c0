"""Tests for the generated energy network and the datasets built from it."""

import pytest
from gridloom.plans import sql
from gridloom.structure.chains import declared_members
from gridloom.structure.energy import EnergyNetwork, demand_chains
from gridloom.structure.listed import grid_plant_links, transformation_links
from gridloom.structure.spec import SpecEntry, StructureSpec
from tests.support import create_df, rows


def test_two_country_network_has_expected_edge_and_member_counts(spark):
    fuels = [f"F{i:02d}" for i in range(10)]
    sectors = [
        SpecEntry("end_use", f"S{i:02d}", fuels=["ELC", *fuels[:fuel_count]])
        for i, fuel_count in enumerate([6, 7, 10, 7, 4, 6])
    ]
    plants = [
        SpecEntry("plant", f"PWR{fuel}", kind="MIN", ratio=1.0) for fuel in fuels[:3]
    ]
    spec = StructureSpec.from_entries(spark, sectors + plants)
    countries_df = create_df(spark, "country_nodes", [(1, "BBB"), (2, "AAA")])
    network = EnergyNetwork.generate(countries_df, spec).materialized()

    assert rows(network.edges().groupBy("side").count()) == [("in", 154), ("out", 180)]
    members_df = network.members()
    assert rows(members_df.groupBy("set_name").count()) == [
        ("FUEL", 152),
        ("TECHNOLOGY", 141),
    ]
    # Only the first country extracts a fuel that no plant consumes.
    assert rows(members_df.filter("code LIKE 'MINF09%'"), "code") == [
        ("MINF09BBB",),
        ("MINF09INT",),
    ]
    assert EnergyNetwork.generate(countries_df, spec, members_df).edges().isEmpty()


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_demand_chains_handle_large_spec(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    sectors = [(i, "end_use", f"S{i}", None, None, ["GAS"]) for i in range(10_001)]
    nodes_df = create_df(
        spark, "node string, country string", [("AAAXX", "AAA"), ("BBBXX", "BBB")]
    )
    links_df = demand_chains(
        nodes_df, StructureSpec(create_df(spark, "model_spec", sectors)), None
    )
    assert links_df.distinct().count() == 10_001 * 2 * 2


def test_grid_plant_declares_grid_but_not_input_fuel(spark):
    plants_df = create_df(
        spark, "grid_plants", [("PWRGASA1", "Harbour", 2.0), ("PWRSUNA2", None, 0.0)]
    )
    assert rows(declared_members(grid_plant_links(plants_df))) == [
        ("FUEL", "ELCA01", ""),
        ("TECHNOLOGY", "PWRGASA1", "Harbour"),
        ("TECHNOLOGY", "PWRSUNA2", None),
    ]


def test_transformation_uses_description_of_first_entry(spark):
    entries = [
        (2, "CV", "GAS", 1.0, "", 1.0, "Second"),
        (1, "CV", None, 1.0, "", 1.0, "First"),
    ]
    links_df = transformation_links(create_df(spark, "transformations", entries))
    assert rows(declared_members(links_df)) == [
        ("FUEL", "GAS", ""),
        ("TECHNOLOGY", "CV", "First"),
    ]
