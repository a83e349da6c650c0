"""A few nodes fan out to many links, so parallelism must not depend on the node table's size."""

from gridloom.sources.tables import Tables
from gridloom.structure.energy import EnergyNetwork, demand_chains
from gridloom.structure.queries import load_spec
from tests.support import create_df


def test_demand_chains_use_default_parallelism(spark, odd_dir):
    countries_df = create_df(
        spark, "country_nodes", [(i, f"{i:03d}") for i in range(100)]
    )
    spec = load_spec(Tables(spark, odd_dir))
    links_df = demand_chains(
        EnergyNetwork.generate(countries_df, spec).nodes, spec, None
    )
    partition_ids_df = links_df.selectExpr("spark_partition_id()").distinct()
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism
