"""Graph analysis queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.tables import Tables
from gridloom.structure.chains import ratio_rows_to_edges
from gridloom.structure.geography import model_nodes
from gridloom.structure.listed import transformation_edges
from gridloom.structure.queries import load_spec, build_network_over_base
from gridloom.topology import islands, loops
from gridloom.translation.crosswalk import demand_commodities


def grid_islands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the grid island (connected component) of each node in each model year."""
    tables = Tables(spark, sf_dir)
    return islands.grid_islands(
        tables.base_params(), model_nodes(tables["country_nodes"])
    )
