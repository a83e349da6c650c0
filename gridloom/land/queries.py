"""Land and water structure queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.catalog import MODE_SET
from gridloom.land.clusters import ClusterFiles
from gridloom.land.use import LandUse
from gridloom.land.water import cooling_water_links, water_supply_links
from gridloom.sinks.csv_folders import table_path, write_table
from gridloom.sinks.revisions import Revisions
from gridloom.sources.tables import Tables
from gridloom.structure.chains import edges
from gridloom.structure.geography import land_regions
from gridloom.structure.queries import declare, load_spec
from gridloom.workspace import resolve_output_dir


def load_cluster_files(tables: Tables) -> ClusterFiles:
    """Load the cluster files from the input tables."""
    return ClusterFiles(tables.cluster_lines(), tables["country_nodes"])


def _load_land_use(spark: SparkSession, sf_dir: str) -> LandUse:
    tables = Tables(spark, sf_dir)
    return LandUse(load_cluster_files(tables), load_spec(tables))


def read_cluster_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the wide cluster files to one row per cell."""
    return load_cluster_files(Tables(spark, sf_dir)).cells()


def align_cluster_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return yield, rainfall, evapotranspiration and water deficit per cluster and combination."""
    return load_cluster_files(Tables(spark, sf_dir)).measures()


def number_land_modes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Assign mode numbers to crop combinations and other land uses, and write the new mode set."""
    land_use = _load_land_use(spark, sf_dir)
    with Revisions(
        spark, resolve_output_dir(spark, output, "mode-set")
    ).drafting() as staging_dir:
        mode_set_df = land_use.modes().selectExpr("op_mode AS val")
        write_table(mode_set_df, (), table_path(staging_dir, MODE_SET), order=["val"])
    return land_use.modes()


def land_supply_chain(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return land resource and allocation edges, and write the set members, including crops."""
    return declare(_load_land_use(spark, sf_dir).supply_links(), output)


def water_supply_chain(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each land region's water supply edges, and write the declared set members."""
    return declare(
        water_supply_links(land_regions(Tables(spark, sf_dir)["country_nodes"])), output
    )


def cluster_land_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return input edges of one unit of land for each cluster and available mode."""
    return _load_land_use(spark, sf_dir).land_inputs()


def crop_yield_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the calibrated crop output per unit of land for each cluster and crop mode."""
    return _load_land_use(spark, sf_dir).crop_yields()


def crop_water_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the irrigation demand and water balance for each cluster and crop mode."""
    return _load_land_use(spark, sf_dir).crop_water()


def land_cover_water_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the water balance for each cluster and non-crop land use."""
    return _load_land_use(spark, sf_dir).cover_water()


def cooling_water(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges that connect named plants to cooling water on their grid."""
    tables = Tables(spark, sf_dir)
    return edges(
        cooling_water_links(
            tables["grid_plants"], land_regions(tables["country_nodes"])
        )
    )


def cluster_file_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing cluster file values per land region; their ratios would be dropped."""
    return load_cluster_files(Tables(spark, sf_dir)).gaps()
