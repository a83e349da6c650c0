"""Machine learning jobs that run on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.land.queries import load_cluster_files
from gridloom.learning.regimes import cluster_water_regimes
from gridloom.learning.targets import suggest_targets
from gridloom.learning.yields import impute_yields
from gridloom.sources.tables import Tables
from gridloom.workspace import resolve_output_dir


def suggest_crosswalk_targets(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a class and target for unmapped technologies, and save the model and its accuracy."""
    tables = Tables(spark, sf_dir)
    model_dir = resolve_output_dir(spark, output, "target-model")
    return suggest_targets(tables.national(), tables["crosswalk"], model_dir)


def regroup_land_clusters(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Group all land clusters into six water regimes, and write each regime's feature means."""
    measures = load_cluster_files(Tables(spark, sf_dir)).measures()
    return cluster_water_regimes(measures, resolve_output_dir(spark, output, "regimes"))


def impute_missing_yields(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Impute the yields missing from the cluster files, and save the model and its error."""
    measures = load_cluster_files(Tables(spark, sf_dir)).measures()
    return impute_yields(measures, resolve_output_dir(spark, output, "yield-model"))
