"""Audit queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.audit import national
from gridloom.dataset import Dataset
from gridloom.plans.assembly import assemble
from gridloom.sources.tables import Tables
from gridloom.structure.chains import ratio_rows_to_edges
from gridloom.structure.queries import load_spec, build_network_over_base
from gridloom.translation.crosswalk import demand_commodities
from gridloom.translation.figures import translate_parameters
from gridloom.translation.rules import select_rules


def missing_national_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each country provides each translated parameter for all model years."""
    tables = Tables(spark, sf_dir)
    return national.missing_tables(tables.national(), tables["crosswalk"])


def conflicting_national_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate keys within each country's data."""
    return national.conflicting_keys(Tables(spark, sf_dir).national())


def demand_profile_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return national demand profiles whose shares do not sum to 1."""
    return national.unbalanced_profiles(Tables(spark, sf_dir).national())


def cost_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return national costs that are outliers among comparable technologies in all countries."""
    tables = Tables(spark, sf_dir)
    return national.cost_outliers(tables.national(), tables["crosswalk"])
