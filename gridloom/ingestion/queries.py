"""Ingestion queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.catalog import CORE_LAYOUTS, NATIONAL_KEY
from gridloom.ingestion.collection import write_country_folders
from gridloom.ingestion.deliveries import Deliveries, read_quarantine
from gridloom.sinks.revisions import Revisions
from gridloom.sources.tables import Tables
from gridloom.translation.figures import translate_parameters
from gridloom.workspace import resolve_output_dir


def quarantine_national_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected files and lines, with reasons, to the quarantine table and read it back."""
    deliveries = Deliveries.from_bodies(Tables(spark, sf_dir)["national_files"])
    output_dir = resolve_output_dir(spark, output, "quarantine")
    with Revisions(spark, output_dir).drafting() as staging_dir:
        deliveries.write_quarantine(staging_dir)
    return read_quarantine(spark, output_dir)


def translate_delivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate parameters directly from each country's latest accepted files."""
    tables = Tables(spark, sf_dir)
    national_df = Deliveries.from_bodies(tables["national_files"]).current_rows()
    return translate_parameters(national_df, tables["crosswalk"], tables.base_params())
