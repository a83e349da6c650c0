"""Dataset-level jobs over a folder of Parquet tables."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.catalog import INDEX_COLUMNS, PARAMETER_COLUMNS
from gridloom.dataset import Dataset, coerce_integers, with_member_numbers
from gridloom.plans import assembly, collapsing, pools
from gridloom.plans.export import export_tables
from gridloom.sources.tables import Tables, register_table_names
from gridloom.workspace import resolve_output_dir

DELIVERY_DEADLINE = datetime(2026, 3, 1, tzinfo=UTC)


def normalize_base_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the base years and modes to integers, flagging rows that fail to parse."""
    return coerce_integers(Tables(spark, sf_dir)["base_params"], flag="unreadable")


def read_base_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned members of the base sets, numbered in order of first occurrence."""
    return with_member_numbers(Tables(spark, sf_dir).base_sets())


def collapsed_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the base codes that collapsing nodes renames or drops, with their new codes."""
    tables = Tables(spark, sf_dir)
    return collapsing.find_changed_codes(tables.base(), tables["country_nodes"])
