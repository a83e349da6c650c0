"""Report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.similarity import find_nearest_sets
from gridloom.reports import power, profiles
from gridloom.sources.tables import Tables
from gridloom.translation.demand import annual_demand
from gridloom.translation.figures import translate_parameters
from gridloom.translation.rules import RULES, Rules, select_rules
from gridloom.translation.timeslices import remap_timeslices


def _translate_tables(tables: Tables, rules: Rules) -> DataFrame:
    national_df = tables.national()
    crosswalk_df = tables["crosswalk"]
    base_df = tables.base_params()
    return translate_parameters(national_df, crosswalk_df, base_df, rules=rules)


def capacity_mix_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate existing power capacity and fuel shares at node, country and model level."""
    return power.capacity_mix(
        _translate_tables(Tables(spark, sf_dir), select_rules("ResidualCapacity"))
    )


def generation_adequacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each node's electricity demand with potential generation from its existing plants."""
    tables = Tables(spark, sf_dir)
    rules = select_rules(*power.ADEQUACY_PARAMS)
    demands_df = annual_demand(tables.national(), tables["crosswalk"])
    return power.generation_adequacy(_translate_tables(tables, rules), demands_df)


def technology_data_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot all translated parameters to one row per technology and year."""
    return power.technology_data_sheet(_translate_tables(Tables(spark, sf_dir), RULES))


def levelized_plant_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each plant's levelized cost, excluding fuel, and rank it within its node."""
    tables = Tables(spark, sf_dir)
    translated_df = _translate_tables(
        tables, select_rules(*power.LEVELIZED_COST_PARAMS)
    )
    return power.levelized_costs(translated_df, tables.base_params())


def peak_load_by_node(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each node's annual peak electricity load with the capacity available at the peak."""
    tables = Tables(spark, sf_dir)
    inputs = (tables.national(), tables["crosswalk"])
    remapped_df = remap_timeslices(*inputs, tables["national_timeslices"])
    translated_df = _translate_tables(tables, select_rules(*power.PEAK_PARAMS))
    return power.peak_load(translated_df, annual_demand(*inputs), remapped_df)


def approx_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the distribution of each national parameter per year, to set plausible ranges."""
    return profiles.value_quantiles(Tables(spark, sf_dir).national())


def approx_model_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct technologies and keys in the national data, to size a run."""
    return profiles.model_size(Tables(spark, sf_dir).national())


def similar_national_models(
    spark: SparkSession, sf_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Find each country's nearest neighbor by technology codes, to use as a crosswalk template."""
    codes_df = (
        Tables(spark, sf_dir)
        .national()
        .selectExpr("country AS owner", "technology AS item")
    )
    return find_nearest_sets(codes_df.dropna(), tolerance).withColumnsRenamed(
        {"owner": "country", "size": "n_codes"}
    )
