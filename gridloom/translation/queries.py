"""Translation queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.catalog import CORE_LAYOUTS
from gridloom.dataset import explode_years
from gridloom.sources.tables import Tables
from gridloom.translation import crosswalk, demand, series, timeslices, variants
from gridloom.translation.figures import translate_parameter


def _load_and_translate(spark: SparkSession, sf_dir: str, param_name: str) -> DataFrame:
    tables = Tables(spark, sf_dir)
    return translate_parameter(
        param_name, tables.national(), tables["crosswalk"], tables.base_params()
    )


def translate_capacity_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate plant capacity factors, using the national annual mean in each regional timeslice."""
    return _load_and_translate(spark, sf_dir, "CapacityFactor")


def translate_capacity_to_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate capacity-to-activity units by averaging each technology's national values."""
    return _load_and_translate(spark, sf_dir, "CapacityToActivityUnit")


def translate_capital_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate capital costs by summing each technology's national values."""
    return _load_and_translate(spark, sf_dir, "CapitalCost")


def translate_fixed_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate fixed operating costs by summing each technology's national values."""
    return _load_and_translate(spark, sf_dir, "FixedCost")


def translate_variable_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate variable costs, using the national total across all modes for modes 1 and 2."""
    return _load_and_translate(spark, sf_dir, "VariableCost")


def translate_emission_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate emission ratios, using the national mean of all emissions as CO2 in modes 1 and 2."""
    return _load_and_translate(spark, sf_dir, "EmissionActivityRatio")


def translate_residual_capacity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate existing capacity per technology and year, overriding defaults with national values."""
    return _load_and_translate(spark, sf_dir, "ResidualCapacity")


def translate_operational_life(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate operational lifetimes by summing each technology's national values."""
    return _load_and_translate(spark, sf_dir, "OperationalLife")


def translate_max_capacity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate annual capacity limits by summing each technology's national values."""
    return _load_and_translate(spark, sf_dir, "TotalAnnualMaxCapacity")


def uniform_demand_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each node's final demands evenly across the timeslices of every year."""
    profile = demand.uniform_profile(Tables(spark, sf_dir)["crosswalk"])
    return explode_years(profile).select(*CORE_LAYOUTS[demand.DEMAND_PROFILE], "val")


def translate_annual_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean national demand for each regional demand commodity and year."""
    tables = Tables(spark, sf_dir)
    return demand.annual_demand(tables.national(), tables["crosswalk"])


def flatten_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the crosswalk to one row per national code and regional code."""
    return crosswalk.flatten(Tables(spark, sf_dir)["crosswalk"])


def capacity_weighted_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute capacity-weighted mean unit costs, so merging technologies does not inflate them."""
    tables = Tables(spark, sf_dir)
    return variants.compute_capacity_weighted_costs(
        tables.national(), tables["crosswalk"]
    )


def apportion_national_capacity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split existing capacity across the nodes it maps to, instead of counting it in full at each."""
    tables = Tables(spark, sf_dir)
    return variants.apportion_capacity(tables.national(), tables["crosswalk"])


def translate_emissions_by_species(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate emission ratios separately for each emission species."""
    tables = Tables(spark, sf_dir)
    return variants.aggregate_emissions_by_species(
        tables.national(), tables["crosswalk"]
    )


def interpolate_national_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate values for the model years missing from national time series."""
    return series.interpolate_years(Tables(spark, sf_dir).national())


def extend_demand_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extrapolate national demand series that end early to the last model year."""
    return series.extend_demand_trend(Tables(spark, sf_dir).national())


def remap_national_timeslices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remap capacity factors and demand profiles to regional timeslices, preserving their shape."""
    tables = Tables(spark, sf_dir)
    calendars = tables["national_timeslices"]
    return timeslices.remap_timeslices(
        tables.national(), tables["crosswalk"], calendars
    )


def unknown_national_timeslices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the timeslice labels with no hours in a node's calendar. Remapping drops their values."""
    tables = Tables(spark, sf_dir)
    calendars = tables["national_timeslices"]
    return timeslices.find_unknown_timeslices(
        tables.national(), tables["crosswalk"], calendars
    )
