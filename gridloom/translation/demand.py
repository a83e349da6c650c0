"""Regional demand tables. Both fully overwrite the corresponding base table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from gridloom.dataset import with_years
from gridloom.operators.relational import filter_to_horizon, explode_values, spread
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.translation.crosswalk import (
    DEMANDS,
    demand_commodities,
    build_code_mapping,
)
from gridloom.translation.figures import merge_partial_aggregates, fan_out

ANNUAL_DEMAND = "SpecifiedAnnualDemand"
DEMAND_PROFILE = "SpecifiedDemandProfile"


def uniform_profile(
    crosswalk: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a profile that splits each demand equally across timeslices in all ``years``."""
    demands_with_years = with_years(
        spread(demand_commodities(crosswalk)), settings.horizon
    )
    return explode_values(demands_with_years, "timeslice", settings.timeslices).select(
        lit(settings.region).alias("region_code"),
        "fuel",
        "timeslice",
        "years",
        lit(1 / len(settings.timeslices)).alias("val"),
    )


def annual_demand(
    national: DataFrame, crosswalk: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average the mapped national demands per regional demand commodity and year."""
    demand_rows = filter_to_horizon(
        national.filter(f"param = '{ANNUAL_DEMAND}'"), settings.horizon
    )
    mapped = fan_out(
        demand_rows, build_code_mapping(crosswalk, [DEMANDS]), "fuel", ["model_year"]
    )
    return merge_partial_aggregates(mapped, ["fuel", "model_year"]).select(
        lit(settings.region).alias("region_code"),
        "fuel",
        "model_year",
        try_divide("total", "n_values").alias("val"),
    )
