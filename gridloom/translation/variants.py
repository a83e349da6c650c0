"""Alternative translations that preserve detail lost by the standard aggregation rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import (
    filter_to_horizon,
    explode_values,
    filter_by_codes,
)
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.translation.crosswalk import build_code_mapping
from gridloom.translation.figures import merge_partial_aggregates, fan_out
from gridloom.translation.rules import REGIONAL_MODES

_UNIT_COST_PARAMS = ("CapitalCost", "FixedCost")


def compute_capacity_weighted_costs(
    national: DataFrame, crosswalk: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average capital and fixed costs, weighted by each source's residual capacity.

    Summing unit costs inflates a regional technology's cost as more national technologies map to
    it; averaging avoids this. Sources are weighted equally if none has capacity.
    """
    params_df = filter_by_codes(
        national, "param", [*_UNIT_COST_PARAMS, "ResidualCapacity"]
    )
    source_costs_df = (
        filter_to_horizon(params_df, settings.horizon)
        .groupBy("country", col("technology").alias("source_code"), "model_year")
        .agg(
            expr(
                "greatest(sum(val) FILTER (WHERE param = 'ResidualCapacity'), 0) AS weight"
            ),
            *(
                expr(f"avg(val) FILTER (WHERE param = '{param}') {param}")
                for param in _UNIT_COST_PARAMS
            ),
        )
        .join(build_code_mapping(crosswalk), ["country", "source_code"])
        .unpivot(
            ["regional_code", "model_year", "weight"],
            list(_UNIT_COST_PARAMS),
            "param",
            "cost",
        )
        .filter("cost IS NOT NULL")
    )
    return source_costs_df.groupBy(
        "param", col("regional_code").alias("technology"), "model_year"
    ).agg(
        expr("coalesce(try_divide(sum(cost * weight), sum(weight)), avg(cost)) AS val"),
        count("*").alias("n_sources"),
        F.sum("weight").alias("capacity"),
    )


def apportion_capacity(
    national: DataFrame, crosswalk: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each source's residual capacity equally across the regional technologies it maps to.

    The standard rule counts a plant's full capacity at every node that lists it. Splitting keeps
    the regional total equal to the total of the mapped national rows.
    """
    capacity_df = filter_to_horizon(
        national.filter("param = 'ResidualCapacity'"), settings.horizon
    )
    mapping_df = build_code_mapping(crosswalk)
    source_keys = ["country", "source_code"]
    target_counts_df = mapping_df.groupBy(*source_keys).agg(count("*").alias("targets"))
    allocation_df = join_lookup(
        mapping_df, target_counts_df, source_keys, ["regional_code"]
    )
    return (
        fan_out(capacity_df, allocation_df, "technology", ["model_year"])
        .groupBy(lit(settings.region).alias("region_code"), "technology", "model_year")
        .agg(expr("coalesce(sum(total / targets), 0) AS val"))
    )


def aggregate_emissions_by_species(
    national: DataFrame, crosswalk: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average emission ratios per emission species instead of combining them all as CO2."""
    emissions_df = national.filter(
        "param = 'EmissionActivityRatio' AND emission IS NOT NULL"
    )
    group_cols = ["emission", "model_year"]
    mapped_df = fan_out(
        filter_to_horizon(emissions_df, settings.horizon),
        build_code_mapping(crosswalk),
        "technology",
        group_cols,
    )
    return explode_values(
        merge_partial_aggregates(mapped_df, ["technology", *group_cols]),
        "op_mode",
        REGIONAL_MODES,
    ).select(
        lit(settings.region).alias("region_code"),
        "technology",
        "emission",
        "op_mode",
        "model_year",
        try_divide("total", "n_values").alias("val"),
    )
