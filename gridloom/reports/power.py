"""Reports on the translated model. ``translated_df`` is in long format, with one row per key."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    rank,
    struct,
    try_divide,
    when,
)

from gridloom.catalog import CORE_LAYOUTS
from gridloom.functions.codes import (
    extract_country,
    extract_fuel,
    is_electricity_demand,
    is_nodal_plant,
    extract_node,
)
from gridloom.functions.literals import sql_literal
from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import filter_by_codes, union_all
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.structure.sets import POWER_CAPACITY_TO_ACTIVITY
from gridloom.translation.rules import REGIONAL_EMISSION
from gridloom.translation.timeslices import get_regional_timeslice_hours
from gridloom.workspace import materialize

_COLUMN_BY_PARAM = {
    "CapitalCost": "capital_cost",
    "FixedCost": "fixed_cost",
    "VariableCost": "variable_cost",
    "ResidualCapacity": "residual_capacity",
    "TotalAnnualMaxCapacity": "max_capacity",
    "CapacityFactor": "capacity_factor",
    "EmissionActivityRatio": "co2_ratio",
    "OperationalLife": "operational_life",
    "CapacityToActivityUnit": "capacity_to_activity",
}
_YEARLY_OUTPUT = f"coalesce(capacity_factor, 1) * coalesce(capacity_to_activity, {POWER_CAPACITY_TO_ACTIVITY})"

DEFAULT_DISCOUNT_RATE = 0.05
HOURS_PER_YEAR = 8760
PEAK_TOLERANCE = 1e-9

PEAK_PARAMS = ("ResidualCapacity", "CapacityFactor")
ADEQUACY_PARAMS = ("ResidualCapacity", "CapacityFactor", "CapacityToActivityUnit")
LEVELIZED_COST_PARAMS = (
    "CapitalCost",
    "FixedCost",
    "VariableCost",
    "OperationalLife",
    "CapacityFactor",
    "CapacityToActivityUnit",
)


def _filter_to_region(df: DataFrame, settings: Settings) -> DataFrame:
    return df.filter(col("region_code") == settings.region)


def _pivot_params(df: DataFrame, params: Collection[str]) -> DataFrame:
    """Pivot parameters to their mean per technology and year, repeating year-independent values."""
    avg_exprs = (
        f"avg(IF(param = '{param}', val, NULL)) AS {_COLUMN_BY_PARAM[param]}"
        for param in params
    )
    technology_window = Window.partitionBy("technology")
    static_columns = [
        _COLUMN_BY_PARAM[param]
        for param in params
        if "model_year" not in CORE_LAYOUTS[param]
    ]
    return (
        filter_by_codes(df, "param", params)
        .groupBy("technology", "model_year")
        .agg(*map(expr, avg_exprs))
        .withColumns(
            {column: F.max(column).over(technology_window) for column in static_columns}
        )
        .filter("model_year IS NOT NULL")
    )


def capacity_mix(
    capacity_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate existing power capacity and fuel shares at node, country and model level."""
    plants_df = (
        _filter_to_region(capacity_df, settings)
        .filter(isnotnull("val") & is_nodal_plant(col("technology")))
        .withColumns(
            {"fuel": extract_fuel("technology"), "node": extract_node("technology")}
        )
        .withColumn("country", extract_country("node"))
    )
    stack_args = (
        f"'node', node, 'country', country, 'model', {sql_literal(settings.region)}"
    )
    totals_df = (
        plants_df.selectExpr("*", f"stack(3, {stack_args}) AS (area_level, area)")
        .groupBy("area_level", "area", "fuel", "model_year")
        .agg(F.sum("val").alias("capacity"))
    )
    area_capacity = F.sum("capacity").over(
        Window.partitionBy("area_level", "area", "model_year")
    )
    return totals_df.withColumn("fuel_share", try_divide("capacity", area_capacity))


def generation_adequacy(
    translated_df: DataFrame,
    demands_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare potential annual generation from existing plants with electricity demand per node.

    A missing capacity factor defaults to 1 and a missing capacity-to-activity unit to
    ``POWER_CAPACITY_TO_ACTIVITY``. Trade and losses are ignored.
    """
    plants_df = _filter_to_region(translated_df, settings).filter(
        is_nodal_plant(col("technology"))
    )
    node_supply_df = (
        _pivot_params(plants_df, ADEQUACY_PARAMS)
        .filter("residual_capacity IS NOT NULL")
        .withColumn("node", extract_node("technology"))
        .selectExpr(
            "node", "model_year", f"residual_capacity * {_YEARLY_OUTPUT} AS supply"
        )
    )
    node_demand_df = (
        _filter_to_region(demands_df, settings)
        .filter(isnotnull("val") & is_electricity_demand(col("fuel")))
        .select(
            extract_node("fuel").alias("node"), "model_year", col("val").alias("demand")
        )
    )
    return (
        union_all([node_supply_df, node_demand_df])
        .groupBy("node", "model_year")
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in ("supply", "demand")
            )
        )
        .withColumn("coverage", try_divide("supply", "demand"))
    )


def _find_peak_loads(
    demands_df: DataFrame, remapped_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``peak_load`` per node and year, and the first ``timeslice`` that reaches it."""
    timeslice_hours = dict(
        sorted(zip(settings.timeslices, get_regional_timeslice_hours(settings)))
    )
    shares = map_from_entries(collect_list(struct("timeslice", "val"))).alias("shares")
    profiles_df = (
        remapped_df.filter("fuel IS NOT NULL").groupBy("fuel", "model_year").agg(shares)
    )

    def compute_load(timeslice: str) -> Column:
        default_share = when(isnull("shares"), 1 / len(timeslice_hours)).otherwise(0)
        energy = F.sum(col("val") * coalesce(col("shares")[timeslice], default_share))
        return energy / (
            POWER_CAPACITY_TO_ACTIVITY * timeslice_hours[timeslice] / HOURS_PER_YEAR
        )

    is_peak = f"load -> load = peak_load OR peak_load - load <= {PEAK_TOLERANCE} * abs(peak_load)"
    peak_index = expr(f"int(array_position(transform(loads, {is_peak}), true)) - 1")
    return (
        _filter_to_region(demands_df, settings)
        .filter(isnotnull("val") & is_electricity_demand(col("fuel")))
        .join(profiles_df, ["fuel", "model_year"], "left")
        .groupBy(extract_node("fuel").alias("node"), "model_year")
        .agg(array(*map(compute_load, timeslice_hours)).alias("loads"))
        .withColumn("peak_load", array_max("loads"))
        .select(
            "node",
            "model_year",
            lit(list(timeslice_hours))[peak_index].alias("timeslice"),
            "peak_load",
        )
    )


def peak_load(
    translated_df: DataFrame,
    demands_df: DataFrame,
    remapped_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each node's annual peak electricity load with the capacity available at the peak.

    Demand follows its profile in ``remapped_df``, or is split evenly across timeslices if it has
    none. Plants use the remapped capacity factor, falling back to the translated one and then to 1.
    Trade and losses are ignored.
    """
    remapped_df = materialize(remapped_df)
    translated_df = materialize(_filter_to_region(translated_df, settings))
    peaks_df = materialize(_find_peak_loads(demands_df, remapped_df, settings))
    capacities_df = (
        translated_df.filter("param = 'ResidualCapacity'")
        .filter(is_nodal_plant(col("technology")))
        .select(
            extract_node("technology").alias("node"), "technology", "model_year", "val"
        )
    )
    plants_df = join_lookup(
        capacities_df, peaks_df, ["node", "model_year"], ["technology"]
    )
    join_keys = ["technology", "timeslice", "model_year"]
    for alias, source_df in (("shaped", remapped_df), ("flat", translated_df)):
        factors_df = source_df.filter("param = 'CapacityFactor'").selectExpr(
            *join_keys, f"val AS {alias}"
        )
        plants_df = plants_df.join(factors_df, join_keys, "left")
    available_df = plants_df.groupBy("node", "model_year").agg(
        expr("sum(val * coalesce(shaped, flat, 1)) AS available_capacity")
    )
    return (
        peaks_df.join(available_df, ["node", "model_year"], "left")
        .fillna(0, ["available_capacity"])
        .withColumn("coverage", try_divide("available_capacity", "peak_load"))
    )


def technology_data_sheet(
    translated_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot parameters to one row per technology and year, averaging over modes and timeslices."""
    is_other_emission = (
        f"param = 'EmissionActivityRatio' AND NOT emission <=> '{REGIONAL_EMISSION}'"
    )
    params_df = (
        _filter_to_region(translated_df, settings)
        .filter("technology IS NOT NULL")
        .withColumn("val", expr(f"IF({is_other_emission}, NULL, val)"))
    )
    return _pivot_params(params_df, _COLUMN_BY_PARAM)


def get_discount_rate(
    base_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> float:
    """Return the region's last ``DiscountRate`` in the base data, or the solver default if none."""
    rates_df = _filter_to_region(base_df, settings).filter("param = 'DiscountRate'")
    (rate,) = rates_df.agg(max_by("val", "position")).first()
    return DEFAULT_DISCOUNT_RATE if rate is None else rate


def levelized_costs(
    translated_df: DataFrame, base_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the levelized cost per unit of output, excluding fuel, by plant and build year.

    The discount rate and each plant's ``AvailabilityFactor`` come from the base data because they
    are not translated. ``merit`` ranks a node's plants by ascending cost. Plants with no capital
    cost, operational life or output are excluded.
    """
    plants_df = _filter_to_region(translated_df, settings).filter(
        is_nodal_plant(col("technology"))
    )
    availability_df = (
        _filter_to_region(base_df, settings)
        .filter("param = 'AvailabilityFactor'")
        .groupBy("technology", "model_year")
        .agg(max_by("val", "position").alias("availability"))
    )
    rate = f"double('{get_discount_rate(base_df, settings)}')"
    annuity_factor = f"IF({rate} = 0, operational_life, (1 - pow(1 + {rate}, -operational_life)) / {rate})"
    costs_df = (
        _pivot_params(plants_df, LEVELIZED_COST_PARAMS)
        .join(availability_df, ["technology", "model_year"], "left")
        .withColumn("output", expr(f"{_YEARLY_OUTPUT} * coalesce(availability, 1)"))
        .filter("capital_cost IS NOT NULL AND operational_life > 0 AND output > 0")
        .select(
            extract_node("technology").alias("node"),
            "technology",
            "model_year",
            expr(
                f"""(try_divide(capital_cost, {annuity_factor}) + coalesce(fixed_cost, 0)) / output
                    + coalesce(variable_cost, 0) AS unit_cost"""
            ),
        )
    )
    merit_window = Window.partitionBy("node", "model_year").orderBy(
        F.round("unit_cost", 6)
    )
    return costs_df.withColumn("merit", rank().over(merit_window))
