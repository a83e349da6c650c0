"""Build datasets from a model definition, a base dataset and national models."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridloom.audit.coverage import scope_mismatch
from gridloom.audit.model import undeclared_fuels
from gridloom.catalog import ACTIVITY_RATIOS, CORE_LAYOUTS, MODE_SET
from gridloom.dataset import Dataset
from gridloom.functions.literals import constant_table, sql_in
from gridloom.land.clusters import ClusterFiles
from gridloom.land.use import LandUse
from gridloom.land.water import cooling_water_links, water_supply_links
from gridloom.operators.relational import append_rows, filter_by_codes, union_all
from gridloom.plans.definition import ModelDefinition
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.structure import chains, farms, listed
from gridloom.structure.energy import EnergyNetwork
from gridloom.structure.sets import (
    FRESH_SET_NAMES,
    default_capacity_units,
    extend_sets,
    build_fresh_sets,
)
from gridloom.translation.demand import (
    ANNUAL_DEMAND,
    DEMAND_PROFILE,
    annual_demand,
    uniform_profile,
)
from gridloom.translation.figures import translate_parameters
from gridloom.translation.rules import RULES, Rules
from gridloom.workspace import materialize, run_concurrently

_GENERATED_PARAMS = (*ACTIVITY_RATIOS, "ResidualCapacity", "CapitalCost")
_CAPACITY_UNIT_PARAM = "CapacityToActivityUnit"


@dataclass(frozen=True)
class BuildResult:
    """A built dataset with its generated activity ratio rows and accompanying reports."""

    dataset: Dataset
    ratios: DataFrame
    reports: dict[str, DataFrame]


def _get_layouts(*names: str) -> dict[str, tuple[str, ...]]:
    return {name: CORE_LAYOUTS[name] for name in names}


def _build_farm_rows(model: ModelDefinition) -> list[DataFrame]:
    return [
        farms.linear_retirement(model.farm_assets, model.settings),
        farms.constant_capital_cost(model.farm_assets, model.settings),
    ]


def overlay_model(
    model: ModelDefinition, base: Dataset, ratios: DataFrame, sets: DataFrame
) -> Dataset:
    """Append the generated rows to the base and rebuild the capacity units from the sets.

    The base's other files are carried over to the result and copied when it is written.
    """
    params = append_rows(
        base.params.filter(col("param") != _CAPACITY_UNIT_PARAM),
        ratios,
        *_build_farm_rows(model),
        default_capacity_units(sets, model.settings),
    )
    layouts = {**base.layouts, **_get_layouts(*_GENERATED_PARAMS, _CAPACITY_UNIT_PARAM)}
    set_names = base.set_names | {"EMISSION", "FUEL", "TECHNOLOGY"}
    return Dataset(
        params,
        sets,
        layouts,
        set_names,
        frozenset([_CAPACITY_UNIT_PARAM]),
        base.other_files,
    )


def build_fresh_model(model: ModelDefinition) -> BuildResult:
    """Build a model's sets, activity ratios and farm parameters from its definition alone."""
    network = EnergyNetwork.generate(model.countries, model.spec).materialized()
    ratios = chains.edges_to_ratio_rows(network.edges(), model.settings)
    dataset = Dataset(
        append_rows(ratios, *_build_farm_rows(model)),
        build_fresh_sets(network.members(), model.spec, model.settings),
        _get_layouts(*_GENERATED_PARAMS),
        frozenset(FRESH_SET_NAMES),
    )
    warnings = undeclared_fuels(model.spec, network.nodal_links(), None)
    return BuildResult(dataset, ratios, {"undeclared_fuels": warnings})


def build_empty_base(model: ModelDefinition) -> Dataset:
    """Build a default base with only the model's years, regions, timeslices and emissions."""
    spark = model.countries.sparkSession
    empty_members = constant_table(
        spark, [], "set_name string, code string, descr string"
    )
    sets = build_fresh_sets(empty_members, model.spec, model.settings)
    return Dataset(
        constant_table(spark, [], "param string"), sets, {}, frozenset(FRESH_SET_NAMES)
    )


def append_structure(model: ModelDefinition, base: Dataset) -> BuildResult:
    """Append the missing parts of the energy network and the farm parameters to the base.

    Farm rows are appended without checking for duplicate keys. Where they repeat a base key, they
    come later and so take precedence during translation.
    """
    base_sets = materialize(base.sets)
    network = EnergyNetwork.generate(
        model.countries, model.spec, base_sets
    ).materialized()
    ratios = chains.edges_to_ratio_rows(network.edges(), model.settings)
    sets = materialize(extend_sets(base_sets, network.members(), model.spec))
    warnings = undeclared_fuels(model.spec, network.nodal_links(), base_sets)
    return BuildResult(
        overlay_model(model, base, ratios, sets), ratios, {"undeclared_fuels": warnings}
    )


def build_land_water_model(
    model: ModelDefinition, base: Dataset, cluster_lines: DataFrame
) -> BuildResult:
    """Add the energy, land and water structure to the base and replace its mode set."""
    cluster_files = ClusterFiles(cluster_lines, model.countries)
    land_use = LandUse(cluster_files, model.spec, model.settings)

    def build_energy_network() -> tuple[DataFrame, EnergyNetwork]:
        members = materialize(base.sets)
        return (
            members,
            EnergyNetwork.generate(model.countries, model.spec, members).materialized(),
        )

    def build_water_links() -> DataFrame:
        supply = water_supply_links(cluster_files.regions)
        cooling = cooling_water_links(model.grid_plants, cluster_files.regions)
        return materialize(
            union_all([supply, cooling, listed.grid_plant_links(model.grid_plants)])
        )

    (base_sets, network), water_links, land_links = run_concurrently(
        cluster_lines.sparkSession,
        build_energy_network,
        build_water_links,
        lambda: materialize(
            land_use.supply_links().unionByName(land_use.cluster_links())
        ),
    )
    links = water_links.unionByName(land_links)
    transformation_links = listed.transformation_links(model.transformations)
    added_edges = chains.drop_zero_ratios(
        chains.edges(links.unionByName(transformation_links))
    )
    ratios = chains.edges_to_ratio_rows(
        network.edges().unionByName(added_edges), model.settings
    )

    declared_members = chains.deduplicate_members(
        network.members(), chains.declared_members(links)
    )
    sets_before_transformations = materialize(
        extend_sets(base_sets, declared_members, model.spec)
    )
    extended_sets = extend_sets(
        sets_before_transformations, chains.declared_members(transformation_links)
    )
    modes = land_use.modes().selectExpr(
        f"'{MODE_SET}' AS set_name", "string(op_mode) AS code", "op_mode AS position"
    )
    sets = append_rows(extended_sets.filter(col("set_name") != MODE_SET), modes)

    dataset = overlay_model(model, base, ratios, sets)
    reports = {
        "undeclared_fuels": undeclared_fuels(
            model.spec, network.nodal_links(), base_sets
        ),
        "created_fuels": listed.created_fuels(
            model.transformations, sets_before_transformations
        ),
        "modes": land_use.modes(),
    }
    return BuildResult(
        replace(dataset, set_names=dataset.set_names | {MODE_SET}), ratios, reports
    )


def count_added_ratios(dataset: Dataset, base: Dataset) -> DataFrame:
    """Return the nonzero row count difference from the base for each distinct activity ratio."""
    signed_rows = union_all(
        filter_by_codes(side.rows(), "param", ACTIVITY_RATIOS).withColumn(
            "sign", lit(sign)
        )
        for side, sign in ((dataset, 1), (base, -1))
    )
    return (
        signed_rows.groupBy("param", "technology", "fuel", "op_mode", "val")
        .agg(F.sum("sign").alias("n_rows"))
        .filter("n_rows <> 0")
    )


def get_untranslated_rows(
    base_params: DataFrame, crosswalk: DataFrame, settings: Settings, rules: Rules
) -> DataFrame:
    """Return the rows of a translated dataset that do not depend on national data.

    These are the uniform demand profile and the base rows of all other tables that have no rule.
    """
    profile = uniform_profile(crosswalk, settings).withColumn(
        "param", lit(DEMAND_PROFILE)
    )
    return append_rows(
        base_params.filter(f"NOT {sql_in('param', [*rules, DEMAND_PROFILE])}"), profile
    )


def translate_dataset(
    base: Dataset,
    national: DataFrame,
    crosswalk: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Rules = RULES,
    with_annual_demand: bool = False,
) -> Dataset:
    """Merge the national values into the base and replace its demand profile.

    ``with_annual_demand`` also replaces the annual demands with the translated national ones.
    """
    untranslated_rows = get_untranslated_rows(base.params, crosswalk, settings, rules)
    is_from_files = "run" in base.params.columns
    translated_dfs = [
        translate_parameters(
            national, crosswalk, base.params, settings, rules, is_from_files
        )
    ]
    updated_params = [*rules, DEMAND_PROFILE]
    if with_annual_demand:
        untranslated_rows = untranslated_rows.filter(col("param") != ANNUAL_DEMAND)
        demands = annual_demand(national, crosswalk, settings)
        translated_dfs.append(demands.withColumn("param", lit(ANNUAL_DEMAND)))
        updated_params.append(ANNUAL_DEMAND)
    return replace(
        base,
        params=append_rows(untranslated_rows, *translated_dfs),
        layouts={**base.layouts, **_get_layouts(*updated_params)},
        unique=base.unique | set(updated_params),
    )


def translate_built_model(
    build_result: BuildResult,
    model: ModelDefinition,
    national: DataFrame,
    crosswalk: DataFrame,
) -> BuildResult:
    """Merge the national values into a model whose structure has already been appended."""
    dataset = translate_dataset(
        build_result.dataset, national, crosswalk, model.settings
    )
    reports = {
        **build_result.reports,
        "scope_mismatch": scope_mismatch(crosswalk, model.countries),
    }
    return BuildResult(dataset, build_result.ratios, reports)


def assemble(
    model: ModelDefinition, base: Dataset, national: DataFrame, crosswalk: DataFrame
) -> BuildResult:
    """Build the full workflow as one plan: append the structure, then merge the national values."""
    return translate_built_model(
        append_structure(model, base), model, national, crosswalk
    )
