"""Parsers for the three hand-written YAML config files: structure, crosswalk and calendar.

Every scalar is loaded as a string and cast only where a number is expected, so codes such as ``NO``
or ``01`` are not coerced. See the ``examples`` folder for the supported keys.
"""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.literals import constant_table
from gridloom.plans.definition import ModelDefinition
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.sources.tables import SCHEMAS
from gridloom.sources.text_files import CLUSTER_PREFIXES
from gridloom.structure.spec import SpecEntry, StructureSpec
from gridloom.translation.crosswalk import ALL_CLASSES

_SET_KEYS = {"region": "Regions", "timeslice": "Timeslices", "emission": "Emissions"}
_ROLE_KEYS = {
    "import": "ImportFuels",
    "mining": "DomesticMining",
    "renewable": "DomesticRenewables",
    "export": "ExportFuels",
}
_PREFIX_KEYS = {
    "yield": "ClusterBaseFileName",
    "precip": "PrecipitationClusterBaseFileName",
    "evap": "EvapotranspirationClusterBaseFileName",
    "deficit": "IrrigationWaterDeficitClusterBaseFileName",
}


def read_yaml(path: str | Path) -> dict:
    """Load a YAML file with all scalars as strings, dropping top-level keys with null values."""
    config = yaml.load(Path(path).read_text(encoding="utf-8"), yaml.BaseLoader) or {}
    return {key: value for key, value in config.items() if not _is_null(value)}


def _is_null(value) -> bool:
    return value in ("", "~", "null", None)


def _parse_number(text: str | None) -> float | None:
    return None if _is_null(text) else float(text)


def _parse_codes(value) -> list[str] | None:
    """Parse a list of codes, treating a scalar as a single-element list."""
    if _is_null(value):
        return None
    return [value] if isinstance(value, str) else list(value)


def parse_calendar_settings(
    config: Mapping, settings: Settings = DEFAULT_SETTINGS
) -> Settings:
    """Return settings with any ``startYear``, ``endYear``, ``seasons`` and ``dayparts`` applied."""
    overrides = {
        key: {name: tuple(map(int, values)) for name, values in config[key].items()}
        for key in ("seasons", "dayparts")
        if key in config
    }
    if "startYear" in config or "endYear" in config:
        first_year = int(config.get("startYear", settings.first_year))
        last_year = int(config.get("endYear", settings.last_year))
        overrides["years"] = tuple(range(first_year, last_year + 1))
    return replace(settings, **overrides)


def parse_geographic_scope(spark: SparkSession, config: Mapping) -> DataFrame | None:
    """Return a calendar file's ``geographic_scope`` as ``country`` rows, or None if unset."""
    countries = _parse_codes(config.get("geographic_scope"))
    return (
        None
        if countries is None
        else constant_table(spark, zip(countries), "country string")
    )


def parse_crosswalk(spark: SparkSession, config: Mapping) -> DataFrame:
    """Flatten a nested node -> class -> target -> national codes mapping into a DataFrame.

    A class may also be a plain list of targets, which then have no national codes.
    """
    entries = []
    for node, classes in config.items():
        for class_name in ALL_CLASSES:
            targets = classes.get(class_name)
            if not isinstance(targets, Mapping):
                targets = dict.fromkeys(_parse_codes(targets) or [None])
            entries += [
                (node, class_name, target, _parse_codes(codes))
                for target, codes in targets.items()
            ]
    return spark.createDataFrame(entries, SCHEMAS["crosswalk"])


def parse_cluster_prefixes(config: Mapping) -> dict[str, str]:
    """Return the file name prefix for each kind of cluster file."""
    return {
        kind: config.get(key, CLUSTER_PREFIXES[kind])
        for kind, key in _PREFIX_KEYS.items()
    }


def parse_model_definition(
    spark: SparkSession, config: Mapping, settings: Settings = DEFAULT_SETTINGS
) -> ModelDefinition:
    """Parse a structure file into a model definition, using ``settings`` for omitted values."""

    def create_numbered_df(table: str, rows) -> DataFrame:
        numbered_rows = [(row_number, *row) for row_number, row in enumerate(rows, 1)]
        return spark.createDataFrame(numbered_rows, SCHEMAS[table])

    nodes = config.get("LandToGridMap", {})
    grids = config.get("LandRegionGrids", {})
    countries = [
        (country, _parse_codes(nodes.get(country)), grids.get(country))
        for country in config.get("LandRegions", [])
    ]
    capacities = config.get("AgriculturalResidualCapacity", {}).items()
    costs = config.get("AgriculturalCapitalCost", [])
    assets = [
        (name, code, _parse_number(amount))
        for name, pairs in (("capacity", capacities), ("cost", costs))
        for code, amount in pairs
    ]
    transformations = [
        (
            technology,
            input_fuel,
            _parse_number(input_ratio),
            output_fuel,
            _parse_number(output_ratio),
            descr,
            int(mode),
        )
        for technology, input_fuel, input_ratio, output_fuel, output_ratio, descr, mode in config.get(
            "TransformationTechnologies", []
        )
    ]
    plants = [
        (plant, descr, *map(_parse_number, ratios))
        for plant, (descr, *ratios) in config.get("GridPlants", {}).items()
    ]
    return ModelDefinition(
        StructureSpec.from_entries(spark, _parse_spec_entries(config)),
        create_numbered_df("country_nodes", countries),
        create_numbered_df("farm_assets", assets),
        create_numbered_df("transformations", transformations),
        spark.createDataFrame(plants, SCHEMAS["grid_plants"]),
        _parse_structure_settings(config, settings),
    )


def _parse_structure_settings(config: Mapping, settings: Settings) -> Settings:
    retirement_years = config.get("AgriculturalResidualCapacityRetirementYears")
    return replace(
        settings,
        years=tuple(map(int, config.get("Years", settings.years))),
        region=[settings.region, *config.get("Regions", {})][-1],
        retirement_years=int(retirement_years or settings.retirement_years),
        groundwater_share=float(
            config.get("GroundwaterPercentofExcess", settings.groundwater_share)
        ),
    )


def _parse_spec_entries(config: Mapping) -> Iterator[SpecEntry]:
    for list_name, key in _SET_KEYS.items():
        for code, (descr, color) in config.get(key, {}).items():
            yield SpecEntry(list_name, code, descr, color)
    for sector, fuels in config.get("EndUseFuels", {}).items():
        yield SpecEntry("end_use", sector, fuels=_parse_codes(fuels))
    for code, (descr, ratio, kind) in config.get("PowerPlants", {}).items():
        yield SpecEntry("plant", code, descr, kind=kind, ratio=_parse_number(ratio))
    for role, key in _ROLE_KEYS.items():
        yield SpecEntry("fuel_role", role, fuels=_parse_codes(config.get(key)))
    evap_shares = config.get("EvapotranspirationPercentPRCOtherLandUse", {})
    groundwater_shares = config.get("GroundwaterPercentofExcessOtherLandUse", {})
    for code, descr in config.get("LandUseCodes", {}).items():
        yield SpecEntry(
            "land_use",
            code,
            descr,
            evap_share=_parse_number(evap_shares.get(code)),
            groundwater_share=_parse_number(groundwater_shares.get(code)),
        )
    for crop, factor in config.get("CropYieldFactors", {}).items():
        yield SpecEntry("yield_factor", crop, ratio=_parse_number(factor))
