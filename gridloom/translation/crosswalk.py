"""Mapping from national codes to regional codes.

A crosswalk entry has a ``node``, a ``tech_class``, a ``target_code`` and the list of national
``source_codes`` that map to that target in the node's country.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from gridloom.functions.codes import ELECTRICITY, code_sql, extract_country
from gridloom.operators.relational import filter_by_codes

POWER_PLANTS = "PowerPlants"
SUPPLY_TECHS = "SupplyTechs"
FINAL_TECHS = "FinalTechs"
DEMANDS = "SpecifiedDemand"
TECHNOLOGY_CLASSES = (POWER_PLANTS, SUPPLY_TECHS, FINAL_TECHS)
ALL_CLASSES = (*TECHNOLOGY_CLASSES, DEMANDS)


def regional_code() -> Column:
    """Build the regional technology or commodity code of a crosswalk entry."""
    electricity_suffix = f"IF(endswith(target_code, '{ELECTRICITY}'), '02', '')"
    return expr(f"""
        CASE tech_class
            WHEN '{POWER_PLANTS}' THEN {code_sql("PWR{target_code}{node}01")}
            WHEN '{SUPPLY_TECHS}' THEN {code_sql("SUP{target_code}{node}")}
            WHEN '{FINAL_TECHS}' THEN {code_sql("DEM{target_code}{node}")} || {electricity_suffix}
            WHEN '{DEMANDS}' THEN {code_sql("{target_code}{node}")} || {electricity_suffix}
        END""")


def _entries(crosswalk: DataFrame, classes: Iterable[str]) -> DataFrame:
    return filter_by_codes(crosswalk, "tech_class", classes).filter(
        "target_code IS NOT NULL"
    )


def explode_source_codes(
    crosswalk: DataFrame, classes: Iterable[str] = TECHNOLOGY_CLASSES
) -> DataFrame:
    """Explode entries that have a target into one row per national code, keeping duplicates."""
    return (
        _entries(crosswalk, classes)
        .select(
            extract_country("node").alias("country"),
            "node",
            "tech_class",
            "target_code",
            explode("source_codes").alias("source_code"),
            regional_code().alias("regional_code"),
        )
        .filter("source_code IS NOT NULL")
    )


def flatten(crosswalk: DataFrame) -> DataFrame:
    """Flatten the crosswalk to one row per node, class, target and national code."""
    return explode_source_codes(crosswalk, ALL_CLASSES).distinct()


def build_code_mapping(
    crosswalk: DataFrame, classes: Iterable[str] = TECHNOLOGY_CLASSES
) -> DataFrame:
    """Return the deduplicated mapping from ``country`` and ``source_code`` to ``regional_code``."""
    return (
        explode_source_codes(crosswalk, classes)
        .select("country", "source_code", "tech_class", "regional_code")
        .distinct()
    )


def technology_labels(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct classes and target codes for each country and national ``technology``."""
    return (
        explode_source_codes(crosswalk)
        .selectExpr("country", "source_code AS technology", "tech_class", "target_code")
        .distinct()
    )


def demand_commodities(crosswalk: DataFrame) -> DataFrame:
    """Return every final demand commodity (``fuel``), including those with no national codes."""
    return (
        _entries(crosswalk, [DEMANDS]).select(regional_code().alias("fuel")).distinct()
    )
