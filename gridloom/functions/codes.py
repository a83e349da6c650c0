"""Expressions for building and parsing regional codes.

Fuel, sector and country codes have three characters. A node code is a country code plus two more.
"""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    element_at,
    expr,
    length,
    lpad,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from gridloom.functions.literals import sql_literal

ELECTRICITY = "ELC"


def code_sql(template: str) -> str:
    """Compile a template such as ``SUP{fuel}{node}`` to Spark SQL; placeholders name columns."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(sql_literal(literal_text))
        if column:
            parts.append(column)
    return f"concat({', '.join(parts)})"


def compose_code(template: str) -> Column:
    """Build a code column from a template; the result is null if any referenced column is null."""
    return expr(code_sql(template))


def extract_country(node: Column | str) -> Column:
    """Extract the country from a node code."""
    return substring(node, 1, 3)


def extract_fuel(code: Column | str) -> Column:
    """Extract the fuel from a plant or demand commodity code."""
    return substring(code, 4, 3)


def extract_node(code: Column | str) -> Column:
    """Extract the node from a nodal plant or demand commodity code."""
    return substring(code, 7, 5)


def extract_grid(plant_code: Column | str) -> Column:
    """Extract the grid letter from the code of an individually named plant."""
    return substring(plant_code, 7, 1)


def is_nodal_plant(technology: Column) -> Column:
    """Check whether a code matches ``PWR{fuel}{node}01``."""
    return technology.like("PWR________01")


def is_electricity_demand(commodity: Column) -> Column:
    """Check whether a code matches ``{sector}ELC{node}02``."""
    return commodity.like(f"___{ELECTRICITY}_____02")


def clean_code(code: Column) -> Column:
    """Remove spaces, single quotes and square brackets, which the solver's format forbids."""
    return translate(code, " '[]", "")


def pad_cluster_id(cluster: Column) -> Column:
    """Zero-pad a single-character cluster id so that ``3`` and ``03`` identify the same cluster."""
    return when(length(cluster) == 1, lpad(cluster, 2, "0")).otherwise(cluster)


def parse_crop_label(label: Column) -> Column:
    """Parse a header such as ``Sweet root Rain-fed Low`` into a struct of ``crop`` and ``combo``.

    ``combo`` is the crop followed by the intensity and irrigation initials, here
    ``Sweet rootLR``. Returns null for headers with fewer than three words.
    """
    words = array_remove(split(label, " "), "")
    crop = array_join(F.slice(words, 1, size(words) - 2), " ")
    intensity, irrigation = (
        substring(element_at(words, idx), 1, 1) for idx in (-1, -2)
    )
    parsed = struct(
        crop.alias("crop"), concat(crop, intensity, irrigation).alias("combo")
    )
    return when(size(words) >= 3, parsed)
