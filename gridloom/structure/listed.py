"""Technologies listed explicitly by the modeller: transformations and named power plants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, min_by

from gridloom.functions.codes import extract_fuel, extract_grid
from gridloom.operators.joins import join_lookup
from gridloom.structure.chains import (
    Technology,
    flag_new_technologies,
    output_flow,
    expand_templates,
    input_flow,
    exclude_set_members,
)

_GRID_PLANT = Technology(
    "{plant}",
    [
        input_flow("PWR{fuel}", ratio="input_ratio", declare=False),
        output_flow("ELC{grid}01"),
    ],
    descr="descr",
)


def _explode_sides(entries: DataFrame) -> DataFrame:
    """Unpivot each entry into an input and an output row.

    ``side`` and ``fuel`` are null where the entry specifies no fuel.
    """
    return entries.selectExpr(
        "entry_id",
        "technology",
        "coalesce(op_mode, 1) AS op_mode",
        "stack(2, 'in', in_fuel, input_ratio, 'out', out_fuel, output_ratio) AS (side, fuel, val)",
    ).selectExpr(
        "entry_id",
        "IF(fuel <> '', side, NULL) AS side",
        "technology",
        "nullif(fuel, '') AS fuel",
        "op_mode",
        "nanvl(val, NULL) AS val",
    )


def _distinct_technologies(entries: DataFrame) -> DataFrame:
    return entries.groupBy("technology").agg(min_by("descr", "entry_id").alias("descr"))


def transformation_edges(entries: DataFrame) -> DataFrame:
    """Return each transformation's input and output edges, even for existing technologies."""
    return _explode_sides(entries).filter("side IS NOT NULL")


def transformation_links(entries: DataFrame) -> DataFrame:
    """Return transformation edges as links, plus a row per technology with its first description."""
    edge_links = (
        transformation_edges(entries)
        .drop("entry_id")
        .withColumn("declares_fuel", lit(True))
    )
    return edge_links.unionByName(
        _distinct_technologies(entries), allowMissingColumns=True
    )


def describe_transformations(
    entries: DataFrame, base_sets: DataFrame | None
) -> DataFrame:
    """Return transformation edges with ``is_new`` and, for new technologies, the first ``descr``."""
    technologies = flag_new_technologies(
        _distinct_technologies(entries), base_sets
    ).selectExpr("technology", "is_new", "IF(is_new, descr, NULL) AS descr")
    edges_df = transformation_edges(entries)
    enriched_edges = join_lookup(edges_df, technologies, ["technology"], ["entry_id"])
    return enriched_edges.select(*edges_df.columns, "is_new", "descr")


def created_fuels(entries: DataFrame, members: DataFrame | None) -> DataFrame:
    """Return fuels used by a transformation but not in the ``FUEL`` set, which are often typos.

    Each row includes the first entry and technology that reference the fuel.
    """
    referenced_fuels = (
        transformation_edges(entries)
        .groupBy("fuel")
        .agg(
            expr("min(entry_id) entry_id"),
            expr("min_by(technology, entry_id) technology"),
        )
    )
    return exclude_set_members(referenced_fuels, "fuel", members, "FUEL")


def grid_plant_links(plants: DataFrame) -> DataFrame:
    """Link each named plant to the input fuel and output electricity grid parsed from its code."""
    parsed_plants = plants.withColumns(
        {"fuel": extract_fuel("plant"), "grid": extract_grid("plant")}
    )
    return expand_templates(parsed_plants, _GRID_PLANT)
