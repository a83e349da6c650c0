"""Water supply per land region for agriculture, public use and power plant cooling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from gridloom.functions.codes import extract_grid
from gridloom.operators.joins import join_lookup
from gridloom.structure.chains import (
    Technology,
    declared_commodity,
    output_flow,
    expand_templates,
    input_flow,
)

# Electricity used to pump one unit of groundwater.
PUMPING_ENERGY = 0.0173

_SUPPLY = (
    Technology(
        "MINPRC{country}",
        [
            output_flow("WTRPRC{country}"),
            declared_commodity("WTREVT{country}"),
            declared_commodity("WTRGRC{country}"),
        ],
    ),
    Technology(
        "DEMAGRSUR{country}",
        [input_flow("WTRSUR{country}"), output_flow("AGRWAT{country}")],
    ),
    Technology(
        "DEMPUBSUR{country}",
        [input_flow("WTRSUR{country}"), output_flow("PUBWAT{country}")],
    ),
    Technology(
        "DEMAGRGWT{country}",
        [
            input_flow("AGRELC{grid}02", ratio=PUMPING_ENERGY, declare=False),
            output_flow("AGRWAT{country}"),
        ],
    ),
    Technology(
        "DEMPUBGWT{country}",
        [
            input_flow("COMELC{grid}02", ratio=PUMPING_ENERGY, declare=False),
            output_flow("PUBWAT{country}"),
        ],
    ),
)
_INTAKE = Technology(
    "DEMPWRSUR{country}",
    [input_flow("WTRSUR{country}"), output_flow("PWRWAT{country}")],
)
_COOLED_PLANT = Technology(
    "{plant}",
    [
        input_flow("PWRWAT{country}", ratio="water_in"),
        output_flow("WTRSUR{country}", ratio="water_out"),
    ],
    descr="descr",
)


def water_supply_links(regions: DataFrame) -> DataFrame:
    """Build the precipitation, surface water and groundwater links for each region.

    Groundwater pumping has no electricity input in regions without a grid.
    """
    return expand_templates(regions, *_SUPPLY).filter("fuel IS NOT NULL")


def cooling_water_links(plants: DataFrame, regions: DataFrame) -> DataFrame:
    """Build each plant's cooling water links, supplied by the first land region on its grid."""
    region_by_grid = regions.groupBy("grid").agg(
        min_by("country", "entry_id").alias("country")
    )
    plants_with_grid = plants.withColumn("grid", extract_grid("plant"))
    plants_with_region = join_lookup(
        plants_with_grid, region_by_grid, ["grid"], ["plant"]
    )
    intake_links = expand_templates(
        plants_with_region.select("country").distinct(), _INTAKE
    )
    return expand_templates(plants_with_region, _COOLED_PLANT).unionByName(intake_links)
