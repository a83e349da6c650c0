"""Build a model's sets from scratch, or extend a base dataset's sets with new members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from gridloom.functions.literals import constant_table
from gridloom.operators.relational import insert_missing, union_all
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.structure.spec import StructureSpec

FRESH_SET_NAMES = ("EMISSION", "FUEL", "REGION", "TECHNOLOGY", "TIMESLICE", "YEAR")
DEFAULT_COLOR = "#000000"

# Annual output of one gigawatt of capacity, in petajoules.
POWER_CAPACITY_TO_ACTIVITY = 31.536

_MEMBER_SCHEMA = (
    "set_name string, code string, descr string, color string, place bigint"
)


def _listed_members(spec: StructureSpec, *list_names: str) -> DataFrame:
    return spec.listed(*list_names).selectExpr(
        "upper(list_name) AS set_name", "code", "descr", "color", "entry_id AS place"
    )


def _order_members(declared_df: DataFrame, *listed_dfs: DataFrame) -> DataFrame:
    """Union members and add a ``position`` sort key: list order if listed, code if declared."""
    generated_df = declared_df.withColumns(
        {"color": lit(DEFAULT_COLOR), "place": expr("0L")}
    )
    members = union_all([*listed_dfs, generated_df])
    return members.withColumn("position", struct("place", "code")).drop("place")


def build_fresh_sets(
    declared_df: DataFrame, spec: StructureSpec, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the six sets of a model with no base, with each member's ``descr`` and ``color``."""
    year_rows = [
        ("YEAR", str(year), None, DEFAULT_COLOR, year) for year in settings.years
    ]
    listed_df = _listed_members(spec, "emission", "timeslice", "region")
    return _order_members(
        declared_df,
        constant_table(declared_df.sparkSession, year_rows, _MEMBER_SCHEMA),
        listed_df,
    )


def extend_sets(
    base_sets: DataFrame, declared_df: DataFrame, spec: StructureSpec | None = None
) -> DataFrame:
    """Append missing declared members and emissions to the base sets, preserving base order.

    The ``origin`` column marks each member as ``base`` or ``generated``.
    """
    emission_dfs = [_listed_members(spec, "emission")] if spec else []
    candidate_members = _order_members(declared_df, *emission_dfs)
    return insert_missing(
        base_sets.selectExpr("set_name", "code", "'base' AS origin", "position"),
        candidate_members.selectExpr(
            "set_name", "code", "'generated' AS origin", "position"
        ),
        ["set_name", "code"],
    )


def default_capacity_units(
    members: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a ``CapacityToActivityUnit`` row with the default unit for each power technology."""
    return members.filter("set_name = 'TECHNOLOGY' AND startswith(code, 'PWR')").select(
        lit("CapacityToActivityUnit").alias("param"),
        lit(settings.region).alias("region_code"),
        col("code").alias("technology"),
        lit(POWER_CAPACITY_TO_ACTIVITY).alias("val"),
    )
