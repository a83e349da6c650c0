"""Derive the modes of operation and the input and output ratios of land clusters.

Each cluster is one technology, with a mode of operation for every crop combination and every other
land use. Ratios are rounded to two significant digits at each step, which keeps the solver's
matrix well conditioned.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, substring

from gridloom.functions.numbers import round_significant
from gridloom.land.clusters import ClusterFiles
from gridloom.operators.joins import Lookup
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import union_all
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.structure.chains import (
    Technology,
    declared_commodity,
    edges,
    output_flow,
    expand_templates,
    input_flow,
)
from gridloom.structure.spec import StructureSpec

MIN_IRRIGATION = 0.0001

_LAND_RESOURCE = Technology("MINLNDTOT", [output_flow("LTOT")])
_ALLOCATION = Technology(
    "LND{code}TOT",
    [input_flow("LTOT"), output_flow("L{code}TOT"), declared_commodity("CRP{crop}")],
)

_LAND_INPUT = input_flow("L{code}TOT", "op_mode")
_CROP_OUTPUT = output_flow("CRP{crop}", "op_mode", "calibrated_yield")
_IRRIGATION = input_flow("AGRWAT{country}", "op_mode", "irrigation")
_WATER_CYCLE = (
    input_flow("WTRPRC{country}", "op_mode", "precip"),
    output_flow("WTREVT{country}", "op_mode", "evap"),
    output_flow("WTRGRC{country}", "op_mode", "groundwater"),
    output_flow("WTRSUR{country}", "op_mode", "runoff"),
)


def _split_excess_water(
    df: DataFrame, excess_expr: str, groundwater_share: Column
) -> DataFrame:
    """Split the water left after evapotranspiration into ``groundwater`` and ``runoff``."""
    shares = {"groundwater": groundwater_share, "runoff": 1 - groundwater_share}
    return _with_rounded_columns(
        df, {name: expr(excess_expr) * share for name, share in shares.items()}
    )


def _with_rounded_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.withColumns(columns).withColumns(
        {name: round_significant(col(name)) for name in columns}
    )


class LandUse:
    """Builder for the modes and activity ratios of all land clusters."""

    def __init__(
        self,
        files: ClusterFiles,
        spec: StructureSpec,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self._files = files
        self._spec = spec
        self._settings = settings
        self._spark = files.regions.sparkSession

    @cached_property
    def _modes(self) -> Lookup:
        crop_modes_df = (
            self._files.columns.rows.filter("yield_at IS NOT NULL")
            .groupBy("combo", "crop")
            .agg(F.min(struct("entry_id", "yield_at")).alias("first_seen"))
            .selectExpr(
                "'crop' AS kind",
                "combo AS code",
                "combo AS descr",
                "crop",
                "first_seen",
            )
        )
        cover_modes_df = self._spec.listed("land_use").selectExpr(
            "list_name AS kind", "code", "descr"
        )
        numbered_df = number_rows(
            union_all([crop_modes_df, cover_modes_df]),
            [],
            ["kind", "first_seen", "code"],
            "op_mode",
        )
        return Lookup(
            numbered_df.selectExpr("int(op_mode)", "kind", "code", "descr", "crop")
        )

    def modes(self) -> DataFrame:
        """Return the modes, numbered from 1.

        Crop combinations come first, in order of first appearance, then other land uses by code.
        """
        return self._modes.rows.drop("crop")

    def _in_mode(self, df: DataFrame, kind: str) -> DataFrame:
        keyed_df = df.drop("crop").withColumn("kind", lit(kind))
        return self._modes.attach_to(keyed_df, ["kind", "code"], ["technology"])

    @cached_property
    def _crop_rows(self) -> DataFrame:
        return self._in_mode(
            self._files.measures().withColumnRenamed("combo", "code"), "crop"
        )

    @cached_property
    def _cover_rows(self) -> DataFrame:
        land_uses_df = self._spec.listed("land_use").select(
            "code", "evap_share", "groundwater_share"
        )
        cover_df = self._spec.lookup(land_uses_df).apply_to_all(self._files.clusters())
        return self._in_mode(cover_df, "land_use")

    def _with_yield(self, crop_df: DataFrame) -> DataFrame:
        factors_df = self._spec.listed("yield_factor").selectExpr(
            "code crop_prefix", "ratio factor"
        )
        keyed_df = crop_df.withColumn("crop_prefix", substring("crop", 1, 3))
        joined_df = self._spec.lookup(factors_df).attach_to(
            keyed_df, ["crop_prefix"], ["technology"], "left"
        )
        return _with_rounded_columns(
            joined_df, {"calibrated_yield": expr("crop_yield * factor")}
        )

    def _with_crop_water(self, crop_df: DataFrame) -> DataFrame:
        rounded_df = _with_rounded_columns(
            crop_df, {name: col(name) for name in ("precip", "evap", "deficit")}
        )
        irrigation_df = rounded_df.withColumn(
            "irrigation",
            expr(
                f"IF(water_kind = 'R' OR deficit < double({MIN_IRRIGATION}), 0, deficit)"
            ),
        )
        groundwater_share = lit(self._settings.groundwater_share)
        return _split_excess_water(
            irrigation_df, "precip + irrigation - evap", groundwater_share
        )

    @staticmethod
    def _with_cover_water(cover_df: DataFrame) -> DataFrame:
        precip_df = _with_rounded_columns(cover_df, {"precip": col("precip")})
        evap_df = _with_rounded_columns(
            precip_df, {"evap": expr("precip * evap_share")}
        )
        return _split_excess_water(evap_df, "precip - evap", col("groundwater_share"))

    def supply_links(self) -> DataFrame:
        """Return links for the land resource, its allocation to each mode and each crop commodity."""
        resource_df = expand_templates(self._spark.range(0, 1, 1, 1), _LAND_RESOURCE)
        return resource_df.unionByName(
            expand_templates(self._modes.rows, _ALLOCATION)
        ).distinct()

    def land_inputs(self) -> DataFrame:
        """Return input edges of one unit of land for each cluster and available mode."""
        cluster_modes_df = union_all(
            df.select("technology", "code", "op_mode")
            for df in (self._crop_rows, self._cover_rows)
        )
        return edges(
            expand_templates(
                cluster_modes_df, Technology("{technology}", [_LAND_INPUT])
            )
        )

    def crop_yields(self) -> DataFrame:
        """Return each cluster's calibrated yield as output edges, skipping null yields or factors."""
        yields_df = self._with_yield(self._crop_rows).filter(
            "crop_yield * factor IS NOT NULL"
        )
        return edges(
            expand_templates(yields_df, Technology("{technology}", [_CROP_OUTPUT]))
        )

    def crop_water(self) -> DataFrame:
        """Return the irrigation demand and water balance for each cluster and crop mode."""
        measure_cols = ["precip", "irrigation", "evap", "groundwater", "runoff"]
        balance_df = self._with_crop_water(self._crop_rows)
        return balance_df.select("country", "technology", "op_mode", *measure_cols)

    def cover_water(self) -> DataFrame:
        """Return the water balance for each cluster and non-crop land use."""
        measure_cols = ["precip", "evap", "groundwater", "runoff"]
        balance_df = self._with_cover_water(self._cover_rows)
        return balance_df.select("country", "technology", "op_mode", *measure_cols)

    def cluster_links(self) -> DataFrame:
        """Build all land, crop and water links for the clusters in one pass over their modes."""
        crop_template = Technology(
            "{technology}", [_LAND_INPUT, _CROP_OUTPUT, _IRRIGATION, *_WATER_CYCLE]
        )
        cover_template = Technology("{technology}", [_LAND_INPUT, *_WATER_CYCLE])
        crop_links_df = expand_templates(
            self._with_crop_water(self._with_yield(self._crop_rows)), crop_template
        )
        return crop_links_df.unionByName(
            expand_templates(self._with_cover_water(self._cover_rows), cover_template)
        )
