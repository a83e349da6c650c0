"""Structure settings, such as sectors, fuels, plant types and land uses.

The settings stay in a DataFrame and are joined to the nodes they apply to. A size check selects a
broadcast join for small, hand-written lists and a shuffle join for larger ones.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, min_by, struct, substring

from gridloom.functions.codes import ELECTRICITY
from gridloom.functions.literals import constant_table
from gridloom.functions.numbers import nan_to_null
from gridloom.operators.joins import Lookup
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import filter_by_codes, first_seen
from gridloom.sources.tables import SCHEMAS

FUEL_ROLES = ("import", "mining", "renewable", "export")

_NUMERIC_FIELDS = ("ratio", "evap_share", "groundwater_share")


@dataclass(frozen=True)
class SpecEntry:
    """An entry in a settings list. The fields used depend on ``list_name``:

    - ``region``, ``timeslice``, ``emission``: ``descr`` and ``color`` of a set member.
    - ``end_use``: the ``fuels`` of a sector.
    - ``plant``: ``descr``, ``kind`` and input ``ratio`` of the plant type ``PWR{fuel}``.
    - ``fuel_role``: the ``fuels`` assigned to one of the :data:`FUEL_ROLES`.
    - ``land_use``: ``descr`` and water shares of non-agricultural land.
    - ``yield_factor``: the calibration ``ratio`` for crops prefixed with ``code``.
    """

    list_name: str
    code: str
    descr: str | None = None
    color: str | None = None
    fuels: Sequence[str | None] | None = None
    kind: str | None = None
    ratio: float | None = None
    evap_share: float | None = None
    groundwater_share: float | None = None


class StructureSpec:
    """Settings lists backed by a table of :class:`SpecEntry` fields and an ``entry_id`` sort key."""

    def __init__(self, table: DataFrame):
        self._lookup = Lookup(table, is_stored=True)
        # Coalesce a small table to one partition so that deduplication needs no shuffle.
        entries = table.coalesce(1) if self._lookup.is_small else table
        self._entries = entries.withColumns(
            {name: nan_to_null(name) for name in _NUMERIC_FIELDS}
        )

    @classmethod
    def from_entries(
        cls, spark: SparkSession, entries: Iterable[SpecEntry]
    ) -> "StructureSpec":
        """Create a spec from the given entries, preserving their order."""
        rows = [(entry_id, *astuple(entry)) for entry_id, entry in enumerate(entries)]
        return cls(constant_table(spark, rows, SCHEMAS["model_spec"]))

    def lookup(self, entries: DataFrame) -> Lookup:
        """Wrap rows derived from the settings in a :class:`Lookup` for joining."""
        return self._lookup.derive(entries)

    def listed(self, *list_names: str) -> DataFrame:
        """Return the entries of the given lists."""
        return filter_by_codes(self._entries, "list_name", list_names)

    def end_uses(self) -> DataFrame:
        """Return the distinct end-use (``sector``, ``fuel``) pairs."""
        return self._fuel_pairs("end_use").toDF("sector", "fuel")

    def supplied_fuels(self) -> DataFrame:
        """Return each end-use ``fuel`` that needs a supply chain, i.e. all except electricity."""
        return (
            self.end_uses().select("fuel").filter(col("fuel") != ELECTRICITY).distinct()
        )

    def fuel_roles(self) -> DataFrame:
        """Return the distinct (``role``, ``fuel``) pairs for the roles in :data:`FUEL_ROLES`."""
        pairs = self._fuel_pairs("fuel_role").toDF("role", "fuel")
        return filter_by_codes(pairs, "role", FUEL_ROLES)

    def plant_types(self, renewable: bool) -> DataFrame:
        """Return ``fuel`` and input ``ratio`` for renewable or non-renewable plant types.

        If a fuel has multiple entries, the first is used.
        """
        is_renewable = min_by(col("kind").eqNullSafe("RNW"), "entry_id")
        return (
            self.listed("plant")
            .groupBy(substring("code", 4, 3).alias("fuel"))
            .agg(
                min_by("ratio", "entry_id").alias("ratio"),
                is_renewable.alias("is_renewable"),
            )
            .filter(col("is_renewable") == renewable)
            .drop("is_renewable")
        )

    def _fuel_pairs(self, list_name: str) -> DataFrame:
        return (
            self.listed(list_name).select("code", explode("fuels")).dropna().distinct()
        )


def flatten_spec(table: DataFrame) -> DataFrame:
    """Flatten the settings to one dimension row per entry or listed fuel, numbered per list."""
    is_fuel_list = "list_name IN ('end_use', 'fuel_role')"
    items = (
        table.selectExpr(
            "*", f"posexplode_outer(IF({is_fuel_list}, fuels, NULL)) AS (place, fuel)"
        )
        .filter(f"fuel IS NOT NULL OR NOT {is_fuel_list}")
        .drop("fuels")
    )
    distinct_items = first_seen(items, ["entry_id", "fuel"], struct("place"))
    return number_rows(
        distinct_items, ["list_name"], ["entry_id", "place"], "item_no"
    ).select(
        "list_name",
        col("item_no").cast("int"),
        "code",
        "fuel",
        "descr",
        "color",
        "kind",
        *(nan_to_null(name).alias(name) for name in _NUMERIC_FIELDS),
    )
