"""Define technology templates and expand them for each row of a DataFrame.

The result is a DataFrame of *links* with these columns:

- ``technology`` and its ``descr``.
- ``side`` (``in`` or ``out``), ``fuel``, ``op_mode`` and the ratio ``val``.
- ``declares_fuel``: whether to add the commodity to the ``FUEL`` set.

A link with a null side only declares its technology or commodity. Years are added last, by
:func:`edges_to_ratio_rows`, so earlier steps process only a fraction of the final row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridloom.catalog import ACTIVITY_RATIOS, INPUT_RATIO, OUTPUT_RATIO
from gridloom.dataset import with_years
from gridloom.functions.codes import code_sql
from gridloom.functions.literals import sql_literal
from gridloom.operators.relational import filter_by_codes, union_all
from gridloom.settings import DEFAULT_SETTINGS, Settings

EDGE_COLUMNS = ("side", "technology", "fuel", "op_mode", "val")


@dataclass(frozen=True)
class Flow:
    """A commodity code template with a mode and ratio, each a number or SQL expression."""

    side: str | None
    commodity: str
    mode: int | str
    ratio: float | str
    declare: bool


def input_flow(
    commodity: str, mode: int | str = 1, ratio: float | str = 1, declare=True
) -> Flow:
    """Create an input flow. With ``declare=False``, the commodity must be declared elsewhere."""
    return Flow("in", commodity, mode, ratio, declare)


def output_flow(
    commodity: str, mode: int | str = 1, ratio: float | str = 1, declare=True
) -> Flow:
    """Create an output flow. With ``declare=False``, the commodity must be declared elsewhere."""
    return Flow("out", commodity, mode, ratio, declare)


def declared_commodity(commodity: str) -> Flow:
    """Create a flow that declares a commodity without making it an input or output."""
    return Flow(None, commodity, 1, 1, True)


@dataclass(frozen=True)
class Technology:
    """A technology code template, its flows, and a SQL expression for its description."""

    code: str
    flows: Sequence[Flow]
    descr: str = "''"


def expand_templates(df: DataFrame, *technologies: Technology) -> DataFrame:
    """Generate the technologies' links for each row, filling the templates from its columns."""
    link_exprs = (
        f"""named_struct(
                'technology', {code_sql(technology.code)},
                'descr', string({technology.descr}),
                'side', string({sql_literal(flow.side) if flow.side else "NULL"}),
                'fuel', {code_sql(flow.commodity)},
                'op_mode', int({flow.mode}),
                'val', nanvl(double({flow.ratio}), NULL),
                'declares_fuel', {flow.declare})"""
        for technology in technologies
        for flow in technology.flows
    )
    return df.selectExpr(f"inline(array({', '.join(link_exprs)}))")


def get_set_codes(members: DataFrame, set_name: str, column: str) -> DataFrame:
    """Return the member codes of one set, aliased as ``column``."""
    return members.filter(f"set_name = {sql_literal(set_name)}").selectExpr(
        f"code AS {column}"
    )


def exclude_set_members(
    df: DataFrame, column: str, members: DataFrame | None, set_name: str = "TECHNOLOGY"
) -> DataFrame:
    """Anti-join ``df`` against a set's codes on ``column``; a no-op if ``members`` is ``None``."""
    if members is None:
        return df
    return df.join(get_set_codes(members, set_name, column), column, "left_anti")


def flag_new_technologies(links: DataFrame, members: DataFrame | None) -> DataFrame:
    """Add ``is_new``, which is true if the link's technology is not in the ``TECHNOLOGY`` set."""
    if members is None:
        return links.withColumn("is_new", lit(True))
    existing = get_set_codes(members, "TECHNOLOGY", "technology").withColumn(
        "is_new", lit(False)
    )
    return links.join(existing, "technology", "left").fillna(True, ["is_new"])


def edges(links: DataFrame) -> DataFrame:
    """Return the input and output links, without deduplicating them."""
    return links.filter("side IS NOT NULL").select(*EDGE_COLUMNS)


def drop_zero_ratios(edges_df: DataFrame) -> DataFrame:
    """Drop edges with a zero or null ratio, which would only enlarge the model."""
    return edges_df.filter("val <> 0")


def declared_members(links: DataFrame) -> DataFrame:
    """Return ``set_name``, ``code`` and ``descr`` per distinct declared technology or commodity."""
    members = links.selectExpr(
        """stack(2, 'TECHNOLOGY', technology, descr, 'FUEL', IF(declares_fuel, fuel, NULL), '')
           AS (set_name, code, descr)"""
    )
    return deduplicate_members(members.filter("code IS NOT NULL"))


def deduplicate_members(*member_dfs: DataFrame) -> DataFrame:
    """Union and deduplicate set members, preferring a non-empty description."""
    return (
        union_all(member_dfs)
        .groupBy("set_name", "code")
        .agg(F.max("descr").alias("descr"))
    )


def edges_to_ratio_rows(
    edges_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert edges to input and output activity ratio rows, each listing all model ``years``."""
    return with_years(edges_df, settings.years).selectExpr(
        f"IF(side = 'in', '{INPUT_RATIO}', '{OUTPUT_RATIO}') AS param",
        f"{sql_literal(settings.region)} AS region_code",
        "technology",
        "fuel",
        "op_mode",
        "years",
        "val",
    )


def ratio_rows_to_edges(params: DataFrame) -> DataFrame:
    """Convert the activity ratio rows in ``params`` to edges, ignoring region and year."""
    ratio_rows = filter_by_codes(params, "param", ACTIVITY_RATIOS)
    return ratio_rows.selectExpr(
        f"IF(param = '{INPUT_RATIO}', 'in', 'out') AS side", *EDGE_COLUMNS[1:]
    )
