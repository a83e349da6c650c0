"""Merge each country's nodes into one, to match the resolution of national models.

Nodes are embedded in codes, and are replaced with ``{country}XX`` only at these positions:

- a link ``TRN{node}{node}`` has two nodes, and is dropped if both are in the same country;
- an extraction technology, ``MIN...``, is country-level and has no node;
- any other technology or commodity of eight characters or more has one: its last five characters
  or, failing that, the five before a trailing ``01`` or ``02``.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from gridloom.catalog import INDEX_COLUMNS
from gridloom.dataset import Dataset, explode_years
from gridloom.functions.literals import sql_in
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import union_all
from gridloom.sinks.csv_folders import write_dataset
from gridloom.structure.geography import model_nodes
from gridloom.workspace import materialize

# Additive parameters, summed over a country's nodes. All others are rates, and are averaged.
SUMMED_PARAMS = ("ResidualCapacity", "SpecifiedAnnualDemand", "TotalAnnualMaxCapacity")

_CODE_COLUMN_BY_SET = {"TECHNOLOGY": "technology", "FUEL": "fuel"}


def _with_new_code(df: DataFrame, code_col: str, nodes: Lookup) -> DataFrame:
    """Add ``new_technology`` or ``new_fuel``, which is null for a link within one country."""
    is_link = "FALSE"
    may_have_node = f"length({code_col}) >= 8"
    if code_col == "technology":
        is_link = "startswith(technology, 'TRN') AND length(technology) = 13"
        may_have_node += " AND NOT startswith(technology, 'MIN')"
    node_exprs = {
        "tail": f"IF({may_have_node}, right({code_col}, 5), NULL)",
        "middle": f"""CASE WHEN {is_link} THEN substring({code_col}, 4, 5)
                           WHEN {may_have_node} AND right({code_col}, 2) IN ('01', '02')
                               THEN substring({code_col}, -7, 5) END""",
    }
    for node_col, node_sql in node_exprs.items():
        lookup = nodes.derive(
            nodes.rows.selectExpr("array(node) AS key", f"merged AS {node_col}")
        )
        # Wrapping the join key in an array makes a null node a regular key, salted if it is skewed.
        keyed_df = df.withColumn("key", expr(f"array({node_sql})"))
        df = lookup.attach_to(keyed_df, ["key"], [code_col, "position"], "left").drop(
            "key"
        )
    new_code_sql = f"""
        CASE WHEN {is_link} AND middle = tail THEN NULL
             WHEN {is_link} THEN 'TRN' || coalesce(middle, substring({code_col}, 4, 5))
                                       || coalesce(tail, right({code_col}, 5))
             WHEN tail IS NOT NULL THEN overlay({code_col}, tail, length({code_col}) - 4, 5)
             WHEN middle IS NOT NULL THEN overlay({code_col}, middle, length({code_col}) - 6, 5)
             ELSE {code_col} END"""
    return df.withColumn(f"new_{code_col}", expr(new_code_sql)).drop(*node_exprs)


def _merge_params(
    dataset: Dataset, nodes: Lookup, summed_params: Collection[str]
) -> DataFrame:
    index_cols = dict.fromkeys(sum(dataset.layouts.values(), INDEX_COLUMNS))
    code_cols = list(_CODE_COLUMN_BY_SET.values())
    unchanged_cols = [
        "param",
        *(f"`{column}`" for column in index_cols if column not in code_cols),
    ]
    params = dataset.params
    for code_col in code_cols:
        params = _with_new_code(params, code_col, nodes)
    return (
        explode_years(params.filter("technology IS NULL OR new_technology IS NOT NULL"))
        .groupBy(*unchanged_cols, *code_cols, "new_technology", "new_fuel")
        .agg(max_by("val", "position").alias("val"))
        .groupBy(
            *unchanged_cols,
            *(col(f"new_{code_col}").alias(code_col) for code_col in code_cols),
        )
        .agg(expr(f"IF({sql_in('param', summed_params)}, sum(val), avg(val)) AS val"))
        .withColumn("position", lit(0))
    )


def _with_new_member_codes(members: DataFrame, nodes: Lookup) -> DataFrame:
    """Add ``new_code`` to rows of ``set_name``, ``code`` and ``position``."""
    other_members = members.filter(f"NOT {sql_in('set_name', _CODE_COLUMN_BY_SET)}")
    dfs = [other_members.withColumn("new_code", col("code"))]
    for set_name, code_col in _CODE_COLUMN_BY_SET.items():
        set_members = members.filter(col("set_name") == set_name).withColumnRenamed(
            "code", code_col
        )
        renamed = _with_new_code(set_members, code_col, nodes)
        dfs.append(
            renamed.withColumnsRenamed(
                {code_col: "code", f"new_{code_col}": "new_code"}
            )
        )
    return union_all(dfs)


def _build_merged_node_lookup(countries: DataFrame) -> Lookup:
    nodes = model_nodes(countries).filter("length(node) = 5")
    return Lookup(nodes.selectExpr("node", "country || 'XX' AS merged"))


def collapse_nodes(
    dataset: Dataset,
    countries: DataFrame,
    summed_params: Collection[str] = SUMMED_PARAMS,
) -> Dataset:
    """Collapse each of the ``countries`` to one node, deduplicating keys and set members.

    For duplicate keys in the input, the last row is kept. Rows whose keys become equal are then
    summed if their parameter is in ``summed_params``, and averaged otherwise. Nulls are ignored,
    and a group with only nulls stays null.
    """
    nodes = _build_merged_node_lookup(countries)
    members = _with_new_member_codes(materialize(dataset.sets), nodes).filter(
        "new_code IS NOT NULL"
    )
    sets = members.groupBy("set_name", col("new_code").alias("code")).agg(
        F.min("position").alias("position")
    )
    params = _merge_params(dataset, nodes, summed_params)
    return replace(dataset, params=params, sets=sets, unique=frozenset(dataset.layouts))


def find_changed_codes(dataset: Dataset, countries: DataFrame) -> DataFrame:
    """Return the set and parameter codes that collapsing changes; ``new_code`` is null if dropped."""
    stack_args = ", ".join(
        f"'{set_name}', {code_col}"
        for set_name, code_col in _CODE_COLUMN_BY_SET.items()
    )
    used_codes = dataset.params.selectExpr(
        f"stack(2, {stack_args}) AS (set_name, code)"
    )
    codes = materialize(
        used_codes.union(dataset.sets.select("set_name", "code")).distinct().dropna()
    )
    members = _with_new_member_codes(
        codes.withColumn("position", lit(0)), _build_merged_node_lookup(countries)
    )
    return members.filter("NOT code <=> new_code").select(
        "set_name", "code", "new_code"
    )


def write_collapsed(
    dataset: Dataset, countries: DataFrame, root: str, single_file: bool = False
) -> str:
    """Write the collapsed dataset, and a report of the changed codes, as a new revision."""
    reports = {"changed_codes": find_changed_codes(dataset, countries)}
    return write_dataset(collapse_nodes(dataset, countries), root, reports, single_file)
