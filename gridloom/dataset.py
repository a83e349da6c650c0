"""A complete model dataset represented as two lazily evaluated DataFrames."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from gridloom.catalog import (
    CORE_LAYOUTS,
    FUEL_SET_ALIAS,
    INDEX_COLUMNS,
    INTEGER_COLUMNS,
    VALUE_HEADING,
)
from gridloom.functions.literals import sql_array, sql_in
from gridloom.functions.numbers import nan_to_null
from gridloom.functions.text import strip, to_integer
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import compute_once


@dataclass(frozen=True)
class Dataset:
    """The parameters and sets of a model.

    Row order is significant because duplicate keys resolve to the last row. Both DataFrames
    therefore have a non-null ``position`` column, which can be of any sortable type.

    Most generated values are constant across years. Such rows may use a ``years`` array instead of
    ``model_year``, so they are sorted and shuffled as a single row and only exploded at the end.

    Attributes:
        params: ``param``, the index columns, ``val``, ``position`` and optionally ``years``.
            Rows read directly from files, which sort before all others, also have a ``run``.
        sets: ``set_name``, ``code`` and ``position``, one row per member.
        layouts: Index columns of each parameter table, including empty tables.
        set_names: Names of all sets, including empty sets.
        unique: Parameters known to have unique keys, for which row order does not matter.
        other_files: Directory whose files, other than these tables, also belong to the dataset.
    """

    params: DataFrame
    sets: DataFrame
    layouts: Mapping[str, tuple[str, ...]]
    set_names: frozenset[str]
    unique: frozenset[str] = frozenset()
    other_files: str | None = None

    def rows(self) -> DataFrame:
        """Return all parameter rows, with years exploded and ordering columns dropped."""
        return explode_years(self.params).drop("position", "run")

    def parameter(self, name: str) -> DataFrame:
        """Return a single parameter table with only its index and value columns."""
        return (
            self.rows().filter(col("param") == name).select(*self.layouts[name], "val")
        )


def with_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Add a ``years`` array column so that each row applies to all the given years."""
    return df.withColumn("years", expr(sql_array(years)))


def collect_years(df: DataFrame) -> DataFrame:
    """If a ``years`` column exists, merge it into ``model_year`` as an array of the row's years."""
    if "years" not in df.columns:
        return df
    years_expr = (
        "coalesce(years, array(model_year))" if "model_year" in df.columns else "years"
    )
    return df.withColumn("model_year", expr(years_expr)).drop("years")


def explode_years(df: DataFrame) -> DataFrame:
    """Explode rows with a ``years`` array into one row per ``model_year``."""
    if "years" not in df.columns:
        return df
    return collect_years(df).withColumn("model_year", explode("model_year"))


def coerce_integers(params_df: DataFrame, flag: str | None = None) -> DataFrame:
    """Cast year and mode strings such as ``2031.0`` to integers, and replace NaN values with null.

    Unparseable strings become null. ``flag`` names an optional column that marks the affected rows.
    """
    int_cols = [name for name in INTEGER_COLUMNS if name in params_df.columns]
    parsed_df = compute_once(
        params_df, **{f"{name}_read": to_integer(col(name)) for name in int_cols}
    )
    columns = {name: col(f"{name}_read") for name in int_cols} | {
        "val": nan_to_null("val")
    }
    if flag:
        parse_failures = (
            f"{name} IS NOT NULL AND {name}_read IS NULL" for name in int_cols
        )
        columns[flag] = expr(" OR ".join(parse_failures) or "false")
    return parsed_df.withColumns(columns).drop(*(f"{name}_read" for name in int_cols))


def nullify_non_index_columns(params_df: DataFrame) -> DataFrame:
    """Null out the dimension columns that are not part of each core parameter's index."""
    masked_cols = {}
    for column in INDEX_COLUMNS:
        params_without_col = [
            name for name, index in CORE_LAYOUTS.items() if column not in index
        ]
        masked_cols[column] = expr(
            f"IF({sql_in('param', params_without_col)}, NULL, {column})"
        )
    return params_df.withColumns(masked_cols)


def set_members(lines_df: DataFrame) -> DataFrame:
    """Parse raw set lines (``set_name``, ``raw_line``, ``position``) into distinct set members.

    Lines are stripped, and blank lines and headers are skipped wherever they appear. Each member
    keeps the position of its first occurrence, and ``n_lines`` counts its occurrences.
    """
    return (
        lines_df.select(
            expr(f"IF(set_name = '{FUEL_SET_ALIAS}', 'FUEL', set_name) AS set_name"),
            strip(col("raw_line")).alias("code"),
            "position",
        )
        .filter(f"code NOT IN ('', '{VALUE_HEADING}')")
        .groupBy("set_name", "code")
        .agg(F.min("position").alias("position"), count("*").alias("n_lines"))
    )


def with_member_numbers(members_df: DataFrame) -> DataFrame:
    """Add a 1-based ``member_no`` within each set to the output of :func:`set_members`."""
    numbered_df = number_rows(members_df, ["set_name"], ["position"], "member_no")
    return numbered_df.select("set_name", "code", "member_no", "n_lines")
