"""Helpers for embedding settings in a query plan as literals."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a Spark SQL literal."""
    if isinstance(value, int):
        return str(value)
    # Also escape "{" so that Spark does not apply variable substitution to "${...}".
    return "'" + re.sub(r"['{\\]", r"\\\g<0>", value) + "'"


def sql_array(values: Iterable[str | int]) -> str:
    """Format strings or integers as a Spark SQL array literal."""
    return f"array({', '.join(map(sql_literal, values))})"


def sql_in(column: str, values: Iterable[str | int]) -> str:
    """Build a Spark SQL ``IN`` predicate; an empty list matches nothing."""
    in_list = ", ".join(map(sql_literal, values))
    return f"{column} IN ({in_list})" if in_list else "FALSE"


def _records(rows: Iterable[Sequence], schema: str) -> Column:
    """Convert tuples to a constant array of structs; ``schema`` is flat DDL such as ``a int``."""
    field_names = [field.split()[0] for field in schema.split(",")]
    rows_json = json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), f"array<struct<{schema}>>")


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples that, unlike ``createDataFrame``, needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(inline(_records(rows, schema)))
