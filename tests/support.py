"""Test helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.sources.tables import SCHEMAS

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def _to_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or partial dicts.

    ``schema`` is either a DDL string or the name of an input table.
    """
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(directory: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_parquet(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_all_files(directory: Path | str) -> dict[str, str]:
    """Recursively read all files, including hidden ones, into a dict keyed by relative path."""
    root = Path(str(directory).removeprefix("file:"))
    paths = filter(Path.is_file, root.rglob("*"))
    return {
        str(path.relative_to(root)): path.read_bytes().decode(errors="replace")
        for path in paths
    }


def read_table_lines(directory: str, table_name: str) -> list[str]:
    """Return the lines of a CSV table with a single header line.

    All part files must have the same header.
    """
    table_path = Path(directory.removeprefix("file:")) / f"{table_name}.csv"
    part_files = (
        sorted(table_path.rglob("[!._]*.csv")) if table_path.is_dir() else [table_path]
    )
    lines_per_file = [part_file.read_text().splitlines() for part_file in part_files]
    (header,) = {lines[0] for lines in lines_per_file}
    return [header, *(line for lines in lines_per_file for line in lines[1:])]


def fail_once(monkeypatch, target: object, method_name: str, after: bool) -> None:
    """Patch a method to raise ``InterruptedError`` on its next call only.

    If ``after`` is true, the original method runs before the error is raised.
    """
    original = getattr(target, method_name)

    def inject_failure(*args):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args)
        raise InterruptedError(method_name)

    monkeypatch.setattr(target, method_name, inject_failure)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in values
        ]
        for values in (column.to_pylist() for column in table.columns)
    ]
    return list(zip(*columns))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(_to_tuples(selected_df.toArrow()), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order.

    Duplicates are counted, and floats are compared with a relative tolerance.
    """
    actual_rows = rows(df)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
        assert len(actual_row) == len(expected_row)
    assert len(actual_rows) == len(expected_rows)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return ours == theirs


def run_duckdb_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> None:
    expected = run_duckdb_sql(input_dir, query)
    assert expected.num_rows, "the tables give this query nothing to be tested on"
    assert df.columns == expected.column_names
    assert_rows_equal(df, _to_tuples(expected))
