"""Deterministic exports whose output does not depend on input row order or partitioning."""

from collections.abc import Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridloom.catalog import CORE_LAYOUTS, INDEX_COLUMNS, INTEGER_COLUMNS
from gridloom.dataset import explode_years
from gridloom.operators.relational import append_rows, filter_by_codes
from gridloom.sinks.csv_folders import copy_base_files, table_path, write_table
from gridloom.sinks.revisions import Revisions, current_folder
from gridloom.sources.csv_folders import read_dataset
from gridloom.workspace import materialize, run_concurrently


def export_tables(
    params: DataFrame,
    root: str,
    mode: Literal["overwrite", "append"] = "overwrite",
    single_file: bool = False,
    layouts: Mapping[str, tuple[str, ...]] = CORE_LAYOUTS,
) -> str:
    """Write the tables in ``layouts``, sorted by key, as the next revision of ``root``.

    Empty fields sort first, and rows with the same key are ordered by ``position``. With
    ``overwrite``, the revision contains only these rows. With ``append``, it also contains the
    previous revision's rows, ahead of new rows with the same key, and a table with no new rows is
    copied unchanged. Returns the revision's folder.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode is 'overwrite' or 'append', not {mode!r}")
    spark = params.sparkSession
    revisions = Revisions(spark, root)
    rows = filter_by_codes(params, "param", layouts)
    previous_folder = (
        current_folder(spark, root)
        if mode == "append" and revisions.completed()
        else None
    )
    if previous_folder:
        previous_dataset = read_dataset(spark, previous_folder)
        appended_params = {
            name for (name,) in rows.select("param").distinct().collect()
        }
        layouts = {
            name: index_cols
            for name, index_cols in {**previous_dataset.layouts, **layouts}.items()
            if name in appended_params
            or name not in previous_dataset.layouts
            or revisions.files.is_folder(table_path(previous_folder, name))
            == single_file
        }
        rows = append_rows(
            filter_by_codes(previous_dataset.params, "param", layouts), rows
        )
    code_cols = set(rows.columns) & set(INDEX_COLUMNS) - set(INTEGER_COLUMNS)
    empty_to_null = {name: expr(f"nullif({name}, '')") for name in code_cols}
    tables = materialize(explode_years(rows).withColumns(empty_to_null), by="param")

    def write_parameter(name: str, folder: str) -> None:
        table = tables.filter(col("param") == name)
        index_cols = layouts[name]
        write_table(
            table,
            index_cols,
            table_path(folder, name),
            [*index_cols, "position"],
            single_file,
        )

    with revisions.drafting() as staging_folder:
        run_concurrently(
            spark, *(partial(write_parameter, name, staging_folder) for name in layouts)
        )
        if previous_folder:
            copy_base_files(spark, previous_folder, staging_folder, layouts)
    return current_folder(spark, root)
