"""Test reading and writing directories of CSV tables."""

from dataclasses import replace
from pathlib import Path

import pytest
from gridloom.filesystem import FileSystem
from gridloom.plans.export import export_tables
from gridloom.sinks import csv_folders
from gridloom.workspace import materialize
from tests.support import create_df, rows, read_table_lines

OPERATIONAL_LIFE_HEADER = "REGION,TECHNOLOGY,VALUE\n"
OPERATIONAL_LIFE_SCHEMA = (
    "param string, region_code string, technology string, val double, position int"
)


def write_numbered_tables(
    spark, folder: Path, n_tables: int, single_file: bool = False
) -> None:
    """Write and verify tables: three rows if even-numbered, only a header otherwise."""
    path_expr = "'set %' || (id % 3) || '/' || id || '.csv' AS table"
    tables_df = spark.range(n_tables).selectExpr("id", path_expr)
    rows_df = tables_df.filter("id % 2 = 0").selectExpr(
        "table", "explode(array(id, -1, id)) AS VALUE"
    )
    csv_folders.write_tables(rows_df, str(folder), tables_df, single_file)
    for table_id in range(n_tables):
        expected = [] if table_id % 2 else [str(table_id), "-1", str(table_id)]
        assert read_table_lines(f"{folder}/set %{table_id % 3}", table_id) == [
            "VALUE",
            *expected,
        ]
    assert len(list(folder.iterdir())) == 3


@pytest.mark.parametrize("single_file", [False, True])
def test_driver_file_operations_do_not_grow_with_table_count(
    spark, tmp_path, file_operations, single_file
):
    write_numbered_tables(spark, tmp_path / "few", 4, single_file)
    baseline_operations = list(file_operations)
    write_numbered_tables(spark, tmp_path / "many", 150, single_file)
    assert (
        file_operations == baseline_operations * 2
        and "rename" not in baseline_operations
    )
    assert (tmp_path / "many/set %1/1.csv").is_file() == single_file


@pytest.fixture
def retried_placing(monkeypatch):
    original_for_each = csv_folders.for_each

    def for_each_with_retries(tables_df, commit_fn):
        materialized_df = materialize(tables_df)
        for attempt_df in (materialized_df.limit(3), materialized_df, tables_df):
            original_for_each(attempt_df, commit_fn)

    monkeypatch.setattr(csv_folders, "for_each", for_each_with_retries)


@pytest.mark.usefixtures("retried_placing")
def test_table_commit_is_idempotent_on_task_retry(spark, tmp_path):
    write_numbered_tables(spark, tmp_path, 8)


def test_export_overwrites_or_appends_in_key_order(spark, tmp_path):
    def export(mode, *records):
        params_df = create_df(
            spark,
            OPERATIONAL_LIFE_SCHEMA,
            [("OperationalLife", "R", *record) for record in records],
        )
        layouts = {"OperationalLife": ("region_code", "technology")}
        folder = export_tables(
            params_df, str(tmp_path), mode, single_file=True, layouts=layouts
        )
        return read_table_lines(folder, "OperationalLife")[1:]

    assert export("append", ("b", 2.0, 2), ("b", 3.0, 1), (None, 1.0, 3)) == [
        "R,,1.0",
        "R,b,3.0",
        "R,b,2.0",
    ]
    assert export("append", ("b", 0.0, 0), (" a", None, 1))[1::3] == [
        "R, a,",
        "R,b,0.0",
    ]
    assert export("overwrite") == []


def test_append_copies_tables_with_no_new_rows(spark, tmp_path):
    layouts = dict.fromkeys(["OperationalLife", "Other"], ("region_code", "technology"))
    folders = [
        export_tables(params_df, str(tmp_path), "append", layouts=layouts)
        for params_df in (
            create_df(spark, OPERATIONAL_LIFE_SCHEMA, [(name, "R", "T", 1.0, 1)])
            for name in layouts
        )
    ]
    first_parts, second_parts = (
        [part.name for part in Path(folder.removeprefix("file:")).glob("Oper*/part-*")]
        for folder in folders
    )
    assert first_parts == second_parts
    assert [read_table_lines(folders[1], name)[1:] for name in layouts] == [
        ["R,T,1.0"]
    ] * 2


KEY_VALUE_SCHEMA = "key string, val int"
