"""Test jobs that are interrupted, restarted or rerun on the same input."""

import threading
from dataclasses import replace
from pathlib import Path

import pytest
from gridloom.settings import Settings
from gridloom.sinks.resumable import input_fingerprint
from gridloom.sinks.revisions import Revisions
from gridloom.workspace import materialize, scratch_scope, run_concurrently
from tests.support import create_df, rows, write_files

PARAM_NAMES = ["CapitalCost", "FixedCost", "ResidualCapacity"]


def test_archive_moves_only_older_revisions_and_preserves_contents(spark, tmp_path):
    files = {
        "rev-000001/Leftover.csv": "old",
        "rev-000002/YEAR.csv": "new",
        "notes/me.txt": "own",
    }
    Revisions(spark, write_files(tmp_path / "out", files)).archive(
        str(tmp_path / "kept")
    )
    actual = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*.*")
    }
    assert actual == {
        "kept/rev-000001/Leftover.csv": "old",
        "out/rev-000002/YEAR.csv": "new",
        "out/notes/me.txt": "own",
    }


def test_concurrent_jobs_have_isolated_scratch_tables(spark):
    scope_entered = threading.Event()
    table_written = threading.Event()

    def run_short_job():
        with scratch_scope(spark):
            scope_entered.set()
            table_written.wait(60)

    thread = threading.Thread(target=run_short_job)
    with scratch_scope(spark):
        thread.start()
        scope_entered.wait(60)
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        table_written.set()
        thread.join()
        assert df.count() == 3
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
    )


def test_fingerprint_changes_when_inputs_change(spark, tmp_path):
    def compute_fingerprint(text="A", code="X", settings=Settings()):
        if text:
            write_files(tmp_path, {"AAA/FixedCost.csv": text})
        crosswalk_df = create_df(
            spark, "crosswalk", [("AAAXX", "PowerPlants", "GAS", [code])]
        )
        return input_fingerprint([str(tmp_path)], crosswalk_df, settings)

    baseline = compute_fingerprint()
    assert compute_fingerprint(text=None) == baseline
    changed = [
        compute_fingerprint(None, code="Y"),
        compute_fingerprint(None, settings=Settings(years=[2030])),
        compute_fingerprint(text="AB"),
    ]
    assert len({baseline, *changed}) == 4
