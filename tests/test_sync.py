"""Tests for syncing a dataset to a solver directory."""

import hashlib
import random
from pathlib import Path

import pytest

from gridloom.cli import main
from gridloom.sinks import sync
from gridloom.sinks.sync import plan_sync, sync_folder
from tests.support import SPARK_EXCEPTIONS, fail_once, read_all_files, rows, write_files

DATASET_FILES = {
    "same.csv": "1,2",
    ".empty": "",
    "_equal size": "abc",
    "longer": "abcd",
    "deep/er/.still/new": "n",
    "was_a_folder": "f",
    "was_a_file/part": "p",
}
SOLVER_FILES = {
    "same.csv": "1,2",
    ".empty": "",
    "_equal size": "abd",
    "longer": "abc",
    "deep/stale": "s",
    "Leftover.csv/part-0.csv": "l",
    "was_a_folder/a/b": "b",
    "was_a_file": "w",
}


def expected_rows(
    dataset_files: dict[str, str], solver_files: dict[str, str]
) -> set[tuple]:
    expected = {
        (name, "removed", None, None)
        for name in solver_files.keys() - dataset_files.keys()
    }
    for name, text in dataset_files.items():
        outcome = (
            "added"
            if name not in solver_files
            else "kept" if solver_files[name] == text else "replaced"
        )
        expected.add(
            (name, outcome, len(text), hashlib.sha256(text.encode()).hexdigest())
        )
    return expected


@pytest.fixture
def folders(tmp_path) -> tuple[str, str, str]:
    dataset_dir = write_files(tmp_path / "dataset", DATASET_FILES)
    return (
        dataset_dir,
        write_files(tmp_path / "solver", SOLVER_FILES),
        str(tmp_path / "archive"),
    )


def read_archived_files(archive_dir: str) -> dict[str, str]:
    """Return file contents by relative path, merged across all archive revisions."""
    revision_dirs = sorted(Path(archive_dir).glob("rev-*/files"))
    return {
        name: text
        for folder in revision_dirs
        for name, text in read_all_files(folder).items()
    }


def test_sync_mirrors_dataset_and_archives_stale_files(spark, folders):
    dataset_dir, solver_dir, archive_dir = folders
    stat_before = Path(solver_dir, "same.csv").stat()
    planned_rows = rows(plan_sync(spark, dataset_dir, solver_dir))
    assert read_all_files(solver_dir) == SOLVER_FILES

    result_df = sync_folder(spark, *folders)
    assert set(rows(result_df)) == expected_rows(DATASET_FILES, SOLVER_FILES)
    assert rows(result_df, "file_path", "outcome") == planned_rows
    assert read_all_files(solver_dir) == read_all_files(dataset_dir) == DATASET_FILES
    assert not Path(solver_dir, "Leftover.csv").exists()
    assert read_archived_files(archive_dir) == dict(
        SOLVER_FILES.items() - DATASET_FILES.items()
    )
    stat_after = Path(solver_dir, "same.csv").stat()
    assert (stat_after.st_ino, stat_after.st_mtime_ns) == (
        stat_before.st_ino,
        stat_before.st_mtime_ns,
    )

    assert set(rows(sync_folder(spark, *folders))) == expected_rows(
        DATASET_FILES, DATASET_FILES
    )
    assert sorted(path.name for path in Path(archive_dir).iterdir()) == [
        "rev-000001",
        "rev-000002",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sync_handles_random_trees_and_large_file_differing_in_last_byte(
    spark, tmp_path
):
    rng = random.Random(3)

    def make_random_tree(last_char: str) -> dict[str, str]:
        paths = {
            "/".join(rng.choices(["a", "_b", ".c"], k=rng.randint(2, 4)))
            for _ in range(60)
        }
        leaves = (
            path for path in paths if not any(p.startswith(f"{path}/") for p in paths)
        )
        files = {path: rng.choice(["", "x", "y"]) for path in sorted(leaves)}
        return files | {"long": "0" * 3_000_000 + last_char}

    dataset_files = make_random_tree("1")
    solver_files = make_random_tree("2")
    dataset_dir = write_files(tmp_path / "d", dataset_files)
    solver_dir = write_files(tmp_path / "s", solver_files)
    result_df = sync_folder(spark, dataset_dir, solver_dir, str(tmp_path / "a"))
    assert set(rows(result_df)) == expected_rows(dataset_files, solver_files)
    assert read_all_files(solver_dir) == dataset_files


def test_failed_copy_leaves_solver_dir_unchanged(spark, folders, monkeypatch):
    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(sync, "_stage", fail)
    with pytest.raises(SPARK_EXCEPTIONS, match="no space left"):
        sync_folder(spark, *folders)
    assert read_all_files(folders[1]) == SOLVER_FILES


def test_interrupted_sync_loses_no_data_and_completes_on_rerun(
    spark, folders, monkeypatch
):
    fail_once(monkeypatch, sync, "for_each", after=True)
    with pytest.raises(InterruptedError):
        sync_folder(spark, *folders)
    assert read_all_files(folders[1]) | read_archived_files(folders[2]) == SOLVER_FILES
    sync_folder(spark, *folders)
    assert read_all_files(folders[1]) == DATASET_FILES


def test_sync_tasks_are_idempotent(spark, folders, monkeypatch):
    original_flat_map = sync.flat_map
    original_for_each = sync.for_each

    def flat_map_twice(*args):
        original_flat_map(*args).collect()
        return original_flat_map(*args)

    monkeypatch.setattr(sync, "flat_map", flat_map_twice)
    monkeypatch.setattr(
        sync, "for_each", lambda *args: [original_for_each(*args) for _ in range(2)]
    )
    assert set(rows(sync_folder(spark, *folders))) == expected_rows(
        DATASET_FILES, SOLVER_FILES
    )
    assert read_archived_files(folders[2]) == dict(
        SOLVER_FILES.items() - DATASET_FILES.items()
    )


def test_sync_rejects_nested_dirs_and_incomplete_datasets(spark, folders, tmp_path):
    dataset_dir, solver_dir, archive_dir = folders
    for overlapping_dirs in [
        (dataset_dir, dataset_dir, archive_dir),
        (dataset_dir, solver_dir, f"{solver_dir}/old"),
    ]:
        with pytest.raises(ValueError, match="lie in"):
            sync_folder(spark, *overlapping_dirs)
    incomplete_dir = write_files(
        tmp_path / "output", {"_unfinished-1-ab/YEAR.csv": "VALUE"}
    )
    for invalid_dir in (incomplete_dir, str(tmp_path / "mistyped")):
        with pytest.raises(FileNotFoundError):
            sync_folder(spark, invalid_dir, solver_dir, archive_dir)
    assert read_all_files(solver_dir) == SOLVER_FILES


def test_cli_syncs_latest_revision_to_new_dir(spark, tmp_path, capsys):
    output_dir = write_files(
        tmp_path / "out", {"rev-000001/old": "", "rev-000002/YEAR.csv": "VALUE"}
    )
    solver_dir = tmp_path / "solver"
    sync_args = [
        "sync",
        f"--dataset={output_dir}",
        f"--solver={solver_dir}",
        f"--archive={tmp_path / 'a'}",
    ]
    main([*sync_args, "--dry-run"])
    assert not solver_dir.exists()
    main(sync_args)
    assert capsys.readouterr().out == f"{solver_dir}: 1 added\n" * 2
    assert read_all_files(solver_dir) == {"YEAR.csv": "VALUE"}
