"""Synchronize a solver's input folder with a completed dataset.

Both folders are listed and compared first, and the resulting plan is logged before any change is
made. New and modified files are then copied to a staging folder outside the solver's folder, so a
failed copy leaves it unchanged. Only the last two steps modify it, and both use only renames:
removed and replaced files are moved to an archive, and the staged copies are moved into place.

An interrupted sync is completed by rerunning it. No file is ever deleted or overwritten.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import permutations, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace

from gridloom.filesystem import FileSystem
from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import spread, union_all
from gridloom.raw_files import (
    read_chunks,
    copy_file,
    flat_map,
    for_each,
    list_entries,
    move_idempotent,
    verify_copy,
)
from gridloom.sinks.csv_folders import write_report
from gridloom.sinks.revisions import Revisions, current_folder
from gridloom.workers import register_pickle_by_value
from gridloom.workspace import materialize, delete_materialized, run_concurrently

register_pickle_by_value(__name__)

ARCHIVED_FILES_DIR = "files"
SYNC_LOG = "changes"

_SYNC_LOG_SCHEMA = "file_path string, outcome string, n_bytes bigint, digest string"
_TEMP_NAME_PATTERN = r"\A_(temporary|unfinished)-[0-9a-f-]+\z"


def _join_file_listings(spark: SparkSession, dataset: str, solver: str) -> DataFrame:
    """Full outer join the dataset (``wanted``) and solver (``found``) listings on ``file_path``."""

    def list_folder(folder: str, alias: str) -> DataFrame:
        return list_entries(spark, folder).selectExpr(
            "file_path", f"struct(is_folder, n_bytes) AS {alias}"
        )

    if not FileSystem(spark, dataset).exists(dataset):
        raise FileNotFoundError(dataset)
    if FileSystem(spark, solver).exists(solver):
        source_df, target_df = run_concurrently(
            spark,
            partial(list_folder, dataset, "wanted"),
            partial(list_folder, solver, "found"),
        )
    else:
        source_df = list_folder(dataset, "wanted")
        target_df = source_df.limit(0).withColumnRenamed("wanted", "found")
    if not source_df.filter(
        col("wanted.is_folder") & col("file_path").rlike(_TEMP_NAME_PATTERN)
    ).isEmpty():
        raise FileNotFoundError(
            f"{dataset} holds a draft instead of a finished dataset"
        )
    return materialize(source_df.join(target_df, "file_path", "full"))


def _compare_files(dataset: str, solver: str, name: str) -> Iterator[tuple]:
    """Compare two files up to the first difference, computing the solver file's size and digest."""
    size, digest = 0, hashlib.sha256()
    for source_chunk, target_chunk in zip_longest(
        read_chunks(f"{dataset}/{name}"), read_chunks(f"{solver}/{name}")
    ):
        if source_chunk != target_chunk:
            yield name, "replaced", None, None
            return
        size += len(target_chunk)
        digest.update(target_chunk)
    yield name, "kept", size, digest.hexdigest()


def _classify_files(listings_df: DataFrame, dataset: str, solver: str) -> DataFrame:
    """Determine each file's sync outcome, comparing contents only when the sizes match."""
    same_size = expr("wanted.n_bytes = found.n_bytes")
    outcome_expr = """CASE WHEN found.n_bytes IS NULL THEN 'added'
                      WHEN wanted.n_bytes IS NULL THEN 'removed' ELSE 'replaced' END AS outcome"""
    size_mismatch_df = listings_df.filter(
        "NOT wanted.n_bytes <=> found.n_bytes"
    ).selectExpr("file_path", outcome_expr)
    same_size_df = spread(
        listings_df.filter(same_size).select("file_path"), "file_path"
    )
    compared_df = flat_map(
        same_size_df, partial(_compare_files, dataset, solver), _SYNC_LOG_SCHEMA
    )
    return materialize(union_all([compared_df, size_mismatch_df]))


def _find_extraneous_paths(listings_df: DataFrame) -> DataFrame:
    """Return the outermost solver paths that are missing from the dataset or differ in type."""
    extraneous_df = listings_df.filter(
        "found IS NOT NULL AND NOT wanted.is_folder <=> found.is_folder"
    )
    with_parent_df = extraneous_df.withColumn(
        "parent", regexp_replace("file_path", r"/?[^/]*\z", "")
    )
    folders_df = extraneous_df.filter("found.is_folder").selectExpr(
        "file_path AS parent"
    )
    return join_lookup(
        with_parent_df, folders_df, ["parent"], ["file_path"], "left_anti"
    ).select("file_path")


def _stage(dataset: str, staging_dir: str, name: str, outcome: str) -> Iterator[tuple]:
    yield name, outcome, copy_file(f"{dataset}/{name}", f"{staging_dir}/{name}")


def _archive_path(solver: str, archive: str, name: str) -> None:
    move_idempotent(f"{solver}/{name}", f"{archive}/{name}")


def _install_file(
    staging_dir: str, solver: str, name: str, outcome: str, digest: str
) -> Iterator[tuple]:
    move_idempotent(f"{staging_dir}/{name}", f"{solver}/{name}")
    yield name, outcome, *verify_copy(f"{solver}/{name}", digest)


def _qualify_disjoint_folders(spark: SparkSession, *folders: str) -> list[str]:
    """Return the fully qualified folder paths, raising if any equals or is nested in another."""
    qualified = [FileSystem(spark, folder).qualified(folder) for folder in folders]
    for inner, outer in permutations(qualified, 2):
        if f"{inner}/".startswith(f"{outer.rstrip('/')}/"):
            raise ValueError(f"{inner} must not be, or lie in, {outer}")
    return qualified


def plan_sync(spark: SparkSession, dataset: str, solver: str) -> DataFrame:
    """Dry-run :func:`sync_folder` and return the planned ``outcome`` for each ``file_path``."""
    dataset, solver = _qualify_disjoint_folders(
        spark, current_folder(spark, dataset), solver
    )
    listings_df = _join_file_listings(spark, dataset, solver)
    plan_df = _classify_files(listings_df, dataset, solver)
    delete_materialized(listings_df)
    return plan_df.select("file_path", "outcome")


def sync_folder(
    spark: SparkSession, dataset: str, solver: str, archive: str
) -> DataFrame:
    """Mirror a dataset's files to ``solver``, including hidden and empty files.

    ``dataset`` is a plain folder or a versioned output folder, whose latest revision is used; it is
    never modified. ``archive`` must be on the solver's file system. It gets a new revision with
    this run's log and, under ``files``, everything that was removed or replaced.

    Returns one row per ``file_path`` in either folder. ``outcome`` is ``added``, ``removed``,
    ``replaced`` or ``kept``; kept files are not rewritten. ``n_bytes`` and the SHA-256 ``digest``
    are read from the solver's final copy of the file, and are null for removed files.
    """
    dataset, solver, archive = _qualify_disjoint_folders(
        spark, current_folder(spark, dataset), solver, archive
    )
    listings_df = _join_file_listings(spark, dataset, solver)
    plan_df = _classify_files(listings_df, dataset, solver)
    revisions = Revisions(spark, archive)
    with revisions.drafting() as draft_dir:
        write_report(plan_df.select("file_path", "outcome"), draft_dir, SYNC_LOG)
    archived_files_dir = f"{current_folder(spark, archive)}/{ARCHIVED_FILES_DIR}"

    to_copy_df = plan_df.filter("outcome IN ('added', 'replaced')").select(
        "file_path", "outcome"
    )
    to_archive_df = (
        plan_df.filter("outcome = 'replaced'")
        .select("file_path")
        .union(_find_extraneous_paths(listings_df))
    )
    with revisions.files.temporary_folder(archive) as staging_dir:
        stage_file = partial(_stage, dataset, staging_dir)
        staged_schema = "file_path string, outcome string, digest string"
        staged_df = materialize(
            flat_map(spread(to_copy_df, "file_path"), stage_file, staged_schema)
        )
        revisions.files.make_folder(solver)
        for_each(
            spread(to_archive_df, "file_path"),
            partial(_archive_path, solver, archived_files_dir),
        )
        install_file = partial(_install_file, staging_dir, solver)
        installed_df = flat_map(
            spread(staged_df, "file_path"), install_file, _SYNC_LOG_SCHEMA
        )
        result_df = materialize(
            installed_df.union(plan_df.filter("outcome IN ('kept', 'removed')"))
        )
    delete_materialized(listings_df, plan_df, staged_df)
    return result_df
