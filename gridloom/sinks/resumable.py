"""Write a dataset so that an interrupted run can resume where it stopped.

Completed tables accumulate in a draft folder keyed by the job's inputs. Each table is moved there
atomically, with a marker identifying the run that wrote it, so any table in the draft is complete.
The draft is published as a revision only once it contains every table.
"""

import hashlib
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridloom.dataset import Dataset
from gridloom.filesystem import FileSystem, batched_listing
from gridloom.sinks.csv_folders import (
    copy_base_files,
    table_path,
    write_parameter,
    write_sets,
)
from gridloom.sinks.revisions import Revisions
from gridloom.workspace import submit_actions

TableCallback = Callable[[str, str], None]

_RUN_MARKER = "_RUN"


def input_fingerprint(
    folders: Iterable[str], table_df: DataFrame, settings: object
) -> str:
    """Return a hash of the folders' file metadata, the table's rows and the settings."""
    spark = table_df.sparkSession
    with batched_listing(spark):
        files_df = spark.read.load(
            list(folders), "binaryFile", recursiveFileLookup=True
        )
    checksum_expr = "sum(cast(xxhash64(to_json(struct(*))) AS decimal(38, 0)))"
    checksums = [
        df.selectExpr(checksum_expr).first()[0]
        for df in (files_df.drop("content"), table_df)
    ]
    return hashlib.sha256(repr((checksums, settings)).encode()).hexdigest()[:16]


def write_resumably(
    dataset: Dataset,
    root: str,
    job_key: str,
    batch_size: int = 5,
    on_table: TableCallback | None = None,
) -> str:
    """Write the tables that earlier runs with the same ``job_key`` have not committed.

    Parameters are committed in name order, followed by the sets. ``on_table`` is called with each
    table's name and path after it is committed. Returns the folder of the new revision.
    """
    spark = dataset.params.sparkSession
    revisions = Revisions(spark, root)
    fs = revisions.files
    draft_dir = f"{root}/_unfinished-{revisions.next_number()}-{job_key}"
    run_number = len(fs.children(f"{draft_dir}/_runs")) + 1
    fs.write_line(f"{draft_dir}/_runs/{run_number}", "started")

    def get_pending_tables(names: Iterable[str]) -> list[str]:
        return [
            name for name in sorted(names) if not fs.exists(table_path(draft_dir, name))
        ]

    def commit_table(name: str, staging_dir: str) -> None:
        fs.write_line(f"{table_path(staging_dir, name)}/{_RUN_MARKER}", str(run_number))
        fs.rename(table_path(staging_dir, name), table_path(draft_dir, name))
        if on_table:
            on_table(name, table_path(draft_dir, name))

    pending_params = get_pending_tables(dataset.layouts)
    pending_sets = get_pending_tables(dataset.set_names)
    with fs.temporary_folder(root) as staging_dir:
        for start in range(0, len(pending_params), batch_size):
            batch = pending_params[start : start + batch_size]
            actions = [
                partial(write_parameter, dataset, name, staging_dir) for name in batch
            ]
            with submit_actions(spark, actions) as futures:
                for name, future in zip(batch, futures):
                    future.result()
                    commit_table(name, staging_dir)
        write_sets(dataset.sets, pending_sets, staging_dir)
        for name in pending_sets:
            commit_table(name, staging_dir)
    if dataset.other_files:
        copy_base_files(
            spark,
            dataset.other_files,
            draft_dir,
            [*dataset.layouts, *dataset.set_names],
        )
    return revisions.publish(draft_dir)


def get_table_run_number(spark: SparkSession, folder: str, name: str) -> int:
    """Return the 1-based number of the :func:`write_resumably` run that wrote a table."""
    return int(
        FileSystem(spark, folder).first_line(
            f"{table_path(folder, name)}/{_RUN_MARKER}"
        )
    )
