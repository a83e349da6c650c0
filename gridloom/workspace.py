"""Materialize intermediate results in shared storage that survives executor loss."""

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridloom.filesystem import FileSystem

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Action = Callable[[], object]

_MAX_CONCURRENT_ACTIONS = 16
_fallback_dir_lock = threading.Lock()
_scratch_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local session may leave it unset. It then falls back to a temporary directory that is
    deleted when the Python process exits.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _fallback_dir_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="gridloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch scope or the checkpoint directory."""
    parent_dir = _scratch_scope_dir.get() or f"{get_checkpoint_dir(spark)}/gridloom"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if set, otherwise a unique path under the checkpoint directory."""
    output_dir = (
        output or f"{get_checkpoint_dir(spark)}/gridloom/{label}-{uuid.uuid4().hex}"
    )
    log.info("writing %s to %s", label, output_dir)
    return output_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, invalidating DataFrames that read them.

    The scope is local to the calling thread and the actions it submits, so concurrent jobs are
    isolated from each other.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as scratch_dir:
        token = _scratch_scope_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_scope_dir.reset(token)


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also gives the planner accurate size statistics, so later joins broadcast the table only if it
    is small. ``by`` names a low-cardinality partition column, which enables partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=by)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. Call only after all reads have finished."""
    for df in dfs:
        path = _materialized_paths.pop(df)
        FileSystem(df.sparkSession, path).remove(path)


@contextmanager
def submit_actions(
    spark: SparkSession, actions: Iterable[Action]
) -> Iterator[list[Future]]:
    """Submit Spark actions to a thread pool, cancelling any that have not started on exit."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
    try:
        inherit_properties = inheritable_thread_target(spark)
        yield [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Action) -> list:
    """Run independent Spark actions concurrently, so small jobs use cores that large ones leave idle."""
    with submit_actions(spark, actions) as futures:
        return [future.result() for future in futures]
