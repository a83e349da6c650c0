"""Helpers for running functions in Python workers on executors."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's or package's functions by value, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def release_unused_memory() -> None:
    """Release freed memory to the operating system.

    Workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused worker memory after each partition."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        release_unused_memory()

    return df.mapInArrow(apply_and_release_memory, schema)


register_pickle_by_value(__name__)
