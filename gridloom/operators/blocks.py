"""Shared storage for row blocks that are written once and read by tasks for pairwise comparison.

Pairing blocks through a shuffle would send each block once per pair. With the blocks in the shared
checkpoint directory, only their keys are shuffled, and the blocks survive executor loss.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from gridloom.filesystem import FileSystem
from gridloom.raw_files import resolve_uri, open_atomic
from gridloom.workers import register_pickle_by_value
from gridloom.workspace import get_checkpoint_dir

register_pickle_by_value(__name__)


class BlockStore:
    """A directory of Arrow files, each keyed by a tuple of integers."""

    def __init__(self, directory: str):
        self._folder = directory

    def write(self, batch: pa.RecordBatch, *key: int) -> None:
        """Write a block atomically, so task retries are safe."""
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with (
            open_atomic(self._uri(key)) as stream,
            pa.ipc.new_stream(stream, batch.schema, options=options) as writer,
        ):
            writer.write_batch(batch)

    def read(self, *key: int) -> pa.RecordBatch:
        fs, path = resolve_uri(self._uri(key))
        with fs.open_input_stream(path, compression=None) as stream:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            return pa.ipc.open_stream(stream, options=options).read_next_batch()

    def _uri(self, key: tuple[int, ...]) -> str:
        return f"{self._folder}/block_{'_'.join(map(str, key))}"


@contextmanager
def open_block_store(spark: SparkSession) -> Iterator[BlockStore]:
    """Yield a temporary store in the checkpoint directory.

    Anything that reads from the store must be computed before the context exits.
    """
    fs = FileSystem(spark, checkpoint_dir := get_checkpoint_dir(spark))
    with fs.temporary_folder(fs.qualified(checkpoint_dir)) as temp_dir:
        yield BlockStore(temp_dir)
