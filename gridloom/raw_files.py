"""Utilities to list, read, copy and move files on executors through PyArrow filesystems.

Spark's readers skip empty and hidden files and cannot stop after a file's first line, and its
writers cannot set a file name or preserve raw bytes. All task-side operations here are idempotent,
so losing an executor only costs a retry.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.filesystem import FileSystem
from gridloom.functions.literals import constant_table
from gridloom.operators.relational import spread, union_all
from gridloom.workers import Batches, register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

COPY_RESULT_SCHEMA = "file_path string, n_bytes bigint, digest string"

# After listing this many entries, a task defers its unvisited directories to other tasks.
ENTRIES_PER_WALK = 10_000

_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 1 << 20
_HEADER_BYTES = 1 << 16


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def exists(uri: str) -> bool:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_directory(uri: str) -> list[fs.FileInfo]:
    """List a directory's files and subdirectories non-recursively, including hidden ones."""
    filesystem, path = resolve_uri(uri)
    file_types = (fs.FileType.File, fs.FileType.Directory)
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path))
        if entry.type in file_types
    ]


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield a file's bytes in fixed-size chunks; the last chunk may be shorter."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as stream:
        yield from iter(partial(stream.read, _CHUNK_BYTES), b"")


@contextmanager
def open_atomic(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``uri`` on success."""
    filesystem, path = resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def move_idempotent(source: str, target: str) -> None:
    """Move a file or directory unless the target exists, e.g. on a retry. Never overwrites."""
    if not exists(target):
        filesystem, path = resolve_uri(target)
        filesystem.create_dir(path.rpartition("/")[0])
        filesystem.move(resolve_uri(source)[1], path)


def copy_file(source: str, target: str) -> str:
    """Copy a file and return the SHA-256 digest of the source bytes."""
    digest = hashlib.sha256()
    with open_atomic(target) as output_stream:
        for chunk in read_chunks(source):
            digest.update(chunk)
            output_stream.write(chunk)
    return digest.hexdigest()


def verify_copy(uri: str, expected_digest: str) -> tuple[int, str]:
    """Return a copied file's size and SHA-256 digest, raising ``OSError`` on a digest mismatch."""
    size, digest = 0, hashlib.sha256()
    for chunk in read_chunks(uri):
        size += len(chunk)
        digest.update(chunk)
    if digest.hexdigest() != expected_digest:
        raise OSError(f"{uri} differs from the file that it was copied from")
    return size, digest.hexdigest()


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], fields: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the resulting tuples into a DataFrame."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def map_batches(batches: Batches) -> Batches:
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        output_rows = (result for values in input_rows for result in func(*values))
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema)

    return df.mapInArrow(map_batches, fields)


def for_each(df: DataFrame, action: Callable[..., None]) -> None:
    """Eagerly call ``action`` with each row's values on the executors."""

    def run_action(*values) -> tuple:
        action(*values)
        return ()

    flat_map(df, run_action, "done boolean").write.format("noop").mode("append").save()


def _walk(
    root: str, unopened: Collection[str], max_entries: int, prefix: str
) -> Iterator[tuple]:
    pending, n_listed = [prefix], 0
    while pending and n_listed < max_entries:
        prefix = pending.pop()
        for entry in list_directory(f"{root}/{prefix}"):
            path = prefix + entry.base_name
            n_listed = n_listed + 1
            yield path, not entry.is_file, entry.size if entry.is_file else None, None
            if not (entry.is_file or path in unopened):
                pending.append(f"{path}/")
    yield from ((None, None, None, prefix) for prefix in pending)


def list_entries(
    spark: SparkSession, folder: str, unopened: Collection[str] = ()
) -> DataFrame:
    """Return a recursive snapshot of a directory as ``file_path``, ``is_folder`` and ``n_bytes``.

    Hidden entries are included. Paths in ``unopened`` are listed but not traversed. A small tree
    takes one job. For a large one, each pass repartitions the unvisited directories across tasks.
    """
    walk = partial(
        _walk, FileSystem(spark, folder).qualified(folder), unopened, ENTRIES_PER_WALK
    )
    fields = "file_path string, is_folder boolean, n_bytes bigint, prefix string"
    listings = []
    pending_df = constant_table(spark, [("",)], "prefix string")
    while True:
        listings.append(materialize(flat_map(pending_df, walk, fields)))
        pending_df = listings[-1].select("prefix").dropna()
        if pending_df.isEmpty():
            return union_all(listings).where("prefix IS NULL").drop("prefix")
        pending_df = spread(pending_df, "prefix")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``file_path`` of every non-hidden file, including empty files."""
    is_visible_file = "NOT is_folder AND file_path NOT RLIKE '(^|/)[_.]'"
    return list_entries(spark, folder).where(is_visible_file).select("file_path")


def _iter_visible_files(filesystem: fs.FileSystem, entry: fs.FileInfo) -> Iterator[str]:
    """Yield the entry's path if it is a file, otherwise those of all non-hidden files under it."""
    if entry.is_file:
        yield entry.path
    elif entry.type == fs.FileType.Directory:
        for child in filesystem.get_file_info(fs.FileSelector(entry.path)):
            if not child.base_name.startswith(("_", ".")):
                yield from _iter_visible_files(filesystem, child)


def _read_first_line(folder: str, name: str) -> Iterator[tuple]:
    filesystem, path = resolve_uri(f"{folder}/{name}")
    entry = filesystem.get_file_info(path)
    for file_path in _iter_visible_files(filesystem, entry):
        with filesystem.open_input_stream(file_path) as stream:
            line = re.match(rb"[^\r\n]*", stream.read(_HEADER_BYTES))[0].decode(
                "utf-8-sig"
            )
        if line:
            yield name, not entry.is_file, line
            return


def read_first_lines(paths_df: DataFrame, folder: str) -> DataFrame:
    """Read the ``first_line`` of each ``file_path`` in ``folder``, skipping missing or empty files.

    If the path is a directory (``is_folder``), the line comes from an arbitrary file in it.
    """
    read_line = partial(
        _read_first_line, FileSystem(paths_df.sparkSession, folder).qualified(folder)
    )
    fields = "file_path string, is_folder boolean, first_line string"
    return flat_map(
        spread(paths_df.select("file_path"), "file_path"), read_line, fields
    )


def _copy_and_verify(source: str, target: str, name: str) -> Iterator[tuple]:
    digest = copy_file(f"{source}/{name}", f"{target}/{name}")
    yield name, *verify_copy(f"{target}/{name}", digest)


def copy_files(paths_df: DataFrame, source: str, target: str) -> DataFrame:
    """Lazily copy each ``file_path`` from ``source`` to ``target`` when the result is evaluated.

    The result has each copy's ``n_bytes`` and SHA-256 ``digest``, computed by reading it back.
    """
    root_uris = (
        FileSystem(paths_df.sparkSession, folder).qualified(folder)
        for folder in (source, target)
    )
    repartitioned_df = spread(paths_df.select("file_path"), "file_path")
    return flat_map(
        repartitioned_df, partial(_copy_and_verify, *root_uris), COPY_RESULT_SCHEMA
    )
