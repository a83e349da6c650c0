"""Serialize rows to CSV with Spark expressions and write the part files directly from tasks.

Spark's built-in writer sets up and commits every file, which takes far longer than writing a small
table, and it serializes a row again for each of its years.
"""

import gzip
import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from gridloom.operators.relational import compute_once
from gridloom.raw_files import resolve_uri
from gridloom.workers import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

QUOTING_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_UNQUOTED_FIELD_PATTERN = r"[\w.-]++"
_SIMPLE_TYPES = {"string", "int", "bigint", "array<int>"}


def staging_folder_name(table: str) -> str:
    """Return the name of the staging folder for a table's part files."""
    return hashlib.sha256(table.encode()).hexdigest()


def _to_csv(*fields: Column | str) -> Column:
    return F.to_csv(struct(*fields), QUOTING_OPTIONS)


def _to_csv_fast(*fields: Column | str) -> Column:
    """Concatenate string and integer fields, falling back to :func:`_to_csv` if any needs quoting."""
    line = concat_ws(",", *(coalesce(concat(field), lit("")) for field in fields))
    is_plain = line.rlike(rf"\A{','.join([_UNQUOTED_FIELD_PATTERN] * len(fields))}\z")
    return when(is_plain, line).otherwise(_to_csv(*fields))


def _serialize_rows(
    df: DataFrame, columns: Sequence[str], destination: Column
) -> DataFrame:
    """Serialize each row to ``text`` and ``n_lines``; an array column yields a line per element."""
    fields = [f"field_{i}" for i in range(len(columns))]
    fields_df = df.select(destination, *(f"`{name}`" for name in columns)).toDF(
        "place", *fields
    )
    array_fields = [
        name
        for name in fields
        if isinstance(fields_df.schema[name].dataType, ArrayType)
    ]
    to_csv = (
        _to_csv_fast
        if {dtype for _, dtype in fields_df.dtypes} <= _SIMPLE_TYPES
        else _to_csv
    )
    if not array_fields:
        text = concat(to_csv(*fields), lit("\n"))
        if len(fields) == 1:
            text = when(isnull(fields[0]), "").otherwise(text)
        return fields_df.select("place", text.alias("text"), lit(1).alias("n_lines"))
    (array_field,) = array_fields
    array_idx = fields.index(array_field)
    # Use 0 as a placeholder for the array element so the other fields are quoted as in a full line.
    fragments = {
        "head": to_csv(*fields[:array_idx], lit(0)),
        "tail": to_csv(lit(0), *fields[array_idx + 1 :]),
    }
    head = "left(head, length(head) - 1)"
    tail = "substring(tail, 2) || '\\n'"
    multi_line = expr(
        f"{head} || array_join({array_field}, {tail} || {head}, '') || {tail}"
    )
    single_line = concat(
        to_csv(*fields[:array_idx], get(array_field, 0), *fields[array_idx + 1 :]),
        lit("\n"),
    )
    n_lines = size(array_field)
    fragment_cols = {
        name: when(n_lines > 1, fragment) for name, fragment in fragments.items()
    }
    return compute_once(fields_df.filter(n_lines > 0), **fragment_cols).select(
        "place",
        when(n_lines > 1, multi_line).otherwise(single_line).alias("text"),
        n_lines.alias("n_lines"),
    )


def _get_data_buffer(strings: pa.Array) -> pa.Buffer:
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return data[int(bounds[0]) : int(bounds[-1])]


def _pieces(
    batches: Batches, lines_per_part: int | None
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    """Yield contiguous byte chunks, each keyed by its destination and part number."""
    part_numbers, line_counts = Counter(), Counter()
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        destinations = pc.run_end_encode(batch["place"])
        line_offsets = np.pad(np.cumsum(batch["n_lines"].to_numpy()), (1, 0))
        start = 0
        for destination, run_end in zip(
            destinations.values.to_pylist(), destinations.run_ends.to_pylist()
        ):
            while start < run_end:
                stop = run_end
                if lines_per_part:
                    remaining = lines_per_part - line_counts[destination]
                    stop = min(
                        run_end,
                        int(
                            np.searchsorted(
                                line_offsets, line_offsets[start] + remaining, "right"
                            )
                        )
                        - 1,
                    )
                if stop <= start and line_counts[destination]:
                    part_numbers[destination], line_counts[destination] = (
                        part_numbers[destination] + 1,
                        0,
                    )
                    continue
                stop = max(stop, start + 1)
                yield (destination, part_numbers[destination]), _get_data_buffer(
                    texts[start:stop]
                )
                line_counts[destination] += line_offsets[stop] - line_offsets[start]
                start = stop


def _open_gzip_writer(stream: pa.NativeFile) -> gzip.GzipFile:
    """Open a gzip writer at the fastest level, as lines in a series differ mostly by year."""
    return gzip.GzipFile("", "wb", compresslevel=1, fileobj=stream, mtime=0)


def _write_batches(
    folder: str,
    header: str,
    lines_per_part: int | None,
    compressed: bool,
    batches: Batches,
) -> Batches:
    fs, root = resolve_uri(folder)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    open_writer, suffix = (
        (_open_gzip_writer, ".csv.gz") if compressed else (nullcontext, ".csv")
    )
    tables = set()
    for (destination, part_number), chunks in groupby(
        _pieces(batches, lines_per_part), itemgetter(0)
    ):
        with fs.open_output_stream(temp_path, compression=None) as stream, open_writer(
            stream
        ) as writer:
            writer.write(f"{header}\n".encode())
            for _, chunk in chunks:
                writer.write(chunk)
        table, _, subfolder = destination.rpartition("/")
        parent = f"{root}/{staging_folder_name(table)}/{subfolder}".rstrip("/")
        fs.create_dir(parent)
        fs.move(
            temp_path, f"{parent}/part-{partition_id:05d}-c{part_number:03d}{suffix}"
        )
        tables.add(table)
    yield pa.record_batch([pa.array(list(tables), pa.string())], ["table"])


def stage_parts(
    df: DataFrame,
    columns: Sequence[str],
    destination: Column,
    folder: str,
    lines_per_part: int | None,
    compressed: bool = False,
) -> DataFrame:
    """Lazily write part files with headers, returning each ``table`` that each task wrote.

    Files are written only when the result is evaluated. ``destination`` is a table name, a slash
    and an optional subfolder. Rows with the same destination must be contiguous within a partition.
    Parts are written under the table's :func:`staging_folder_name` and hold at most
    ``lines_per_part`` lines, except that a row's years are never split across parts. A retried task
    overwrites its own parts.
    """
    header = ",".join(columns)
    if not all(name.isidentifier() for name in columns):
        (header,) = df.sparkSession.range(1).select(_to_csv(*map(lit, columns))).first()
    write_partition = partial(
        _write_batches, folder, header, lines_per_part, compressed
    )
    return _serialize_rows(df, columns, destination).mapInArrow(
        write_partition, "table string"
    )
