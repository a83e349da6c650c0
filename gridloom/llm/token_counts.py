"""Count tokens per document in flat, unindexed token files.

Files are read in blocks, and each block is searched for the end-of-document id with one vectorized
comparison. A block alone does not determine where its first document starts or how many documents
precede it. Both come from a prefix scan over each block's separator count and last separator
offset.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from gridloom.llm.arrays import list_array
from gridloom.llm.files import BLOCK_BYTES, list_file_blocks
from gridloom.llm.frames import arrow_schema, settle
from gridloom.operators.relational import spread
from gridloom.raw_files import resolve_uri
from gridloom.workers import Batches

_BLOCK_SCAN_SCHEMA = (
    "file string, block bigint, file_tokens bigint, n_ends int, last_end bigint"
)


def _scan_blocks(
    schema: pa.Schema, separator: int, dtype: np.dtype, batches: Batches
) -> Batches:
    """Yield the file-relative token offsets of document ends for each block that has any."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_uri(block["uri"])
        with filesystem.open_input_file(path) as source:
            data = source.read_at(block["stop"] - block["start"], block["start"])
        tokens = np.frombuffer(data, dtype, len(data) // dtype.itemsize)
        block_offset = block["start"] // dtype.itemsize
        file_tokens = block["size"] // dtype.itemsize
        ends = block_offset + np.flatnonzero(tokens == separator)
        if (
            len(tokens)
            and block_offset + len(tokens) == file_tokens
            and tokens[-1] != separator
        ):
            ends = np.append(ends, file_tokens)
        if len(ends):
            summary = [
                [block["file"]],
                [block_offset],
                [file_tokens],
                [len(ends)],
                ends[-1:],
            ]
            yield pa.record_batch(
                [*summary, list_array(ends, np.array([0, len(ends)]))], schema
            )


def count_tokens(
    spark: SparkSession,
    directory: str,
    separator: int,
    dtype: str = "<u2",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document in the files under ``directory``, read as raw ``dtype`` arrays.

    Each row has ``file``, ``document_no`` and ``first_token`` (both zero-based within the file),
    and ``n_tokens``, which excludes the separator. A document may span any number of blocks, but
    never multiple files.

    Two consecutive separators delimit an empty document. Tokens after a file's last separator also
    form a document, the only case in which ``terminated`` is false. Empty files and directories
    produce no rows, and trailing bytes that do not form a complete token are ignored.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"tokens of type {token_dtype} cannot be {separator}")
    aligned_block_bytes = (
        max(block_bytes // token_dtype.itemsize, 1) * token_dtype.itemsize
    )
    blocks = spread(
        list_file_blocks(spark, directory, aligned_block_bytes), "file", "start"
    )
    schema = f"{_BLOCK_SCAN_SCHEMA}, ends array<bigint>"
    scanned = settle(
        blocks.mapInArrow(
            partial(_scan_blocks, arrow_schema(schema), separator, token_dtype), schema
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        "file",
        "block",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    bounds_expr = "posexplode(arrays_zip(previous, ends)) AS (place, bounds)"
    return (
        scanned.join(prefix_stats, ["file", "block"])
        .withColumn(
            "previous", expr("slice(array_prepend(ends, end_before), 1, n_ends)")
        )
        .selectExpr("file", "file_tokens", "n_before", bounds_expr)
        .selectExpr(
            "file",
            "n_before + place AS document_no",
            "bounds.previous + 1 AS first_token",
            "bounds.ends - bounds.previous - 1 AS n_tokens",
            "bounds.ends < file_tokens AS terminated",
        )
    )
