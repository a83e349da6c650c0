"""Locate corruption in replicas of a web archive using Merkle trees.

The leaves are WARC records, hashed as stored. The levels above them are narrow and wide offset
ranges, the file, a hash bucket of files (``shelf``) and the root. Nodes are keyed by the location
they cover, so corruption changes only the ancestors of the affected leaves. Replicas are compared
top-down, descending only into nodes on which they disagree.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
)

from gridloom.llm.files import BLOCK_BYTES, list_file_blocks
from gridloom.llm.frames import arrow_schema, settle
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import spread, union_all
from gridloom.raw_files import resolve_uri
from gridloom.workers import Batches

NARROW_RANGE_BYTES = 1 << 18
WIDE_RANGE_BYTES = 1 << 25
N_FILE_BUCKETS = 4096

# A node at depth d is keyed by the first d of these columns.
TREE_LEVELS = ["shelf", "file", "wide", "narrow", "offset"]

_RECORD_SCHEMA = "file string, offset bigint, length bigint, digest string"
_PLAIN_START = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)\d\.\d\d?\r\n")
_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_READ_BYTES = 1 << 20
_MARGIN_BYTES = 4096


def _is_gzip_record_start(member: bytes) -> bool:
    """Return whether the bytes start a gzip member that contains a WARC record."""
    try:
        return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(member, 5) == b"WARC/"
    except zlib.error:
        return False


def _pieces(
    source: pa.NativeFile, start: int, gzipped: bool
) -> Iterator[tuple[int, bool, bytes]]:
    """Read the file from ``start``, yielding ``(offset, is_record_start, data)`` chunks.

    Record boundaries are detected from the surrounding bytes, never from a declared length, so
    reading can start at any offset and resynchronises after corrupt data.
    """
    start_pattern = _GZIP_START if gzipped else _PLAIN_START
    for position in range(start, source.size(), _READ_BYTES):
        lookbehind = min(position, _MARGIN_BYTES)
        data = source.read_at(
            lookbehind + _READ_BYTES + _MARGIN_BYTES, position - lookbehind
        )
        end = min(lookbehind + _READ_BYTES, len(data))
        record_starts = {
            index
            for index in map(re.Match.start, start_pattern.finditer(data))
            if lookbehind <= index < end
            and (
                not gzipped
                or _is_gzip_record_start(data[index : index + _MARGIN_BYTES])
            )
        }
        chunk_starts = sorted({lookbehind, *record_starts})
        for index, stop in zip(chunk_starts, [*chunk_starts[1:], end]):
            offset = position + index - lookbehind
            yield offset, offset == 0 or index in record_starts, data[index:stop]


def _hash_block(block: dict) -> Iterator[dict]:
    """Hash the records that start in a block. The last one may extend far past the block's end."""
    filesystem, path = resolve_uri(block["uri"])
    record, hasher = None, hashlib.sha256()
    with filesystem.open_input_file(path) as source:
        for offset, is_record_start, data in _pieces(
            source, block["start"], path.endswith(".gz")
        ):
            if offset >= block["stop"] and (is_record_start or not record):
                break
            if is_record_start:
                if record:
                    yield record | {"digest": hasher.hexdigest()}
                record = {"file": block["file"], "offset": offset, "length": 0}
                hasher = hashlib.sha256()
            if record:
                record["length"] += len(data)
                hasher.update(data)
    if record:
        yield record | {"digest": hasher.hexdigest()}


def _hash_records(schema: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        for block in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(list(_hash_block(block)), schema)


def _build_parent_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    """Build the nodes at ``depth`` by hashing the sorted keys and digests of their children."""
    children = sort_array(collect_list(struct(TREE_LEVELS[depth], "digest")))
    return nodes.groupBy(lit(depth).alias("depth"), *TREE_LEVELS[:depth]).agg(
        F.sum("length").alias("length"), sha2(to_json(children), 256).alias("digest")
    )


def build_merkle_tree(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build a Merkle tree over the WARC files under a folder. It can be stored for later audits.

    Each node has a ``depth`` (0 for the root), the :data:`TREE_LEVELS` key columns, the ``length``
    of the bytes it covers and a SHA-256 ``digest``. ``.gz`` files hold one gzip member per record.

    Every byte belongs to exactly one leaf: a record, of any length, extends to the next detectable
    record start. Empty files are skipped, and a folder with no data produces no nodes.
    """
    blocks = spread(list_file_blocks(spark, folder, block_bytes), "file", "start")
    records = blocks.mapInArrow(
        partial(_hash_records, arrow_schema(_RECORD_SCHEMA)), _RECORD_SCHEMA
    )
    leaves = records.selectExpr(
        f"{len(TREE_LEVELS)} AS depth",
        f"pmod(crc32(file), {N_FILE_BUCKETS}) AS shelf",
        f"offset DIV {WIDE_RANGE_BYTES} AS wide",
        f"offset DIV {NARROW_RANGE_BYTES} AS narrow",
        "*",
    )
    levels = [settle(leaves)]
    for depth in reversed(range(len(TREE_LEVELS))):
        levels.append(_build_parent_nodes(levels[-1], depth))
    return union_all([levels[0], settle(union_all(levels[1:]))])


def _find_mismatched_nodes(
    nodes: DataFrame, replica_names: Column, depth: int
) -> DataFrame:
    """Return the keys at ``depth`` where replicas differ, with all ``versions`` (null if absent)."""
    version_by_replica = map_from_entries(
        collect_list(struct("replica", struct("length", "digest")))
    )
    versions = transform(replica_names, lambda name: col("held")[name])
    return (
        nodes.filter(col("depth") == depth)
        .groupBy(*TREE_LEVELS[:depth])
        .agg(version_by_replica.alias("held"))
        .select(*TREE_LEVELS[:depth], versions.alias("versions"))
        .filter("size(array_distinct(versions)) > 1")
    )


def _find_divergent_leaves(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return each leaf where a ``replica``'s ``found`` version differs from the ``expected`` one.

    The expected version is chosen by plurality vote across replicas.
    """
    replica_names = lit(list(trees))
    nodes = union_all(
        tree.withColumn("replica", lit(name)) for name, tree in trees.items()
    )
    if _find_mismatched_nodes(nodes, replica_names, 0).isEmpty():
        nodes = nodes.limit(0)
    children = nodes
    for depth in range(1, len(TREE_LEVELS)):
        parents = settle(
            _find_mismatched_nodes(children, replica_names, depth).drop("versions")
        )
        children = nodes.join(parents, TREE_LEVELS[:depth])
    votes_sql = (
        "transform(versions, one -> size(filter(versions, other -> other <=> one)))"
    )
    consensus_sql = "versions[int(array_position(votes, array_max(votes))) - 1]"
    return (
        _find_mismatched_nodes(children, replica_names, len(TREE_LEVELS))
        .withColumn("votes", expr(votes_sql))
        .withColumn("expected", expr(consensus_sql))
        .selectExpr(
            "file", "offset", "expected", "posexplode(versions) AS (place, found)"
        )
        .filter("NOT found <=> expected")
        .select(
            replica_names[col("place")].alias("replica"),
            "file",
            "offset",
            "found",
            "expected",
        )
    )


def _pair_records_by_digest(divergent_leaves: DataFrame) -> DataFrame:
    """Return each mismatched record with its nullable ``found_at`` and ``expected_at`` offsets.

    Duplicate records in a file are paired in offset order, so a missing duplicate is still detected.
    """
    record_keys = ["replica", "file", "digest", "length"]
    unpivot_sql = "stack(2, true, found, false, expected) AS (is_found, leaf)"
    leaves = divergent_leaves.selectExpr(
        "replica", "file", "offset", unpivot_sql
    ).filter("leaf IS NOT NULL")
    flattened = leaves.select("replica", "file", "offset", "is_found", "leaf.*")
    return (
        number_rows(flattened, [*record_keys, "is_found"], ["offset"], "repeat")
        .groupBy(*record_keys, "repeat")
        .agg(
            expr("max(IF(is_found, offset, NULL)) AS found_at"),
            expr("max(IF(is_found, NULL, offset)) AS expected_at"),
        )
    )


def find_corrupt_records(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return the records that differ between Merkle trees, given by replica name.

    The most common version at an offset is the expected one, and ties go to the earliest tree. Each
    row has the ``replica``, ``file``, ``offset``, ``length``, ``digest``, ``expected_digest``,
    ``expected_offset`` and a ``problem``: ``changed``, ``missing``, ``unexpected`` or ``moved``. A
    moved record is intact but at a different offset in its file, as happens to all records after
    deleted or inserted bytes. The result is empty if the roots match.
    """
    location_keys = ["replica", "file", "offset"]
    records = _pair_records_by_digest(_find_divergent_leaves(trees)).selectExpr(
        "*",
        "coalesce(found_at, expected_at) AS offset",
        "found_at IS NOT NULL AND expected_at IS NOT NULL AS is_moved",
    )
    return (
        records.groupBy(*location_keys, "is_moved")
        .agg(
            expr("max_by(length, found_at IS NOT NULL) AS length"),
            expr("max_by(digest, found_at) AS digest"),
            expr("max_by(digest, expected_at) AS expected_digest"),
            F.max("expected_at").alias("expected_offset"),
        )
        .selectExpr(
            *location_keys,
            "length",
            "CASE WHEN is_moved THEN 'moved' WHEN digest IS NULL THEN 'missing'"
            " WHEN expected_digest IS NULL THEN 'unexpected' ELSE 'changed' END AS problem",
            "digest",
            "expected_digest",
            "expected_offset",
        )
    )


def audit_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Build a Merkle tree for each named replica and compare them with :func:`find_corrupt_records`."""
    return find_corrupt_records(
        {name: build_merkle_tree(spark, folder) for name, folder in folders.items()}
    )
