"""Exact near-duplicate detection for embeddings, using tiled comparison in PCA order.

Unit vectors are projected onto the leading principal axes of all vectors of the same dimension,
which account for most of each cosine similarity. They are hash-partitioned into blocks, and each
pair of blocks forms a *tile*. Within a tile, dot products are accumulated a few axes at a time.
The remaining dimensions contribute at most the product of the suffix norms, so a vector is pruned
once none of its similarities can reach the threshold.

Each block is written once to the shared directory, so a tile is just a pair of block ids. Its task
reads both blocks' projections, and loads full vectors only from pages that contain a candidate.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pmod, size, when, xxhash64

from gridloom.filesystem import FileSystem
from gridloom.llm.arrays import as_lists, as_matrix, run_offsets
from gridloom.llm.frames import limit_arrow_batch_size, settle, smallest_reachable
from gridloom.operators.components import label_components
from gridloom.operators.grouping import map_groups
from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import get_shuffle_partitions
from gridloom.raw_files import resolve_uri, open_atomic
from gridloom.workers import Batches, map_batches
from gridloom.workspace import delete_materialized, get_checkpoint_dir

THRESHOLD = 0.9
BLOCK_ROWS = 32_768
NUM_PRINCIPAL_AXES = 256

# Maximum number of values in a block of vectors, and in the axes for one vector length.
_BLOCK_VALUES = 1 << 21
_MIN_BLOCK_ROWS = 512
_SKETCHING_TASKS = 512
_PAGE_ROWS = 256
_STRIP_ROWS = 128
_NUM_PRUNING_STEPS = 3
# Bounds are computed in float32. This tolerance far exceeds the accumulated rounding error.
_BOUND_TOLERANCE = 1e-3
_VALID_VECTOR_FILTER = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def _write_arrow_file(
    uri: str, batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> None:
    with open_atomic(uri) as stream, pa.ipc.new_file(stream, schema) as writer:
        for batch in batches:
            writer.write(batch)


@contextmanager
def _open_arrow_file(uri: str) -> Iterator[pa.RecordBatchFileReader]:
    fs, path = resolve_uri(uri)
    with fs.open_input_file(path) as stream:
        yield pa.ipc.open_file(stream)


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64, scaled by powers of two to avoid overflow."""
    vectors = as_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shrink_sketch(matrix: np.ndarray, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of a matrix, each scaled by its singular value."""
    n_axes = min(n_axes, _BLOCK_VALUES // matrix.shape[1] + 1)
    if len(matrix) < matrix.shape[1]:
        return np.linalg.eigh(matrix @ matrix.T)[1].T[::-1][:n_axes] @ matrix
    eigenvalues, axes = np.linalg.eigh(matrix.T @ matrix)
    return (axes * np.sqrt(np.maximum(eigenvalues, 0))).T[::-1][:n_axes]


def _sketch(
    to_matrix: Callable[[pa.Array], np.ndarray], n_axes: int, batches: Batches
) -> Batches:
    """Yield a low-rank sketch per vector length that approximates the input's leading axes."""
    runs = (
        (batch["length"][start].as_py(), to_matrix(batch["embedding"][start:stop]))
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["length"].to_numpy()).tolist())
    )
    for length, matrices in groupby(runs, itemgetter(0)):
        buffer = []
        for _, matrix in matrices:
            buffer.append(matrix)
            if sum(part.size for part in buffer) > 2 * _BLOCK_VALUES:
                buffer = [_shrink_sketch(np.vstack(buffer), n_axes)]
        sketch = _shrink_sketch(np.vstack(buffer), n_axes)
        yield pa.record_batch(
            {"length": [length] * len(sketch), "embedding": as_lists(sketch)}
        )


def _write_axes(folder: str, n_axes: int, sketches: Batches) -> Batches:
    for sketch in _sketch(as_matrix, n_axes, sketches):
        axes = np.linalg.svd(as_matrix(sketch["embedding"]), full_matrices=False)[2]
        batch = pa.record_batch({"axis": as_lists(axes)})
        _write_arrow_file(f"{folder}/axes-{axes.shape[1]}", [batch], batch.schema)
        yield sketch.select(["length"])[:1]


def _store_axes(points: DataFrame, folder: str, n_axes: int) -> None:
    """Estimate and write the principal axes for each vector length.

    The bounds hold for any orthonormal axes, so sketching error affects only performance.
    """
    embeddings = points.select("length", "embedding").coalesce(_SKETCHING_TASKS)
    sketches = map_batches(
        embeddings.sortWithinPartitions("length"),
        partial(_sketch, _normalise_vectors, n_axes),
        "length bigint, embedding array<double>",
    )
    partitioned = sketches.repartition("length").sortWithinPartitions("length")
    written = map_batches(
        partitioned, partial(_write_axes, folder, n_axes), "length bigint"
    )
    written.write.format("noop").mode("append").save()


def _project_onto_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project unit vectors onto the axes, appending the residual norm as the last column."""
    coordinates = unit_vectors @ axes.T
    residual_norms = np.sqrt(np.maximum(1 - (coordinates**2).sum(axis=1), 0))
    return np.column_stack([coordinates, residual_norms]).astype(np.float32)


def _write_block(folder: str, block: pa.RecordBatch) -> pa.RecordBatch:
    """Write a block's projections and full vectors to separate files.

    Rows are sorted so that the files stay aligned even if different task attempts write them.
    """
    block = block.sort_by("fingerprint")
    length = block["length"][0].as_py()
    block_id = block["block"][0].as_py()
    with _open_arrow_file(f"{folder}/axes-{length}") as axes:
        projected = _project_onto_axes(
            _normalise_vectors(block["embedding"]), as_matrix(axes.get_batch(0)["axis"])
        )
    heads = block.select(["fingerprint", "first_id", "copies"])
    heads = heads.append_column("projected", as_lists(projected))
    _write_arrow_file(f"{folder}/{length}/heads-{block_id}", [heads], heads.schema)
    vectors = block.select(["embedding"])
    pages = (
        vectors[start : start + _PAGE_ROWS]
        for start in range(0, len(vectors), _PAGE_ROWS)
    )
    _write_arrow_file(f"{folder}/{length}/vectors-{block_id}", pages, vectors.schema)
    return block.select(["length", "block", "n_blocks"])[:1]


def _store_blocks(points: DataFrame, folder: str, block_rows: int) -> DataFrame:
    """Write the vectors in blocks and return each block's vector ``length`` and ``block`` id."""
    # Larger blocks mean fewer reads, but there should be enough tiles for every partition.
    target_blocks = math.isqrt(2 * get_shuffle_partitions(points.sparkSession))
    n_blocks_expr = f"""greatest(count(*) / least({block_rows}, {_BLOCK_VALUES} DIV length + 1),
                          least(count(*) / {_MIN_BLOCK_ROWS}, {target_blocks}))"""
    block_counts = points.groupBy("length").agg(
        expr(f"ceil({n_blocks_expr}) AS n_blocks")
    )
    bucketed = join_lookup(
        points, block_counts, ["length"], ["fingerprint"]
    ).withColumn("block", pmod(xxhash64("fingerprint"), "n_blocks"))
    schema = "length int, block bigint, n_blocks bigint"
    return settle(
        map_groups(bucketed, ["length", "block"], partial(_write_block, folder), schema)
    )


def _bound_factors(projected: np.ndarray, threshold: float) -> list[tuple]:
    """Return matrix pairs whose products, summed up to any step, upper-bound the similarities.

    Each step adds the dot product over its axes and the product of the suffix norms, and
    subtracts the previous step's product of suffix norms.
    """
    energy = (projected[:, :-1] ** 2).mean(axis=0)
    # Unrelated vectors can be pruned once the cumulative energy is several times 1 - threshold.
    first_stop = min(
        np.cumsum(energy).searchsorted(4.5 * (1 - threshold)) + 1, len(energy)
    )
    stops = np.unique(
        np.linspace(first_stop, len(energy), _NUM_PRUNING_STEPS).astype(int)
    )
    factors, prev_norms = [], np.zeros(len(projected), np.float32)
    for start, stop in pairwise([0, *stops]):
        suffix_norms = np.linalg.norm(projected[:, stop:], axis=1)
        sides = (
            [projected[:, start:stop], suffix_norms, sign * prev_norms]
            for sign in (1, -1)
        )
        factors.append(tuple(map(np.column_stack, sides)))
        prev_norms = suffix_norms
    return factors


def _find_candidates(
    factors: list, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns with a similarity upper bound that reaches the threshold."""
    bounds = None
    for left, right in factors:
        product = left[rows] @ right[columns].T
        bounds = product if bounds is None else bounds + product
        is_candidate = (
            bounds.max(axis=1, initial=-np.inf) >= threshold - _BOUND_TOLERANCE
        )
        rows = rows[is_candidate]
        bounds = bounds[is_candidate]
        is_candidate = (
            bounds.max(axis=0, initial=-np.inf) >= threshold - _BOUND_TOLERANCE
        )
        columns = columns[is_candidate]
        bounds = bounds[:, is_candidate]
    return rows, columns


class _Block:
    """A stored block. Metadata and projections (``heads``) load eagerly, full vectors lazily."""

    def __init__(
        self, folder: str, block_id: int, vector_reader: pa.RecordBatchFileReader
    ):
        with _open_arrow_file(f"{folder}/heads-{block_id}") as heads_reader:
            self.heads = heads_reader.get_batch(0)
        self._page = cache(
            lambda page: _rescale_vectors(vector_reader.get_batch(page)["embedding"])
        )

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Return the full vectors at the given row indices, which must be in ascending order."""
        pages, offsets = np.divmod(rows, _PAGE_ROWS)
        runs = pairwise(run_offsets(pages).tolist())
        return np.vstack(
            [self._page(int(pages[start]))[offsets[start:stop]] for start, stop in runs]
        )


def _link_tile(left: _Block, right: _Block, threshold: float) -> pa.RecordBatch:
    """Return each linked vector with its link count and component representative in the tile."""
    tile = left.heads if left is right else pa.concat_batches([left.heads, right.heads])
    factors = _bound_factors(as_matrix(tile["projected"]), threshold)
    copies = tile["copies"].to_numpy()
    right_offset = len(tile) - len(right.heads)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(left.heads), _STRIP_ROWS):
        strip_rows = np.arange(start, min(start + _STRIP_ROWS, len(left.heads)))
        strip_columns = np.arange(max(start, right_offset), len(tile))
        rows, columns = _find_candidates(factors, strip_rows, strip_columns, threshold)
        if not len(rows):
            continue
        left_vecs = left.vectors(rows)
        right_vecs = right.vectors(columns - right_offset)
        norms = np.outer(
            np.linalg.norm(left_vecs, axis=1), np.linalg.norm(right_vecs, axis=1)
        )
        is_linked = (left_vecs @ right_vecs.T / norms >= threshold) & np.less.outer(
            rows, columns
        )
        n_links[rows] += is_linked @ copies[columns]
        n_links[columns] += copies[rows] @ is_linked
        row_idx, col_idx = np.nonzero(is_linked)
        roots = label_components(
            len(tile), roots[rows[row_idx]], roots[columns[col_idx]]
        )[roots]
    return (
        tile.select(["fingerprint", "first_id"])
        .append_column("linked_id", tile["first_id"].take(roots))
        .append_column("n_links", pa.array(n_links))
        .filter(n_links > 0)
    )


def _compare_tiles(root: str, threshold: float, tiles: Batches) -> Batches:
    for length, left_id, right_id in (
        tile.values() for batch in tiles for tile in batch.to_pylist()
    ):
        folder = f"{root}/{length}"
        with (
            _open_arrow_file(f"{folder}/vectors-{left_id}") as left_reader,
            _open_arrow_file(f"{folder}/vectors-{right_id}") as right_reader,
        ):
            left = _Block(folder, left_id, left_reader)
            yield _link_tile(
                left,
                left if left_id == right_id else _Block(folder, right_id, right_reader),
                threshold,
            )


def _link_points(
    points: DataFrame, threshold: float, block_rows: int, n_axes: int
) -> DataFrame:
    spark = points.sparkSession
    limit_arrow_batch_size(spark)
    fs = FileSystem(spark, checkpoint_dir := get_checkpoint_dir(spark))
    with fs.temporary_folder(fs.qualified(checkpoint_dir)) as folder:
        _store_axes(points, folder, n_axes)
        blocks = _store_blocks(points, folder, block_rows)
        right_block_expr = "explode(sequence(block, n_blocks - 1)) AS block"
        pairs = blocks.selectExpr("length", "block AS low", right_block_expr)
        tiles = pairs.join(blocks, ["length", "block"], "left_semi").select(
            *pairs.columns
        )
        schema = "fingerprint binary, first_id bigint, linked_id bigint, n_links bigint"
        partitioned = tiles.repartition(get_shuffle_partitions(spark))
        links = settle(
            map_batches(partitioned, partial(_compare_tiles, folder, threshold), schema)
        )
    delete_materialized(blocks)
    return links


def link_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
    n_axes: int = NUM_PRINCIPAL_AXES,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in float64, is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows directly
    linked to it), ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether that id is its own). Other input columns are ignored.

    The threshold is inclusive. Vectors that are null, empty or zero, or contain a null or
    non-finite value, are never linked, and neither are vectors of different lengths. A row with a
    null id has no links and a null component, and is kept. Repeated rows count as ordinary exact
    duplicates, which are compared only once. Distinct vectors must have distinct ids.

    ``block_rows`` and ``n_axes`` (the number of leading principal axes) affect only performance.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    fingerprint = when(
        expr(_VALID_VECTOR_FILTER), expr("unhex(md5(string(embedding)))")
    )
    fingerprinted = settle(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").withColumn(
            "fingerprint", fingerprint
        )
    )
    valid_vectors = fingerprinted.filter("fingerprint IS NOT NULL")
    points = settle(
        valid_vectors.groupBy("fingerprint", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("length", size("embedding"))
    )
    links = _link_points(points, threshold, block_rows, n_axes)
    components = smallest_reachable(links.selectExpr("first_id AS a", "linked_id AS b"))
    link_counts = links.groupBy("fingerprint").agg(F.sum("n_links").alias("n_links"))
    duplicate_groups = settle(
        points.select("fingerprint", "first_id", "copies")
        .join(link_counts, "fingerprint", "left")
        .filter("copies > 1 OR n_links > 0")
        .join(components.withColumnRenamed("vertex", "first_id"), "first_id", "left")
    )
    delete_materialized(points, links)
    return (
        fingerprinted.join(duplicate_groups, "fingerprint", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, first_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
