"""Exact k-means on quantised embeddings, with centroids pruned by n-simplex projection.

A few *pivots* span a simplex. A vector's distances to them determine its projection, the *apex*:
coordinates within the span of the simplex, plus an altitude. The distance between two apexes is a
lower bound on the distance between their vectors, and an upper bound if one apex is reflected
across the simplex. See Connor, Vadicamo and Rabitti, "High-Dimensional Simplexes for Supermetric
Search" (SISAP 2017).

Apexes are stored alongside the vectors. Each iteration prunes centroids using the bounds, then
using the exact distance to the best candidate. Only the remaining centroids are compared in integer
arithmetic. The result is therefore bit-identical to standard Lloyd's algorithm, regardless of
partitioning. An iteration shuffles only the partial sums of each task.

The bounds loosen as the centroids drift away from the simplex. Once the extra comparisons cost more
than rewriting the table, the centroids become the new pivots and the apexes are recomputed.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, sha2

from gridloom.llm.arrays import as_lists, as_matrix, run_offsets
from gridloom.llm.frames import settle
from gridloom.workers import Batches, map_batches
from gridloom.workspace import delete_materialized

NUM_CLUSTERS = 8
NUM_ITERATIONS = 10
DIMENSIONS = 64
SCALE = 1024
NUM_PIVOTS = 16

# All centroids are broadcast, so requests for more components than this are rejected.
MAX_CENTROID_VALUES = 1 << 24

# Estimated cost of rewriting one stored vector, measured in exact distance comparisons.
REWRITE_COST = 64

_BOUNDS_PER_BATCH = 1 << 16
# Minimum pivot altitude, relative to the largest pivot norm. Lower pivots mostly add numerical error.
_MIN_PIVOT_ALTITUDE = 1e-2
# Tolerance relative to the squared norms, set well above the floating-point error of the bounds.
_BOUND_TOLERANCE = 1e-5


class Clustering(NamedTuple):
    """The result of :func:`cluster_vectors`.

    Attributes:
        assignments: Each vector's ``vec_id``, ``cluster`` and squared ``distance`` to its centroid.
        clusters: Each ``cluster`` with its ``centroid``, ``n_vectors`` and ``inertia``.
    """

    assignments: DataFrame
    clusters: DataFrame


def _to_overflow_safe_dtype(values: np.ndarray) -> np.ndarray:
    """Return the integer rows in a dtype that holds their squared distances without overflow."""
    max_abs = int(abs(values).max(initial=0))
    return values if max_abs**2 * values.shape[1] < 1 << 60 else values.astype(object)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)


class Simplex:
    """A simplex spanned by the origin and pivots, skipping nearly linearly dependent candidates."""

    def __init__(self, candidates: np.ndarray):
        self.pivots = candidates[:0]
        self._base = np.zeros((0, 0))
        max_norm = np.linalg.norm(candidates.astype(np.float64), axis=1).max(initial=0)
        for pivot in candidates[:, None]:
            base = np.vstack([np.pad(self._base, ((0, 0), (0, 1))), self.apexes(pivot)])
            if (
                np.linalg.svd(base, compute_uv=False)[-1]
                > _MIN_PIVOT_ALTITUDE * max_norm
            ):
                self.pivots = np.vstack([self.pivots, pivot])
                self._base = base

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's coordinates in the simplex, with its altitude as the last column."""
        points = _to_overflow_safe_dtype(points)
        pivots = _to_overflow_safe_dtype(self.pivots)
        sq_norms = _squared_norms(points)
        coords = np.zeros((len(points), len(pivots)))
        for axis, (pivot, pivot_sq_norm) in enumerate(
            zip(pivots, _squared_norms(pivots))
        ):
            dot_products = (
                sq_norms - _squared_norms(points - pivot) + int(pivot_sq_norm)
            ) / 2
            coords[:, axis] = (dot_products - coords @ self._base[axis]) / self._base[
                axis, axis
            ]
        altitudes = np.sqrt(
            np.maximum(sq_norms.astype(np.float64) - _squared_norms(coords), 0)
        )
        return np.column_stack([coords, altitudes])


def bounds(
    apexes: np.ndarray, centroid_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the squared distance from each point to each centroid."""
    norms = np.add.outer(_squared_norms(apexes), _squared_norms(centroid_apexes))
    midpoint = norms - 2 * apexes[:, :-1] @ centroid_apexes[:, :-1].T
    margin = (
        2 * np.outer(apexes[:, -1], centroid_apexes[:, -1]) + _BOUND_TOLERANCE * norms
    )
    return midpoint - margin, midpoint + margin


def candidate_centroids(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Flag, per point, the centroids whose lower bound is at most the smallest upper bound."""
    return lower <= upper.min(axis=1, keepdims=True)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each point's nearest centroid (lowest index on ties) and the exact comparison count."""
    nearest = upper.argmin(axis=1)
    candidates = candidate_centroids(lower, upper)
    ambiguous = np.flatnonzero(candidates.sum(axis=1) > 1)
    best_distances = _squared_norms(points[ambiguous] - centroids[nearest[ambiguous]])
    unpruned = lower[ambiguous] <= best_distances.astype(np.float64)[:, None]
    unpruned[np.arange(len(ambiguous)), nearest[ambiguous]] = False
    rows, columns = np.nonzero(unpruned)
    unpruned_distances = _squared_norms(points[ambiguous[rows]] - centroids[columns])
    distances = np.repeat(best_distances[:, None] + 1, len(centroids), axis=1)
    distances[np.arange(len(ambiguous)), nearest[ambiguous]] = best_distances
    distances[rows, columns] = unpruned_distances
    nearest[ambiguous] = distances.argmin(axis=1)
    return nearest, len(ambiguous) + len(rows)


def _to_decimal_strings(integers: np.ndarray) -> pa.Array:
    """Convert arbitrary-precision integers to strings that Spark can cast to decimals."""
    return pa.array(map(str, integers.tolist()), pa.string())


def _project(simplex: Simplex, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "apex", as_lists(simplex.apexes(as_matrix(batch["point"])))
        )


def _with_apexes(points: DataFrame, simplex: Simplex) -> DataFrame:
    schema = "vec_id bigint, point array<bigint>, apex array<double>"
    return settle(map_batches(points.drop("apex"), partial(_project, simplex), schema))


def _assign_clusters(centroids_bc: Broadcast, batches: Batches) -> Iterator[tuple]:
    """Yield chunks of rows, each with its points and their :func:`nearest_centroids` result."""
    centroids, centroid_apexes = centroids_bc.value
    chunk_size = _BOUNDS_PER_BATCH // (len(centroids) + 1) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            rows = batch[start : start + chunk_size]
            points = _to_overflow_safe_dtype(as_matrix(rows["point"]))
            distance_bounds = bounds(as_matrix(rows["apex"]), centroid_apexes)
            yield rows, points, *nearest_centroids(points, centroids, *distance_bounds)


def _partial_sums(centroids_bc: Broadcast, batches: Batches) -> Batches:
    """Yield per-cluster sums and counts as sparse matrix cells. An extra row counts comparisons."""
    n_clusters, dimensions = centroids_bc.value[0].shape
    sums = np.zeros((n_clusters + 1, dimensions + 1), object)
    for _, points, nearest, n_comparisons in _assign_clusters(centroids_bc, batches):
        sums[-1, 0] += n_comparisons
        order = np.argsort(nearest)
        offsets = run_offsets(nearest[order])
        totals = np.column_stack(
            [np.add.reduceat(points[order], offsets[:-1]), np.diff(offsets)]
        )
        sums[nearest[order[offsets[:-1]]]] += totals.astype(object)
    cells = np.flatnonzero(sums)
    yield pa.record_batch(
        {"cell": cells, "part": _to_decimal_strings(sums.flat[cells])}
    )


def _distances(centroids_bc: Broadcast, batches: Batches) -> Batches:
    for rows, points, nearest, _ in _assign_clusters(centroids_bc, batches):
        distances = _to_decimal_strings(
            _squared_norms(points - centroids_bc.value[0][nearest])
        )
        columns = [rows["vec_id"], nearest.astype(np.int32), distances]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _update_centroids(
    points: DataFrame, centroids_bc: Broadcast
) -> tuple[np.ndarray, float]:
    """Move each centroid to the floored mean of its vectors, leaving empty clusters unchanged.

    Returns the new centroids and the mean number of exact comparisons per vector.
    """
    sum_partition = partial(_partial_sums, centroids_bc)
    partials = map_batches(
        points.drop("vec_id"), sum_partition, "cell bigint, part string"
    )
    cells = (
        partials.groupBy("cell")
        .agg(F.sum(col("part").cast("decimal(38, 0)")))
        .toArrow()
    )
    centroids = centroids_bc.value[0].astype(np.int64)
    sums = np.zeros((len(centroids) + 1, centroids.shape[1] + 1), object)
    sums.flat[cells[0].to_numpy()] = np.array(
        list(map(int, cells[1].to_pylist())), object
    )
    sums, n_comparisons = sums[:-1], sums[-1, 0]
    non_empty = sums[:, -1] > 0
    centroids[non_empty] = sums[non_empty, :-1] // sums[non_empty, -1:]
    return centroids, n_comparisons / max(sums[:, -1].sum(), 1)


def _quantise_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    in_range = f"forall(embedding, x -> x IS NOT NULL AND abs(double(x) * {scale}) < {1 << 62})"
    valid_vectors = vectors.filter(
        f"array_size(embedding) = {dimensions} AND {in_range}"
    )
    point_expr = f"transform(embedding, x -> floor(double(x) * {scale})) AS point"
    return valid_vectors.selectExpr("bigint(vec_id) AS vec_id", point_expr)


def _summarise_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    columns = {"cluster": cluster_ids, "centroid": as_lists(centroids)}
    total = expr("IF(count(distance) = count(*), try_sum(distance), NULL) AS total")
    stats = assignments.groupBy("cluster").agg(count("*").alias("n"), total)
    clusters = assignments.sparkSession.createDataFrame(pa.table(columns))
    return clusters.join(stats, "cluster", "left").selectExpr(
        *columns, "coalesce(n, 0) AS n_vectors", "IF(n IS NULL, 0, total) AS inertia"
    )


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = NUM_CLUSTERS,
    passes: int = NUM_ITERATIONS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 0,
    n_pivots: int = NUM_PIVOTS,
) -> Clustering:
    """Run k-means on ``embedding``, with each component quantised to ``floor(scale * x)``.

    The initial centroids and pivots are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Pivots affect performance but never the result. Each of the ``passes``
    assigns the vectors and updates the centroids; a final assignment follows the last pass.

    A vector is dropped if it is null, does not have exactly ``dimensions`` components, or has a
    component that is null, non-finite or beyond 2^62 after scaling. Ties go to the lowest cluster
    id, and an empty cluster keeps its centroid. Duplicate rows all count, and rows with a null id
    are chosen last as initial centroids. The number of clusters is capped at the number of vectors,
    so empty input yields no clusters. Sums are exact; a distance or inertia that overflows 64 bits
    is null. Other columns are ignored.
    """
    if min(n_clusters, dimensions) < 1 or n_clusters * dimensions > MAX_CENTROID_VALUES:
        raise ValueError(
            f"the centroids must have from 1 to {MAX_CENTROID_VALUES} components"
        )
    sc = vectors.sparkSession.sparkContext
    quantised = _quantise_vectors(
        vectors.select("vec_id", "embedding"), dimensions, scale
    )
    sample_key = sha2(concat(lit(f"{seed}:"), "vec_id"), 256)
    sample = quantised.orderBy(sample_key.asc_nulls_last(), "point").take(
        max(n_clusters, n_pivots)
    )
    initial_points = np.array([row.point for row in sample], np.int64).reshape(
        -1, dimensions
    )
    simplex = Simplex(initial_points[:n_pivots])
    centroids = initial_points[:n_clusters]
    points = _with_apexes(quantised, simplex)
    accrued_cost = 0.0
    for passes_left in range(passes, -1, -1):
        centroids_bc = sc.broadcast(
            (_to_overflow_safe_dtype(centroids), simplex.apexes(centroids))
        )
        new_centroids, pass_cost = (
            _update_centroids(points, centroids_bc) if passes_left else (centroids, 0.0)
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids_bc.destroy()
        accrued_cost += pass_cost
        # Reprojecting is only guaranteed to tighten the bounds if the pivots span all centroids.
        should_reproject = (
            min(accrued_cost, pass_cost * passes_left) > REWRITE_COST + n_pivots
        )
        if should_reproject and n_pivots >= len(new_centroids):
            simplex = Simplex(np.vstack([new_centroids, centroids])[:n_pivots])
            stale_points = points
            points = _with_apexes(stale_points, simplex)
            accrued_cost = 0.0
            delete_materialized(stale_points)
        centroids = new_centroids
    schema = "vec_id bigint, cluster int, distance string"
    assigned = map_batches(points, partial(_distances, centroids_bc), schema)
    assignments = settle(
        assigned.withColumn("distance", col("distance").try_cast("bigint"))
    )
    delete_materialized(points)
    return Clustering(assignments, settle(_summarise_clusters(assignments, centroids)))
