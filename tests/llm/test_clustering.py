"""Tests for k-means clustering against a reference Lloyd's algorithm that uses Python integers."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from gridloom.llm import clustering
from gridloom.llm.clustering import (
    Simplex,
    bounds,
    cluster_vectors,
    candidate_centroids,
    nearest_centroids,
)
from tests.llm.plain import sha256
from tests.support import assert_rows_equal, create_df, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def squared_distance(point, centroid) -> int:
    return sum((a - b) ** 2 for a, b in zip(point, centroid))


def null_if_overflow(value: int) -> int | None:
    return value if value < 2**63 else None


def reference_kmeans(
    data: list[tuple], n_clusters: int, n_iterations: int, n_dims: int
) -> tuple[list, list]:
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in data
        if len(vector or ()) == n_dims
        and all(x is not None and abs(x) < 2**52 for x in vector)
    ]
    sorted_by_hash = sorted(
        points, key=lambda row: (row[0] is None, sha256(f"0:{row[0]}"), row[1])
    )
    centroids = [point for _, point in sorted_by_hash[:n_clusters]]
    for iterations_left in range(n_iterations, -1, -1):
        nearest = [
            min((squared_distance(p, c), i) for i, c in enumerate(centroids))
            for _, p in points
        ]
        for i in range(len(centroids) if iterations_left else 0):
            if members := [
                point
                for (_, point), (_, cluster_id) in zip(points, nearest)
                if cluster_id == i
            ]:
                centroids[i] = [sum(values) // len(members) for values in zip(*members)]
    clusters = []
    for i, centroid in enumerate(centroids):
        distances = [dist for dist, cluster_id in nearest if cluster_id == i]
        clusters.append((i, centroid, len(distances), null_if_overflow(sum(distances))))
    return [
        (row[0], i, null_if_overflow(dist)) for row, (dist, i) in zip(points, nearest)
    ], clusters


def assert_matches_reference_kmeans(
    spark, data, n_clusters: int, n_iterations: int, n_dims: int, **options
) -> None:
    extra_columns = {name: lit("x") for name in ("point", "apex", "cluster", "x")}
    vectors_df = (
        create_df(spark, VECTORS_SCHEMA, data).withColumns(extra_columns).repartition(3)
    )
    results = cluster_vectors(vectors_df, n_clusters, n_iterations, n_dims, **options)
    for result_df, expected in zip(
        results, reference_kmeans(data, n_clusters, n_iterations, n_dims)
    ):
        assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_pivots", [0, 4, 16])
def test_clusters_match_reference_for_any_pivot_count(spark, n_pivots):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(5, 10))[rng.zipf(1.5, 200) % 5] + rng.normal(
        0, 0.8, (200, 10)
    )
    vectors = [
        *points.tolist(),
        *[points[0].tolist()] * 60,
        None,
        [],
        [1.0] * 11,
        [0.0] * 10,
    ]
    vectors += [
        [invalid, *vectors[0][1:]] for invalid in (None, math.nan, -math.inf, 1e300)
    ]
    data = [*enumerate(vectors, -20), (5, vectors[25]), (None, vectors[1])]
    assert_matches_reference_kmeans(spark, data, 7, 4, 10, n_pivots=n_pivots)


def test_ties_resolve_to_lowest_cluster_id_and_empty_clusters_are_retained(spark):
    grid = [[x / 1024, y / 1024] for x in (-1, 0, 1) for y in (-1, 0, 1)]
    assert_matches_reference_kmeans(
        spark, list(enumerate(grid + [grid[4]] * 9)), 6, 10, 2
    )


def test_large_components_do_not_lose_precision(spark):
    vectors = [
        [scale * x, 1.0, -x]
        for scale in (1.0, 3e6, -1e15)
        for x in (1.0, 1.5, 2.25, 4.0)
    ]
    assert_matches_reference_kmeans(spark, list(enumerate(vectors * 3)), 3, 3, 3)


@pytest.mark.parametrize("table", [[], [(1, None)], [(2, [0.5]), (None, [-0.0001])]])
def test_fewer_vectors_than_clusters(spark, table):
    assert_matches_reference_kmeans(spark, table, 8, 2, 1)


def test_raises_when_centroids_exceed_broadcast_limit(spark):
    with pytest.raises(ValueError, match="components"):
        rows(
            cluster_vectors(
                create_df(spark, VECTORS_SCHEMA, []), n_clusters=10**6
            ).clusters
        )


COMPONENT_STRATEGY = (
    st.integers(-3, 3) | st.integers(-(10**4), 10**4) | st.integers(-(2**61), 2**61)
)


@settings(deadline=None, database=None)
@given(*(arrays(np.int64, (5, 4), elements=COMPONENT_STRATEGY) for _ in range(3)))
def test_bounds_never_prune_nearest_centroid(pivots, centroids, points):
    simplex = Simplex(pivots)
    distance_bounds = bounds(simplex.apexes(points), simplex.apexes(centroids))
    nearest, _ = nearest_centroids(
        points.astype(object), centroids.astype(object), *distance_bounds
    )
    for point, mask, cluster_id in zip(
        points.tolist(), candidate_centroids(*distance_bounds), nearest
    ):
        distances = [
            squared_distance(point, centroid) for centroid in centroids.tolist()
        ]
        assert all(
            is_candidate
            for is_candidate, dist in zip(mask, distances)
            if dist == min(distances)
        )
        assert cluster_id == distances.index(min(distances))


def test_bounds_prune_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-500, 500, (12, 64))
    points = centroids[rng.integers(0, 12, 1000)] + rng.integers(-150, 150, (1000, 64))
    simplex = Simplex(points[:16])
    distance_bounds = bounds(simplex.apexes(points), simplex.apexes(centroids))
    assert candidate_centroids(*distance_bounds).mean() < 0.4
    assert (
        nearest_centroids(points, centroids, *distance_bounds)[1]
        < candidate_centroids(*distance_bounds).sum()
    )


def test_using_centroids_as_pivots_avoids_most_exact_comparisons():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-60, 60, (12, 64))
    points = rng.integers(-500, 500, (1000, 64))

    def count_comparisons(simplex: Simplex) -> int:
        distance_bounds = bounds(simplex.apexes(points), simplex.apexes(centroids))
        return nearest_centroids(points, centroids, *distance_bounds)[1]

    assert (
        count_comparisons(Simplex(centroids)) < 50
        and count_comparisons(Simplex(points[:12])) > 5000
    )


def test_loose_bounds_trigger_pivot_reselection_without_changing_clusters(
    spark, monkeypatch
):
    calls = []
    original_with_apexes = clustering._with_apexes
    monkeypatch.setattr(
        clustering,
        "_with_apexes",
        lambda *args: calls.append(args) or original_with_apexes(*args),
    )
    data = list(enumerate(np.random.default_rng(6).normal(size=(500, 100)).tolist()))
    monkeypatch.setattr(clustering, "REWRITE_COST", 0)
    assert_matches_reference_kmeans(spark, data, 8, 6, 100, n_pivots=8)
    assert len(calls) > 1
