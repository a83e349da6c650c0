"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridloom.llm import embeddings
from gridloom.llm.arrays import as_matrix
from gridloom.llm.embeddings import link_embeddings
from tests.llm.plain import reference_cosine_components
from tests.support import assert_rows_equal, create_df, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_axes", [3, embeddings.NUM_PRINCIPAL_AXES])
def test_links_and_components_match_brute_force(spark, n_axes):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 12)) * np.geomspace(3, 0.5, 12)
    points = centres[rng.zipf(1.6, 260) % 40] + rng.normal(scale=0.45, size=(260, 12))
    vectors = [*points.tolist(), *[points[0].tolist()] * 5]
    vectors += [(points[1] * scale).tolist() for scale in (1e300, 1e-300, -1)]
    vectors += [None, [], [0.0] * 12, [1.0, 2.0], [1.0, 2.1], [1.0]] * 2
    vectors += [
        [invalid, *vectors[0][1:]] for invalid in (None, math.nan, math.inf, math.inf)
    ]
    data = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    data += [data[2], (None, vectors[3])]
    linked_df = link_embeddings(
        create_df(spark, VECTORS_SCHEMA, data).repartition(3), 0.9, 30, n_axes
    )
    assert_rows_equal(linked_df, reference_cosine_components(data))


def test_threshold_is_inclusive_and_extra_columns_are_ignored(spark):
    data = [(3, [3.0, 4.0]), (2, [1.0, 0.0]), (1, [0.0, 1.0]), (0, [-1.0, 0.0])]
    extra_columns = {name: lit("x") for name in ("length", "fingerprint", "kept")}
    vectors_df = create_df(
        spark, "vec_id int, embedding array<float>", data
    ).withColumns(extra_columns)
    assert rows(link_embeddings(vectors_df, threshold=0.6)) == [
        (0, 0, 0, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 2, 1, False),
    ]


def test_leading_dimensions_prune_most_dissimilar_pairs():
    points = np.random.default_rng(9).normal(size=(400, 64))
    points[399] = points[0] + 0.1
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    first_stage = embeddings._bound_factors(
        embeddings._project_onto_axes(unit_vectors, np.eye(64)), 0.9
    )[:1]
    left, right = embeddings._find_candidates(
        first_stage, np.arange(200), np.arange(200, 400), 0.9
    )
    assert first_stage[0][0].shape[1] < 32
    assert 0 in left and 399 in right and len(left) < 5


def test_principal_axes_are_computed_per_vector_length_including_long_vectors(
    spark, tmp_path
):
    rng, data = np.random.default_rng(1), []
    for length in (9, 5000):
        points = rng.normal(size=(300 if length == 9 else 60, length)) / math.sqrt(
            length
        )
        points[:, [-1, 4]] += rng.normal(size=(len(points), 2)) * [9, 3]
        data += [(length, point) for point in points.tolist()]
    points = create_df(spark, "length int, embedding array<double>", data).repartition(
        3
    )
    embeddings._store_axes(points, str(tmp_path), n_axes=4)
    for length in (9, 5000):
        with embeddings._open_arrow_file(f"{tmp_path}/axes-{length}") as reader:
            axes = as_matrix(reader.get_batch(0)["axis"])
        assert axes @ axes.T == pytest.approx(np.eye(4))
        assert abs(axes[0, -1]) > 0.9 and abs(axes[1, 4]) > 0.9


def test_each_vector_is_shuffled_once_regardless_of_tile_count(spark, monkeypatch):
    row_counts = []
    original_map_groups = embeddings.map_groups

    def spy_map_groups(vectors_df, *args):
        row_counts.append(vectors_df.count())
        return original_map_groups(vectors_df, *args)

    monkeypatch.setattr(embeddings, "map_groups", spy_map_groups)
    data = list(enumerate(np.random.default_rng(2).normal(size=(900, 6)).tolist()))
    linked_df = link_embeddings(create_df(spark, VECTORS_SCHEMA, data), block_rows=300)
    assert_rows_equal(linked_df, reference_cosine_components(data))
    assert row_counts == [900]


def test_empty_input(spark):
    assert rows(link_embeddings(create_df(spark, VECTORS_SCHEMA, []))) == []
