"""Connected components by iterative graph contraction.

Edges are range-partitioned by vertex, so a task sees vertices together with their neighbours while
the edges of a high-degree vertex are split across tasks. Each task computes the local components
of its own edges. Components that share a vertex form the edges of the next iteration, which is
smaller by at least a constant factor. No step joins the edges on a vertex.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.joins import join_lookup
from gridloom.workers import register_pickle_by_value
from gridloom.workspace import materialize, delete_materialized

register_pickle_by_value(__name__)

EDGES_PER_TASK = 250_000


def label_components(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each 0-based vertex with the smallest in its component, given edges ``a``-``b``."""
    root = np.arange(n_vertices)
    while (is_unmerged := root[a] != root[b]).any():
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_locally(
    seed: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Label each component within a partition by its vertex with the lowest seeded hash."""
    if not (pdfs := list(batches)):
        return
    edges = pd.concat(pdfs)
    endpoints = pd.DataFrame(
        {
            "layer": np.tile(edges["layer"], 2),
            "vertex": np.concatenate([edges["a"], edges["b"]]),
        }
    )
    endpoints["lot"] = pd.util.hash_array(
        pd.util.hash_array(endpoints["vertex"].to_numpy()) + seed
    )
    by_hash = endpoints.groupby(["lot", "layer", "vertex"])
    vertices = by_hash.size().reset_index()[["layer", "vertex"]]
    root = label_components(len(vertices), *by_hash.ngroup().to_numpy().reshape(2, -1))
    yield vertices.assign(leader=vertices["vertex"].to_numpy()[root])


def _find_local_components(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Return one ``leader`` per vertex for each partition that contains the vertex."""
    if n_tasks == 1:
        partitioned_df = edges.coalesce(1)
    else:
        bidirectional_df = edges.selectExpr("layer", "stack(2, a, b, b, a) AS (a, b)")
        partitioned_df = bidirectional_df.repartitionByRange(n_tasks, "layer", "a", "b")
    dtypes = dict(edges.dtypes)
    schema = f"layer {dtypes['layer']}, vertex {dtypes['a']}, leader {dtypes['a']}"
    return materialize(
        partitioned_df.mapInPandas(partial(_merge_locally, seed), schema)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.where("a <> b").selectExpr(
        "layer", "least(a, b) a", "greatest(a, b) b"
    )
    return materialize(canonical_df.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``vertex`` with a ``leader`` that identifies its component.

    ``edges`` has the undirected endpoints ``a`` and ``b``, and a ``layer`` that separates
    independent graphs. All three must be non-null.
    """
    remaining_df = _deduplicate_edges(edges)
    mapping_dfs = []
    while (n_tasks := math.ceil(remaining_df.count() / EDGES_PER_TASK)) > 1:
        local_labels_df = _find_local_components(
            remaining_df, n_tasks, len(mapping_dfs)
        )
        mapping_df = materialize(
            local_labels_df.groupBy("layer", "vertex").agg(F.min("leader").alias("via"))
        )
        mapping_dfs.append(mapping_df)
        contracted_df = local_labels_df.join(
            mapping_df, ["layer", "vertex"]
        ).selectExpr("layer", "leader a", "via b")
        previous_df = remaining_df
        remaining_df = _deduplicate_edges(contracted_df)
        delete_materialized(local_labels_df, previous_df)
    labels_df = _find_local_components(remaining_df, 1, len(mapping_dfs))
    delete_materialized(remaining_df)
    for mapping_df in reversed(mapping_dfs):
        parent_labels_df = labels_df.withColumnRenamed("vertex", "via")
        labels_df = join_lookup(
            mapping_df, parent_labels_df, ["layer", "via"], ["vertex"], "left"
        ).selectExpr("layer", "vertex", "coalesce(leader, via) AS leader")
    return labels_df
