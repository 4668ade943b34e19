"""Connected components of an undirected graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from soundloom.limits import TASK_ROWS
from soundloom.operators.joins import lookup
from soundloom.workspace import Materializer, materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the component's minimum node.

    Root nodes have no row of their own. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge in a roughly
    logarithmic number of passes even for long chains, and never collect a node's adjacency list.
    """
    with scratch(edges.sparkSession) as materialize_temp:
        edges = materialize_temp(_orient_edges(edges))
        # No step adds edges, so the initial count determines the file count for every later table.
        n_files = 1 + edges.count() // TASK_ROWS.of(edges)

        def checkpoint(df: DataFrame) -> DataFrame:
            return materialize_temp(df.coalesce(n_files))

        while not _is_forest_of_stars(edges):
            edges = checkpoint(
                _small_star(checkpoint(_large_star(edges, checkpoint)), checkpoint)
            )
        return materialize(edges)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets containing ``left[i]`` and ``right[i]``. Each set is labelled by its minimum index."""
    labels = labels.copy()
    while len(left):
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``root``, dropping self-loops and duplicates."""
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return oriented.where("node != root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = checkpoint(_min_neighbours(edges)).withColumnRenamed(
        "node", "root"
    )
    return _orient_edges(
        lookup(edges, min_neighbours, "root", "left").selectExpr(
            "node", "nvl(lowest, root)"
        )
    )


def _small_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = checkpoint(_min_neighbours(edges))
    return _orient_edges(
        lookup(edges, min_neighbours, "node")
        .select("root", "lowest")
        .union(min_neighbours)
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, leads_down)"
    )
    nodes = endpoints.groupBy("end").agg(
        expr("any(leads_down) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").isEmpty()
