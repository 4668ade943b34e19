"""Silhouette scores (Rousseeuw, 1987), computed in time linear in the number of rows.

A row's mean squared distance to a cluster's rows equals its squared distance to their mean plus their
variance, so rows are compared with cluster statistics rather than pairwise. For unit vectors the
squared distance is twice the cosine distance, which leaves the silhouette unchanged.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, monotonically_increasing_id

from soundloom.functions.matrices import row_chunks, squared_distances, to_matrix
from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import (
    vector_mean,
    vector_size,
    vector_variance,
    normalize_vectors,
)
from soundloom.operators.lloyd import Fit, PointBlocks
from soundloom.operators.prepare import project
from soundloom.operators.tiles import is_broadcastable, map_cross_join
from soundloom.workspace import materialize

DISTANCES = ("squaredEuclidean", "cosine")

# Squared distances below this fraction of a vector's squared norm are treated as rounding error.
_NOISE_TOLERANCE = 1e-20


def silhouette_scores(
    df: DataFrame,
    col: str,
    cluster_col: str,
    id_col: str,
    distance: str = "squaredEuclidean",
) -> DataFrame:
    """Return ``(<id_col>, <cluster_col>, nearest_cluster, silhouette)`` for each row with a cluster.

    The silhouette is ``(b - a) / max(a, b)``, where ``a`` is the mean distance to the other rows in
    the same cluster and ``b`` is the lowest mean distance to another cluster. It is 0 for singleton
    clusters or if both distances are 0, and null if there is no other cluster.
    """
    if distance not in DISTANCES:
        raise ValueError(f"distance must be one of {DISTANCES}, not {distance!r}")
    rows = project(df, {id_col: "id", cluster_col: "cluster", col: "vector"}).dropna(
        subset="cluster"
    )
    if distance == "cosine":
        rows = normalize_vectors(rows, "vector")
    n_dims = vector_size(rows, "vector")
    clusters = materialize(
        rows.groupBy(F.col("cluster").alias("id")).agg(
            count("*").alias("size"),
            vector_mean("vector", n_dims).alias("mean"),
            vector_variance("vector", n_dims).alias("spread"),
        )
    )
    n_clusters = clusters.count()
    dtypes = dict(rows.dtypes)
    output_types = {
        "id": dtypes["id"],
        "cluster": dtypes["cluster"],
        "nearest": dtypes["cluster"],
    }
    output_types |= {"a": "double", "b": "double"}
    distances = map_cross_join(
        clusters, n_clusters, rows, _compute_tile_distances, output_types
    )
    if not is_broadcastable(clusters, n_clusters):
        distances = distances.groupBy("id", "cluster").agg(
            expr("min_by(nearest, if(b IS NULL, NULL, struct(b, nearest))) AS nearest"),
            F.max("a").alias("a"),
            F.min("b").alias("b"),
        )
    return distances.selectExpr(
        f"id AS {quoted(id_col)}",
        f"cluster AS {quoted(cluster_col)}",
        "nearest AS nearest_cluster",
        "if(b IS NULL, NULL, nvl(try_divide(b - a, greatest(a, b)), 0)) AS silhouette",
    )


def silhouette(
    df: DataFrame,
    col: str,
    cluster_col: str,
    distance: str = "squaredEuclidean",
    id_col: str | None = None,
) -> DataFrame:
    """Return a single row with the mean ``silhouette`` of a clustering, from -1 to 1.

    Pass a unique ``id_col`` to avoid generating row ids.
    """
    if id_col is None:
        id_col = "_row"
        df = materialize(
            project(df, [col, cluster_col]).withColumn(
                id_col, monotonically_increasing_id()
            )
        )
    scores = silhouette_scores(df, col, cluster_col, id_col, distance)
    return scores.agg(avg("silhouette").alias("silhouette"))


def mean_silhouettes(points: PointBlocks, fits: Sequence[Fit]) -> list[float]:
    """Compute the mean squared Euclidean silhouette of each k-means fit in one pass over ``points``."""
    models = dict(enumerate(fits))
    sums = points.total(models, dict.fromkeys(models, (1,)), _sum_silhouettes)
    return [
        float(sums[model_id][0] / fit.sizes.sum()) for model_id, fit in models.items()
    ]


def _sum_silhouettes(points: np.ndarray, fit: Fit) -> np.ndarray:
    labels = squared_distances(points, fit.centres).argmin(axis=1)
    squared_offsets = np.square(fit.means - fit.centres).sum(axis=1)
    variances = np.where(
        fit.sizes > 0, fit.costs / np.maximum(fit.sizes, 1) - squared_offsets, np.inf
    )
    a, b, _ = _mean_distances(
        points, labels, fit.means, np.maximum(variances, 0), fit.sizes
    )
    is_valid = np.maximum(a, b) > 0
    return ((b - a)[is_valid] / np.maximum(a, b)[is_valid]).sum(keepdims=True)


def _compute_tile_distances(clusters: pa.Table, rows: pa.Table) -> Iterator[dict]:
    clusters = clusters.sort_by("id")
    cluster_stats = (
        to_matrix(clusters["mean"]),
        clusters["spread"].to_numpy(),
        clusters["size"].to_numpy(),
    )
    points = to_matrix(rows["vector"])
    labels = pc.index_in(rows["cluster"], clusters["id"]).fill_null(-1).to_numpy()
    for chunk in row_chunks(rows.num_rows, clusters.num_rows):
        a, b, nearest = _mean_distances(points[chunk], labels[chunk], *cluster_stats)
        yield {
            "id": rows["id"][chunk],
            "cluster": rows["cluster"][chunk],
            "nearest": clusters["id"].take(pa.array(nearest, mask=np.isinf(b))),
            "a": pa.array(a, mask=np.isnan(a)),
            "b": pa.array(b, mask=np.isinf(b)),
        }


def _mean_distances(
    points: np.ndarray,
    labels: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean intra-cluster distance ``a``, nearest-cluster distance ``b`` and that cluster's index.

    ``a`` is NaN if the point's cluster is a singleton or is not among the given clusters (label -1).
    ``b`` is infinite if there is no other cluster.
    """
    distances = squared_distances(points, means) + variances
    distances[
        distances < _NOISE_TOLERANCE * np.square(points).sum(axis=1, keepdims=True)
    ] = 0.0
    members = np.flatnonzero(labels >= 0)
    n = sizes[labels[members]].astype(float)
    a = np.full(len(points), np.nan)
    a[members] = (
        distances[members, labels[members]] * n / np.where(n > 1, n - 1, np.nan)
    )
    distances[members, labels[members]] = np.inf
    return a, distances.min(axis=1), distances.argmin(axis=1)
