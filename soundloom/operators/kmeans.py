"""K-means on vector columns: fitting, choosing k, and labelling rows.

MLlib's ``KMeans`` fits one model per pass, does not accept initial centres, and gives different
results for different partitionings. These operators sample initial centres from all rows,
independently of the partitioning, and then refine any number of models in shared passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline

from soundloom.functions.matrices import row_chunks, squared_distances, to_matrix
from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import normalize_vectors
from soundloom.operators.lloyd import TRIES, Fit, point_blocks, refine
from soundloom.operators.seeding import draw_candidates, starting_centres
from soundloom.operators.silhouette import mean_silhouettes

DISTANCES = ("euclidean", "cosine")


class KCandidate(NamedTuple):
    """The result for one value of ``k`` evaluated by :func:`choose_k`."""

    k: int
    fit: Fit
    silhouette: float
    is_best: bool


def fit_kmeans(
    df: DataFrame, col: str, k: int, seed: int = 42, distance: str = "euclidean"
) -> Fit:
    """Fit ``k`` centres, or one for each distinct vector if there are fewer."""
    if distance not in DISTANCES:
        raise ValueError(f"distance must be one of {DISTANCES}, not {distance!r}")
    spherical = distance == "cosine"
    if spherical:
        df = normalize_vectors(df, col)
    return _fit_models(df, col, k, [seed], spherical)[0]


def fit_per_seed(df: DataFrame, col: str, k: int, seeds: Sequence[int]) -> list[Fit]:
    """Fit an independently initialized model with ``k`` centres for each seed, sharing passes over the data."""
    return _fit_models(df, col, k, seeds)


def fit_from_centres(df: DataFrame, col: str, centres: np.ndarray) -> Fit:
    """Refine the given centres until convergence. The result is deterministic."""
    with point_blocks(df, col) as points:
        return refine(points, [centres])[0]


def choose_k(
    df: DataFrame, col: str, k_values: Sequence[int], seed: int = 42
) -> list[KCandidate]:
    """Fit and score each ``k`` in shared passes, skipping values above the number of distinct vectors.

    The best candidate has the highest silhouette score, with ties broken by the smallest ``k``.
    """
    if min(k_values) < 2:
        raise ValueError("A silhouette needs at least two clusters")
    with point_blocks(df, col) as points:
        ((candidates, weights),) = draw_candidates(points, max(k_values), [seed])
        initial_centres = {
            k: starting_centres(candidates, weights, k, _restart_seeds(seed))
            for k in sorted(k_values)
            if k <= len(candidates)
        }
        initial_centres = {
            k: centres for k, centres in initial_centres.items() if len(centres) == k
        }
        if not initial_centres:
            return []
        fits = refine(points, list(initial_centres.values()))
        scores = mean_silhouettes(points, fits)
    best_k = list(initial_centres)[scores.index(max(scores))]
    return [
        KCandidate(k, fit, score, k == best_k)
        for k, fit, score in zip(initial_centres, fits, scores)
    ]


def assign_clusters(df: DataFrame, col: str, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's index as ``cluster``, and the squared ``distance`` to it.

    ``runner_up`` is the second-nearest centre. Ties are broken by lowest index, and a null vector
    yields nulls. Vectorized NumPy is several times faster here than the equivalent Spark
    expression, whose generated code grows too large for the JVM to compile.
    """

    @arrow_udf("struct<cluster: int, distance: double, runner_up: int>")
    def find_nearest_centres(vectors: pa.Array) -> pa.Array:
        null_mask = pc.is_null(vectors).to_numpy(zero_copy_only=False) | (
            len(centres) == 0
        )
        valid_indices = np.flatnonzero(~null_mask)
        nearest, second_nearest = np.zeros((2, len(vectors)), dtype=np.int32)
        min_distances = np.zeros(len(vectors))
        for chunk in row_chunks(len(valid_indices), len(centres)):
            indices = valid_indices[chunk]
            distances = squared_distances(to_matrix(vectors.take(indices)), centres)
            nearest[indices], min_distances[indices] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
            distances[np.arange(len(indices)), nearest[indices]] = np.inf
            second_nearest[indices] = distances.argmin(axis=1)
        fields = [
            pa.array(nearest, mask=null_mask),
            pa.array(min_distances, mask=null_mask),
            pa.array(second_nearest, mask=null_mask | (len(centres) < 2)),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance", "runner_up"])

    # The generator stops predicate pushdown from duplicating the UDF and evaluating it twice.
    return df.select("*", inline(array(find_nearest_centres(quoted(col)))))


def _fit_models(
    df: DataFrame, col: str, k: int, seeds: Sequence[int], spherical: bool = False
) -> list[Fit]:
    with point_blocks(df, col) as points:
        samples = draw_candidates(points, k, seeds)
        if not len(samples[0][0]):
            return [
                Fit(candidates, weights, candidates, weights, 0)
                for candidates, weights in samples
            ]
        initial_centres = [
            starting_centres(*sample, k, _restart_seeds(seed), spherical)
            for sample, seed in zip(samples, seeds)
        ]
        return refine(points, initial_centres, spherical=spherical)


def _restart_seeds(seed: int) -> range:
    return range(seed * TRIES, (seed + 1) * TRIES)
