"""NumPy helpers for tasks that receive batches of vectors through Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Score matrix entries per chunk: 1 MiB, small enough to fit in the CPU cache.
_CHUNK_ENTRIES = 2**17


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list column to a float64 matrix with one row per vector.

    Invalid vectors raise ``ValueError``, because a NaN would silently corrupt comparisons.
    """
    lengths = pc.min_max(pc.list_value_length(vectors)).as_py()
    if vectors.null_count or lengths["min"] != lengths["max"]:
        raise ValueError("Vectors must not be null and must have equal lengths")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("Vectors must hold only finite numbers")
    return values.astype(np.float64, copy=False).reshape(len(vectors), lengths["max"])


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero, so their similarity to any vector is 0."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to L2-normalized rows, whose dot products are cosine similarities."""
    return normalize_rows(to_matrix(vectors))


def row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split an ``n_rows`` by ``n_columns`` matrix into chunks of bounded size."""
    step = max(32, _CHUNK_ENTRIES // max(n_columns, 1))
    for start in range(0, n_rows, step):
        yield slice(start, min(start + step, n_rows))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, with one row per point and one column per centroid.

    Summing squared differences, rather than expanding the square, gives exactly 0 for identical vectors
    and exactly equal distances to identical centroids.
    """
    distances = np.zeros((len(centroids), len(points)))
    for point_coords, centroid_coords in zip(
        np.ascontiguousarray(points.T), centroids.T, strict=True
    ):
        difference = point_coords - centroid_coords[:, None]
        distances += np.square(difference, out=difference)
    return distances.T


def cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosines to angles in radians, clipping to [-1, 1] to tolerate rounding error."""
    return np.arccos(np.clip(cosines, -1.0, 1.0))
