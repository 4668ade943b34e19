"""Two-level search: shuffle rows into a few large regions, then partition each within its task.

Smaller index cells mean fewer comparisons, but each row has to probe more cells. If every probe
shuffles a copy of the row, the shuffle grows larger than the input. Spark therefore shuffles rows only
between regions, whose count stays fixed as long as a region fits in a task. Probes of the small cells
within a region are just array indices.

Single precision is only used to prefilter unambiguous cases. Results are computed in double precision.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soundloom.functions.matrices import cosines_to_angles, row_chunks, to_unit_vectors
from soundloom.functions.vectors import SCORE_STEP, vector_size
from soundloom.limits import ROWS_PER_CELL, MAX_REGION_VALUES
from soundloom.operators.cells import SAMPLES_PER_SUBCELL, fit_centres
from soundloom.operators.tiles import Kernel

_TARGET_REGION_COUNT = 32


def region_sizes(items: DataFrame, n_items: int) -> tuple[int, int]:
    """Return the average rows per region and the maximum rows on each side of a region's tiles."""
    max_rows = max(
        1, MAX_REGION_VALUES.of(items) // max(1, vector_size(items, "vector"))
    )
    region_rows = max(
        ROWS_PER_CELL.of(items),
        min(math.ceil(n_items / _TARGET_REGION_COUNT), max_rows * 3 // 4),
    )
    return region_rows, min(max_rows, 4 * region_rows)


def to_float32_units(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a float32 matrix with one unit vector per row."""
    chunks = row_chunks(table.num_rows, len(table["vector"][0]))
    return np.concatenate(
        [to_unit_vectors(table["vector"][chunk]).astype(np.float32) for chunk in chunks]
    )


def float32_error_bound(unit_vectors: np.ndarray) -> float:
    """Bound the error of a float32 cosine, or a difference of two, against the rounded exact value."""
    return SCORE_STEP + 4 * (unit_vectors.shape[1] + 1) * float(
        np.finfo(np.float32).eps
    )


def fit_local_centres(unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit up to ``n_cells`` centroids on a sample. They affect performance, never results."""
    sample_indices = np.random.default_rng(0).permutation(len(unit_vectors))[
        : SAMPLES_PER_SUBCELL * n_cells
    ]
    return fit_centres(unit_vectors[sample_indices], n_cells)


def cell_members(cell_ids: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return the row indices of each cell, omitting rows with a negative cell id."""
    order = np.argsort(cell_ids, kind="stable")
    return np.split(order, np.searchsorted(cell_ids[order], np.arange(n_cells)))[1:]


def on_close_parts(
    left: pa.Table, right: pa.Table, *, kernel: Kernel, cut: float
) -> Iterator[Mapping[str, object]]:
    """Apply ``kernel`` to sub-tiles that cover each pair meeting the positive threshold ``cut`` exactly once."""
    left_vectors = to_float32_units(left)
    right_vectors = to_float32_units(right)
    centroids = fit_local_centres(right_vectors, math.isqrt(right.num_rows))
    min_cosine = cut - float32_error_bound(right_vectors)
    left_cell_ids, left_probes = _visits(left_vectors, centroids, min_cosine)
    right_cell_ids, right_probes = _visits(right_vectors, centroids, min_cosine)

    # At least one row of a matching pair probes the other's cell. Mirror matching right-side probes
    # onto the left side, so that left-side probes alone find every pair.
    for cell, members in enumerate(cell_members(left_cell_ids, len(centroids))):
        reverse_probes = np.zeros((len(centroids), len(members)), dtype=bool)
        for right_indices, is_match in _screen_candidates(
            right_vectors,
            _rows_probing_cell(right_probes, cell),
            left_vectors[members],
            min_cosine,
        ):
            rows, columns = np.nonzero(is_match)
            reverse_probes[right_cell_ids[right_indices][rows], columns] = True
        left_probes[:, members] |= np.packbits(reverse_probes, axis=0)

    for cell, members in enumerate(cell_members(right_cell_ids, len(centroids))):
        candidates = [
            rows
            for rows, _ in _screen_candidates(
                left_vectors,
                _rows_probing_cell(left_probes, cell),
                right_vectors[members],
                min_cosine,
            )
        ]
        if candidates:
            yield from kernel(
                left.take(np.concatenate(candidates)), right.take(members)
            )


def _visits(
    unit_vectors: np.ndarray, centroids: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cell id and a packed bitmap of the cells it probes, one column per row.

    A row probes the cells whose separating hyperplane is within half the angle of ``min_cosine``.
    """
    tolerance = float32_error_bound(unit_vectors)
    margins = (
        math.sin(cosines_to_angles(min_cosine) / 2)
        * np.sqrt(np.abs(2 - 2 * centroids @ centroids.T) + tolerance)
        + tolerance
    )
    cell_ids, probes = [], []
    for chunk in row_chunks(len(unit_vectors), len(centroids)):
        scores = unit_vectors[chunk] @ centroids.T
        cell_ids.append(scores.argmax(axis=1))
        best_scores = np.take_along_axis(scores, cell_ids[-1][:, None], axis=1)
        scores += margins[cell_ids[-1]]
        probes.append(np.packbits(scores >= best_scores, axis=1))
    is_nonzero = unit_vectors.any(axis=1)
    return (
        np.where(is_nonzero, np.concatenate(cell_ids), -1),
        (np.concatenate(probes).T * is_nonzero).copy(),
    )


def _rows_probing_cell(probes: np.ndarray, cell: int) -> np.ndarray:
    return np.flatnonzero((probes[cell // 8] & (128 >> cell % 8)) != 0)


def _screen_candidates(
    unit_vectors: np.ndarray,
    row_indices: np.ndarray,
    targets: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ``row_indices`` scoring at least ``min_cosine`` with any target, and their match masks."""
    for chunk in row_chunks(len(row_indices), len(targets)):
        is_match = (
            unit_vectors.take(row_indices[chunk], axis=0) @ targets.T >= min_cosine
        )
        if is_match.any():
            has_match = is_match.any(axis=1)
            yield row_indices[chunk][has_match], is_match[has_match]
