"""Compute a target item's rank for each query by counting instead of sorting."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from soundloom.functions.matrices import (
    cosines_to_angles,
    row_chunks,
    to_matrix,
    to_unit_vectors,
)
from soundloom.functions.vectors import SCORE_STEP
from soundloom.operators.cells import (
    Cells,
    select_subcell_ids,
    nearest_centres,
    should_build_index,
)
from soundloom.operators.prepare import project
from soundloom.operators.regions import (
    cell_members,
    fit_local_centres,
    region_sizes,
    float32_error_bound,
    to_float32_units,
)
from soundloom.operators.tiles import with_single_cell, map_cross_join, map_large_tiles
from soundloom.workspace import materialize

# Maximum items per bounding ball when a task partitions its region, so that counts fit in a uint8.
_MAX_BALL_ROWS = 255

# Query batch size, small enough to stay in the CPU cache while the batch is compared with every ball.
_QUERY_ROWS = 16_384


def count_ranked_ahead(
    queries: DataFrame,
    items: DataFrame,
    *,
    query_id: str,
    item_id: str,
    vector: str = "vector",
) -> DataFrame:
    """Return ``(query_id, n_ahead)``, the number of items ranked ahead of each query's target.

    Each query has its target in ``item_id`` and the target's rounded cosine in ``score``. Items rank
    by score descending, then by id. For large inputs, regions entirely ahead of the target are
    counted by size and those entirely behind it are pruned. Each remaining region's task applies the
    same test to small bounding balls, and scores only those that overlap the target's angle.
    """
    queries = materialize(
        project(
            queries,
            {query_id: "id", vector: "vector", item_id: "target", "score": "score"},
        )
    )
    items = project(items, {item_id: "id", vector: "vector"})
    n_queries = queries.count()
    n_items = items.count()
    output_types = {"id": dict(queries.dtypes)["id"], "n_ahead": "bigint"}

    counts = queries.selectExpr("id", "0L AS n_ahead")
    if should_build_index(items, n_queries, n_items):
        region_rows, tile_size = region_sizes(items, n_items)
        cells = Cells.fit(with_single_cell(items), n_items, region_rows, measured=True)
        probes = with_single_cell(queries)
        for level in cells.levels:
            routed = materialize(
                level.route(
                    probes,
                    _classify_subcells,
                    {"n_ahead": "bigint", "parts": "array<bigint>"},
                )
            )
            counts = counts.union(routed.select(*output_types))
            probes = routed.withColumn("cell", explode("parts")).drop(
                "parts", "n_ahead"
            )
        tile_counts = map_large_tiles(
            probes, cells.items, _count_region, output_types, tile_size
        )
    else:
        tile_counts = map_cross_join(
            queries, n_queries, items, _count_tile, output_types
        )
    return (
        counts.union(tile_counts)
        .groupBy(col("id").alias(query_id))
        .agg(F.sum("n_ahead").alias("n_ahead"))
    )


def _classify_subcells(queries: pa.Table, parts: pa.Table) -> dict:
    """Count items in subcells entirely ahead of each target (``n_ahead``) and list undecided subcells (``parts``)."""
    query_vectors = to_unit_vectors(queries["vector"])
    scores = queries["score"].to_numpy()[:, None]
    centres = to_matrix(parts["vector"])
    sizes = parts["size"].to_numpy()
    radii = parts["radius"].to_numpy()
    counts, undecided = [], []
    for chunk in row_chunks(len(query_vectors), len(centres)):
        centre_angles = cosines_to_angles(query_vectors[chunk] @ centres.T)
        is_ahead = centre_angles + radii < cosines_to_angles(scores[chunk] + SCORE_STEP)
        is_behind = centre_angles - radii > cosines_to_angles(
            scores[chunk] - SCORE_STEP
        )
        counts.append(is_ahead @ sizes)
        undecided.append(select_subcell_ids(~(is_ahead | is_behind), parts))
    return {"n_ahead": np.concatenate(counts), "parts": pa.concat_arrays(undecided)}


def _count_region(queries: pa.Table, items: pa.Table) -> Iterator[dict]:
    """Count in float32, recounting a ball exactly if any score is within rounding error of the target's."""
    item_vectors = to_unit_vectors(items["vector"])
    item_ids = items["id"].to_numpy()
    balls = _partition_into_balls(item_vectors.astype(np.float32))
    tolerance = float32_error_bound(item_vectors)
    # Append 1 to each item and the negated target score to each query, so their dot product is the score margin.
    points = [
        np.column_stack([item_vectors[ball], np.ones(len(ball))]).astype(np.float32)
        for ball in balls
    ]
    centres = [members.mean(axis=0) for members in points]
    radii = [
        np.linalg.norm(members - centre, axis=1).max() + 2 * tolerance
        for members, centre in zip(points, centres)
    ]

    for start in range(0, queries.num_rows, _QUERY_ROWS):
        batch = queries[start : start + _QUERY_ROWS]
        query_vectors = to_unit_vectors(batch["vector"])
        scores = batch["score"].to_numpy()
        target_ids = batch["target"].to_numpy()
        planes = np.column_stack([query_vectors, -scores]).astype(np.float32)
        counts = np.zeros(len(query_vectors), dtype=np.int64)
        for ball, members, centre, radius in zip(balls, points, centres, radii):
            margins = planes @ centre
            counts += len(ball) * (margins > radius)
            rows = np.flatnonzero(np.abs(margins) <= radius)
            lower, upper = _count_bounds(planes.take(rows, axis=0), members, tolerance)
            ambiguous = rows[lower != upper]
            lower[lower != upper] = _count_ahead_exact(
                query_vectors[ambiguous],
                scores[ambiguous],
                target_ids[ambiguous],
                item_vectors[ball],
                item_ids[ball],
            )
            counts[rows] += lower
        yield {"id": batch["id"], "n_ahead": counts}


def _partition_into_balls(unit_vectors: np.ndarray) -> list[np.ndarray]:
    """Cluster similar vectors into small groups and return each group's row indices."""
    centres = fit_local_centres(
        unit_vectors, math.ceil(1.5 * len(unit_vectors) / _MAX_BALL_ROWS)
    )
    cells = cell_members(nearest_centres(unit_vectors, centres), len(centres))
    return [
        cell[start : start + _MAX_BALL_ROWS]
        for cell in cells
        for start in range(0, len(cell), _MAX_BALL_ROWS)
    ]


def _count_bounds(
    planes: np.ndarray, points: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return lower and upper bounds on the number of a ball's points above each hyperplane."""
    counts = np.empty((2, len(planes)), dtype=np.uint8)
    for chunk in row_chunks(len(planes), len(points)):
        margins = points @ planes[chunk].T
        for bound, threshold in zip(counts, (tolerance, -tolerance)):
            np.add.reduce(
                (margins >= threshold).view(np.uint8),
                axis=0,
                dtype=np.uint8,
                out=bound[chunk],
            )
    return counts


def _count_tile(queries: pa.Table, items: pa.Table) -> Iterator[dict]:
    query_arrays = (
        to_unit_vectors(queries["vector"]),
        queries["score"].to_numpy(),
        queries["target"].to_numpy(),
    )
    yield {
        "id": queries["id"],
        "n_ahead": _count_ahead_exact(
            *query_arrays, to_unit_vectors(items["vector"]), items["id"].to_numpy()
        ),
    }


def _count_ahead_exact(
    query_vectors: np.ndarray,
    target_scores: np.ndarray,
    target_ids: np.ndarray,
    item_vectors: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    counts = np.zeros(len(query_vectors), dtype=np.int64)
    for chunk in row_chunks(len(query_vectors), len(item_vectors)):
        scores = query_vectors[chunk] @ item_vectors.T
        is_ahead = scores >= target_scores[chunk, None] + SCORE_STEP / 2
        is_tied = (scores >= target_scores[chunk, None] - SCORE_STEP / 2) ^ is_ahead
        tied_rows = np.flatnonzero(is_tied.any(axis=1))
        is_ahead[tied_rows] |= is_tied[tied_rows] & (
            ids < target_ids[chunk][tied_rows, None]
        )
        counts[chunk] = np.bitwise_count(np.packbits(is_ahead, axis=1)).sum(axis=1)
    return counts
