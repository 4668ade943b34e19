"""Cosine similarity joins, and grouping of similar rows into connected components."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, lit, raise_error, when

from soundloom.functions.matrices import (
    cosines_to_angles,
    row_chunks,
    to_unit_vectors,
    normalize_rows,
)
from soundloom.functions.sql_text import quoted
from soundloom.functions.vectors import (
    SCORE_DECIMALS,
    SCORE_STEP,
    as_vector,
    dot,
    is_finite_vector,
    is_nonzero,
    vector_size,
    normalize_vectors,
)
from soundloom.limits import MAX_BRUTE_FORCE_COMPARISONS
from soundloom.operators.cells import (
    Cells,
    approximate_angle_fraction,
    should_build_index,
)
from soundloom.operators.components import connected_components, merge_labels
from soundloom.operators.joins import skew_join, lookup
from soundloom.operators.prepare import project
from soundloom.operators.regions import on_close_parts, region_sizes
from soundloom.operators.sampling import sample_vectors
from soundloom.operators.tiles import (
    Kernel,
    with_single_cell,
    map_cross_join,
    map_large_tiles,
)
from soundloom.workspace import materialize

# Search radius of an approximate join; see approximate_angle_fraction. The join misses under 1% of
# pairs at the threshold, fewer above it, and none whose angle is within the searched fraction.
_APPROXIMATE_SIGMAS = 2.5

# A cluster of near-duplicates is detected when this many sampled rows match one of them (the hub).
_HUB_SAMPLE_SIZE = 2048
_HUB_MIN_HITS = 20


def cosine_pairs(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    id_col: str,
    col: str = "vector",
    min_score: float | None = None,
    block_cols: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute pairwise cosine similarity as ``(left_id, right_id, *block_cols, score)``.

    Two inputs are cross joined. A single input is self-joined, returning each pair once with the
    lower id on the left. ``score`` is the rounded cosine, or 0 if either vector is zero.

    ``block_cols`` are blocking keys: only rows that match on them are paired. A positive ``min_score``
    prunes most comparisons on large inputs. With ``exact=False``, a join of two inputs of any size
    prunes more, but may miss a few pairs that score close to the threshold.
    """
    if block_cols:
        pairs = _score_block_pairs(left, right, id_col, col, block_cols)
        return pairs if min_score is None else pairs.where(F.col("score") >= min_score)
    column_mapping = {id_col: "id", col: "vector"}
    cut = -math.inf if min_score is None else _min_unrounded_cosine(min_score)
    return _map_candidate_tiles(
        materialize(project(left, column_mapping)),
        None if right is None else project(right, column_mapping),
        cut,
        partial(_pairs_in_tile, cut=cut, once=right is None),
        {"score": "double"},
        exact,
    )


def group_by_similarity(
    df: DataFrame, *, id_col: str, col: str = "vector", min_score: float
) -> DataFrame:
    """Group rows into connected components, treating pairs scoring at least ``min_score`` as edges.

    Returns ``(<id_col>, group_id, group_size)``, where ``group_id`` is a group's lowest id. The full
    edge list is never built: vectors are deduplicated first, each large cluster of near-duplicates is
    linked to one of its members, and each tile emits only enough edges to preserve connectivity.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    cut = _min_unrounded_cosine(min_score)
    rows = project(df, {id_col: "id", col: "vector"})
    deduplicated = materialize(
        rows.where(is_nonzero("vector"))
        .groupBy("vector")
        .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
    )
    duplicate_vectors = deduplicated.where("n_copies > 1").selectExpr(
        "vector", "id AS original"
    )
    edges = [lookup(rows, duplicate_vectors, "vector").select("id", "original")]

    forest_kernel = partial(_spanning_forest_in_tile, cut=cut)
    remaining = deduplicated.select("id", "vector")
    while (hub := _find_hub_vector(remaining, cut)) is not None:
        normalized = normalize_vectors(
            remaining.withColumns({"unit": F.col("vector"), "hub": lit(hub)}), "unit"
        )
        scored = materialize(
            normalized.select(
                "id", "vector", dot("unit", "hub", len(hub)).alias("to_hub")
            )
        )
        hub_cluster = scored.where(F.col("to_hub") >= cut)
        remaining = scored.where(F.col("to_hub") < cut)
        # Only rows within twice the threshold angle of the hub can match a member of its cluster.
        candidates = remaining.where(
            F.col("to_hub") >= math.cos(2 * cosines_to_angles(cut)) - SCORE_STEP
        )
        edges.append(
            hub_cluster.select("id", lit(hub_cluster.agg(F.min("id")).first()[0]))
        )
        edges.append(
            _map_candidate_tiles(candidates, hub_cluster, cut, forest_kernel, {})
        )
    edges.append(_map_candidate_tiles(remaining, None, cut, forest_kernel, {}))

    components = connected_components(reduce(DataFrame.union, edges)).toDF(
        "id", "group_id"
    )
    sizes = components.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = lookup(components, sizes, "group_id").unionByName(
        sizes.withColumn("id", F.col("group_id"))
    )
    return (
        project(df, {id_col: "id"})
        .join(members, "id", "left")
        .selectExpr(
            f"id AS {quoted(id_col)}",
            "nvl(group_id, id) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )
    )


def _min_unrounded_cosine(min_score: float) -> float:
    """Return the smallest cosine that rounds to at least ``min_score``."""
    return (math.ceil(round(min_score / SCORE_STEP, 6)) - 0.5) * SCORE_STEP


def _score_block_pairs(
    left: DataFrame,
    right: DataFrame | None,
    id_col: str,
    col: str,
    block_cols: Sequence[str],
) -> DataFrame:
    size = vector_size(left, col)
    vector = when(
        (array_size(quoted(col)) == size) & is_finite_vector(col), F.col(quoted(col))
    )
    vector = vector.otherwise(
        raise_error("Vectors must be finite and must have equal lengths")
    )

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        row_id = F.col(quoted(id_col)).alias(f"{name}_id")
        rows = df.select(
            row_id, as_vector(vector, name, size), *map(quoted, block_cols)
        )
        return normalize_vectors(rows, name)

    right_df = left if right is None else right
    pairs = skew_join(
        prepare_side(left, "left"), prepare_side(right_df, "right"), block_cols
    )
    if right is None:
        pairs = pairs.where("left_id < right_id")
    score = F.round(dot("left", "right", size), SCORE_DECIMALS)
    return pairs.select(
        "left_id", "right_id", *map(quoted, block_cols), score.alias("score")
    )


def _map_candidate_tiles(
    left: DataFrame,
    right: DataFrame | None,
    cut: float,
    kernel: Kernel,
    extra_columns: dict[str, str],
    exact: bool = True,
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover every pair with a cosine of at least ``cut``."""
    items = left if right is None else right
    n_left = left.count()
    schema = {"left_id": dict(left.dtypes)["id"], "right_id": dict(items.dtypes)["id"]}
    schema |= extra_columns
    n_items = n_left if right is None or cut <= 0 else right.count()
    if cut <= 0 or exact and not should_build_index(items, n_left, n_items):
        return map_cross_join(left, n_left, items, kernel, schema)

    region_rows, max_tile_rows = region_sizes(items, n_items)
    region_kernel = partial(on_close_parts, kernel=kernel, cut=cut)
    cells = Cells.fit(with_single_cell(items), n_items, region_rows)
    radius = lit(float(cosines_to_angles(cut - SCORE_STEP)))
    if right is not None:
        probes = cells.probe(
            with_single_cell(left),
            (
                radius
                if exact
                else radius * approximate_angle_fraction(_APPROXIMATE_SIGMAS)
            ),
        )
        return map_large_tiles(
            probes, cells.items, region_kernel, schema, max_tile_rows
        )
    # In a self-join both rows of a pair probe, and at least one is within half their angle of the
    # hyperplane between their cells. If both are, the pair is found twice and must be deduplicated.
    self_probes = cells.probe(
        with_single_cell(cells.items.withColumnRenamed("cell", "home")),
        radius,
        radius / 2,
    )
    cross_cell_pairs = map_large_tiles(
        self_probes.where("cell != home"),
        cells.items,
        region_kernel,
        schema,
        max_tile_rows,
    )
    same_cell_pairs = map_large_tiles(
        cells.items, cells.items, region_kernel, schema, max_tile_rows
    )
    return same_cell_pairs.union(
        cross_cell_pairs.dropDuplicates(["left_id", "right_id"])
    )


def _pairs_in_tile(
    left: pa.Table, right: pa.Table, *, cut: float, once: bool
) -> Iterator[dict]:
    left_vectors = to_unit_vectors(left["vector"])
    right_vectors = to_unit_vectors(right["vector"])
    left_ids = left["id"].combine_chunks()
    right_ids = right["id"].combine_chunks()
    for chunk in row_chunks(left.num_rows, right.num_rows):
        cosines = (left_vectors[chunk] @ right_vectors.T).ravel()
        matches = np.flatnonzero(cosines >= cut)
        if not len(matches):
            continue
        rows = matches // right.num_rows + chunk.start
        columns = matches % right.num_rows
        ids, scores = (left_ids.take(rows), right_ids.take(columns)), cosines[matches]
        if once and "home" in left.column_names:
            ids = pc.min_element_wise(*ids), pc.max_element_wise(*ids)
        elif once:
            is_ordered = pc.less(*ids).to_numpy(zero_copy_only=False)
            ids, scores = [side_ids.filter(is_ordered) for side_ids in ids], scores[
                is_ordered
            ]
        yield {
            "left_id": ids[0],
            "right_id": ids[1],
            "score": scores.round(SCORE_DECIMALS) + 0.0,
        }


def _spanning_forest_in_tile(
    left: pa.Table, right: pa.Table, *, cut: float
) -> Iterator[dict]:
    """Yield at most one edge per row while preserving the tile's connected components."""
    left_vectors = to_unit_vectors(left["vector"])
    right_vectors = to_unit_vectors(right["vector"])
    labels = np.arange(right.num_rows)
    match_indices = np.full(left.num_rows, -1)
    for chunk in row_chunks(left.num_rows, right.num_rows):
        is_match = left_vectors[chunk] @ right_vectors.T >= cut
        rows = np.flatnonzero(is_match.any(axis=1))
        first_match = is_match[rows].argmax(axis=1)
        match_indices[rows + chunk.start] = first_match
        merge_edges = np.flatnonzero(
            is_match[rows] & (labels != labels[first_match, None])
        )
        labels = merge_labels(
            labels,
            first_match[merge_edges // right.num_rows],
            merge_edges % right.num_rows,
        )
    matched = np.flatnonzero(match_indices >= 0)
    merged = np.flatnonzero(labels != np.arange(right.num_rows))
    for side, rows, targets in (
        (left, matched, match_indices[matched]),
        (right, merged, merged),
    ):
        yield {
            "left_id": side["id"].take(rows),
            "right_id": right["id"].take(labels[targets]),
        }


def _find_hub_vector(df: DataFrame, cut: float) -> np.ndarray | None:
    """Return a vector with too many matches to compare pairwise, or None if the sample has none."""
    n_rows = df.count()
    max_brute_force_rows = MAX_BRUTE_FORCE_COMPARISONS.of(df) ** 0.5
    if n_rows <= max(max_brute_force_rows, _HUB_MIN_HITS):
        return None
    sample = normalize_rows(sample_vectors(df, "vector", n_rows, _HUB_SAMPLE_SIZE)[0])
    hits = np.count_nonzero(sample @ sample.T >= cut, axis=1)
    is_hub = (
        hits.max() >= _HUB_MIN_HITS
        and n_rows * hits.max() / len(sample) > max_brute_force_rows
    )
    return sample[hits.argmax()] if is_hub else None
