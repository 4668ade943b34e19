"""Greedy ordering within lists, where each step depends on the previous steps."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from soundloom.functions.matrices import cosines_to_angles, row_chunks, to_unit_vectors
from soundloom.functions.vectors import (
    SCORE_DECIMALS,
    SCORE_STEP,
    cosine_score,
    vector_size,
)
from soundloom.limits import TASK_ROWS
from soundloom.operators.joins import lookup
from soundloom.operators.prepare import project
from soundloom.operators.ranking import number_rows, top_per_group
from soundloom.operators.shrinking_set import DeletableKDTree
from soundloom.workspace import materialize


def diversify(
    candidates: DataFrame,
    targets: DataFrame,
    *,
    list_col: str,
    id_col: str,
    col: str = "vector",
    picks: int,
    variety: float = 0.5,
) -> DataFrame:
    """Select items that are similar to a list's target vector but dissimilar to each other.

    Uses maximal marginal relevance (Carbonell and Goldstein, 1998). Each step selects the item with
    the highest ``gain``, breaking ties by lowest id. The gain is ``1 - variety`` times the cosine
    similarity to the target, minus ``variety`` times the highest similarity to a selected item.
    ``candidates`` must contain a bounded number of rows per list.
    Returns ``(<list_col>, position, <id_col>, score, gain)``.
    """
    members = project(candidates, {list_col: "list", id_col: "id", col: "vector"})
    dtypes = dict(members.dtypes)
    lists = (
        members.groupBy("list")
        .agg(expr("sort_array(collect_list(struct(id, vector))) AS members"))
        .join(project(targets, {list_col: "list", col: "target"}), "list")
    )

    def diversify_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_length = pc.max(pc.list_value_length(batch["members"])).as_py()
            for chunk in row_chunks(
                batch.num_rows, max_length * len(batch["target"][0])
            ):
                yield _pick_diverse(batch[chunk], picks, variety)

    schema = f"list {dtypes['list']}, position int, id {dtypes['id']}, score double, gain double"
    return lists.mapInArrow(diversify_batches, schema).toDF(
        list_col, "position", id_col, "score", "gain"
    )


def order_by_nearest_neighbour(
    df: DataFrame, *, list_col: str, id_col: str, start_col: str, col: str = "vector"
) -> DataFrame:
    """Order each list so that every item is followed by the most similar remaining item.

    A list starts at its lowest ``start_col``; all ties are broken by lowest id. Returns
    ``(<list_col>, position, <id_col>, step_score)``, scored by cosine similarity to the previous item.

    The steps are inherently sequential, so lists are processed in parallel, each within one task.
    Lists too long for one task are ordered page by page instead; see :func:`_order_in_pages`.
    """
    items = project(
        df, {list_col: "list", id_col: "id", start_col: "start", col: "vector"}
    )
    page_size = TASK_ROWS.of(items)
    long_lists = materialize(
        items.groupBy("list").count().where(f"count > {page_size}").drop("count")
    )
    if long_lists.isEmpty():
        ordered = _order_in_memory(items)
    else:
        ordered = _order_in_memory(
            lookup(items, long_lists, "list", "left_anti")
        ).union(
            _order_in_pages(lookup(items, long_lists, "list", "left_semi"), page_size)
        )
    return ordered.toDF(list_col, "position", id_col, "step_score")


def _pick_diverse(lists: pa.RecordBatch, picks: int, variety: float) -> pa.RecordBatch:
    """Run vectorized MMR selection on a batch of lists, padding their candidates to equal length."""
    members = pc.list_flatten(lists["members"])
    lengths = pc.list_value_length(lists["members"]).to_numpy()
    is_available = np.arange(lengths.max()) < lengths[:, None]
    targets = to_unit_vectors(lists["target"])
    unit_vectors = np.zeros((*is_available.shape, targets.shape[1]))
    unit_vectors[is_available] = to_unit_vectors(members.field("vector"))
    relevance = np.einsum("lid,ld->li", unit_vectors, targets)

    list_indices = np.arange(len(lengths))
    max_similarity = np.zeros_like(relevance)
    selected = np.zeros((len(lengths), picks), dtype=int)
    gains = np.zeros((len(lengths), picks))
    for step in range(picks):
        mmr_scores = ((1 - variety) * relevance - variety * max_similarity).round(
            SCORE_DECIMALS
        )
        best = np.where(is_available, mmr_scores, -np.inf).argmax(axis=1)
        selected[:, step], gains[:, step] = best, mmr_scores[list_indices, best]
        is_available[list_indices, best] = False
        similarity = np.einsum(
            "lid,ld->li", unit_vectors, unit_vectors[list_indices, best]
        )
        max_similarity = np.maximum(max_similarity, similarity) if step else similarity

    rows, steps = np.nonzero(np.arange(picks) < lengths[:, None])
    return pa.record_batch(
        {
            "list": lists["list"].take(rows),
            "position": (steps + 1).astype(np.int32),
            "id": members.field("id").take(
                (lengths.cumsum() - lengths)[rows] + selected[rows, steps]
            ),
            "score": relevance[rows, selected[rows, steps]].round(SCORE_DECIMALS) + 0.0,
            "gain": gains[rows, steps] + 0.0,
        }
    )


def _order_in_memory(items: DataFrame) -> DataFrame:
    return _traverse_pages(items.withColumn("horizon", lit(-np.inf)))


def _order_in_pages(items: DataFrame, page_size: int) -> DataFrame:
    """Order lists of any length, loading at most ``page_size`` remaining items per list into a task.

    A page contains the last placed item and its nearest remaining items, found by a distributed
    search. Traversal continues within the page until an item outside it could be a better next step.
    """
    score = cosine_score("vector", "last", vector_size(items, "vector"))
    last_placed = materialize(
        top_per_group(items, ["list"], ["start", "id"], 1).selectExpr(
            "list", "1 AS position", "id", "vector"
        )
    )
    ordered_pages = [
        last_placed.selectExpr("list", "position", "id", "double(NULL) AS step_score")
    ]
    remaining = items.drop("start")
    while True:
        remaining = materialize(
            lookup(remaining, ordered_pages[-1], ["list", "id"], "left_anti")
        )
        if remaining.isEmpty():
            return reduce(DataFrame.union, ordered_pages)
        candidates = lookup(
            remaining, last_placed.selectExpr("list", "vector AS last"), "list"
        )
        ranked = number_rows(
            candidates.select("list", "id", "vector", score.alias("score")),
            ["list"],
            [desc("score"), "id"],
            "start",
        )
        page = ranked.where(f"start <= {page_size}").selectExpr(
            "list",
            "id",
            "start",
            "vector",
            f"if(start = {page_size}, score, NULL) AS horizon",
        )
        start_items = last_placed.selectExpr(
            "list", "id", "0L", "vector", "double('-inf')"
        )
        offsets = last_placed.selectExpr("list", "position - 1 AS offset")
        ordered_page = materialize(
            lookup(
                _traverse_pages(page.union(start_items)).where("position > 1"),
                offsets,
                "list",
            ).selectExpr("list", "position + offset AS position", "id", "step_score")
        )
        ordered_pages.append(ordered_page)
        page_ends = top_per_group(ordered_page, ["list"], [desc("position")], 1)
        last_placed = materialize(lookup(remaining, page_ends, ["list", "id"]))


def _traverse_pages(items: DataFrame) -> DataFrame:
    """Greedily traverse each list's items, beginning at the lowest ``start``.

    A list's maximum ``horizon`` is an upper bound on the similarity between its first item and any
    item outside the page.
    """
    dtypes = dict(items.dtypes)
    # Set the partition count explicitly: traversal costs far more than its input size suggests.
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = (
        items.repartition(n_partitions, "list")
        .groupBy("list")
        .agg(
            expr("sort_array(collect_list(struct(id, start, vector))) AS members"),
            F.max("horizon").alias("horizon"),
        )
    )

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pc.list_flatten(batch["members"])
            unit_vectors = to_unit_vectors(members.field("vector"))
            start_keys = members.field("start").to_numpy()
            end_offsets = pc.list_value_length(batch["members"]).to_numpy().cumsum()
            paths = []
            for begin, end, outside_bound in zip(
                [0, *end_offsets], end_offsets, batch["horizon"].to_numpy()
            ):
                order, scores = _greedy_path(
                    unit_vectors[begin:end],
                    start_keys[begin:end].argmin(),
                    outside_bound,
                )
                paths.append(
                    (order + begin, scores, np.arange(len(order), dtype=np.int32) + 1)
                )
            order, scores, positions = map(np.concatenate, zip(*paths))
            yield pa.record_batch(
                {
                    "list": batch["list"].take(
                        np.searchsorted(end_offsets, order, side="right")
                    ),
                    "position": positions,
                    "id": members.field("id").take(order),
                    "step_score": pa.array(scores, mask=positions == 1),
                }
            )

    schema = (
        f"list {dtypes['list']}, position int, id {dtypes['id']}, step_score double"
    )
    return pages.mapInArrow(traverse_batches, schema)


def _greedy_path(
    unit_vectors: np.ndarray, start: int, bound: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the greedy nearest-neighbour order and each step's score. Rows must be sorted by id."""
    order = [start]
    scores = [np.nan]
    remaining = DeletableKDTree(
        unit_vectors, np.delete(np.arange(len(unit_vectors)), start)
    )
    while len(order) < len(unit_vectors):
        best, score = remaining.take_most_similar(unit_vectors[order[-1]])
        if bound > -np.inf and not _beats_outside_bound(
            unit_vectors[start], unit_vectors[order[-1]], score, bound
        ):
            break
        order.append(best)
        scores.append(score)
    return np.array(order), np.array(scores)


def _beats_outside_bound(
    first: np.ndarray, current: np.ndarray, score: float, bound: float
) -> bool:
    """Return whether a step from ``current`` is guaranteed to outrank every item outside the page."""
    if np.array_equal(first, current):
        return True
    min_outside_angle = cosines_to_angles(bound + SCORE_STEP) - cosines_to_angles(
        first @ current
    )
    return bool(cosines_to_angles(score - SCORE_STEP) < min_outside_angle)
