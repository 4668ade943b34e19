"""Distributed generalised suffix array construction and repeated substring detection.

The input has one ``(pos, symbol, start, stop)`` row per element, where ``pos`` is unique and each
sequence occupies the range ``[start, stop)``. Suffixes do not cross sequence boundaries.
Symbols are rank-encoded: each value is the number of elements with a smaller symbol.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from soundloom.llm.documents import hint_hash_join
from soundloom.llm.prefix_sums import BAND_SIZE, exclusive_scan
from soundloom.workspace import Materializer

# Number of suffix array blocks whose open intervals are merged into one block in the next pass.
_FAN_IN = 256

_ELEMENT_COLUMNS = ("pos", "symbol", "start", "stop")


def prefix_ranks(
    elements: DataFrame, materialize: Materializer, band: int = BAND_SIZE
) -> list[DataFrame]:
    """Rank suffixes by prefix doubling: DataFrame ``i`` ranks them by their first ``2**i`` symbols.

    A rank is the number of smaller suffixes, so a group of ties can be split without renumbering
    other groups (Larsson and Sadakane, "Faster Suffix Sorting", 2007). Fully ranked sequences are
    dropped from later levels, and iteration stops when no group is split. The first DataFrame
    preserves any extra columns of ``elements``.
    """
    sequence_window = Window.partitionBy("start").orderBy("pos")
    ranked = elements.selectExpr("*", "symbol AS rank", "true AS moved")
    levels = []
    while True:
        step = 2 ** len(levels)
        levels.append(
            materialize(
                ranked.withColumn("next", lead("rank", step, -1).over(sequence_window))
            )
        )
        is_active = f"stop - start >= {step}"
        n_active, should_continue = (
            levels[-1]
            .selectExpr(f"count_if({is_active})", "any(moved) AND any(next >= 0)")
            .first()
        )
        if not should_continue:
            return levels
        active = levels[-1].where(is_active)
        ranked = active.join(
            hint_hash_join(_moves(active, n_active, band)), ["rank", "next"], "left"
        ).selectExpr(
            *_ELEMENT_COLUMNS,
            "rank + nvl(smaller, 0) AS rank",
            "isnotnull(smaller) AS moved",
        )


def _moves(suffixes: DataFrame, n_suffixes: int, band: int) -> DataFrame:
    """Return ``(rank, next, smaller)`` for each subgroup whose rank offset, ``smaller``, is positive."""
    subgroups = suffixes.groupBy("rank", "next").count()
    if n_suffixes > band:
        subgroups = exclusive_scan(
            subgroups, ["rank"], "next", band, smaller=("sum", "count")
        )
    else:
        # In later iterations, few enough suffixes remain that any group fits in a single task.
        preceding_window = (
            Window.partitionBy("rank")
            .orderBy("next")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        subgroups = subgroups.withColumn(
            "smaller", F.sum("count").over(preceding_window)
        )
    return subgroups.where("smaller > 0").drop("count")


def compute_final_ranks(levels: list[DataFrame]) -> DataFrame:
    """Return each suffix with its suffix array rank. Identical suffixes share their lowest index."""
    finished = [
        level.where(f"stop - start < {2**i}") for i, level in enumerate(levels[:-1])
    ]
    return reduce(
        DataFrame.union,
        (level.select(*_ELEMENT_COLUMNS, "rank") for level in [*finished, levels[-1]]),
    )


def previous_factors(
    levels: list[DataFrame], materialize: Materializer, block: int = BAND_SIZE
) -> DataFrame:
    """Return ``(pos, length)`` for the longest substring at ``pos`` that also starts at an earlier position.

    ``levels`` is the output of ``prefix_ranks``. Positions with no earlier match are omitted.
    Each task processes at most ``block`` suffix array entries, even if many suffixes share a prefix.
    """
    suffixes = compute_final_ranks(levels)
    distinct_suffixes = materialize(
        suffixes.groupBy("rank", "symbol").agg(
            F.min("pos").alias("first"), count("*").alias("copies")
        )
    )
    matches = _with_longest_previous_match(
        _compute_neighbour_lcp(distinct_suffixes, levels), materialize, block
    )
    duplicates = (
        suffixes.join(
            hint_hash_join(
                distinct_suffixes.where("copies > 1").select("rank", "first")
            ),
            "rank",
        )
        .where("pos > first")
        .selectExpr("pos", "stop - pos AS length")
    )
    return duplicates.union(matches.where("shared > 0").select("first", "shared"))


def _compute_neighbour_lcp(
    distinct_suffixes: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Return ``(rank, first, left, right)``: longest common prefix (LCP) lengths with adjacent suffixes.

    Uses binary lifting, comparing prefix ranks from the longest prefix length to the shortest.
    """
    predecessors = distinct_suffixes.selectExpr(
        "rank + copies AS rank", "symbol", "rank AS lower_rank", "first AS lower"
    )
    pairs = distinct_suffixes.join(
        hint_hash_join(predecessors), ["rank", "symbol"]
    ).selectExpr("rank", "first", "lower_rank", "lower", "0L AS common")
    for i, level in reversed(list(enumerate(levels[:-1]))):
        ranks = level.where(f"stop - pos >= {2**i}")
        for side in ("first", "lower"):
            rank_lookup = hint_hash_join(
                ranks.selectExpr("pos", f"rank AS after_{side}")
            )
            pairs = pairs.withColumn("pos", col(side) + col("common")).join(
                rank_lookup, "pos", "left"
            )
        extended_lcp = expr(f"common + if(after_first = after_lower, {2**i}, 0)")
        pairs = pairs.withColumn("common", extended_lcp).drop(
            "after_first", "after_lower"
        )
    return (
        pairs.selectExpr(
            "stack(2, rank, first, common, 0L, lower_rank, lower, 0L, common)"
        )
        .toDF("rank", "first", "left", "right")
        .groupBy("rank", "first")
        .agg(F.max("left").alias("left"), F.max("right").alias("right"))
    )


def _with_longest_previous_match(
    neighbour_lcp: DataFrame, materialize: Materializer, block_size: int
) -> DataFrame:
    """Add ``shared``, the maximum LCP length between each suffix and any suffix that starts earlier."""
    entries = neighbour_lcp.selectExpr("*", "0L AS shared", "true AS open")
    resolved = []
    while True:
        blocks = entries.withColumn("block", expr(f"rank div {block_size}"))
        entries = materialize(
            blocks.groupBy("block").applyInArrow(_merge_lcp_intervals, entries.schema)
        )
        resolved.append(entries.where("NOT open"))
        entries = entries.where("open")
        block_size = block_size * _FAN_IN
        if entries.isEmpty():
            return reduce(DataFrame.union, resolved)


def _merge_lcp_intervals(block: pa.Table) -> pa.Table:
    """Merge a block's LCP intervals bottom-up.

    When two intervals merge, their earliest suffixes are compared, and the later one gets a match
    whose length is the merge depth. A suffix stays ``open`` if it is the earliest in an interval that
    crosses the block boundary; only these suffixes can affect other blocks.
    """
    block = block.sort_by("rank")
    positions = block["first"].to_pylist()
    match_lengths = block["shared"].to_pylist()
    left = block["left"].to_numpy().copy()
    right = block["right"].to_numpy().copy()
    lcp = np.concatenate([left[:1], np.minimum(right[:-1], left[1:]), right[-1:]])

    stack: list[tuple[int, int]] = []
    for earliest, depth in enumerate([*lcp[1:-1].tolist(), 0]):
        while stack and stack[-1][0] >= depth:
            merge_depth, other = stack.pop()
            earliest, later = (
                (other, earliest)
                if positions[other] < positions[earliest]
                else (earliest, other)
            )
            match_lengths[later] = max(match_lengths[later], merge_depth)
        stack.append((depth, earliest))

    boundary_lcp = np.maximum(
        np.minimum.accumulate(lcp[:-1]), np.minimum.accumulate(lcp[:0:-1])[::-1]
    )
    is_open = boundary_lcp > match_lengths
    open_lcp = np.minimum.reduceat(
        lcp, np.concatenate([[0], np.flatnonzero(is_open) + 1])
    )
    left[is_open], right[is_open] = open_lcp[:-1], open_lcp[1:]
    return pa.table(
        {
            "rank": block["rank"],
            "first": positions,
            "left": left,
            "right": right,
            "shared": match_lengths,
            "open": is_open,
        }
    )
