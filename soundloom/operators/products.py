"""Maximum inner product search (MIPS) for latent factor models."""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    percentile_approx,
    sqrt,
    try_divide,
)

from soundloom.functions.matrices import to_matrix
from soundloom.functions.sql_text import double_literal, quoted
from soundloom.functions.vectors import SCORE_STEP, dot, vector_size
from soundloom.limits import MAX_BRUTE_FORCE_COMPARISONS, TILE_ROWS
from soundloom.operators.joins import lookup, split_by_keys
from soundloom.operators.neighbours import most_similar
from soundloom.operators.ranking import top_per_group
from soundloom.operators.sampling import sample_vectors
from soundloom.workspace import materialize

# Each band of items is about this many times as large as the one before it.
_BAND_GROWTH = 16

_AXES_SAMPLE_SIZE = 8192


def top_dot_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    query_id: str,
    item_id: str,
    vector: str = "vector",
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return the exact top ``k`` items per query as ``(query_id, rank, item_id, score)``.

    ``score`` is the dot product divided by the query norm and the largest item norm, then rounded.
    This equals cosine similarity once an extra dimension pads all items to the same norm (Bachrach
    et al., 2014).

    Every query first searches the items with the largest norms. Scaling items along some axes and
    queries by the inverse preserves dot products, so the product of the two rescaled norms
    (``_span``) is an upper bound. The remaining items are searched in bands of descending ``_span``,
    and a query stops at the first band whose upper bound is below its current k-th score.
    """
    size = vector_size(items, vector)
    n_items = items.count()
    n_initial = max(1, TILE_ROWS.of(items) // 2)
    items = items.select(
        quoted(item_id), quoted(vector), dot(vector, vector, size).alias("_square")
    )
    top_by_norm = items.orderBy(desc("_square")).limit(n_initial)
    cutoff, max_sq_norm = top_by_norm.selectExpr(
        "nvl(min(_square), 0)", "nvl(max(_square), 0)"
    ).first()

    def pad_vectors(df: DataFrame, padding: str) -> DataFrame:
        return df.withColumn(
            vector,
            expr(f"array_append(cast({quoted(vector)} AS array<double>), {padding})"),
        )

    def search(
        query_df: DataFrame, item_df: DataFrame, excluded_pairs: DataFrame | None
    ) -> DataFrame:
        return most_similar(
            pad_vectors(query_df, "0D"),
            pad_vectors(
                item_df, f"sqrt(greatest({double_literal(max_sq_norm)} - _square, 0))"
            ),
            k,
            query_id=query_id,
            item_id=item_id,
            vector=vector,
            exclude=_filter_relevant_pairs(excluded_pairs, item_df, item_id),
        )

    if n_items <= n_initial or not max_sq_norm:
        return search(queries, items, exclude)

    top_k = materialize(search(queries, items.where(col("_square") > cutoff), exclude))
    finished_dfs = []
    remaining = items.where(col("_square") <= cutoff)
    axes, axis_scales = _principal_axes(
        sample_vectors(remaining, vector, n_items, _AXES_SAMPLE_SIZE)[0].reshape(
            -1, size
        )
    )
    remaining = materialize(
        remaining.withColumn("_span", _projection_norm(vector, axes / axis_scales))
    )
    score_scale = sqrt(dot(vector, vector, size)) * math.sqrt(max_sq_norm)
    queries = queries.withColumn(
        "_span", try_divide(_projection_norm(vector, axes * axis_scales), score_scale)
    )

    for upper_edge, lower_edge in pairwise(_band_edges(remaining, n_items, n_initial)):
        kth_scores = top_k.where(col("rank") == k).selectExpr(
            quoted(query_id), "score AS _floor"
        )
        is_active = f"(_floor > _span * {double_literal(upper_edge)} + {SCORE_STEP}) IS NOT TRUE"
        queries = materialize(
            queries.join(kth_scores, query_id, "left").where(is_active).drop("_floor")
        )
        if not (n_active := queries.count()):
            break
        unfinished, finished = split_by_keys(top_k, queries, query_id)
        finished_dfs.append(finished)
        exclude = _filter_relevant_pairs(exclude, queries, query_id)
        use_brute_force = n_active * n_items <= MAX_BRUTE_FORCE_COMPARISONS.of(items)
        band = remaining.where(
            (col("_span") <= upper_edge)
            & (col("_span") > (-1 if use_brute_force else lower_edge))
        )
        candidates = unfinished.union(search(queries, band, exclude))
        top_k = materialize(
            top_per_group(
                candidates, [query_id], [desc("score"), quoted(item_id)], k, "rank"
            )
        )
        if use_brute_force:
            break
    return reduce(DataFrame.union, finished_dfs, top_k)


def _filter_relevant_pairs(
    pairs: DataFrame | None, df: DataFrame, key: str
) -> DataFrame | None:
    """Semi-join ``pairs`` with ``df`` on ``key`` to avoid sending irrelevant pairs to tiles."""
    return (
        None
        if pairs is None
        else materialize(lookup(pairs, df.select(quoted(key)), key, "left_semi"))
    )


def _principal_axes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes as columns and a positive scale for each. These affect only performance."""
    eigenvalues, axes = np.linalg.eigh(sample.T @ sample)
    return axes, np.sqrt(np.maximum(eigenvalues / (eigenvalues.max() or 1.0), 1e-6))


def _projection_norm(vector: str, axes: np.ndarray) -> Column:
    """Compute the L2 norm of ``vector @ axes``."""

    @arrow_udf("double")
    def compute_norm(vectors: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(to_matrix(vectors) @ axes, axis=1))

    return compute_norm(quoted(vector))


def _band_edges(items: DataFrame, n_items: int, n_initial: int) -> list[float]:
    """Return descending ``_span`` edges covering all items, with about ``n_initial`` in the first band."""
    n_inner = math.ceil(math.log(n_items / n_initial, _BAND_GROWTH))
    quantiles = [
        max(0.0, 1 - n_initial * _BAND_GROWTH**band / n_items)
        for band in range(n_inner)
    ]
    upper_edge, inner_edges = items.agg(
        F.max("_span"), percentile_approx("_span", quantiles)
    ).first()
    return sorted({upper_edge, *inner_edges, -1.0}, reverse=True)
