"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Items are
hash-partitioned into blocks, each with one sorted list per dimension. A query scans each list in
descending order for a positive weight or ascending order for a negative one, scoring every item it
visits. The values at the current depth give an upper bound on the score of any unseen item, so the
query stops once that threshold falls below its k-th score. Low-dimensional, sparse or correlated
data terminates early; with dense, independent dimensions the search approaches a full scan.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
    xxhash64,
)

from soundloom.functions.sql_text import quoted
from soundloom.operators.ranking import top_per_group
from soundloom.workspace import store

# Number of queries searched together in a block. Bounds the size of the score matrix.
_QUERY_BATCH_SIZE = 128

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` element-wise, or null if the vector is null or has a null or non-finite element."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own: bool = True,
    block_rows: int = 16384,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each query's top ``k`` items by inner product.

    Vectors hold integers. Scores are exact within the bigint range and saturate at its limits.
    Ties are broken by ascending id, and fewer than ``k`` rows are returned if there are too few items.
    With ``exclude_own``, items with the same id as the query are excluded.

    Rows with a null id, vector or element are dropped, and shorter vectors are zero-padded. Inputs are
    not deduplicated: every item row is a candidate and every query row gets its own results. Other
    columns are ignored. Each task holds about ``block_rows`` queries and ``block_rows`` items.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, items = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, items)
    )
    n_query_blocks, n_item_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, items)
    )

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        return (
            df.withColumn(block_col, pmod(xxhash64("serial"), n_blocks))
            .withColumn(replica_col, expr(f"explode(sequence(0L, {n_replicas - 1}))"))
            .groupBy("row", "column")
        )

    def search(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, item_block, k, exclude_own)

    query_id_type, item_id_type = (dict(df.dtypes)["id"] for df in (queries, items))
    candidates = (
        group_by_tile(queries, "row", n_query_blocks, "column", n_item_blocks)
        .cogroup(group_by_tile(items, "column", n_item_blocks, "row", n_query_blocks))
        .applyInArrow(
            search,
            f"serial bigint, query_id {query_id_type}, id {item_id_type}, score bigint",
        )
    )
    top_k = top_per_group(candidates, ["serial"], [desc("score"), "id"], k, "rank")
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


class SortedLists:
    """A block of item vectors with a sorted index for each dimension."""

    def __init__(self, items: np.ndarray):
        self.items = items
        self.lists = np.argsort(items, axis=0)

    def search(
        self, queries: np.ndarray, k: int, excluded_ranges: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the top-k ``(query, item, score)`` rows and the number of items scanned.

        Ties go to the lower item index. ``excluded_ranges`` gives each query a range of item indices to skip.
        The scan depth doubles each iteration, and every item read is scored against all active queries.
        """
        n_items = len(self.items)
        dimensions = np.arange(self.items.shape[1])
        top_k = np.empty((0, 3), np.int64)
        seen = np.zeros(n_items, bool)
        # The k-th best score of each query, set once it has k results.
        kth_scores = np.full(len(queries), _LOWEST)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            prev_depth = depth
            depth = min(max(1, 2 * depth), n_items)
            weights = queries[active]
            scan_mask = np.zeros(n_items, bool)
            # Always scan the first list so that all-zero queries also get candidates.
            scan_mask[
                self.lists[::-1][
                    prev_depth:depth, (weights > 0).any(axis=0) | (dimensions == 0)
                ]
            ] = True
            scan_mask[self.lists[prev_depth:depth, (weights < 0).any(axis=0)]] = True
            new_items = np.flatnonzero(scan_mask & ~seen)
            seen |= scan_mask

            scores = _exact_inner_products(weights, self.items[new_items])
            rows, columns = np.nonzero(scores >= kth_scores[active, None])
            candidates = np.stack(
                [active[rows], new_items[columns], scores[rows, columns]], axis=1
            )
            low, high = excluded_ranges[candidates[:, 0]].T
            top_k = np.concatenate(
                [
                    top_k,
                    candidates[(candidates[:, 1] < low) | (candidates[:, 1] >= high)],
                ]
            )
            top_k = top_k[np.lexsort((top_k[:, 1], ~top_k[:, 2], top_k[:, 0]))]
            ranks = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0])
            kth_scores[top_k[ranks == k - 1, 0]] = top_k[ranks == k - 1, 2]
            top_k = top_k[ranks < k]

            frontier = self.items[self.lists[[-depth, depth - 1]], dimensions].reshape(
                1, -1
            )
            thresholds = _exact_inner_products(
                np.hstack([weights.clip(min=0), weights.clip(max=0)]), frontier
            )
            # Use >= because an unseen item that equals the k-th score could still win the tie-break.
            active = active[thresholds[:, 0] >= kth_scores[active]]
        return top_k, int(seen.sum())


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.selectExpr(
        f"{quoted(id_col)} AS id",
        f"CAST({quoted(vector_col)} AS array<bigint>) AS vector",
    )
    valid_vectors = vectors.where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return store(valid_vectors.withColumn("serial", monotonically_increasing_id()))


def _search_tile(
    queries: pa.Table, items: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    items = items.sort_by("id")
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (queries, items)
        ),
    )
    index = SortedLists(_to_padded_matrix(items["vector"], n_dims))
    weights = _to_padded_matrix(queries["vector"], n_dims)
    item_ids = items["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    sides = ("left", "right" if exclude_own else "left")
    excluded_ranges = np.stack(
        [np.searchsorted(item_ids, query_ids, side) for side in sides], axis=1
    )

    results = [np.empty((0, 3), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        results.append(
            index.search(weights[batch], k, excluded_ranges[batch])[0] + [start, 0, 0]
        )
    query_indices, item_indices, scores = np.concatenate(results).T
    return pa.table(
        {
            "serial": queries["serial"].take(query_indices),
            "query_id": queries["id"].take(query_indices),
            "id": items["id"].take(item_indices),
            "score": scores,
        }
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products in float64, falling back to Python integers for large-norm vectors."""
    doubles = left.astype(float), right.astype(float)
    large_left, large_right = (
        np.flatnonzero(np.square(matrix).sum(axis=1) >= 2.0**52) for matrix in doubles
    )
    doubles[0][large_left], doubles[1][large_right] = 0, 0
    products = (doubles[0] @ doubles[1].T).astype(np.int64)
    if len(large_left):
        products[large_left] = (left[large_left].astype(object) @ right.T).clip(
            _LOWEST, _HIGHEST
        )
    if len(large_right):
        products[:, large_right] = (left @ right[large_right].T.astype(object)).clip(
            _LOWEST, _HIGHEST
        )
    return products
