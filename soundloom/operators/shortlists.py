"""Similarity search kernel that runs inside a task, on one tile of queries and items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from soundloom.functions.matrices import row_chunks, to_unit_vectors
from soundloom.functions.vectors import SCORE_DECIMALS, SCORE_STEP

_SCORE_SCALE = 10**SCORE_DECIMALS


def shortlists(
    queries: pa.Table, items: pa.Table, excluded: pa.Table | None = None
) -> Iterator[dict]:
    """Yield each query's top matches among this tile's items in the same ``pool``.

    Keeps the best item per ``family`` that scores at least the query's ``floor``, up to and
    including the item at which the cumulative ``weight`` reaches the query's ``quota``.
    """
    for pool in pc.unique(queries["pool"]):
        pool_queries, pool_items = (
            table.filter(pc.equal(table["pool"], pool)) for table in (queries, items)
        )
        if pool_items.num_rows:
            yield _search_pool(
                pool_queries.combine_chunks(), pool_items.sort_by("family"), excluded
            )


def _search_pool(queries: pa.Table, items: pa.Table, excluded: pa.Table | None) -> dict:
    query_vectors = to_unit_vectors(queries["vector"])
    item_vectors = to_unit_vectors(items["vector"])
    quotas = queries["quota"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    # Any weight above the largest quota fills a list, so clip there to keep the sums from overflowing.
    weights = items["weight"].to_numpy().clip(max=quotas.max())
    n_items = items.num_rows
    id_ranks = pc.rank(items["id"]).to_numpy().astype(np.int64) - 1
    has_families = not items["family"].null_count
    families = pc.rank(items["family"], tiebreaker="dense" if has_families else "first")
    families = families.to_numpy().astype(np.int64) - 1
    excluded_rows, excluded_columns = _link_indices(
        excluded, queries["id"], items["id"]
    )

    # Any ``k`` items from distinct families fill every quota. So with the items split into segments of
    # whole families, the k-th highest segment maximum is a lower bound on a list's last score.
    k = int(np.searchsorted(np.cumsum(np.sort(weights)), quotas.max())) + 1
    family_starts = np.flatnonzero(np.diff(families, prepend=-1))
    segment_starts = family_starts[:: max(1, len(family_starts) // (2 * k))]

    matches = []
    for chunk in row_chunks(queries.num_rows, n_items):
        cosines = query_vectors[chunk] @ item_vectors.T
        excluded_slice = slice(
            *np.searchsorted(excluded_rows, [chunk.start, chunk.stop])
        )
        cosines[
            excluded_rows[excluded_slice] - chunk.start,
            excluded_columns[excluded_slice],
        ] = -np.inf
        lower_bounds = min_scores[chunk]
        if k <= len(segment_starts) and lower_bounds.min() <= -1:
            segment_maxima = np.maximum.reduceat(cosines, segment_starts, axis=1)
            lower_bounds = np.maximum(
                lower_bounds, np.partition(segment_maxima, -k, axis=1)[:, -k]
            )
        rows, columns = np.divmod(
            np.flatnonzero(cosines >= lower_bounds[:, None] - SCORE_STEP), n_items
        )
        scaled_scores = np.rint(cosines[rows, columns] * _SCORE_SCALE).astype(np.int64)

        # Use a single integer key to sort by query, then score descending, then id.
        order = np.argsort(
            (rows * 3 * _SCORE_SCALE - scaled_scores) * n_items + id_ranks[columns]
        )
        if has_families:
            _, first_indices = np.unique(
                (rows * n_items + families[columns])[order], return_index=True
            )
            order = order[np.sort(first_indices)]
        rows, columns, scaled_scores = (
            rows[order] + chunk.start,
            columns[order],
            scaled_scores[order],
        )

        prefix_sums = np.cumsum(weights[columns]) - weights[columns]
        quota_left = quotas[rows] - (
            prefix_sums - prefix_sums[np.searchsorted(rows, rows)]
        )
        matches.append(
            [
                arr[quota_left > 0]
                for arr in (
                    rows,
                    columns,
                    scaled_scores,
                    weights[columns] >= quota_left,
                )
            ]
        )

    rows, columns, scaled_scores, fills_list = map(np.concatenate, zip(*matches))
    return {
        "query": queries["id"].take(rows),
        "pool": queries["pool"].take(rows),
        "quota": quotas[rows],
        "item": items["id"].take(columns),
        "weight": items["weight"].take(columns),
        "family": items["family"].take(columns),
        "score": scaled_scores / _SCORE_SCALE,
        "fills_list": fills_list,
    }


def _link_indices(
    links: pa.Table | None, query_ids: pa.ChunkedArray, item_ids: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score matrix row and column indices of the linked pairs, sorted by row."""
    if links is None:
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    indices = {
        "row": pc.index_in(links["id"], query_ids),
        "column": pc.index_in(links["linked"], item_ids),
    }
    matched = pa.table(indices).drop_null().sort_by("row")
    return matched["row"].to_numpy().astype(int), matched["column"].to_numpy()
