"""Test that rank counts are exact and that query replication in the shuffle is bounded."""

import numpy as np
import pyarrow as pa
import pytest

from soundloom import limits
from soundloom.functions.matrices import to_vectors
from soundloom.operators import standings
from soundloom.operators.cells import Cells
from tests.frames import session_with_limits
from tests.support import cosine_similarities


def make_ranking_case(n_queries, n_items, dim):
    """Return queries, items and brute-force rank counts, covering zero vectors, duplicates and near ties."""
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(n_queries, dim))
    item_vectors = rng.normal(size=(n_items, dim))
    query_vectors[0], item_vectors[:5], item_vectors[5:300] = 0, 0, item_vectors[300]
    item_vectors[301:400] = item_vectors[300] + rng.normal(size=(99, dim)) * 1e-6
    query_ids = np.arange(n_queries)
    item_ids = np.arange(n_items)
    target_ids = rng.integers(0, 800, n_queries)
    scores = cosine_similarities(query_vectors, item_vectors)
    target_scores = scores[query_ids, target_ids]
    is_ahead = (scores > target_scores[:, None]) | (
        scores == target_scores[:, None]
    ) & (item_ids < target_ids[:, None])
    queries = pa.table(
        {
            "id": query_ids,
            "vector": to_vectors(query_vectors),
            "target": target_ids,
            "score": target_scores,
        }
    )
    return (
        queries,
        pa.table({"id": item_ids, "vector": to_vectors(item_vectors)}),
        is_ahead.sum(axis=1).tolist(),
    )


def test_query_fan_out_to_regions_is_bounded(spark, monkeypatch):
    queries, items, expected = make_ranking_case(50, 4000, 9)
    real_fit, indexes = Cells.fit, []
    monkeypatch.setattr(
        Cells,
        "fit",
        lambda *args, **kwargs: indexes.append(real_fit(*args, **kwargs))
        or indexes[-1],
    )
    session = session_with_limits(
        spark, {limits.ROWS_PER_CELL: 4, limits.MAX_BRUTE_FORCE_COMPARISONS: 0}
    )
    input_dfs = session.createDataFrame(queries), session.createDataFrame(items).toDF(
        "target", "vector"
    )
    actual_df = standings.count_ranked_ahead(
        *input_dfs, query_id="id", item_id="target"
    )
    assert sorted(actual_df.collect()) == list(enumerate(expected))
    assert indexes[0].items.select("cell").distinct().count() <= 32


@pytest.mark.parametrize("size", [1, 2, 9])
def test_region_counts_are_exact_with_ties(size, monkeypatch):
    monkeypatch.setattr(standings, "_QUERY_ROWS", 128)
    queries, items, expected = make_ranking_case(300, 6000, size)
    assert (
        np.concatenate(
            [batch["n_ahead"] for batch in standings._count_region(queries, items)]
        ).tolist()
        == expected
    )
