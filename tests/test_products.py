"""Tests that top-k dot product search is exact and prunes most candidate items."""

from unittest.mock import Mock

import numpy as np

from soundloom import limits
from soundloom.operators import products
from soundloom.sources.summaries import create_small_df
from tests.frames import session_with_limits, table
from tests.support import unit


def assert_top_dot_products(spark, users, items, exclude_mask):
    session = session_with_limits(
        spark, {limits.TILE_ROWS: 128, limits.MAX_BRUTE_FORCE_COMPARISONS: 0}
    )
    exclude = create_small_df(
        session, {"user": "bigint", "id": "bigint"}, np.argwhere(exclude_mask).tolist()
    )
    queries = table(session, users).toDF("user", "vector")
    result = products.top_dot_products(
        queries,
        table(session, items),
        3,
        query_id="user",
        item_id="id",
        exclude=exclude,
    )
    scores = np.where(
        exclude_mask,
        -2,
        (unit(users) @ items.T / np.linalg.norm(items, axis=1).max()).round(6),
    )
    top_k = np.argsort(-scores, kind="stable")[:, :3]
    expected = [
        (i, rank, j, scores[i, j])
        for i in range(len(users))
        for rank, j in enumerate(top_k[i], 1)
    ]
    assert sorted(result.collect()) == expected


def test_top_dot_products_prunes_high_norm_items_not_aligned_with_queries(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(40, 3)) * [0.001, 1, 1]
    items = (
        unit(rng.normal(size=(1500, 3)))
        * [100, 1, 1]
        / np.arange(1, 1501)[:, None] ** 0.5
    )
    exclude_mask = rng.random((40, 1500)) < 0.1
    monkeypatch.setattr(
        products, "most_similar", search_spy := Mock(wraps=products.most_similar)
    )
    assert_top_dot_products(spark, users, items, exclude_mask)
    assert (
        sum(
            call.args[0].count() * call.args[1].count()
            for call in search_spy.call_args_list
        )
        < exclude_mask.size / 5
    )
    assert (
        sum(call.kwargs["exclude"].count() for call in search_spy.call_args_list)
        < exclude_mask.sum() / 5
    )


def test_top_dot_products_searches_last_band_for_ties_and_incomplete_top_k(spark):
    rng = np.random.default_rng(1)
    users, items = (
        rng.integers(-2, 3, (n_rows, 3)).astype(float) for n_rows in (12, 200)
    )
    exclude_mask = np.zeros((12, 200), dtype=bool)
    users[0], items[:3], exclude_mask[1, 3:] = 0, 0, True
    assert_top_dot_products(spark, users, items, exclude_mask)
