import math

import numpy as np
import pytest

from soundloom.llm.top_k import SortedLists, quantize, top_inner_products
from tests.llm.corpora import sort_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").coalesce(2)
    return df.selectExpr("*", "0 AS serial", "0 AS score", "0 AS id")


def brute_force_top_k(queries, items, k):
    queries, items = (
        [(i, v) for i, v in rows if None not in (i, v) and None not in v]
        for rows in (queries, items)
    )
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in items
            if i != query_id
        ]
        top_k = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), i) for score, i in scores
        )[:k]
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_ties_and_edge_case_vectors_match_brute_force(spark, block_rows):
    items = list(
        enumerate(np.random.default_rng(0).integers(-3, 4, (200, 3)).tolist(), -20)
    )
    edge_cases = [
        None,
        [1, None, 1],
        [],
        [0, 0, 0],
        [2],
        [1, 1, 1, 9],
        [2**40 + 1, -(2**40), 3],
        [2**62, 2**62, 0],
    ]
    items += [
        *enumerate(edge_cases, 500),
        (None, [9, 9, 9]),
        items[0],
        *((i, [3, 3, 3]) for i in range(600, 700)),
    ]
    queries = items[::7] + items[200:210]
    result_df = top_inner_products(
        vectors(spark, queries), vectors(spark, items), 5, block_rows=block_rows
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(queries, items, 5)
    )


def test_threshold_search_terminates_early():
    items = np.random.default_rng(1).integers(-1000, 1000, (20_000, 2))
    queries = np.array([[3, -2], [0, 1]])
    actual, n_read = SortedLists(items).search(queries, 5, np.zeros((2, 2), int))
    assert (
        actual[:, 1].reshape(2, 5).tolist()
        == np.argsort(-queries @ items.T, kind="stable")[:, :5].tolist()
    )
    assert n_read < len(items) / 5


def test_handles_fewer_than_k_items_and_empty_input(spark):
    df = vectors(spark, [(1, [1]), (2, [-4])])
    empty_df = vectors(spark, [])
    assert sorted(top_inner_products(df, df, 5).collect()) == [
        (1, 1, 2, -4),
        (2, 1, 1, -4),
    ]
    assert top_inner_products(df, df, 5, exclude_own=False).count() == 4
    assert (
        top_inner_products(df, empty_df, 5).collect()
        == top_inner_products(empty_df, df, 5).collect()
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    df = spark.createDataFrame(rows, "v array<float>").coalesce(1)
    assert [row[0] for row in df.select(quantize("v", 256)).collect()] == [
        [128, -1],
        [],
        *[None] * 4,
    ]
