"""Joins, graphs and similarity on hand-made rows, and the shape of their plans."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from soundloom import queries
from soundloom.limits import BROADCAST_BYTES, TILE_ROWS
from soundloom.operators import joins
from soundloom.operators.cells import Cells
from soundloom.operators.components import connected_components
from soundloom.operators.cooccurrence import frequent_neighbours
from soundloom.operators.grouped_kmeans import fit_per_group
from soundloom.operators.joins import lookup
from soundloom.operators.kmeans import assign_clusters, choose_k, fit_kmeans
from soundloom.operators.metrics import classification_report
from soundloom.operators.pairs import cosine_pairs
from soundloom.operators.products import top_dot_products
from soundloom.operators.recommend import build_playlists, similar_items
from soundloom.operators.shrinking_set import DeletableKDTree
from soundloom.operators.silhouette import silhouette
from soundloom.operators.tiles import with_single_cell
from soundloom.sources.summaries import create_small_df
from soundloom.workspace import scratch, store
from tests.support import cosine_similarities, unit


def table(spark, points, first_id=0):
    rows = enumerate(np.asarray(points, dtype=float).tolist(), first_id)
    return create_small_df(spark, {"id": "bigint", "vector": "array<double>"}, rows)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_spreads_a_hot_key_over_tasks(tight):
    facts = tight.range(3000).selectExpr(
        "id AS fact", "if(id < 10, NULL, if(id < 2000, 0, id)) AS key"
    )
    dimension = tight.range(2500).selectExpr("int(id) AS key", "id * 2 AS twice")
    joined = lookup(facts, dimension, "key", "left")
    summary = joined.selectExpr("count(*)", "count(twice)", "every(twice = key * 2)")
    assert summary.first() == (3000, 2490, True)
    assert "hashpartitioning(key" in plan(joined) and "_salt" in plan(joined)


def test_lookup_sends_a_few_facts_to_a_large_dimension(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 1000)
    joined = lookup(
        session.range(5),
        session.range(3, 100_000).selectExpr("id", "-id AS negated"),
        "id",
    )
    assert sorted(joined.collect()) == [(3, -3), (4, -4)]
    assert "hashpartitioning" not in plan(joined)


def test_components_of_a_long_shuffled_chain(session):
    nodes = np.random.default_rng(0).permutation(130).tolist()
    edges = [*zip(nodes, nodes[1:]), (500, 501), (501, 500), (700, 700)]
    found = connected_components(
        create_small_df(session, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert sorted(found.collect()) == [
        *[(node, 0) for node in range(1, 130)],
        (501, 500),
    ]


def test_ties_and_zero_vectors_in_recommendations(spark):
    items = table(spark, [[1, 0], [2, 0], [1, 1], [0, 1], [-1, 0], [0, 0]], first_id=1)
    seeds = spark.sql(
        "SELECT 'p' AS playlist_id, explode(array(1, 1, 4, 77, NULL)) AS id"
    )
    similar = sorted(similar_items(items, seeds.where("id = 1"), "id").collect())
    assert [row[1:] for row in similar] == [
        (1, 2, 1),
        (2, 3, 0.707107),
        (3, 4, 0),
        (4, 6, 0),
        (5, 5, -1),
    ]
    continued = sorted(build_playlists(items, seeds, "id").collect())
    assert [row[2:] for row in continued] == [
        (3, 1),
        (2, 0.707107),
        (6, 0),
        (5, -0.707107),
    ]


@pytest.mark.parametrize("bad", [None, [1.0], [1.0, None], [1.0, float("nan")]])
@pytest.mark.parametrize("block_cols", [[], ["album"]])
def test_a_bad_vector_is_an_error(spark, bad, block_cols):
    df = create_small_df(
        spark, {"id": "int", "vector": "array<double>"}, [(1, [1.0, 2.0]), (2, bad)]
    )
    with pytest.raises(Exception, match="Vectors must"):
        cosine_pairs(
            df.selectExpr("*", "id div 9 AS album"), id_col="id", block_cols=block_cols
        ).collect()


def test_a_threshold_join_of_two_inputs_is_exact(session):
    left, right = np.random.default_rng(1).normal(size=(2, 150, 4))
    left[0] = right[0] = 0
    found = cosine_pairs(
        table(session, left), table(session, right), id_col="id", min_score=0.8
    )
    matrix = cosine_similarities(left, right)
    assert sorted(found.collect()) == [
        (i, j, matrix[i, j]) for i, j in np.argwhere(matrix >= 0.8)
    ]


def test_highest_products_are_exact_for_items_of_any_length(tight):
    random = np.random.default_rng(2)
    users = random.normal(size=(30, 3))
    items = random.normal(size=(80, 3)) * random.random((80, 1))
    found = top_dot_products(
        table(tight, users).toDF("user", "vector"),
        table(tight, items),
        3,
        query_id="user",
        item_id="id",
    )
    assert [row.id for row in sorted(found.collect())] == np.argsort(-users @ items.T)[
        :, :3
    ].ravel().tolist()


def test_choose_k_on_two_blobs(spark):
    candidates = choose_k(
        table(spark, [[0, 0], [0, 2], [10, 0], [10, 2]]), "vector", [2, 3, 6]
    )
    assert [(found.k, found.is_best) for found in candidates] == [(2, True), (3, False)]
    assert candidates[0].fit.centres.tolist() == [[0, 1], [10, 1]]
    assert (candidates[0].fit.costs.sum(), candidates[0].silhouette) == pytest.approx(
        (4, 98 / 102)
    )


def test_kmeans_does_not_depend_on_partitioning_and_scores_as_in_mllib(spark):
    df = table(spark, np.random.default_rng(3).normal(size=(600, 3)))
    centres = fit_kmeans(df.coalesce(1), "vector", 4).centres
    assert np.allclose(centres, fit_kmeans(df.repartition(3), "vector", 4).centres)
    labelled = assign_clusters(df.coalesce(1), "vector", centres)
    for distance in ("squaredEuclidean", "cosine"):
        evaluator = ClusteringEvaluator(
            predictionCol="cluster", distanceMeasure=distance
        )
        expected = evaluator.evaluate(
            labelled.withColumn("features", array_to_vector(col("vector")))
        )
        assert silhouette(labelled, "vector", "cluster", distance).first()[
            0
        ] == pytest.approx(expected)


def test_kmeans_finds_rare_vectors_among_copies(tight):
    df = tight.range(20_000, numPartitions=2).selectExpr(
        "id", "'g' AS g", "array(double(least(id, 2))) AS v"
    )
    assert sorted(fit_kmeans(df, "v", 5).centres.tolist()) == [[0], [1], [2]]
    assert sorted(fit_per_group(df, "v", "g", 3).first().centres) == [[0], [1], [2]]


def test_a_search_for_a_few_seeds_shuffles_only_its_short_lists(spark, sample_dir):
    text = plan(queries.similar_tracks_by_timbre(spark, sample_dir))
    assert "Exchange" not in text[text.index("MapInArrow") :]
    assert "WindowGroupLimit" in text


def test_filters_and_columns_reach_the_scan(spark, sample_dir):
    text = plan(queries.workout_tracks(spark, sample_dir))
    assert "GreaterThanOrEqual(energy" in text
    assert "artists" not in text and "Exchange" not in text


def test_keys_beyond_the_list_of_hot_ones_are_salted_too(tight, monkeypatch):
    monkeypatch.setattr(joins, "_LISTED_KEYS", 2)
    facts = tight.range(4000).selectExpr("id AS fact", "id % 5 AS key")
    joined = lookup(facts, tight.range(5).toDF("key"), "key")
    assert sorted(row.fact for row in joined.collect()) == list(range(4000))
    assert re.search(r"coalesce\(_salts#\d+L, 8\)", plan(joined))


def test_the_index_gains_levels_and_keeps_its_cells_small(tight):
    points = np.random.default_rng(4).normal(size=(1200, 3))
    cells = Cells.fit(with_single_cell(table(tight, points)), len(points))
    sizes = [row["count"] for row in cells.items.groupBy("cell").count().collect()]
    assert len(cells.levels) == 2 and sum(sizes) == len(points) and max(sizes) <= 40


def test_an_approximate_search_uses_the_index_however_small_its_input(
    spark, monkeypatch
):
    monkeypatch.setattr(Cells, "fit", Mock(side_effect=LookupError))
    items = table(spark, np.eye(3))
    with pytest.raises(LookupError):
        similar_items(items, None, "id", exact=False)
    with pytest.raises(LookupError):
        cosine_pairs(items, items, id_col="id", min_score=0.9, exact=False)


def test_cooccurrence_in_more_giant_baskets_than_a_word_has_bits(tight):
    random = np.random.default_rng(5)
    holds = random.random((100, 36)) < np.where(np.arange(100) < 80, 0.9, 0.1)[:, None]
    assert (holds.sum(axis=1) > TILE_ROWS.of(tight.range(0))).sum() > 64
    entries = create_small_df(
        tight, {"basket": "bigint", "item": "bigint"}, np.argwhere(holds).tolist()
    )
    shared = holds.T.astype(int) @ holds
    similarity = (
        shared / np.sqrt(np.outer(shared.diagonal(), shared.diagonal()))
    ).round(6) - 2 * np.eye(36)
    best = np.argsort(-similarity, kind="stable")[:, :3]
    expected = [
        (i, rank, j, shared[i, j])
        for i in range(36)
        for rank, j in enumerate(best[i], 1)
    ]
    assert (
        sorted(
            row[:4]
            for row in frequent_neighbours(entries, "basket", "item", 3).collect()
        )
        == expected
    )


def test_the_roc_area_tells_apart_the_closest_probabilities(spark):
    rows = [
        (False, 0.5),
        (True, 0.5 + 1e-12),
        (False, 0.5 + 1e-12),
        (True, 0.5 + 2e-12),
        (None, 0.9),
    ]
    report = classification_report(
        create_small_df(spark, {"y": "boolean", "p": "double"}, rows), "y", "p"
    )
    assert report.first() == (4, 3.5 / 4, pytest.approx(np.log(2)))


@pytest.mark.parametrize("n_rows", [1, 100, 1500])
def test_a_shrinking_set_gives_the_steps_of_brute_force(n_rows):
    units = unit(np.random.default_rng(6).integers(-2, 3, (n_rows, 4)).astype(float))
    remaining = DeletableKDTree(units, np.arange(n_rows))
    is_left = np.ones(n_rows, bool)
    query = units[0]
    for _ in range(n_rows):
        offers = np.where(is_left, (units @ query).round(6), -np.inf)
        assert remaining.take_most_similar(query) == (offers.argmax(), offers.max())
        is_left[offers.argmax()], query = False, units[offers.argmax()]


def test_scratch_tables_go_with_their_block_and_stored_ones_stay(spark):
    with scratch(spark) as keep:
        passing = keep(spark.range(3))
        lasting = store(passing)
    assert lasting.count() == 3
    assert not any(Path(urlparse(file).path).exists() for file in passing.inputFiles())
