"""Tests for queries with no SQL equivalent, validated by brute force or on held-out data."""

from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from soundloom import limits, queries
from soundloom.plans.profiling_sql import FEATURE_VALUES_CTE
from soundloom.plans.skip_model import SkipModel
from soundloom.plans.sound import Z_COLUMNS, build_track_vectors, filter_usable
from soundloom.plans.sound_sql import GENRE, IS_USABLE, MOODS_CTE, clean
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output
from soundloom.sources.tables import read_table
from tests import support
from tests.support import (
    run_duckdb_query,
    cosine_similarities,
    squared_distances,
    load_timbre_vectors,
    unit,
    load_z_score_vectors,
)

on_sample_and_edge_cases = pytest.mark.parametrize("tables", ["sample", "awkward"])
on_all_datasets = pytest.mark.parametrize(
    "tables", ["sample", "small cells", "awkward"]
)
on_sample_dataset = pytest.mark.parametrize("tables", ["sample"])


@pytest.fixture(scope="module")
def runs(request, spark, tight, sample_dir, awkward_dir, tmp_path_factory):
    """Run the query for each selected test up front. Tests must be named ``test_<query>``."""
    small_cells_session = spark.newSession()
    small_cells_session.conf.set(limits.ROWS_PER_CELL.key, 40)
    setups = {
        "sample": (spark, sample_dir),
        "small cells": (small_cells_session, sample_dir),
        "awkward": (tight, awkward_dir),
    }

    def run_query(query, session, data_dir, out_dir):
        writes_output = "out_dir" in query.__annotations__
        result = (
            query(session, data_dir, out_dir)
            if writes_output
            else query(session, data_dir)
        )
        return result.toArrow().to_pandas(), data_dir, Output(spark, out_dir)

    jobs = {
        item.name: partial(
            run_query,
            getattr(queries, item.originalname.removeprefix("test_")),
            *setups[item.callspec.params["tables"]],
            str(tmp_path_factory.mktemp("out")),
        )
        for item in request.session.items
        if item.module is request.module
    }
    return support.run_concurrently(jobs)


@pytest.fixture
def run(request, runs, tables):
    return runs[request.node.name].result()


def assert_good_clustering(points, labels, distances, k):
    assert len(set(labels)) == k
    assert distances.sum() == pytest.approx(
        support.within_cluster_sum_of_squares(points, labels), rel=0.02
    )
    assert distances.sum() <= 1.2 * support.best_kmeans_cost(points, k)


def check_ranking_and_get_recall(ranking, exact_scores, ids, k):
    """Validate a top-k ranking's order and scores, and return the fraction scoring at least the exact k-th score."""
    assert len(set(ranking.track_id)) == k
    assert ranking.score.to_numpy() == pytest.approx(
        exact_scores[np.searchsorted(ids, ranking.track_id)]
    )
    assert ranking.equals(
        ranking.sort_values(["score", "track_id"], ascending=[False, True])
    )
    return (ranking.score >= np.sort(exact_scores)[-k]).mean()


def roc_area(labels, predictions):
    ranks = pd.Series(predictions).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


@on_sample_and_edge_cases
def test_feature_quantiles_approx(run):
    result, data_dir, _ = run
    sql = (
        f"SELECT {GENRE} AS genre, feature, list(value ORDER BY value) AS xs FROM cells"
    )
    exact = run_duckdb_query(
        data_dir, f"WITH {FEATURE_VALUES_CTE} {sql} WHERE isfinite(value) GROUP BY 1, 2"
    ).to_pandas()
    assert len(result) == len(exact)
    for row in exact.merge(result, how="left").itertuples():
        assert row.n_values == len(row.xs)
        for percentile in (5, 25, 50, 75, 95):
            ranks = np.flatnonzero(row.xs == getattr(row, f"p{percentile:02}")) + 1
            assert (
                np.abs(ranks - percentile / 100 * row.n_values).min()
                <= 0.01 * row.n_values + 1
            )


@on_sample_and_edge_cases
def test_mood_audience_approx(run):
    result, data_dir, _ = run
    sql = "SELECT mood_id, date_trunc('week', played_at)::DATE AS week, listener_id FROM plays JOIN tagged"
    plays = (
        run_duckdb_query(data_dir, f"WITH {MOODS_CTE} {sql} USING (track_id)")
        .to_pandas()
        .dropna()
    )
    assert len(result) == plays.groupby(["mood_id", "week"]).ngroups
    for row in result.itertuples():
        plays_to_date = plays[
            (plays.mood_id == row.mood_id) & (plays.week <= row.week_start)
        ]
        exact = (
            plays_to_date[plays_to_date.week == row.week_start].listener_id.nunique(),
            plays_to_date.listener_id.nunique(),
        )
        assert (row.n_listeners, row.n_listeners_to_date) == pytest.approx(
            exact, rel=0.03
        )


@on_sample_and_edge_cases
def test_clusters_from_moods(run):
    result, data_dir, _ = run
    _, points = load_z_score_vectors(data_dir)
    initial_centres = run_duckdb_query(
        data_dir, f"WITH {MOODS_CTE} SELECT centre FROM centres ORDER BY mood_id"
    )["centre"]
    centres, iterations = support.run_lloyd_kmeans(
        points, np.array(initial_centres.to_pylist())
    )
    distances = squared_distances(centres, points)
    result = result.sort_values("mood_id")
    assert np.allclose(result[list(Z_COLUMNS)], centres)
    assert set(result.n_rounds) == {iterations}
    assert np.array_equal(
        result.n_tracks, np.bincount(distances.argmin(axis=0), minlength=len(centres))
    )
    assert np.allclose(
        result.cost,
        np.bincount(distances.argmin(axis=0), distances.min(axis=0), len(centres)),
    )


@on_all_datasets
def test_track_neighbours_approx(run):
    ids, points = load_z_score_vectors(run[1])
    similarities = cosine_similarities(points, points) - 9 * np.eye(len(ids))
    rankings = (
        run[0]
        .sort_values("rank")
        .rename(columns={"track_id": "seed", "neighbour_id": "track_id"})
    )
    groups = zip(rankings.groupby("seed"), similarities, strict=True)
    assert (
        np.mean(
            [
                check_ranking_and_get_recall(rows, exact_scores, ids, 10)
                for (_, rows), exact_scores in groups
            ]
        )
        > 0.95
    )


@on_all_datasets
def test_playlist_continuation_approx(run):
    ids, points = load_timbre_vectors(run[1])
    ids = ids[points.any(axis=1)]
    unit_vectors = unit(points[points.any(axis=1)])
    entries = run_duckdb_query(
        run[1], "SELECT DISTINCT playlist_id, track_id FROM playlist_tracks"
    ).to_pandas()
    recalls = []
    for playlist_id, rows in entries[entries.track_id.isin(ids)].groupby("playlist_id"):
        is_seed = np.isin(ids, rows.track_id)
        exact_scores = (
            cosine_similarities(unit_vectors[is_seed].mean(axis=0), unit_vectors)
            - 9 * is_seed
        )
        ranking = run[0][run[0].playlist_id == playlist_id].sort_values("position")
        recalls.append(check_ranking_and_get_recall(ranking, exact_scores, ids, 20))
    assert len(run[0]) == 20 * len(recalls) and np.mean(recalls) > 0.95


@on_all_datasets
def test_new_track_duplicates_approx(run):
    ids, points = load_timbre_vectors(run[1])
    in_catalog = np.isin(
        ids, run_duckdb_query(run[1], "SELECT track_id FROM tracks")["track_id"]
    )
    similarities = cosine_similarities(points[~in_catalog], points[in_catalog])
    exact = {
        (ids[~in_catalog][i], ids[in_catalog][j], similarities[i, j])
        for i, j in np.argwhere(similarities >= 0.9)
    }
    actual = set(run[0].itertuples(index=False, name=None))
    assert actual <= exact and len(run[0]) == len(actual) >= 0.97 * len(exact) > 0
    assert all(score < 0.99 for *_, score in exact - actual)


@on_sample_dataset
def test_genre_prediction(run, spark):
    result, data_dir, output = run
    sql = f"SELECT * REPLACE ({clean('genre')} AS genre) FROM tracks WHERE {IS_USABLE}"
    tracks = run_duckdb_query(data_dir, sql).to_pandas().set_index("track_id")
    training = tracks[tracks.genre.notna() & (tracks.index % 5 != 0)]
    assert sorted(result.track_id) == sorted(tracks.index.difference(training.index))
    z = (tracks[list(FEATURES)] - training[list(FEATURES)].mean()) / training[
        list(FEATURES)
    ].std()
    centroids = z.groupby(training.genre).mean()
    test = result[result.role == "test"]
    baseline_genres = centroids.index[
        squared_distances(centroids.to_numpy(), z.loc[test.track_id].to_numpy()).argmin(
            axis=0
        )
    ]
    accuracy = (test.predicted_genre == test.genre).mean()
    assert (
        accuracy > (baseline_genres == test.genre).mean()
        and result.confidence.between(0, 1).all()
    )
    assert output.latest().read("report").first().accuracy == pytest.approx(accuracy)
    model = PipelineModel.load(output.latest().path("model"))
    rescored = model.transform(filter_usable(read_table(spark, data_dir, "tracks")))
    rescored_rows = rescored.select("track_id", "predicted_genre").collect()
    assert set(zip(result.track_id, result.predicted_genre)) <= set(rescored_rows)


@on_sample_dataset
def test_skip_prediction(run, spark):
    result, data_dir, output = run
    sql = f"SELECT DISTINCT plays.* FROM plays JOIN tracks USING (track_id) WHERE {IS_USABLE}"
    plays = (
        run_duckdb_query(data_dir, sql)
        .to_pandas()
        .dropna(subset=["listener_id", "played_at"])
    )
    assert sorted(result.play_id) == sorted(
        plays.play_id[plays.played_at >= "2024-02-15"]
    )
    training = (
        plays[plays.played_at < "2024-02-15"]
        .dropna(subset="skipped")
        .astype({"skipped": bool})
    )
    test = result.dropna()
    global_skip_rate = training.skipped.mean()
    labels = test.skipped.to_numpy(bool)
    predicted = test.skip_probability.to_numpy()
    listener_skip_rates = test.listener_id.map(
        training.groupby("listener_id").skipped.mean()
    ).fillna(global_skip_rate)
    loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean()
        for p in (predicted, global_skip_rate)
    )
    assert (
        roc_area(labels, predicted) > roc_area(labels, listener_skip_rates)
        and loss < baseline_loss
    )
    report = output.latest().read("report").first()
    assert (report.roc_area, report.log_loss) == pytest.approx(
        (roc_area(labels, predicted), loss), abs=1e-3
    )

    model = SkipModel.load(output.latest())
    input_df = spark.createDataFrame(result[["play_id", "listener_id", "track_id"]])
    vectors = build_track_vectors(
        read_table(spark, data_dir, "tracks"), scaler=model.scaler
    )
    rescored = (
        model.predict(input_df.join(vectors, "track_id"))
        .toPandas()
        .sort_values("play_id")
    )
    assert np.allclose(
        rescored.skip_probability, result.sort_values("play_id").skip_probability
    )


@on_sample_dataset
def test_listener_recommendations_learned(run):
    result, data_dir, output = run
    sql = "SELECT listener_id, track_id, played_at >= '2024-02-15' FROM plays WHERE ms_played >= 30000"
    listens = list(
        zip(*run_duckdb_query(data_dir, sql).drop_null().to_pydict().values())
    )
    train_pairs, test_pairs = (
        {row[:2] for row in listens if row[2] == is_test} for is_test in (False, True)
    )
    listener_counts = Counter(track for _, track in train_pairs)
    ranked_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    listeners = {listener for listener, _ in train_pairs}
    baseline_recs = {
        (u, track)
        for u in listeners
        for track in [t for t in ranked_tracks if (u, t) not in train_pairs][:10]
    }
    model_recs = set(zip(result.listener_id, result.track_id))
    assert (
        len(result) == len(model_recs) == 10 * len(listeners)
        and not model_recs & train_pairs
    )
    assert len(model_recs & test_pairs) > len(baseline_recs & test_pairs)
    assert result.track_id.nunique() > 2 * len({track for _, track in baseline_recs})
    hits = dict(output.latest().read("report").select("method", "n_hits").collect())
    assert hits == {
        "learned": len(model_recs & test_pairs),
        "most_heard": len(baseline_recs & test_pairs),
    }


@on_sample_dataset
def test_similarity_weights_tuning(run):
    result = run[0]
    assert list(result.feature) == list(
        FEATURES
    ) and result.weight.mean() == pytest.approx(1)
    assert result.sort_values("within_variance").weight.is_monotonic_decreasing
    assert (result.tuned_accuracy > 0.6).all() and (result.n_test_entries > 100).all()
