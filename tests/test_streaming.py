"""Test streaming queries with incremental, out-of-order and duplicate input, and recovery after failure."""

from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from soundloom import queries
from soundloom.plans.sound import Z_COLUMNS
from soundloom.plans.sound_sql import IS_USABLE, MOODS_CTE, Z_VECTOR
from soundloom.plans.updates_sql import UPSERTS_CTE
from soundloom.sources import outputs
from soundloom.sources.tables import stream_table
from soundloom.streaming import catalog, requests
from soundloom.streaming.catalog_sql import STREAM_CATALOG_UPSERT
from soundloom.streaming.clusters_sql import STREAM_MOOD_TAGGING
from soundloom.streaming.listening_sql import (
    STREAM_MOOD_PLAYS_HOURLY,
    STREAM_TASTE_PROFILES,
)
from soundloom.streaming.requests_sql import STREAM_SONG_REQUESTS
from soundloom.streaming.sinks import BatchLog
from tests import awkward_tables
from tests.awkward_tables import CSV_HEADER, csv_line
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    run_concurrently,
    squared_distances,
)

SOURCE_TABLE_BY_QUERY = {
    queries.stream_catalog_upsert: "track_updates",
    queries.stream_mood_tagging: "track_updates",
    queries.stream_cluster_centres: "track_updates",
    queries.stream_mood_plays_hourly: "plays",
    queries.stream_taste_profiles: "plays",
    queries.stream_song_requests: "song_requests",
}


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Run each stream once per third of its unordered input; provide its final result and output directory."""

    def run_incrementally(query, base_dir):
        tables = awkward_tables.build_tables()
        rows = tables.pop(SOURCE_TABLE_BY_QUERY[query])
        awkward_tables.write(base_dir / "data", tables)
        for run_index in range(3):
            awkward_tables.append_parquet_file(
                base_dir / "data", SOURCE_TABLE_BY_QUERY[query], rows[run_index::3]
            )
            result_df = query(
                spark.newSession(), str(base_dir / "data"), str(base_dir / "out")
            )
        return result_df.toArrow(), str(base_dir / "out")

    jobs = {
        query: partial(run_incrementally, query, tmp_path_factory.mktemp("run"))
        for query in SOURCE_TABLE_BY_QUERY
    }
    return run_concurrently(jobs)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.stream_catalog_upsert, STREAM_CATALOG_UPSERT),
        (queries.stream_mood_tagging, STREAM_MOOD_TAGGING),
        (queries.stream_mood_plays_hourly, STREAM_MOOD_PLAYS_HOURLY),
        (queries.stream_taste_profiles, STREAM_TASTE_PROFILES),
        (queries.stream_song_requests, STREAM_SONG_REQUESTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_resumed_stream_matches_batch_result(resumed, awkward_dir, query, sql):
    assert_same_rows(resumed[query].result()[0], run_duckdb_query(awkward_dir, sql))


def test_centroids_update_in_week_order_regardless_of_arrival_order(
    resumed, awkward_dir
):
    initial_centroids = run_duckdb_query(
        awkward_dir, f"WITH {MOODS_CTE} SELECT centre FROM centres ORDER BY mood_id"
    )
    centroids = np.array(initial_centroids["centre"].to_pylist())
    weights = np.ones(len(initial_centroids))
    weekly_vectors_sql = f"""
        WITH {MOODS_CTE}, {UPSERTS_CTE}
        SELECT date_trunc('week', received_at), list({Z_VECTOR}) AS vectors
        FROM upserts, stats WHERE {IS_USABLE} GROUP BY 1 ORDER BY 1"""
    for vectors in map(
        np.array,
        run_duckdb_query(awkward_dir, weekly_vectors_sql)["vectors"].to_pylist(),
    ):
        for vector, nearest in zip(
            vectors, squared_distances(vectors, centroids).argmin(axis=1)
        ):
            weights[nearest] += 1
            centroids[nearest] += (vector - centroids[nearest]) / weights[nearest]
    result = (
        resumed[queries.stream_cluster_centres]
        .result()[0]
        .to_pandas()
        .sort_values("mood_id")
    )
    assert np.array_equal(result.weight, weights) and np.allclose(
        result[list(Z_COLUMNS)], centroids
    )


def test_quarantined_and_unmatched_rows_are_recorded_once(spark, resumed, awkward_dir):
    quarantined_df = catalog.read_invalid_updates(
        spark, resumed[queries.stream_catalog_upsert].result()[1]
    )
    invalid_predicate = "track_id IS NULL OR change_type NOT IN ('upsert', 'delete')"
    expected = run_duckdb_query(
        awkward_dir,
        f"SELECT DISTINCT update_id FROM track_updates WHERE {invalid_predicate}",
    )
    assert_same_rows(quarantined_df.select("update_id").toArrow(), expected)

    responses, out_dir = resumed[queries.stream_song_requests].result()
    unmatched_ids = [
        row.request_id
        for row in requests.read_unmatched_requests(spark, out_dir).collect()
    ]
    assert sorted(
        [*unmatched_ids, *responses["request_id"].unique().to_pylist()]
    ) == list(range(90))


def test_later_batches_do_not_rewrite_or_reindex_catalog(spark, resumed):
    _, out_dir = resumed[queries.stream_song_requests].result()
    n_versions = [
        len(outputs.Output(spark, f"{out_dir}/{name}").versions())
        for name in ("catalog", "batches")
    ]
    assert n_versions == [1, 3]


def test_feature_stats_ingest_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    input_dir.mkdir()
    invalid_lines = [
        csv_line("", tempo=1),
        csv_line(2, tempo=1, popularity="NA"),
        csv_line(3, tempo="NaN"),
    ]
    for tempo in (100, 140):
        (input_dir / f"{tempo}.csv").write_text(
            "\n".join([CSV_HEADER, csv_line(1, tempo=tempo), *invalid_lines])
        )
        catalog.start_feature_stats(spark, str(input_dir), out_dir).awaitTermination()
    tempo_stats = (
        catalog.read_feature_stats(spark, out_dir).where("feature = 'tempo'").collect()
    )
    assert tempo_stats == [("pop", "tempo", 2, 120, pytest.approx(800**0.5))]


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_counted_once_on_failure_before_or_after_commit(
    spark, tmp_path, monkeypatch, committed
):
    batch_log = BatchLog(
        {"total": lambda df: df.agg(F.sum("n").alias("n"))}, snapshot_every=1
    )
    for play_ids in ([1, 2], [2, 3], [1, 3, 4]):
        awkward_tables.append_parquet_file(
            tmp_path, "plays", [{"play_id": i} for i in play_ids]
        )
    plays_df = stream_table(
        spark, str(tmp_path), "plays", batch_bytes=1
    ).dropDuplicates(["play_id"])
    out_dir = str(tmp_path / "out")
    real_touch = outputs.touch

    def run_stream():
        stream = batch_log.start(
            plays_df,
            lambda df: {"total": df.selectExpr("count(*) AS n")},
            out_dir,
            None,
        )
        stream.awaitTermination()

    def fail_on_second_batch(session, path):
        if committed or "/00000001-" not in path:
            real_touch(session, path)
        if "/00000001-" in path:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(outputs, "touch", fail_on_second_batch)
        run_stream()
    run_stream()
    assert batch_log.read(spark, out_dir, "total").collect() == [(4,)]
