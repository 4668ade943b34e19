"""Tests for persisted outputs: commits, failure recovery and idempotency."""

from random import Random

import numpy as np
import pytest

from soundloom import cli, queries
from soundloom.plans import (
    deliveries,
    deliveries_sql,
    publishing,
    refresh,
    updates,
    updates_sql,
)
from soundloom.plans.ingest import read_catalog
from soundloom.schema import FEATURES
from soundloom.sources.keyed_tables import KeyedTable
from soundloom.sources.outputs import Output, fingerprint
from soundloom.sources.tables import read_tables
from tests.awkward_tables import CSV_HEADER, csv_line
from tests.support import (
    assert_same_rows,
    within_cluster_sum_of_squares,
    run_duckdb_query,
)


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    output = Output(spark, str(tmp_path / "odd [name], {x}"))
    with pytest.raises(FileNotFoundError):
        output.latest()
    with output.commit() as version:
        version.write("rows", spark.range(1))
    with pytest.raises(KeyboardInterrupt), output.commit() as version:
        version.write("rows", spark.range(2))
        raise KeyboardInterrupt
    assert output.latest().read("rows").count() == output.read_all("rows").count() == 1


def test_fingerprint_depends_on_content_not_row_order(spark):
    df = spark.sql("SELECT * FROM VALUES (1, NULL), (2, 3) t(a, b)")
    assert fingerprint(df, 1) == fingerprint(df.repartition(3), 1) != fingerprint(df, 2)
    assert fingerprint(df) != fingerprint(df.union(df))


def test_catalog_upsert_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    tracks, change_feed = read_tables(spark, awkward_dir, "tracks", "track_updates")
    for batch_filter in (
        "change_type = 'delete'",
        "update_id >= 100",
        "update_id < 150",
    ):
        result = updates.upsert_catalog(
            tracks, change_feed.where(batch_filter), str(tmp_path)
        )
    assert_same_rows(
        result.toArrow(), run_duckdb_query(awkward_dir, updates_sql.CATALOG_UPSERT)
    )
    updates.upsert_catalog(tracks, change_feed.where("update_id < 3"), str(tmp_path))
    assert Output(spark, str(tmp_path)).latest().read("state").count() <= 3


def test_deliveries_are_merged_exactly_once_across_runs(spark, awkward_dir, tmp_path):
    tracks, files = read_tables(spark, awkward_dir, "tracks", "delivery_files")
    deliveries.merge_deliveries(tracks, files.where("file_id < 12"), str(tmp_path))
    result = deliveries.merge_deliveries(tracks, files, str(tmp_path))
    assert_same_rows(
        result.toArrow(), run_duckdb_query(awkward_dir, deliveries_sql.DELIVERIES_MERGE)
    )
    rejected = deliveries.read_deliveries(files).where("is_ragged OR track_id IS NULL")
    assert (
        Output(spark, str(tmp_path)).read_all("quarantine").count()
        == rejected.count()
        > 0
    )
    deliveries.merge_deliveries(tracks, files, str(tmp_path))
    assert Output(spark, str(tmp_path)).latest().read("catalog").isEmpty()


def test_keyed_table_writes_deltas_and_periodic_snapshots(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    table = KeyedTable(
        Output(spark, str(tmp_path)), "rows", "id", sum_by_id, snapshot_every=1
    )
    for key in (0, 9, 0):
        table.change(
            spark.sql(f"SELECT {key}L AS id, 1L AS n"),
            initial=spark.range(4).selectExpr("id", "1L AS n"),
        )
    assert [version.read("rows").count() for version in table.output.versions()] == [
        4,
        1,
        5,
        1,
    ]
    assert dict(table.read().collect()) == {0: 3, 1: 1, 2: 1, 3: 1, 9: 1}


def test_validation_marks_exactly_the_valid_tracks_as_passed(
    spark, awkward_dir, tmp_path
):
    invalid_ids = {
        row.track_id
        for row in queries.track_validation(spark, awkward_dir, str(tmp_path)).collect()
    }
    passed = (
        Output(spark, str(tmp_path))
        .latest()
        .read("tracks")
        .where("status = 'passed'")
        .collect()
    )
    ids = run_duckdb_query(awkward_dir, "SELECT track_id FROM tracks")[
        "track_id"
    ].to_pylist()
    assert (
        invalid_ids
        and sorted(row.track_id for row in passed)
        == sorted(set(ids) - invalid_ids)
        != []
    )


def test_scale_updates_respects_centring_and_scaling_options(spark, tmp_path):
    def make_updates(*values):
        df = spark.sql(
            f"SELECT posexplode(array{values}) AS (track_id, x), 'upsert' AS change_type"
        )
        return df.selectExpr(
            "*", "track_id AS update_id", *(f"double(x) AS {name}" for name in FEATURES)
        )

    updates.save_scaler(make_updates(2, 4, 6), str(tmp_path))
    for options, expected in {
        (False, False): 10,
        (False, True): 5,
        (True, False): 6,
        (True, True): 3,
    }.items():
        assert (
            updates.scale_updates(make_updates(10, 10), str(tmp_path), *options)
            .first()
            .scaled_tempo
            == expected
        )


def test_similar_tracks_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    tracks, change_feed, seeds = read_tables(
        spark, awkward_dir, "tracks", "track_updates", "featured_tracks"
    )
    refresh.store_similar_tracks(tracks, seeds, str(tmp_path))
    rank_change_counts = [
        refresh.refresh_similar_tracks(
            tracks, change_feed.where("update_id < 20"), seeds, str(tmp_path)
        )
        .where("NOT old_rank <=> new_rank")
        .count()
        for _ in range(2)
    ]
    assert rank_change_counts[0] > rank_change_counts[1] == 0


def test_publish_writes_one_document_per_playlist_and_replaces_previous_output(
    tight, awkward_dir, tmp_path
):
    playlists, *other_tables = read_tables(
        tight, awkward_dir, "playlists", "playlist_tracks", "tracks"
    )
    for selected_playlists in (playlists, playlists.where("playlist_id < 3")):
        publishing.publish_playlists(selected_playlists, *other_tables, str(tmp_path))
        assert (
            publishing.read_documents(tight, str(tmp_path)).count()
            == selected_playlists.count()
        )


def test_cli_writes_named_query_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "playlist_continuation" in capsys.readouterr().out
    cli.main(["query", "top_tracks_preview", awkward_dir, str(tmp_path)])
    assert (
        Output(spark, f"{tmp_path}/top_tracks_preview/result")
        .latest()
        .read("rows")
        .count()
        == 100
    )


def test_cli_merges_each_landed_file_exactly_once(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    landing_dir = tmp_path / "landed"
    out_dir = str(tmp_path / "out")
    export_path.write_text(f"{CSV_HEADER}\n{csv_line(1)}")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_bytes(
        '\ufeffTITLE,track_id\r\n"Café ""B""",1\r\n'.encode()
    )
    cli.main(["load", str(export_path), out_dir])
    for _ in range(2):
        cli.main(["merge", str(landing_dir), out_dir])
    merged = deliveries.read_merged_catalog(spark, f"{out_dir}/merged")
    assert merged.select("title", "genre", "n_records").collect() == [
        ('Café "B"', "Pop", 1)
    ]
