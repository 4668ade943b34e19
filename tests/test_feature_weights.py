"""Tests for learned feature weights, using playlists built around a single feature."""

from random import Random

from soundloom import queries
from soundloom.schema import FEATURES
from tests import awkward_tables


def test_shared_playlist_feature_gets_highest_weight_and_drives_recommendations(
    spark, tmp_path
):
    rng = Random(3)
    tracks = [
        {"track_id": i, **{name: rng.random() for name in FEATURES}} for i in range(400)
    ]
    for track in tracks:
        track["tempo"] += 3 * (track["track_id"] % 2)
    entries = [
        {"playlist_id": i % 1200, "track_id": 2 * rng.randrange(200) + i % 2}
        for i in range(4800)
    ]
    data_dir = awkward_tables.write(
        tmp_path, {"tracks": tracks, "playlist_tracks": entries}
    )

    best = max(
        queries.similarity_weights_tuning(spark, data_dir).collect(),
        key=lambda row: row.weight,
    )
    assert best.feature == "tempo" and best.weight > 2
    assert best.tuned_accuracy > best.equal_accuracy
    recommendations = queries.playlist_continuation_tuned(spark, data_dir).collect()
    assert len(recommendations) == 1200 * 20
    assert all(row.track_id % 2 == row.playlist_id % 2 for row in recommendations)


def test_weights_stay_equal_when_playlists_are_random(spark, tmp_path):
    rng = Random(4)
    tracks = [
        {"track_id": i, **{name: rng.random() for name in FEATURES}} for i in range(400)
    ]
    entries = [
        {"playlist_id": i % 150, "track_id": rng.randrange(400)} for i in range(600)
    ]
    data_dir = awkward_tables.write(
        tmp_path, {"tracks": tracks, "playlist_tracks": entries}
    )
    assert {
        (row.weight, row.power)
        for row in queries.similarity_weights_tuning(spark, data_dir).collect()
    } == {(1, 0)}
