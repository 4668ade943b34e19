"""Test that the skip model joins plays to tracks once, before adding feature columns to the plays."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from soundloom import limits
from soundloom.plans import skip_model
from soundloom.plans.sound import build_track_vectors
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output
from tests.frames import session_with_limits


def test_predict_skips_joins_tracks_once_and_matches_saved_model(
    spark, tmp_path, monkeypatch
):
    session = session_with_limits(spark, {limits.BROADCAST_BYTES: 0})
    feature_exprs = [
        f"sin(id % 20 * {i}) AS {name}" for i, name in enumerate(FEATURES, 1)
    ]
    tracks_df = session.range(22).selectExpr("id % 20 AS track_id", *feature_exprs)
    plays_df = session.range(400).selectExpr(
        "id AS play_id",
        "id % if(id < 300, 7, 9) AS listener_id",
        "id % if(id < 300, 17, 23) AS track_id",
        "if(id < 300, timestamp_ntz'2024-01-01', timestamp_ntz'2024-03-01') AS played_at",
        "if(id % 31 = 0, NULL, hash(id) % 3 = 0) AS skipped",
    )
    monkeypatch.setattr(
        skip_model, "lookup", lookup_spy := Mock(wraps=skip_model.lookup)
    )
    actual_df = skip_model.predict_skips(
        plays_df, tracks_df, str(tmp_path), date(2024, 2, 15)
    )
    join_input_columns = [
        call.args[0].columns
        for call in lookup_spy.call_args_list
        if call.args[2] == "track_id"
    ]
    assert join_input_columns == [
        ["play_id", "listener_id", "track_id", "skipped", "is_later"]
    ]

    model = skip_model.SkipModel.load(Output(session, str(tmp_path)).latest())
    expected_df = model.predict(
        plays_df.where(col("play_id") >= 300).join(
            build_track_vectors(tracks_df), "track_id"
        )
    )
    actual, expected = (
        dict(df.select("play_id", "skip_probability").collect())
        for df in (actual_df, expected_df)
    )
    assert actual == pytest.approx(expected, rel=1e-12)
