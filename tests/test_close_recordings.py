"""Test that timbre vectors keep their storage type during shuffles and are scored in double precision."""

from unittest.mock import Mock

import numpy as np

from soundloom import limits
from soundloom.operators.cells import Cells
from soundloom.plans.similarity import find_near_duplicate_recordings
from tests.frames import session_with_limits, table
from tests.support import cosine_similarities


def test_near_duplicate_search_shuffles_floats_and_scores_in_double_precision(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(100, 24)).repeat(20, axis=0) + rng.normal(size=(2000, 24)) / 4
    ).astype("f4")
    points[:3] *= [[0], [1e30], [1e-30]]
    monkeypatch.setattr(Cells, "fit", fit_spy := Mock(wraps=Cells.fit))
    session = session_with_limits(
        spark, {limits.ROWS_PER_CELL: 4, limits.MAX_BRUTE_FORCE_COMPARISONS: 0}
    )
    result_df = find_near_duplicate_recordings(
        table(session, points, "float").toDF("track_id", "timbre")
    )
    similarities = np.triu(
        cosine_similarities(points.astype(float), points.astype(float)), 1
    )
    assert sorted(result_df.collect()) == [
        (i, j, similarities[i, j]) for i, j in np.argwhere(similarities >= 0.95)
    ]
    assert dict(fit_spy.call_args.args[0].dtypes)["vector"] == "array<float>"
