"""Tests that similarity joins limit row replication across regions without missing any matching pairs."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from soundloom import limits
from soundloom.functions.matrices import to_vectors
from soundloom.operators.cells import Cells
from soundloom.operators.components import merge_labels
from soundloom.operators.pairs import _pairs_in_tile
from soundloom.operators.regions import on_close_parts
from soundloom.plans.similarity import group_duplicate_recordings
from tests.frames import session_with_limits, table
from tests.support import cosine_similarities, unit


def test_group_duplicate_recordings_limits_row_replication(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(1000, 24)).repeat(2, axis=0) + rng.normal(size=(2000, 24)) / 4
    ).astype("f4")
    points[:2], points[2:4] = 0, points[4] * [[1], [8]]
    original_probe, probe_results = Cells.probe, []
    monkeypatch.setattr(
        Cells,
        "probe",
        lambda *args: probe_results.append(original_probe(*args)) or probe_results[-1],
    )
    session = session_with_limits(
        spark, {limits.ROWS_PER_CELL: 4, limits.MAX_BRUTE_FORCE_COMPARISONS: 10**6}
    )
    result = group_duplicate_recordings(
        table(session, points, "float").toDF("track_id", "timbre")
    )
    roots = merge_labels(
        np.arange(2000),
        *np.nonzero(
            cosine_similarities(points.astype(float), points.astype(float)) >= 0.95
        )
    )
    assert sorted(result.collect()) == list(
        zip(range(2000), roots, np.bincount(roots)[roots])
    )
    assert probe_results[0].select("cell").distinct().count() <= 32 and probe_results[
        0
    ].count() < 8 * len(points)


@pytest.mark.parametrize(
    "size, cut", [(2, 0.9999995), (3, 0.99), (8, 0.8), (24, 0.5), (24, 5e-7)]
)
def test_each_matching_pair_in_tile_is_emitted_exactly_once(size, cut):
    left, right = np.random.default_rng(1).normal(size=(2, 700, size))
    left[:3], right[:3], left[3:40], right[3:40] = 0, 0, left[40], 3 * left[40]
    tables = (
        pa.table({"id": np.arange(700), "vector": to_vectors(side)})
        for side in (left, right)
    )
    batches = on_close_parts(
        *tables, kernel=partial(_pairs_in_tile, cut=cut, once=False), cut=cut
    )
    pair_indices = np.concatenate(
        [
            batch["left_id"].to_numpy() * 700 + batch["right_id"].to_numpy()
            for batch in batches
        ]
    )
    assert np.array_equal(
        np.sort(pair_indices), np.flatnonzero(unit(left) @ unit(right).T >= cut)
    )
