"""Tests on synthetic catalogues containing a few extreme outliers."""

import numpy as np
import pytest

from soundloom import queries
from soundloom.functions.typos import is_one_edit_apart, deletion_hashes
from soundloom.schema import FEATURES
from tests.support import within_cluster_sum_of_squares, run_concurrently

# 20,000 tracks, nine of which are extreme outliers, each in a different feature.
POINTS_WITH_OUTLIERS = np.random.default_rng(0).random((20_000, 9))
POINTS_WITH_OUTLIERS[np.arange(9) * 2000, np.arange(9)] = 99_999
Z_SCORES = (
    POINTS_WITH_OUTLIERS - POINTS_WITH_OUTLIERS.mean(axis=0)
) / POINTS_WITH_OUTLIERS.std(axis=0, ddof=1)
OPTIMAL_KMEANS_COST = within_cluster_sum_of_squares(
    Z_SCORES,
    np.where(
        POINTS_WITH_OUTLIERS.max(axis=1) > 1, POINTS_WITH_OUTLIERS.argmax(axis=1), 9
    ),
)

LONG_TITLE = "".join(np.random.default_rng(1).choice(list("abcdé"), 100_000))


def make_track_rows(points):
    return [
        {"track_id": i, **dict(zip(FEATURES, point))}
        for i, point in enumerate(points.tolist())
    ]


def test_strings_one_edit_apart_share_a_deletion_hash(spark):
    matches = ["xbcd", "abc", "bcd", "abcdd", "acbd", "abdc"]
    non_matches = ["abcd", "badc", "ab", "cbad", "bcdx", ""]
    pairs = spark.createDataFrame(
        [("abcd", text) for text in matches + non_matches], "a string, b string"
    ).coalesce(1)
    rows = pairs.select(
        "b", is_one_edit_apart("a", "b"), deletion_hashes("a"), deletion_hashes("b")
    ).collect()
    assert [text for text, is_match, *_ in rows if is_match] == matches
    assert all(
        set(hashes_a) & set(hashes_b)
        for _, is_match, hashes_a, hashes_b in rows
        if is_match
    )
