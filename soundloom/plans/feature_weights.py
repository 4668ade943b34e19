"""Learn audio feature weights for similarity scoring from playlists."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from soundloom.functions.matrices import to_matrix, to_vectors
from soundloom.functions.vectors import vector_mean, vector_sum
from soundloom.operators.joins import lookup
from soundloom.operators.ranking import number_rows
from soundloom.operators.scaling import Scaler
from soundloom.plans.playlists import playlist_seeds
from soundloom.plans.sound import fit_scaler, build_track_vectors
from soundloom.schema import FEATURES
from soundloom.sources.summaries import create_small_df
from soundloom.workspace import materialize

_N_FEATURES = len(FEATURES)

# Keeps the weight finite for a feature that never varies within a playlist.
_MIN_VARIANCE = 0.01

# To be selected, candidate weights must outperform equal weights by this many standard errors.
_MIN_GAIN_Z_SCORE = 3.0

_REPORT_SCHEMA = {
    "feature": "string",
    "weight": "double",
    "within_variance": "double",
    "power": "double",
    "n_test_entries": "bigint",
    "equal_accuracy": "double",
    "tuned_accuracy": "double",
}


def tune_feature_weights(
    tracks: DataFrame,
    playlist_tracks: DataFrame,
    powers: Sequence[float] = (0.5, 1.0, 2.0, 3.0),
) -> DataFrame:
    """Return one row per feature with its tuned ``weight``, normalized to a mean of 1.

    A feature matters to listeners if it varies less within their playlists than in the catalogue,
    so its weight is a power of the inverse of that ``within_variance``. Playlists are split 60/20/20:
    the training set estimates the variances, the validation set selects the ``power``, and the test
    set measures accuracy. The power stays 0 (equal weights) unless another is significantly better.
    Accuracy is how often a playlist's own track is closer to the rest of the playlist than a random
    track is.
    """
    scaler = fit_scaler(tracks)
    vectors = build_track_vectors(tracks, scaler=scaler)
    split_expr = "array('train', 'train', 'train', 'choose', 'test')[int(pmod(xxhash64(playlist_id), 5))]"
    seeds = playlist_seeds(playlist_tracks, vectors).withColumn(
        "part", expr(split_expr)
    )

    variances = np.where(
        scaler.deviations,
        _within_playlist_variances(seeds.where("part = 'train'")),
        1.0,
    )
    powers = [0.0, *powers]
    candidates = np.maximum(variances, _MIN_VARIANCE) ** -np.array(powers)[:, None]
    candidates /= candidates.mean(axis=1, keepdims=True)

    metrics_by_split = _evaluate_candidates(
        seeds.where("part != 'train'"), vectors, candidates
    )
    best_idx = 0
    if validation := metrics_by_split.get("choose"):
        best_idx = int(
            np.argmax(
                np.where(
                    np.array(validation.leads) > _MIN_GAIN_Z_SCORE,
                    validation.accuracies,
                    0,
                )
            )
        )
    test = metrics_by_split.get("test")
    n_entries, accuracies = (
        (test.n_entries, test.accuracies) if test else (0, [None] * len(powers))
    )
    summary = (powers[best_idx], n_entries, accuracies[0], accuracies[best_idx])
    rows = [
        (*feature_stats, *summary)
        for feature_stats in zip(FEATURES, candidates[best_idx], variances)
    ]
    return create_small_df(tracks.sparkSession, _REPORT_SCHEMA, rows)


def fit_weighted_scaler(tracks: DataFrame, weights: DataFrame) -> Scaler:
    """Fit a scaler on the catalogue and apply the weights from :func:`tune_feature_weights`."""
    weight_by_feature = dict(weights.select("feature", "weight").take(_N_FEATURES))
    return fit_scaler(tracks).weighted([weight_by_feature[name] for name in FEATURES])


def _within_playlist_variances(seeds: DataFrame) -> np.ndarray:
    """Return each z-score's mean within-playlist variance, defaulting to the catalogue variance of 1."""
    variances = [expr(f"var_samp(vector[{i}]) AS v{i}") for i in range(_N_FEATURES)]
    means = [f"nvl(avg(v{i}), 1)" for i in range(_N_FEATURES)]
    return np.array(
        seeds.groupBy("playlist_id").agg(*variances).selectExpr(*means).first()
    )


def _evaluate_candidates(
    seeds: DataFrame, vectors: DataFrame, candidates: np.ndarray
) -> dict[str, Row]:
    """Return ``n_entries`` and per-candidate ``accuracies`` and ``leads`` for each split (``part``).

    ``leads`` holds the accuracy gain over the first candidate as a z-score. The entries of one
    playlist are not independent, so standard errors are clustered by playlist.
    """
    totals = materialize(
        seeds.groupBy("playlist_id")
        .agg(
            count("*").alias("n_tracks"),
            vector_sum("vector", _N_FEATURES).alias("total"),
        )
        .where("n_tracks >= 2")
    )
    negatives = materialize(
        number_rows(vectors, [], ["track_id"], "draw").selectExpr(
            "draw", "vector AS rival"
        )
    )
    sample_idx = expr(
        f"1 + pmod(xxhash64(playlist_id, track_id), {max(negatives.count(), 1)})"
    )
    pairs = lookup(
        lookup(seeds, totals, "playlist_id").withColumn("draw", sample_idx),
        negatives,
        "draw",
    )

    @arrow_udf("array<double>")
    def score_pairs(
        positive: pa.Array, total: pa.Array, negative: pa.Array
    ) -> pa.Array:
        others_sum = to_matrix(total) - to_matrix(positive)
        # The norm of others_sum is common to both cosines, so it is omitted.
        positive_score, negative_score = (
            (x * others_sum)
            @ candidates.T
            / np.sqrt(np.maximum((x * x) @ candidates.T, 1e-300))
            for x in (to_matrix(positive), to_matrix(negative))
        )
        return to_vectors((np.sign(positive_score - negative_score) + 1) / 2)

    gains = [f"n * (wins[{i}] - wins[0])" for i in range(len(candidates))]
    z_scores = ", ".join(
        f"nvl(try_divide(sum({gain}), sqrt(sum(pow({gain}, 2)))), 0)" for gain in gains
    )
    split_metrics = (
        pairs.select(
            "part", "playlist_id", score_pairs("vector", "total", "rival").alias("wins")
        )
        .groupBy("part", "playlist_id")
        .agg(count("*").alias("n"), vector_mean("wins", len(candidates)).alias("wins"))
        .groupBy("part")
        .agg(
            F.sum("n").alias("n_entries"),
            vector_mean("wins", len(candidates), "n").alias("accuracies"),
            expr(f"array({z_scores}) AS leads"),
        )
    )
    return {row.part: row for row in split_metrics.collect()}
