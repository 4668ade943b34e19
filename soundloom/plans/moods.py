"""Clustering tracks with editor-defined moods as fixed centroids, and reporting on the clusters."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    element_at,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    when,
)

from soundloom.functions.numbers import all_finite
from soundloom.functions.periods import week_start
from soundloom.functions.text import genre_label
from soundloom.functions.vectors import SCORE_DECIMALS, squared_distance, vector_mean
from soundloom.operators.joins import lookup
from soundloom.operators.kmeans import assign_clusters, fit_from_centres
from soundloom.operators.ranking import top_per_group
from soundloom.operators.scaling import Scaler
from soundloom.operators.silhouette import silhouette_scores
from soundloom.plans.sound import Z_COLUMNS, fit_scaler, build_track_vectors
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Version
from soundloom.sources.summaries import create_small_df
from soundloom.workspace import materialize

# Moods are hand-curated and the model is serialised with every task; more than this suggests bad input.
MAX_MOODS = 10_000

# 2^14 registers in a HyperLogLog sketch give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


@dataclass(frozen=True)
class MoodModel:
    """Mood centroids ordered by id, standardised to z-scores with the catalogue's statistics."""

    scaler: Scaler
    ids: tuple[int, ...]
    centres: np.ndarray

    @classmethod
    def fit(cls, tracks: DataFrame, moods: DataFrame) -> "MoodModel":
        scaler = fit_scaler(tracks)
        return cls._from_vectors(scaler, moods.select("mood_id", scaler.vector()))

    @classmethod
    def load(cls, version: Version) -> "MoodModel":
        return cls._from_vectors(
            Scaler.from_frame(version.read("scaler")), version.read("moods")
        )

    def save(self, version: Version) -> None:
        schema = {"mood_id": "bigint", "vector": "array<double>"}
        version.write(
            "moods", create_small_df(version.spark, schema, zip(self.ids, self.centres))
        )
        version.write("scaler", self.scaler.to_frame(version.spark))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``vector``, the nearest ``mood_id``, the ``distance`` to it and ``second_mood_id``.

        Ties go to the lowest id. A row whose features are not all finite gets nulls.
        """
        vector = when(all_finite(*FEATURES), self.scaler.vector())
        return self._nearest(df.withColumn("vector", vector))

    def track_moods(self, tracks: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return ``track_id``, ``extra_cols``, ``vector`` and ``mood_id`` for tracks with valid features."""
        vectors = build_track_vectors(tracks, *extra_cols, scaler=self.scaler)
        return (
            self._nearest(vectors)
            .drop("distance", "second_mood_id")
            .dropna(subset="mood_id")
        )

    def _nearest(self, vectors: DataFrame) -> DataFrame:
        ids_sql = f"from_json('{list(self.ids)}', 'array<bigint>')"
        mood_columns = {
            "mood_id": expr(f"{ids_sql}[cluster]"),
            "distance": sqrt("distance"),
            "second_mood_id": expr(f"{ids_sql}[runner_up]"),
        }
        assignments = assign_clusters(vectors, "vector", self.centres)
        return assignments.withColumns(mood_columns).drop("cluster", "runner_up")

    @classmethod
    def _from_vectors(cls, scaler: Scaler, moods: DataFrame) -> "MoodModel":
        rows = moods.orderBy("mood_id").take(MAX_MOODS + 1)
        if len(rows) > MAX_MOODS:
            raise ValueError(f"There are more than {MAX_MOODS} moods")
        centroids = np.array([row.vector for row in rows]).reshape(
            len(rows), len(scaler.columns)
        )
        return cls(scaler, tuple(row.mood_id for row in rows), centroids)


def assign_moods(tracks: DataFrame, moods: DataFrame) -> DataFrame:
    """Assign each track its nearest and second-nearest mood, or nulls if its features are invalid."""
    assignments = MoodModel.fit(tracks, moods).tag(tracks.select("track_id", *FEATURES))
    return lookup(
        assignments, moods.select("mood_id", "mood_name"), "mood_id", "left"
    ).select("track_id", "mood_id", "mood_name", "distance", "second_mood_id")


def build_mood_profiles(tracks: DataFrame, moods: DataFrame) -> DataFrame:
    """Return each mood's track count, feature means and the feature with the largest absolute mean z-score."""
    abs_z_scores = f"transform(middle, z -> abs(round(z, {SCORE_DECIMALS})))"
    profiles = (
        MoodModel.fit(tracks, moods)
        .track_moods(tracks, *FEATURES)
        .groupBy("mood_id")
        .agg(
            count("*").alias("n_tracks"),
            *[expr(f"avg({name}) AS mean_{name}") for name in FEATURES],
            vector_mean("vector", len(FEATURES)).alias("middle"),
        )
        .withColumn(
            "top",
            expr(f"int(array_position({abs_z_scores}, array_max({abs_z_scores})))"),
        )
        .withColumn("top_feature", element_at(lit(list(FEATURES)), col("top")))
        .drop("middle", "top")
    )
    return (
        moods.select("mood_id", "mood_name")
        .join(profiles, "mood_id", "left")
        .fillna(0, "n_tracks")
    )


def build_mood_playlists(
    tracks: DataFrame, moods: DataFrame, length: int = 20
) -> DataFrame:
    """Return each mood's most representative tracks: those nearest to the mean vector of its cluster."""
    dim = len(FEATURES)
    assignments = materialize(MoodModel.fit(tracks, moods).track_moods(tracks, "title"))
    cluster_means = assignments.groupBy("mood_id").agg(
        vector_mean("vector", dim).alias("middle")
    )
    distance = F.round(sqrt(squared_distance("vector", "middle", dim)), SCORE_DECIMALS)
    # Safe to broadcast: there are at most MAX_MOODS cluster means.
    distances = assignments.join(broadcast(cluster_means), "mood_id").withColumn(
        "distance", distance
    )
    return top_per_group(
        distances, ["mood_id"], ["distance", "track_id"], length, "position"
    ).select("mood_id", "position", "track_id", "title", "distance")


def compute_mood_genre_mix(tracks: DataFrame, moods: DataFrame) -> DataFrame:
    """Compute each mood's genre distribution. A ``lift`` above 1 means the genre is over-represented."""
    assignments = MoodModel.fit(tracks, moods).track_moods(
        tracks, genre_label().alias("genre")
    )
    counts = materialize(
        assignments.groupBy("mood_id", "genre").agg(count("*").alias("n_tracks"))
    )
    n_assigned = counts.agg(F.sum("n_tracks")).first()[0] or 1
    by_mood = counts.groupBy("mood_id").agg(
        F.sum("n_tracks").alias("in_mood"),
        expr("min_by(genre, struct(-n_tracks, genre)) AS main"),
    )
    # The broadcast table and each genre's window partition hold at most MAX_MOODS rows.
    return (
        counts.join(broadcast(by_mood), "mood_id")
        .withColumn("in_genre", F.sum("n_tracks").over(Window.partitionBy("genre")))
        .selectExpr(
            "mood_id",
            "genre",
            "n_tracks",
            "n_tracks / in_mood AS mood_share",
            "n_tracks / in_genre AS genre_share",
            f"(n_tracks / in_mood) / (in_genre / {n_assigned}) AS lift",
            "genre = main AS is_main",
        )
    )


def compute_mood_silhouette(tracks: DataFrame, moods: DataFrame) -> DataFrame:
    """Measure cluster separation as the mean silhouette score, per mood and overall."""
    assignments = materialize(MoodModel.fit(tracks, moods).track_moods(tracks))
    by_mood = materialize(
        silhouette_scores(assignments, "vector", "mood_id", "track_id")
        .groupBy("mood_id")
        .agg(count("*").alias("n_tracks"), avg("silhouette").alias("silhouette"))
    )
    overall = by_mood.selectExpr("sum(silhouette * n_tracks) / sum(n_tracks)").first()[
        0
    ]
    return by_mood.withColumn("overall_silhouette", lit(overall).cast("double"))


def refine_moods(tracks: DataFrame, moods: DataFrame) -> DataFrame:
    """Run k-means on the catalogue, initialised from the moods, and return the updated centroids."""
    model = MoodModel.fit(tracks, moods)
    result = fit_from_centres(
        build_track_vectors(tracks, scaler=model.scaler), "vector", model.centres
    )
    schema = {
        "mood_id": "bigint",
        "n_tracks": "bigint",
        "cost": "double",
        "n_rounds": "int",
    }
    rows = [
        (mood_id, int(size), cost, result.iterations, *centroid)
        for mood_id, size, cost, centroid in zip(
            model.ids, result.sizes, result.costs, result.centres
        )
    ]
    return create_small_df(
        tracks.sparkSession, schema | dict.fromkeys(Z_COLUMNS, "double"), rows
    )


def estimate_mood_audience(
    plays: DataFrame, tracks: DataFrame, moods: DataFrame
) -> DataFrame:
    """Estimate weekly and cumulative distinct listeners for each mood.

    The cumulative count merges weekly HyperLogLog sketches, so it never shuffles listener ids.
    """
    track_moods = materialize(
        MoodModel.fit(tracks, moods).track_moods(tracks).drop("vector")
    )
    weekly_plays = plays.select(
        "listener_id", "track_id", week_start("played_at").alias("week_start")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("mood_id").orderBy("week_start")
    )
    return (
        lookup(weekly_plays.dropna(), track_moods, "track_id")
        .groupBy("mood_id", "week_start")
        .agg(hll_sketch_agg("listener_id", _HLL_LG_CONFIG_K).alias("sketch"))
        .select(
            "mood_id",
            "week_start",
            hll_sketch_estimate("sketch").alias("n_listeners"),
            hll_sketch_estimate(cumulative_sketch).alias("n_listeners_to_date"),
        )
    )
