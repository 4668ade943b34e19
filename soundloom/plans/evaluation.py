"""Evaluation metrics for playlists and their recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from soundloom.functions.text import genre_label
from soundloom.functions.vectors import (
    SCORE_DECIMALS,
    cosine_score,
    dot,
    vector_sum,
    normalize_vectors,
)
from soundloom.operators.joins import lookup
from soundloom.operators.ranking import number_rows, top_per_group
from soundloom.operators.recommend import mean_vectors
from soundloom.operators.standings import count_ranked_ahead
from soundloom.plans.playlists import continue_playlists, playlist_seeds
from soundloom.plans.sound import build_track_vectors, filter_usable
from soundloom.schema import FEATURES
from soundloom.workspace import materialize

_N_FEATURES = len(FEATURES)


def playlist_cohesion(tracks: DataFrame, playlist_tracks: DataFrame) -> DataFrame:
    """Compute each playlist's mean pairwise cosine similarity and find its least similar track.

    The sum of a track's similarities to the others equals its dot product with the sum of their
    unit vectors, so the cost is linear in playlist length.
    """
    seeds = playlist_seeds(
        playlist_tracks, normalize_vectors(build_track_vectors(tracks), "vector")
    )
    totals = materialize(
        seeds.groupBy("playlist_id")
        .agg(
            count("*").alias("n_tracks"),
            vector_sum("vector", _N_FEATURES).alias("total"),
        )
        .where("n_tracks >= 2")
    )
    mean_cosine = (
        dot("vector", "total", _N_FEATURES) - dot("vector", "vector", _N_FEATURES)
    ) / expr("n_tracks - 1")
    return (
        lookup(seeds, totals, "playlist_id")
        .withColumn("fit", mean_cosine)
        .groupBy("playlist_id", "n_tracks")
        .agg(
            avg("fit").alias("cohesion"),
            expr(f"min(struct(round(fit, {SCORE_DECIMALS}) AS fit, track_id)) AS odd"),
        )
        .selectExpr(
            "playlist_id",
            "n_tracks",
            "cohesion",
            "odd.track_id AS odd_track_id",
            "odd.fit AS odd_fit",
        )
    )


def compute_holdout_ranks(
    tracks: DataFrame, playlist_tracks: DataFrame, top_n: int = 20
) -> DataFrame:
    """Hold out each playlist's most recently added track and rank it by similarity and by popularity.

    Candidates are all usable tracks except the playlist's remaining seed tracks. Each rank is
    computed over all usable tracks, then reduced by the number of seeds ranked ahead.
    """
    vectors = build_track_vectors(tracks, "popularity")
    ranked_tracks = materialize(
        number_rows(vectors, [], [desc("popularity"), "track_id"], "chart_place")
    )
    latest_additions = playlist_tracks.groupBy("playlist_id", "track_id").agg(
        F.max("added_at").alias("added_at")
    )
    entries = materialize(lookup(latest_additions, ranked_tracks, "track_id"))
    held_out = materialize(
        top_per_group(
            entries, ["playlist_id"], [desc("added_at"), desc("track_id")], 1
        ).selectExpr(
            "playlist_id",
            "track_id AS held_out_id",
            "vector AS hidden",
            "chart_place AS hidden_place",
        )
    )
    seeds = lookup(
        entries, held_out.select("playlist_id", "held_out_id"), "playlist_id"
    )
    seeds = seeds.where("track_id != held_out_id").drop("held_out_id")
    queries = materialize(
        mean_vectors(seeds, ["playlist_id"])
        .join(held_out, "playlist_id")
        .withColumn("score", cosine_score("vector", "hidden", _N_FEATURES))
        .drop("hidden")
    )

    ahead_counts = count_ranked_ahead(
        queries.withColumnRenamed("held_out_id", "track_id"),
        ranked_tracks,
        query_id="playlist_id",
        item_id="track_id",
    )
    return (
        lookup(seeds.withColumnRenamed("vector", "seed"), queries, "playlist_id")
        .withColumn("seed_score", cosine_score("vector", "seed", _N_FEATURES))
        .groupBy("playlist_id", "held_out_id", "score", "hidden_place", "n_rows")
        .agg(
            count_if(
                expr(
                    "seed_score > score OR (seed_score = score AND track_id < held_out_id)"
                )
            ).alias("n_closer_seeds"),
            expr("count_if(chart_place < hidden_place) AS n_more_popular_seeds"),
        )
        .join(ahead_counts, "playlist_id")
        .selectExpr(
            "playlist_id",
            "held_out_id",
            f"{ranked_tracks.count()} - n_rows AS n_candidates",
            "score",
            "1 + n_ahead - n_closer_seeds AS rank",
            "hidden_place - n_more_popular_seeds AS popularity_rank",
        )
        .withColumn("is_hit", col("rank") <= top_n)
    )


def compute_recommendation_exposure(
    tracks: DataFrame, playlist_tracks: DataFrame
) -> DataFrame:
    """Compute each genre's recommendation coverage and how often its most recommended track appears."""
    recommendation_counts = (
        continue_playlists(tracks, playlist_tracks).groupBy("track_id").count()
    )
    return (
        filter_usable(tracks)
        .select("track_id", genre_label().alias("genre"))
        .join(recommendation_counts, "track_id", "left")
        .groupBy("genre")
        .agg(
            expr("count(*) AS n_tracks"),
            expr("count(count) AS n_reached"),
            expr("count(count) / count(*) AS coverage"),
            expr("nvl(sum(count), 0) AS n_slots"),
            expr("nvl(max(count), 0) AS max_slots"),
        )
    )
