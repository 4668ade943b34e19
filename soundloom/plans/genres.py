"""Per-genre audio feature statistics and genre label quality metrics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, desc, expr

from soundloom.functions.matrices import row_chunks, to_matrix
from soundloom.functions.numbers import deviation, finite_or_null
from soundloom.functions.text import clean_text, genre_label
from soundloom.functions.vectors import is_nonzero, vector_sum, normalize_vectors
from soundloom.operators.joins import lookup
from soundloom.operators.prepare import finite_totals, means_from_totals
from soundloom.operators.ranking import top_per_group
from soundloom.operators.silhouette import silhouette_scores
from soundloom.operators.tiles import map_cross_join
from soundloom.plans.sound import build_timbre_vectors, build_track_vectors
from soundloom.schema import FEATURES
from soundloom.workspace import materialize


def compute_genre_means(tracks: DataFrame) -> DataFrame:
    """Compute mean popularity and features per genre, and for the whole catalogue as genre ``all``."""
    measures = ["popularity", *FEATURES]
    totals = materialize(
        finite_totals(tracks.withColumn("genre", genre_label()), measures, ["genre"])
    )
    agg_exprs = [expr("nvl(sum(n_rows), 0) AS n_tracks"), *means_from_totals(measures)]
    by_genre = (
        totals.groupBy("genre").agg(*agg_exprs).selectExpr("false AS is_total", "*")
    )
    return by_genre.union(totals.agg(*agg_exprs).selectExpr("true", "'all'", "*"))


def build_decade_playlists(tracks: DataFrame, top_n: int = 20) -> DataFrame:
    """Build cold-start playlists from the most popular tracks of each genre and decade."""
    with_decade = tracks.select(
        clean_text("genre").alias("genre"),
        expr("year(release_date) - pmod(year(release_date), 10) AS decade"),
        "track_id",
        "title",
        "popularity",
    ).dropna(subset=["genre", "decade", "popularity"])
    order = [desc("popularity"), "track_id"]
    return top_per_group(
        with_decade, ["genre", "decade"], order, top_n, "position"
    ).select("genre", "decade", "position", "track_id", "title", "popularity")


def find_genre_outliers(tracks: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Find outlier feature values by within-genre z-score; these suggest a wrong label or measurement."""
    cleaned_tracks = (
        tracks.select("track_id", "genre", *FEATURES)
        .withColumns(
            {"genre": clean_text("genre")}
            | {name: finite_or_null(name) for name in FEATURES}
        )
        .dropna(subset="genre")
    )
    genre_stats = materialize(
        cleaned_tracks.groupBy("genre").agg(
            array(*map(avg, FEATURES)).alias("means"),
            array(*map(deviation, FEATURES)).alias("deviations"),
        )
    )
    z_score_structs = ", ".join(
        f"""struct('{name}' AS feature, {name} AS value, means[{i}] AS genre_mean,
                   try_divide({name} - means[{i}], deviations[{i}]) AS z_score)"""
        for i, name in enumerate(FEATURES)
    )
    return (
        lookup(cleaned_tracks, genre_stats, "genre")
        .selectExpr("track_id", "genre", f"inline(array({z_score_structs}))")
        .where(F.abs("z_score") > z_threshold)
        .select("track_id", "feature", "genre", "value", "genre_mean", "z_score")
    )


def compute_genre_similarity(tracks: DataFrame) -> DataFrame:
    """Compute the mean cosine similarity of tracks between and within genres, excluding self-pairs.

    The sum of the pairwise similarities equals the dot product of the genres' summed unit vectors,
    which avoids a track-level cross join.
    """
    unit_vectors = normalize_vectors(
        build_track_vectors(tracks, genre_label().alias("id")), "vector"
    )
    genres = materialize(
        unit_vectors.groupBy("id").agg(
            count("*").alias("n_tracks"),
            count_if(is_nonzero("vector")).alias("n_nonzero"),
            vector_sum("vector", len(FEATURES)).alias("total"),
        )
    )
    output_schema = {
        "genre_a": "string",
        "genre_b": "string",
        "n_pairs": "bigint",
        "summed": "double",
    }
    return map_cross_join(
        genres, genres.count(), genres, _cosine_sum_kernel, output_schema
    ).selectExpr(
        "genre_a", "genre_b", "n_pairs", "try_divide(summed, n_pairs) AS mean_score"
    )


def compute_genre_silhouettes(tracks: DataFrame, track_timbre: DataFrame) -> DataFrame:
    """Compute each track's genre silhouette score and nearest other genre by timbre cosine distance."""
    labels = tracks.select("track_id", clean_text("genre").alias("genre")).dropna()
    timbres = build_timbre_vectors(track_timbre).where(is_nonzero("vector"))
    labelled = materialize(timbres.join(labels, "track_id"))
    scores = silhouette_scores(labelled, "vector", "genre", "track_id", "cosine")
    return scores.withColumnRenamed("nearest_cluster", "nearest_genre")


def _cosine_sum_kernel(left: pa.Table, right: pa.Table) -> Iterator[dict]:
    left_totals = to_matrix(left["total"])
    right_totals = to_matrix(right["total"])
    for chunk in row_chunks(left.num_rows, right.num_rows):
        sums = left_totals[chunk] @ right_totals.T
        left_idx, right_idx = np.indices(sums.shape).reshape(2, -1)
        a = left.drop("total").take(left_idx + chunk.start)
        b = right.drop("total").take(right_idx)
        # For same-genre pairs, subtract each track's similarity with itself.
        is_same_genre = pc.equal(a["id"], b["id"]).to_numpy()
        yield {
            "genre_a": a["id"],
            "genre_b": b["id"],
            "n_pairs": pc.multiply_checked(
                a["n_tracks"], b["n_tracks"].to_numpy() - is_same_genre
            ),
            "summed": sums.ravel() - is_same_genre * a["n_nonzero"].to_numpy(),
        }
