"""End-to-end jobs that start from a catalogue CSV export.

Jobs are composed of stages, each writing to its own subdirectory of the output directory::

    catalog -> features -> model -> playlists
            \\-> similar_tracks

A stage is skipped if it has already completed for the same inputs, so an interrupted job can
resume, and jobs that share an output directory reuse their upstream stages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from soundloom.functions.numbers import all_finite
from soundloom.functions.text import clean_text, lead_artist
from soundloom.functions.vectors import unpack_vector
from soundloom.operators.joins import lookup
from soundloom.operators.kmeans import assign_clusters, fit_kmeans
from soundloom.operators.neighbours import most_similar
from soundloom.operators.recommend import get_list_items, mean_vectors, similar_items
from soundloom.operators.scaling import Scaler
from soundloom.operators.silhouette import silhouette
from soundloom.plans.clustering import ClusterModel
from soundloom.plans.ingest import DROPPED_SCHEMA, load_catalog
from soundloom.plans.sound import Z_COLUMNS, fit_scaler, build_track_vectors
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output, Version, fingerprint
from soundloom.sources.summaries import create_small_df
from soundloom.workspace import materialize


def preprocess_catalog(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Store and return the cleaned text and the z-scores of every usable track.

    The ``features`` stage also holds the ``scaler`` and a report of the ``dropped`` rows.
    """
    features = _run_features_stage(spark, csv_path, out_dir).read("features")
    return features.select("*", *unpack_vector("vector", Z_COLUMNS)).drop("vector")


def cluster_catalog(
    spark: SparkSession, csv_path: str, out_dir: str, k: int = 10, seed: int = 42
) -> DataFrame:
    """Fit and store a k-means model, and return ``(track_id, cluster, distance, silhouette)``.

    ``distance`` is the squared distance to the centroid, and ``silhouette`` is the overall score.
    """
    stage = _run_model_stage(
        _run_features_stage(spark, csv_path, out_dir), out_dir, k, seed
    )
    score = stage.read("silhouette").first()[0]
    return (
        stage.read("clusters")
        .drop("vector")
        .withColumn("silhouette", lit(score).cast("double"))
    )


def find_similar_tracks_from_csv(
    spark: SparkSession,
    csv_path: str,
    seeds: DataFrame,
    out_dir: str,
    features: Sequence[str] = FEATURES,
    top_n: int = 10,
) -> DataFrame:
    """Store and return the tracks most similar to each ``track_id`` in ``seeds``, with their titles."""
    catalog_stage = load_catalog(spark, csv_path, f"{out_dir}/catalog")
    seeds = seeds.select("track_id")

    def build(version: Version) -> None:
        catalog = catalog_stage.read("catalog")
        scaler = Scaler.fit(catalog.where(all_finite(*features)), features)
        neighbours = similar_items(
            build_track_vectors(catalog, scaler=scaler), seeds, "track_id", k=top_n
        )
        with_titles = lookup(
            materialize(neighbours), catalog.select("track_id", "title"), "track_id"
        )
        version.write(
            "lists", with_titles.select("seed_id", "rank", "track_id", "title", "score")
        )

    tag = fingerprint(catalog_stage.tag, seeds, tuple(features), top_n)
    return (
        Output(spark, f"{out_dir}/similar_tracks").build_once(tag, build).read("lists")
    )


def playlists_from_csv(
    spark: SparkSession,
    csv_path: str,
    playlist_tracks: DataFrame,
    out_dir: str,
    k: int = 10,
    top_n: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Run the pipeline and recommend tracks for each playlist from the cluster nearest its mean vector."""
    model_stage = _run_model_stage(
        _run_features_stage(spark, csv_path, out_dir), out_dir, k, seed
    )
    entries = playlist_tracks.select("playlist_id", "track_id")

    def build(version: Version) -> None:
        tracks = model_stage.read("clusters")
        seed_tracks = get_list_items(
            entries, tracks.select("track_id", "vector"), "playlist_id", "track_id"
        )
        centroids = ClusterModel.load(model_stage).centres
        playlist_vectors = assign_clusters(
            mean_vectors(seed_tracks, ["playlist_id"]), "vector", centroids
        )
        recommendations = most_similar(
            playlist_vectors,
            tracks,
            top_n,
            query_id="playlist_id",
            item_id="track_id",
            exclude=seed_tracks,
            within="cluster",
        )
        columns = ["playlist_id", "rank AS position", "track_id", "cluster", "score"]
        version.write("playlists", recommendations.selectExpr(*columns))

    tag = fingerprint(model_stage.folder, entries, top_n)
    return (
        Output(spark, f"{out_dir}/playlists").build_once(tag, build).read("playlists")
    )


def _run_features_stage(spark: SparkSession, csv_path: str, out_dir: str) -> Version:
    catalog_stage = load_catalog(spark, csv_path, f"{out_dir}/catalog")

    def build(version: Version) -> None:
        catalog = catalog_stage.read("catalog")
        scaler = fit_scaler(catalog)
        version.write("scaler", scaler.to_frame(spark))
        text_columns = {
            "title": clean_text("title"),
            "lead_artist": lead_artist(),
            "genre": clean_text("genre"),
        }
        features = version.write(
            "features",
            build_track_vectors(
                catalog.withColumns(text_columns), *text_columns, scaler=scaler
            ),
        )
        drop_counts = [("feature_not_finite", catalog.count() - features.count())]
        version.write(
            "dropped",
            catalog_stage.read("dropped").union(
                create_small_df(spark, DROPPED_SCHEMA, drop_counts)
            ),
        )

    return Output(spark, f"{out_dir}/features").build_once(catalog_stage.tag, build)


def _run_model_stage(
    features_stage: Version, out_dir: str, k: int, seed: int
) -> Version:
    def build(version: Version) -> None:
        vectors = features_stage.read("features").select("track_id", "vector")
        centroids = fit_kmeans(vectors, "vector", k, seed).centres
        ClusterModel(Scaler.from_frame(features_stage.read("scaler")), centroids).save(
            version
        )
        # Assign clusters with the reloaded model, since that is what later runs will use.
        assignments = assign_clusters(
            vectors, "vector", ClusterModel.load(version).centres
        )
        clusters = version.write("clusters", assignments.drop("runner_up"))
        version.write(
            "silhouette", silhouette(clusters, "vector", "cluster", id_col="track_id")
        )

    output = Output(features_stage.spark, f"{out_dir}/model")
    return output.build_once(fingerprint(features_stage.tag, k, seed), build)
