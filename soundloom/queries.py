"""Named entry points for all jobs, wired to the input tables in a data directory.

Each function takes a SparkSession and the directory containing ``<table>.parquet``, and returns the
job's result. Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Streaming jobs process all available input and then stop; calling one again
with the same ``out_dir`` resumes where it left off.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from soundloom.plans import (
    artists,
    cleaning,
    collaborative,
    deliveries,
    evaluation,
    feature_weights,
    genre_model,
    genres,
    ingest,
    matching,
    moods,
    playlists,
    profiling,
    publishing,
    refresh,
    similarity,
    skip_model,
    updates,
)
from soundloom.sources.tables import read_table, read_tables, stream_table
from soundloom.streaming import catalog, clusters, listening, requests
from soundloom.workspace import new_scratch_path

# Listening models are trained on plays before this date and evaluated on the remaining plays.
TRAINING_CUTOFF = date(2024, 2, 15)


# Catalog maintenance


def catalog_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog as standard CSV files and read it back."""
    out_dir = out_dir or new_scratch_path(spark, "catalog_export")
    return ingest.export_catalog(read_table(spark, data_dir, "tracks"), out_dir)


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored catalog and return the updated catalog."""
    out_dir = out_dir or new_scratch_path(spark, "catalog_upsert")
    return updates.upsert_catalog(
        *read_tables(spark, data_dir, "tracks", "track_updates"), out_dir
    )


def deliveries_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records in the distributor files using the catalog schema."""
    return deliveries.read_deliveries(read_table(spark, data_dir, "delivery_files"))


def delivery_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file."""
    return deliveries.infer_delivery_schemas(
        read_table(spark, data_dir, "delivery_files")
    )


def deliveries_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the distributor files into the stored catalog and return the updated catalog."""
    out_dir = out_dir or new_scratch_path(spark, "deliveries_merge")
    return deliveries.merge_deliveries(
        *read_tables(spark, data_dir, "tracks", "delivery_files"), out_dir
    )


def updates_scaled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale incoming track features by the catalog's saved standard deviations."""
    out_dir = out_dir or new_scratch_path(spark, "updates_scaled")
    updates.save_scaler(read_table(spark, data_dir, "tracks"), out_dir)
    return updates.scale_updates(read_table(spark, data_dir, "track_updates"), out_dir)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly feature drift of incoming tracks relative to the catalog."""
    return updates.compute_feature_drift(
        *read_tables(spark, data_dir, "tracks", "track_updates")
    )


# Profiling and cleaning


def top_tracks_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most popular tracks."""
    return profiling.get_top_tracks(read_table(spark, data_dir, "tracks"))


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, distinct count, range and mean of each catalog column."""
    return profiling.profile_columns(read_table(spark, data_dir, "tracks"))


def track_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report feature values and timbre vectors that are invalid for clustering and similarity."""
    out_dir = out_dir or new_scratch_path(spark, "track_validation")
    return profiling.validate_tracks(
        *read_tables(spark, data_dir, "tracks", "track_timbre"), out_dir
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each audio feature."""
    return profiling.compute_feature_histograms(read_table(spark, data_dir, "tracks"))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each feature by genre."""
    return profiling.estimate_feature_quantiles(read_table(spark, data_dir, "tracks"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the numeric columns."""
    return profiling.compute_feature_correlations(read_table(spark, data_dir, "tracks"))


def tracks_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with lowercased text and rounded features."""
    return cleaning.normalize_tracks(read_table(spark, data_dir, "tracks"))


def workout_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select high-energy, non-explicit tracks at running tempo using a SQL predicate."""
    return cleaning.select_workout_tracks(read_table(spark, data_dir, "tracks"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each track's numeric columns into a feature vector."""
    return cleaning.build_feature_vectors(read_table(spark, data_dir, "tracks"))


def features_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing audio features with the genre mean."""
    return cleaning.impute_features(read_table(spark, data_dir, "tracks"))


# Artists, genres and songs


def track_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each track's artist list into one row per credit."""
    return artists.explode_artist_credits(read_table(spark, data_dir, "tracks"))


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's tracks, main genre, popularity and audio features."""
    return artists.build_artist_profiles(read_table(spark, data_dir, "tracks"))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 most similar artists for each artist by mean feature vector."""
    return artists.find_similar_artists(read_table(spark, data_dir, "tracks"))


def genre_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean popularity and features by genre and overall."""
    return genres.compute_genre_means(read_table(spark, data_dir, "tracks"))


def genre_decade_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build starter playlists from the most popular tracks per genre and decade."""
    return genres.build_decade_playlists(read_table(spark, data_dir, "tracks"))


def genre_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature values more than 3 standard deviations from the genre mean."""
    return genres.find_genre_outliers(read_table(spark, data_dir, "tracks"))


def genre_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cosine similarity between tracks for each pair of genres."""
    return genres.compute_genre_similarity(read_table(spark, data_dir, "tracks"))


def genre_silhouette_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's genre silhouette score and nearest other genre."""
    return genres.compute_genre_silhouettes(
        *read_tables(spark, data_dir, "tracks", "track_timbre")
    )


def rerelease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs listed under multiple IDs and select the version to recommend."""
    return matching.group_rereleases(read_table(spark, data_dir, "tracks"))


def song_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text song requests to catalog tracks."""
    return matching.match_requests(
        *read_tables(spark, data_dir, "song_requests", "tracks")
    )


def song_request_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched requests to tracks, allowing one typo in the title."""
    return matching.correct_requests(
        *read_tables(spark, data_dir, "song_requests", "tracks")
    )


# Clustering


def mood_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to its nearest mood."""
    return moods.assign_moods(*read_tables(spark, data_dir, "tracks", "moods"))


def mood_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each mood's size, mean features and most distinctive feature."""
    return moods.build_mood_profiles(*read_tables(spark, data_dir, "tracks", "moods"))


def mood_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most representative tracks for each mood."""
    return moods.build_mood_playlists(*read_tables(spark, data_dir, "tracks", "moods"))


def mood_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mood's genre distribution and its lift over chance."""
    return moods.compute_mood_genre_mix(
        *read_tables(spark, data_dir, "tracks", "moods")
    )


def mood_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mood cluster separation using the silhouette score."""
    return moods.compute_mood_silhouette(
        *read_tables(spark, data_dir, "tracks", "moods")
    )


def mood_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct listeners for each mood."""
    return moods.estimate_mood_audience(
        *read_tables(spark, data_dir, "plays", "tracks", "moods")
    )


def clusters_from_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized from the moods and return the final centroids."""
    return moods.refine_moods(*read_tables(spark, data_dir, "tracks", "moods"))


# Similar tracks


def featured_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between every featured track and every catalog track."""
    return similarity.compute_similarity_matrix(
        *read_tables(spark, data_dir, "tracks", "featured_tracks")
    )


def album_track_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity of tracks within each album."""
    return similarity.score_album_track_pairs(read_table(spark, data_dir, "tracks"))


def similar_tracks_by_timbre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 recordings most similar in timbre to each featured track."""
    return similarity.find_similar_by_timbre(
        *read_tables(spark, data_dir, "track_timbre", "featured_tracks")
    )


def similar_tracks_in_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 most similar tracks within each featured track's mood."""
    return similarity.find_similar_in_mood(
        *read_tables(spark, data_dir, "tracks", "moods", "featured_tracks")
    )


def similar_tracks_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh each featured track's similar tracks from the change feed and report the changes."""
    out_dir = out_dir or new_scratch_path(spark, "similar_tracks_refresh")
    tracks, changes, featured = read_tables(
        spark, data_dir, "tracks", "track_updates", "featured_tracks"
    )
    refresh.store_similar_tracks(tracks, featured, out_dir)
    return refresh.refresh_similar_tracks(tracks, changes, featured, out_dir)


def track_neighbours_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find 10 approximate nearest neighbours for each track."""
    out_dir = out_dir or new_scratch_path(spark, "track_neighbours_approx")
    return similarity.build_track_neighbours(
        read_table(spark, data_dir, "tracks"), out_dir
    )


def timbre_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate recordings by timbre."""
    return similarity.find_near_duplicate_recordings(
        read_table(spark, data_dir, "track_timbre")
    )


def same_recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group remasters and re-releases into connected components of near-duplicate timbres."""
    return similarity.group_duplicate_recordings(
        read_table(spark, data_dir, "track_timbre")
    )


def new_track_duplicates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new recordings that are near-duplicates of existing ones, using approximate search."""
    return similarity.find_new_recording_duplicates(
        *read_tables(spark, data_dir, "track_timbre", "tracks")
    )


def playlist_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that co-occur most often in playlists, with their audio similarity."""
    return similarity.playlist_cooccurrence(
        *read_tables(spark, data_dir, "playlist_tracks", "tracks")
    )


# Playlists


def playlist_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 20 tracks nearest to each playlist's centroid."""
    return playlists.continue_playlists(
        *read_tables(spark, data_dir, "tracks", "playlist_tracks")
    )


def playlist_continuation_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 tracks per playlist using approximate nearest neighbour search on timbre."""
    return playlists.continue_by_timbre(
        *read_tables(spark, data_dir, "track_timbre", "playlist_tracks")
    )


def playlist_continuation_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 tracks per playlist using feature weights learned from the playlists."""
    tracks, entries = read_tables(spark, data_dir, "tracks", "playlist_tracks")
    scaler = feature_weights.fit_weighted_scaler(
        tracks, feature_weights.tune_feature_weights(tracks, entries)
    )
    return playlists.continue_playlists(tracks, entries, scaler=scaler)


def playlist_to_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each playlist to its target duration with similar tracks."""
    return playlists.fill_to_duration(
        *read_tables(spark, data_dir, "tracks", "playlists", "playlist_tracks")
    )


def playlist_by_mood_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tracks in proportion to each playlist's mood distribution."""
    return playlists.continue_by_mood(
        *read_tables(spark, data_dir, "tracks", "moods", "playlist_tracks")
    )


def playlist_diversified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 tracks per playlist, balancing relevance and diversity."""
    return playlists.continue_with_diversity(
        *read_tables(spark, data_dir, "tracks", "playlist_tracks")
    )


def playlist_smooth_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder each playlist so that consecutive tracks are similar."""
    return playlists.reorder_by_similarity(
        *read_tables(spark, data_dir, "tracks", "playlist_tracks")
    )


def listener_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a personalized mix of unheard tracks for each listener, with one track per artist."""
    return playlists.build_listener_mix(
        *read_tables(spark, data_dir, "tracks", "plays")
    )


def playlist_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each playlist's cohesion score and identify its least similar track."""
    return evaluation.playlist_cohesion(
        *read_tables(spark, data_dir, "tracks", "playlist_tracks")
    )


def playlist_holdout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each playlist's held-out latest track by similarity and by a popularity baseline."""
    return evaluation.compute_holdout_ranks(
        *read_tables(spark, data_dir, "tracks", "playlist_tracks")
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog coverage of the recommendations by genre."""
    return evaluation.compute_recommendation_exposure(
        *read_tables(spark, data_dir, "tracks", "playlist_tracks")
    )


def playlists_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the playlists as JSON documents, then read them back and summarize them."""
    out_dir = out_dir or new_scratch_path(spark, "playlists_publish")
    tables = read_tables(spark, data_dir, "playlists", "playlist_tracks", "tracks")
    publishing.publish_playlists(*tables, out_dir)
    return publishing.summarize_documents(publishing.read_documents(spark, out_dir))


# Machine learning models


def genre_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict genres for held-out and unlabelled tracks."""
    out_dir = out_dir or new_scratch_path(spark, "genre_prediction")
    return genre_model.predict_genres(read_table(spark, data_dir, "tracks"), out_dir)


def skip_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict skip probabilities for recent plays with a model trained on earlier plays."""
    out_dir = out_dir or new_scratch_path(spark, "skip_prediction")
    tables = read_tables(spark, data_dir, "plays", "tracks")
    return skip_model.predict_skips(*tables, out_dir, TRAINING_CUTOFF)


def similarity_weights_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn feature weights for similarity scoring from the playlists."""
    return feature_weights.tune_feature_weights(
        *read_tables(spark, data_dir, "tracks", "playlist_tracks")
    )


def listener_recommendations_learned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend 10 unheard tracks per listener using ALS collaborative filtering."""
    out_dir = out_dir or new_scratch_path(spark, "listener_recommendations_learned")
    plays = read_table(spark, data_dir, "plays")
    return collaborative.recommend_with_als(plays, out_dir, TRAINING_CUTOFF)


# Streaming


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the change feed and return the latest state of each changed track."""
    out_dir = out_dir or new_scratch_path(spark, "stream_catalog_upsert")
    stream = stream_table(spark, data_dir, "track_updates")
    catalog.start_track_states(stream, out_dir).awaitTermination()
    return catalog.read_track_states(spark, out_dir)


def stream_mood_tagging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag each incoming upsert with its nearest mood."""
    out_dir = out_dir or new_scratch_path(spark, "stream_mood_tagging")
    stream = stream_table(spark, data_dir, "track_updates")
    tables = read_tables(spark, data_dir, "tracks", "moods")
    clusters.start_mood_tagging(stream, *tables, out_dir).awaitTermination()
    return clusters.read_mood_tags(spark, out_dir)


def stream_cluster_centres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mood centroids with each week's incoming tracks."""
    out_dir = out_dir or new_scratch_path(spark, "stream_cluster_centres")
    stream = stream_table(spark, data_dir, "track_updates")
    tables = read_tables(spark, data_dir, "tracks", "moods")
    clusters.start_cluster_centres(stream, *tables, out_dir).awaitTermination()
    return clusters.read_cluster_centres(spark, out_dir)


def stream_mood_plays_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count plays, skips and late-arriving events by mood and hour."""
    out_dir = out_dir or new_scratch_path(spark, "stream_mood_plays_hourly")
    stream = stream_table(spark, data_dir, "plays")
    tables = read_tables(spark, data_dir, "tracks", "moods")
    listening.start_hourly_plays(stream, *tables, out_dir).awaitTermination()
    return listening.read_hourly_plays(spark, out_dir)


def stream_taste_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each listener's mean audio features from the stream of plays."""
    out_dir = out_dir or new_scratch_path(spark, "stream_taste_profiles")
    stream = stream_table(spark, data_dir, "plays")
    tracks = read_table(spark, data_dir, "tracks")
    listening.start_taste_profiles(stream, tracks, out_dir).awaitTermination()
    return listening.read_taste_profiles(spark, out_dir)


def stream_song_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend 10 similar tracks for each incoming song request."""
    out_dir = out_dir or new_scratch_path(spark, "stream_song_requests")
    stream = stream_table(spark, data_dir, "song_requests")
    tracks = read_table(spark, data_dir, "tracks")
    requests.start_song_requests(stream, tracks, out_dir).awaitTermination()
    return requests.read_request_playlists(spark, out_dir)
