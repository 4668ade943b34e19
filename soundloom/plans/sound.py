"""Build the audio feature and timbre vectors used to compare tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, expr

from soundloom.functions.numbers import all_finite
from soundloom.functions.vectors import (
    as_vector,
    is_finite_vector,
    is_nonzero,
    normalize_vectors,
)
from soundloom.operators.scaling import Scaler
from soundloom.schema import FEATURES, TIMBRE_DIM

Z_COLUMNS = tuple(f"z_{name}" for name in FEATURES)


def filter_usable(df: DataFrame) -> DataFrame:
    """Return the rows whose audio features are all finite."""
    return df.where(all_finite(*FEATURES))


def fit_scaler(tracks: DataFrame) -> Scaler:
    """Fit a scaler (mean and standard deviation) to the audio features of the usable tracks."""
    return Scaler.fit(filter_usable(tracks), FEATURES)


def build_track_vectors(
    tracks: DataFrame, *extra_cols: Column | str, scaler: Scaler | None = None
) -> DataFrame:
    """Return ``track_id``, ``extra_cols`` and a ``vector`` of feature z-scores for each usable track.

    Features are centred as well as scaled. Without centring, the vectors would all point in nearly
    the same direction and every cosine similarity would be close to 1.
    """
    scaler = scaler or fit_scaler(tracks)
    return tracks.where(all_finite(*scaler.columns)).select(
        "track_id", *extra_cols, scaler.vector()
    )


def build_timbre_vectors(track_timbre: DataFrame, widen: bool = True) -> DataFrame:
    """Return ``(track_id, vector)`` for timbres with exactly ``TIMBRE_DIM`` elements, all finite.

    Elements are cast to double unless ``widen`` is false. Keeping the stored type halves their shuffle size.
    """
    valid_timbres = track_timbre.where(
        (array_size("timbre") == TIMBRE_DIM) & is_finite_vector("timbre")
    )
    vector = as_vector(
        expr("cast(timbre AS array<double>)" if widen else "timbre"),
        "vector",
        TIMBRE_DIM,
    )
    return valid_timbres.select("track_id", vector)


def build_unit_timbre_vectors(track_timbre: DataFrame) -> DataFrame:
    """Normalize valid timbre vectors to unit length, dropping zero vectors, which have no direction."""
    return normalize_vectors(
        build_timbre_vectors(track_timbre).where(is_nonzero("vector")), "vector"
    )
