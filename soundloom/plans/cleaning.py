"""Row-level catalogue preprocessing: normalization, imputation, vector assembly and filtering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from soundloom.functions.numbers import finite_or_null
from soundloom.functions.sql_text import double_literal
from soundloom.functions.text import clean_text
from soundloom.operators.joins import lookup
from soundloom.operators.prepare import (
    assemble_vector,
    derive_columns,
    finite_totals,
    lower_columns,
    means_from_totals,
    project,
    round_columns,
)
from soundloom.schema import FEATURES, NUMERIC_COLUMNS
from soundloom.workspace import materialize

_TEXT_COLUMNS = ("title", "artists", "album", "genre")


def normalize_tracks(tracks: DataFrame) -> DataFrame:
    """Lowercase the text columns and round the features to their display precision."""
    fraction_columns = [name for name in FEATURES if name not in ("tempo", "loudness")]
    normalized = lower_columns(
        project(tracks, ["track_id", *_TEXT_COLUMNS, *FEATURES]), _TEXT_COLUMNS
    )
    for decimals, columns in enumerate([["tempo"], ["loudness"], fraction_columns]):
        normalized = round_columns(normalized, columns, decimals)
    return normalized


def filter_by_rule(
    tracks: DataFrame,
    columns: Mapping[str, str],
    expressions: Mapping[str, str],
    rule: str,
) -> DataFrame:
    """Return the rows matching ``rule``, with renamed ``columns`` and derived ``expressions``.

    The rule and the expressions are SQL strings that reference the original column names.
    """
    return project(
        derive_columns(tracks, expressions, rule),
        {**columns, **{name: name for name in expressions}},
    )


def select_workout_tracks(tracks: DataFrame) -> DataFrame:
    """Select high-energy tracks at running tempo that are not flagged as explicit."""
    return filter_by_rule(
        tracks,
        columns={"track_id": "track_id", "title": "song", "tempo": "bpm"},
        expressions={
            "minutes": "if(duration_ms > 0, duration_ms / 60000, NULL)",
            "beats": "tempo * minutes",
            "vocal_drive": (
                "if(abs(instrumentalness) < double('inf'), try_divide(energy, instrumentalness), NULL)"
            ),
        },
        rule="energy BETWEEN 0.7 AND 1 AND tempo BETWEEN 120 AND 180 AND is_explicit IS NOT TRUE",
    )


def build_feature_vectors(
    tracks: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    on_invalid: str = "keep",
) -> DataFrame:
    """Return each track's unscaled ``features`` vector and its count of null or NaN values."""
    n_invalid_expr = " + ".join(
        f"int(isnan(features[{i}]))" for i in range(len(columns))
    )
    assembled = assemble_vector(tracks, columns, "features", on_invalid)
    return assembled.selectExpr(
        "track_id", "features", f"{n_invalid_expr} AS n_invalid"
    )


def impute_features(tracks: DataFrame) -> DataFrame:
    """Impute null and non-finite features with the genre mean, falling back to the global mean."""
    cleaned = tracks.select("track_id", "genre", *FEATURES).withColumns(
        {"genre": clean_text("genre")}
        | {name: finite_or_null(name) for name in FEATURES}
    )
    genre_totals = materialize(finite_totals(cleaned, FEATURES, ["genre"]))
    mean_exprs = means_from_totals(FEATURES)
    impute_exprs = [
        f"coalesce({name}, mean_{name}, {'NULL' if global_mean is None else double_literal(global_mean)}) AS {name}"
        for name, global_mean in zip(FEATURES, genre_totals.agg(*mean_exprs).first())
    ]
    n_missing_expr = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    return lookup(
        cleaned, genre_totals.groupBy("genre").agg(*mean_exprs), "genre", "left"
    ).selectExpr("track_id", *impute_exprs, f"{n_missing_expr} AS n_missing")
