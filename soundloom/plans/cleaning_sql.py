"""DuckDB SQL for the results of :mod:`soundloom.plans.cleaning`."""

from soundloom.plans.sound_sql import clean, format_columns
from soundloom.schema import FEATURES, NUMERIC_COLUMNS


def _round_sql(name: str) -> str:
    scale = {"tempo": 0, "loudness": 1}.get(name, 2)
    decimal_expr = f"try_cast({name}::VARCHAR AS DECIMAL(38, 20))"
    return (
        f"coalesce(round({decimal_expr}, {scale})::VARCHAR::DOUBLE, {name}) AS {name}"
    )


TRACKS_NORMALIZED = f"""
    SELECT track_id, {format_columns("lower({c}) AS {c}", ["title", "artists", "album", "genre"])},
           {", ".join(map(_round_sql, FEATURES))}
    FROM tracks"""

WORKOUT_TRACKS = """
    SELECT track_id, title AS song, tempo AS bpm,
           CASE WHEN duration_ms > 0 THEN duration_ms / 60000 END AS minutes,
           CASE WHEN duration_ms > 0 THEN tempo * (duration_ms / 60000) END AS beats,
           CASE WHEN isfinite(instrumentalness) THEN energy / nullif(instrumentalness, 0) END
               AS vocal_drive
    FROM tracks
    WHERE energy BETWEEN 0.7 AND 1 AND tempo BETWEEN 120 AND 180 AND is_explicit IS NOT TRUE"""

FEATURE_VECTORS = f"""
    SELECT *, len([x FOR x IN features IF isnan(x)])::INT AS n_invalid
    FROM (SELECT track_id, [{format_columns("coalesce({c}::DOUBLE, 'NaN')", NUMERIC_COLUMNS)}] AS features
          FROM tracks)"""

_IMPUTE_TEMPLATE = """coalesce({c}, CASE WHEN genre IS NOT NULL THEN avg({c}) OVER (PARTITION BY genre) END,
                      avg({c}) OVER ()) AS {c}"""

FEATURES_IMPUTED = f"""
    SELECT track_id, {format_columns(_IMPUTE_TEMPLATE)}, {format_columns("(t.{c} IS NULL)::INT", separator=" + ")} AS n_missing
    FROM (SELECT track_id, {clean("genre")} AS genre, {format_columns("CASE WHEN isfinite({c}) THEN {c} END AS {c}")}
          FROM tracks) t"""
