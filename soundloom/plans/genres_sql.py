"""DuckDB SQL for the results of :mod:`soundloom.plans.genres`."""

from soundloom.plans.profiling_sql import FEATURE_VALUES_CTE
from soundloom.plans.sound_sql import (
    FINITE_MEANS,
    GENRE,
    TIMBRES_CTE,
    VECTORS_CTE,
    clean,
    cosine,
    place,
)

GENRE_FEATURE_MEANS = f"""
    SELECT false AS is_total, {GENRE} AS genre, count(*) AS n_tracks, {FINITE_MEANS}
    FROM tracks GROUP BY 2
    UNION ALL
    SELECT true, 'all', count(*), {FINITE_MEANS} FROM tracks"""

GENRE_DECADE_PLAYLISTS = f"""
    SELECT genre, decade, {place("genre, decade", "popularity DESC, track_id")} AS position,
           track_id, title, popularity
    FROM (SELECT * REPLACE ({clean("genre")} AS genre), (floor(year(release_date) / 10) * 10)::INT AS decade
          FROM tracks)
    WHERE genre IS NOT NULL AND decade IS NOT NULL AND popularity IS NOT NULL
    QUALIFY position <= 20"""

GENRE_OUTLIERS = f"""
    WITH {FEATURE_VALUES_CTE},
    finite AS (SELECT * REPLACE ({clean("genre")} AS genre) FROM cells WHERE isfinite(value)),
    norms AS (
        SELECT genre, feature, avg(value) AS genre_mean, stddev_samp(value) AS spread
        FROM finite GROUP BY ALL HAVING min(value) < max(value))
    SELECT track_id, feature, genre, value, genre_mean, (value - genre_mean) / spread AS z_score
    FROM finite JOIN norms USING (genre, feature) WHERE abs(z_score) > 3"""

GENRE_SIMILARITY_MATRIX = f"""
    WITH {VECTORS_CTE}, labelled AS MATERIALIZED (SELECT track_id, {GENRE} AS genre, v FROM vectors)
    SELECT a.genre AS genre_a, b.genre AS genre_b,
           count(*) FILTER (a.track_id <> b.track_id) AS n_pairs,
           avg({cosine("a.v", "b.v")}) FILTER (a.track_id <> b.track_id) AS mean_score
    FROM labelled a, labelled b GROUP BY ALL"""

GENRE_SILHOUETTE_COSINE = f"""
    WITH {TIMBRES_CTE},
    labelled AS MATERIALIZED (
        SELECT track_id, {clean("genre")} AS label, v FROM tracks JOIN timbres USING (track_id)
        WHERE label IS NOT NULL AND len([x FOR x IN v IF x <> 0]) > 0),
    gaps AS (
        SELECT a.track_id, a.label AS genre, b.label AS other,
               round(avg(1 - {cosine("a.v", "b.v")}), 13) AS gap
        FROM labelled a JOIN labelled b ON a.track_id <> b.track_id GROUP BY ALL),
    sides AS (
        SELECT track_id, min(gap) FILTER (genre = other) AS a, min(gap) FILTER (genre <> other) AS b,
               first(other ORDER BY gap, other) FILTER (genre <> other) AS nearest_genre
        FROM gaps GROUP BY track_id)
    SELECT track_id, label AS genre, nearest_genre,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
    FROM labelled LEFT JOIN sides USING (track_id)"""
