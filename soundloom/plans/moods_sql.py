"""DuckDB SQL for the results of :mod:`soundloom.plans.moods`."""

from soundloom.plans.sound_sql import GENRE, MOODS_CTE, format_columns, mean, place
from soundloom.schema import FEATURES

MOOD_ASSIGNMENT = f"""
    WITH {MOODS_CTE}
    SELECT track_id, a.mood_id, a.mood_name, a.distance, b.mood_id AS second_mood_id
    FROM tracks
    LEFT JOIN (FROM mood_order WHERE nth = 1) a USING (track_id)
    LEFT JOIN (FROM mood_order WHERE nth = 2) b USING (track_id)"""

MOOD_PROFILES = f"""
    WITH {MOODS_CTE},
    profiles AS (
        SELECT mood_id, count(*) AS n, {format_columns("avg({c}) AS mean_{c}")},
               [{format_columns("abs(round(avg(v[{i}]), 6))")}] AS sizes
        FROM tagged GROUP BY mood_id)
    SELECT mood_id, mood_name, coalesce(n, 0) AS n_tracks, {format_columns("mean_{c}")},
           {list(FEATURES)}[list_position(sizes, list_max(sizes))] AS top_feature
    FROM moods LEFT JOIN profiles USING (mood_id)"""

MOOD_PLAYLISTS = f"""
    WITH {MOODS_CTE}, middles AS (SELECT mood_id, {mean("v")} AS middle FROM tagged GROUP BY mood_id)
    SELECT mood_id, {place("mood_id", "distance, track_id")} AS position, track_id, title, distance
    FROM (SELECT *, round(list_distance(v, middle), 6) AS distance FROM tagged JOIN middles USING (mood_id))
    QUALIFY position <= 20"""

MOOD_GENRE_MIX = f"""
    WITH {MOODS_CTE},
    counts AS (SELECT mood_id, {GENRE} AS genre, count(*) AS n_tracks FROM tagged GROUP BY 1, 2)
    SELECT *, n_tracks / sum(n_tracks) OVER by_mood AS mood_share,
           n_tracks / sum(n_tracks) OVER by_genre AS genre_share,
           (n_tracks / sum(n_tracks) OVER by_mood)
               / (sum(n_tracks) OVER by_genre / sum(n_tracks) OVER ()) AS lift,
           {place("mood_id", "n_tracks DESC, genre")} = 1 AS is_main
    FROM counts WINDOW by_mood AS (PARTITION BY mood_id), by_genre AS (PARTITION BY genre)"""

MOOD_SILHOUETTE = f"""
    WITH {MOODS_CTE},
    gaps AS (
        SELECT a.track_id, b.mood_id, a.mood_id = b.mood_id AS is_own,
               avg(list_distance(a.v, b.v) ** 2) AS gap
        FROM tagged a JOIN tagged b ON a.track_id <> b.track_id GROUP BY ALL),
    sides AS (
        SELECT track_id, min(gap) FILTER (is_own) AS a, min(gap) FILTER (NOT is_own) AS b
        FROM gaps GROUP BY track_id),
    scores AS (
        SELECT mood_id, CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS s
        FROM tagged LEFT JOIN sides USING (track_id))
    SELECT mood_id, count(*) AS n_tracks, avg(s) AS silhouette,
           (SELECT avg(s) FROM scores) AS overall_silhouette
    FROM scores GROUP BY mood_id"""
