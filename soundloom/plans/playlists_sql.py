"""DuckDB SQL for the results of :mod:`soundloom.plans.playlists`."""

from soundloom.plans.sound_sql import (
    MOODS_CTE,
    ARTIST_NAMES,
    SEEDS_CTE,
    VECTORS_CTE,
    cosine,
    mean,
    place,
    score,
)

# ``candidates`` ranks, for each playlist, every track with valid features that is not already in it.
CANDIDATES_CTE = f"""{VECTORS_CTE}, {SEEDS_CTE},
    tastes AS (SELECT playlist_id, {mean("v")} AS taste FROM seeds GROUP BY playlist_id),
    candidates AS (
        SELECT *, {place("playlist_id", "score DESC, track_id")} AS nth
        FROM (SELECT playlist_id, track_id, {score("v", "taste")} AS score FROM tastes, vectors)
        ANTI JOIN seeds USING (playlist_id, track_id))"""

PLAYLIST_CONTINUATION = f"""
    WITH {CANDIDATES_CTE}
    SELECT playlist_id, nth AS position, track_id, score FROM candidates WHERE nth <= 20"""

PLAYLIST_TO_LENGTH = f"""
    WITH {CANDIDATES_CTE}
    SELECT playlist_id, {place("playlist_id", "nth")} AS position, track_id, score,
           (sum(duration_ms) OVER (PARTITION BY playlist_id ORDER BY nth))::BIGINT AS total_ms
    FROM candidates JOIN playlists USING (playlist_id) JOIN tracks USING (track_id)
    WHERE duration_ms > 0 AND (allow_explicit IS NOT FALSE OR NOT is_explicit)
    QUALIFY total_ms <= coalesce(target_minutes, 60)::BIGINT * 60000"""

PLAYLIST_BY_MOOD_MIX = f"""
    WITH {MOODS_CTE}, {SEEDS_CTE},
    sides AS (
        SELECT playlist_id, mood_id, {mean("seeds.v")} AS taste,
               ceil(20 * count(*) / sum(count(*)) OVER (PARTITION BY playlist_id)) AS places
        FROM seeds JOIN tagged USING (track_id) GROUP BY playlist_id, mood_id)
    SELECT playlist_id, mood_id, {place("playlist_id, mood_id", "score DESC, track_id")} AS rank,
           track_id, score
    FROM (SELECT playlist_id, mood_id, places, track_id, {score("v", "taste")} AS score
          FROM sides JOIN tagged USING (mood_id))
    ANTI JOIN seeds USING (playlist_id, track_id)
    QUALIFY rank <= places"""

# Each step keeps the remaining tracks with their max cosine similarity to any selected track; rank 1 is next.
PLAYLIST_DIVERSIFIED = f"""
    WITH RECURSIVE {CANDIDATES_CTE},
    steps AS (
        SELECT *, {place("playlist_id", "gain DESC, track_id")} AS nth
        FROM (SELECT playlist_id, 1 AS step, track_id, v, {cosine("v", "taste")} AS fit,
                     NULL::DOUBLE AS likeness, round(0.5 * fit, 6) AS gain
              FROM candidates JOIN tastes USING (playlist_id) JOIN vectors USING (track_id)
              WHERE nth <= 100)
        UNION ALL
        SELECT *, {place("playlist_id", "offer DESC, track_id")}
        FROM (SELECT playlist_id, t.step + 1, t.track_id, t.v, t.fit,
                     greatest(t.likeness, {cosine("t.v", "pick.v")}) AS closest,
                     round(0.5 * t.fit - 0.5 * closest, 6) AS offer
              FROM steps t JOIN steps pick USING (playlist_id)
              WHERE pick.nth = 1 AND t.nth > 1 AND t.step < 20))
    SELECT playlist_id, step AS position, track_id, round(fit, 6) + 0.0 AS score, gain + 0.0 AS gain
    FROM steps WHERE nth = 1"""

PLAYLIST_SMOOTH_ORDER = f"""
    WITH RECURSIVE {VECTORS_CTE}, {SEEDS_CTE},
    steps AS (
        SELECT playlist_id, 1 AS step, track_id, v, NULL::DOUBLE AS step_score,
               {place("playlist_id", "energy, track_id")} AS nth
        FROM seeds
        UNION ALL
        SELECT playlist_id, t.step + 1, t.track_id, t.v, {score("t.v", "pick.v")},
               {place("playlist_id", score("t.v", "pick.v") + " DESC, t.track_id")}
        FROM steps t JOIN steps pick USING (playlist_id) WHERE pick.nth = 1 AND t.nth > 1)
    SELECT playlist_id, step AS position, track_id, step_score FROM steps WHERE nth = 1"""

LISTENER_MIX = f"""
    WITH {VECTORS_CTE},
    tastes AS (
        SELECT listener_id, {mean("v")} AS taste
        FROM (SELECT DISTINCT * FROM plays) JOIN vectors USING (track_id)
        WHERE listener_id IS NOT NULL AND ms_played >= 30000 GROUP BY listener_id),
    led AS MATERIALIZED (SELECT track_id, v, ({ARTIST_NAMES})[1] AS leader FROM vectors),
    kept AS (
        SELECT * FROM (SELECT listener_id, track_id, leader, {score("v", "taste")} AS score FROM tastes, led)
        ANTI JOIN plays USING (listener_id, track_id)
        QUALIFY leader IS NULL OR {place("listener_id, leader", "score DESC, track_id")} = 1)
    SELECT listener_id, {place("listener_id", "score DESC, track_id")} AS position, track_id, score
    FROM kept QUALIFY position <= 20"""
