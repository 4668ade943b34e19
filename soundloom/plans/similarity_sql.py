"""DuckDB SQL equivalents of the plans in :mod:`soundloom.plans.similarity`."""

from soundloom.plans.sound_sql import (
    MOODS_CTE,
    ARTIST_NAMES,
    SEEDS_CTE,
    TIMBRES_CTE,
    VECTORS_CTE,
    clean,
    featured_neighbours_sql,
    place,
    score,
)

FEATURED_SIMILARITY_MATRIX = f"""
    WITH {VECTORS_CTE}
    SELECT a.track_id AS left_id, b.track_id AS right_id, {score("a.v", "b.v")} AS score
    FROM vectors a, vectors b WHERE a.track_id IN (SELECT track_id FROM featured_tracks)"""

ALBUM_TRACK_PAIRS = f"""
    WITH {VECTORS_CTE},
    blocks AS (SELECT track_id, v, ({ARTIST_NAMES})[1] AS lead_artist, {clean("album")} AS album FROM vectors)
    SELECT a.track_id AS left_id, b.track_id AS right_id, lead_artist, album,
           {score("a.v", "b.v")} AS score
    FROM blocks a JOIN blocks b USING (lead_artist, album) WHERE a.track_id < b.track_id"""

SIMILAR_TRACKS_BY_TIMBRE = f"WITH {TIMBRES_CTE} {featured_neighbours_sql('timbres')}"

SIMILAR_TRACKS_IN_MOOD = f"""
    WITH {MOODS_CTE}
    SELECT seed_id, own.rank, track_id, mood_id, own.score, overall.rank IS NOT NULL AS in_overall_top
    FROM ({featured_neighbours_sql("tagged", "s.mood_id = t.mood_id")}) own
    LEFT JOIN ({featured_neighbours_sql("tagged")}) overall USING (seed_id, track_id)
    JOIN tagged USING (track_id)"""

_CLOSE_PAIRS = f"""
    SELECT a.track_id AS left_id, b.track_id AS right_id, {score("a.v", "b.v")} AS score
    FROM timbres a JOIN timbres b ON a.track_id < b.track_id WHERE score >= 0.95"""

TIMBRE_CLOSE_PAIRS = f"WITH {TIMBRES_CTE} {_CLOSE_PAIRS}"

SAME_RECORDING_GROUPS = f"""
    WITH RECURSIVE {TIMBRES_CTE},
    pairs AS MATERIALIZED ({_CLOSE_PAIRS}),
    links AS (SELECT unnest([left_id, right_id]) AS here, unnest([right_id, left_id]) AS there FROM pairs),
    reached(track_id, here) AS (
        SELECT track_id, track_id FROM timbres
        UNION
        SELECT track_id, there FROM reached JOIN links USING (here))
    SELECT track_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY track_id"""

PLAYLIST_COOCCURRENCE = f"""
    WITH {VECTORS_CTE}, {SEEDS_CTE},
    entries AS (SELECT playlist_id, track_id, count(*) OVER (PARTITION BY track_id) AS n FROM seeds),
    pairs AS (
        SELECT a.track_id, b.track_id AS neighbour_id, count(*) AS n_shared,
               round(count(*) / sqrt(a.n * b.n), 6) AS score
        FROM entries a JOIN entries b USING (playlist_id) WHERE a.track_id <> b.track_id
        GROUP BY a.track_id, b.track_id, a.n, b.n HAVING count(*) >= 2)
    SELECT p.track_id, {place("p.track_id", "score DESC, neighbour_id")} AS rank,
           neighbour_id, n_shared, score, {score("a.v", "b.v")} AS sound_score
    FROM pairs p JOIN vectors a USING (track_id) JOIN vectors b ON b.track_id = neighbour_id
    QUALIFY rank <= 10"""
