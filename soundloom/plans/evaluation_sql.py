"""DuckDB SQL for the results of :mod:`soundloom.plans.evaluation`."""

from soundloom.plans.playlists_sql import CANDIDATES_CTE
from soundloom.plans.sound_sql import (
    GENRE,
    SEEDS_CTE,
    VECTORS_CTE,
    cosine,
    mean,
    place,
    score,
)

PLAYLIST_COHESION = f"""
    WITH {VECTORS_CTE}, {SEEDS_CTE},
    fits AS (
        SELECT playlist_id, a.track_id, avg({cosine("a.v", "b.v")}) AS fit
        FROM seeds a JOIN seeds b USING (playlist_id) WHERE a.track_id <> b.track_id GROUP BY ALL)
    SELECT playlist_id, count(*) AS n_tracks, avg(fit) AS cohesion,
           first(track_id ORDER BY round(fit, 6), track_id) AS odd_track_id,
           min(round(fit, 6)) + 0.0 AS odd_fit
    FROM fits GROUP BY playlist_id"""

PLAYLIST_HOLDOUT_RANKS = f"""
    WITH {VECTORS_CTE}, {SEEDS_CTE},
    hidden AS (
        SELECT playlist_id, first(track_id ORDER BY added_at DESC NULLS LAST, track_id DESC) AS held_out_id
        FROM playlist_tracks JOIN vectors USING (track_id) GROUP BY playlist_id),
    shown AS (SELECT * FROM seeds JOIN hidden USING (playlist_id) WHERE track_id <> held_out_id),
    tastes AS (SELECT playlist_id, held_out_id, {mean("v")} AS taste FROM shown GROUP BY 1, 2),
    ranked AS (
        SELECT playlist_id, held_out_id, count(*) OVER (PARTITION BY playlist_id) AS n_candidates, score,
               {place("playlist_id", "score DESC, track_id")}::BIGINT AS rank,
               {place("playlist_id", "popularity DESC NULLS LAST, track_id")}::BIGINT AS popularity_rank
        FROM (SELECT playlist_id, held_out_id, track_id, popularity, {score("v", "taste")} AS score
              FROM tastes, vectors)
        ANTI JOIN (SELECT playlist_id, track_id FROM shown) USING (playlist_id, track_id)
        QUALIFY track_id = held_out_id)
    SELECT *, rank <= 20 AS is_hit FROM ranked"""

RECOMMENDATION_EXPOSURE = f"""
    WITH {CANDIDATES_CTE},
    slots AS (SELECT track_id, count(*) AS n FROM candidates WHERE nth <= 20 GROUP BY track_id)
    SELECT {GENRE} AS genre, count(*) AS n_tracks, count(n) AS n_reached, count(n) / count(*) AS coverage,
           coalesce(sum(n), 0)::BIGINT AS n_slots, coalesce(max(n), 0) AS max_slots
    FROM vectors LEFT JOIN slots USING (track_id) GROUP BY 1"""
