"""Reference DuckDB queries for :mod:`soundloom.plans.artists`."""

from soundloom.plans.sound_sql import (
    FINITE_MEANS,
    ARTIST_NAMES,
    VECTORS_CTE,
    clean,
    mean,
    place,
    score,
)

TRACK_ARTIST_CREDITS = f"""
    SELECT track_id, (nth - 1)::INT AS position, credit, {clean("credit")} AS artist, n::INT AS n_credits
    FROM (SELECT track_id, unnest(pieces) AS credit, generate_subscripts(pieces, 1) AS nth, len(pieces) AS n
          FROM (SELECT track_id, string_split(artists, ';') AS pieces FROM tracks))"""

ARTIST_PROFILES = f"""
    WITH credits AS (
        SELECT *, unnest(list_distinct({ARTIST_NAMES})) AS artist, ({ARTIST_NAMES})[1] AS leader FROM tracks),
    main AS (
        SELECT artist, first(label ORDER BY n DESC, label) AS main_genre
        FROM (SELECT artist, {clean("genre")} AS label, count(*) AS n FROM credits GROUP BY ALL)
        WHERE label IS NOT NULL GROUP BY artist)
    SELECT artist, count(*) AS n_tracks, count(*) FILTER (artist = leader) AS n_lead, main_genre,
           {FINITE_MEANS}
    FROM credits LEFT JOIN main USING (artist) GROUP BY artist, main_genre"""

SIMILAR_ARTISTS = f"""
    WITH {VECTORS_CTE},
    sounds AS MATERIALIZED (
        SELECT artist, {mean("v")} AS v
        FROM (SELECT v, unnest(list_distinct({ARTIST_NAMES})) AS artist FROM vectors) GROUP BY artist)
    SELECT a.artist, {place("a.artist", score("a.v", "b.v") + " DESC, b.artist")} AS rank,
           b.artist AS similar_artist, {score("a.v", "b.v")} AS score
    FROM sounds a JOIN sounds b ON a.artist <> b.artist QUALIFY rank <= 5"""
