"""DuckDB SQL for the results of :mod:`soundloom.plans.matching`."""

from soundloom.plans.sound_sql import ARTIST_NAMES, clean

_MOST_POPULAR = "first(track_id ORDER BY popularity DESC NULLS LAST, track_id)"

RERELEASE_GROUPS = f"""
    WITH songs AS (
        SELECT track_id, popularity, {clean("title")} AS name, list_sort(list_distinct({ARTIST_NAMES})) AS credited,
               CASE WHEN name IS NULL OR coalesce(len(credited), 0) = 0 THEN track_id END AS alone
        FROM tracks)
    SELECT *, track_id = canonical_id AS is_canonical
    FROM (SELECT unnest(list(track_id)) AS track_id, {_MOST_POPULAR} AS canonical_id, count(*) AS n_versions
          FROM songs GROUP BY name, credited, alone)"""


def request_matches_cte(table: str) -> str:
    """Build the ``matches`` CTE: each request's best ``track_id`` in ``table``, and ``n_matches``."""
    return f"""
        asked AS (
            SELECT DISTINCT request_id, {clean("title_text")} AS typed, {clean("artist_text")} AS artist
            FROM song_requests),
        songs AS (SELECT track_id, popularity, {clean("title")} AS name, {ARTIST_NAMES} AS credited FROM {table}),
        matches AS (
            SELECT request_id, {_MOST_POPULAR} AS track_id, count(*) AS n_matches
            FROM asked JOIN songs ON typed = name
            WHERE artist IS NULL OR list_contains(credited, artist) GROUP BY request_id)"""


SONG_REQUEST_MATCHES = f"""
    WITH {request_matches_cte("tracks")}
    SELECT request_id, track_id, coalesce(m.n_matches, 0) AS n_matches,
           CASE WHEN m.n_matches > 1 THEN 'ambiguous' WHEN m.n_matches = 1 THEN 'matched'
                ELSE 'unmatched' END AS status
    FROM asked LEFT JOIN matches m USING (request_id)"""

SONG_REQUEST_CORRECTIONS = f"""
    WITH {request_matches_cte("tracks")}
    SELECT request_id, {_MOST_POPULAR} AS track_id, count(*) AS n_matches
    FROM (FROM asked ANTI JOIN matches USING (request_id))
    JOIN songs ON abs(length(typed) - length(name)) <= 1
    WHERE (artist IS NULL OR list_contains(credited, artist))
      AND list_bool_or([
          left(typed, i) = left(name, i) AND (
              substr(typed, i + 2) IN (substr(name, i + 1), substr(name, i + 2))
              OR substr(typed, i + 1) = substr(name, i + 2)
              OR substr(typed, i + 1) = name[i + 2] || name[i + 1] || substr(name, i + 3))
          FOR i IN range(length(typed) + 1)])
    GROUP BY request_id"""
