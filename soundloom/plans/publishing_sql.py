"""DuckDB SQL equivalent of the document summary in :mod:`soundloom.plans.publishing`."""

_ENTRY_ORDER_BY = "ORDER BY slot NULLS LAST, added_at NULLS LAST, track_id"

PLAYLISTS_PUBLISH = f"""
    WITH entries AS (SELECT * FROM (SELECT DISTINCT * FROM playlist_tracks) JOIN tracks USING (track_id))
    SELECT playlist_id, playlist_name, count(track_id) AS n_entries,
           coalesce(sum(duration_ms), 0)::BIGINT AS total_ms,
           coalesce(string_agg(track_id, ',' {_ENTRY_ORDER_BY}), '') AS track_ids,
           first(title {_ENTRY_ORDER_BY}) AS first_title
    FROM playlists LEFT JOIN entries USING (playlist_id) GROUP BY playlist_id, playlist_name"""
