"""DuckDB SQL for the final tables of :mod:`soundloom.streaming.listening`."""

from soundloom.plans.sound_sql import IS_USABLE, MOODS_CTE, format_columns

STREAM_MOOD_PLAYS_HOURLY = f"""
    WITH {MOODS_CTE}
    SELECT date_trunc('hour', played_at) AS hour_start, mood_id, count(*) FILTER (NOT is_late) AS n_plays,
           count(*) FILTER (NOT is_late AND skipped) AS n_skipped, count(*) FILTER (is_late) AS n_late
    FROM (SELECT DISTINCT *, received_at > played_at + INTERVAL 24 HOURS AS is_late FROM plays)
    JOIN tagged USING (track_id)
    WHERE played_at IS NOT NULL GROUP BY ALL"""

STREAM_TASTE_PROFILES = f"""
    SELECT listener_id, count(*) AS n_listens, sum(ms_played)::BIGINT AS total_ms,
           max(played_at) AS last_played_at, {format_columns("sum({c} * ms_played) / sum(ms_played) AS mean_{c}")}
    FROM (SELECT DISTINCT * FROM plays) JOIN tracks USING (track_id)
    WHERE listener_id IS NOT NULL AND ms_played >= 30000 AND {IS_USABLE} GROUP BY listener_id"""
