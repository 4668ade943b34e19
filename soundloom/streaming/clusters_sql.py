"""DuckDB SQL for the final tags of :mod:`soundloom.streaming.clusters`."""

from soundloom.plans.sound_sql import IS_USABLE, MOODS_CTE, Z_VECTOR
from soundloom.plans.updates_sql import UPSERTS_CTE

STREAM_MOOD_TAGGING = f"""
    WITH {MOODS_CTE}, {UPSERTS_CTE},
    gaps AS (
        SELECT update_id, mood_id, list_distance({Z_VECTOR}, centre) AS gap
        FROM upserts, stats, centres WHERE {IS_USABLE})
    SELECT update_id, track_id, first(mood_id ORDER BY gap, mood_id) AS mood_id, min(gap) AS distance
    FROM upserts LEFT JOIN gaps USING (update_id) GROUP BY update_id, track_id"""
