"""DuckDB SQL equivalent of the streaming upsert's final output in :mod:`soundloom.streaming.catalog`."""

from soundloom.plans.sound_sql import format_columns
from soundloom.plans.updates_sql import LATEST_UPDATES_CTE
from soundloom.schema import TRACK_DETAIL_COLUMNS

STREAM_CATALOG_UPSERT = f"""
    WITH {LATEST_UPDATES_CTE}
    SELECT track_id, {format_columns("CASE WHEN change_type = 'upsert' THEN {c} END AS {c}", TRACK_DETAIL_COLUMNS)},
           change_type = 'delete' AS is_deleted, changed_at, update_id AS last_update_id, n_updates
    FROM latest"""
