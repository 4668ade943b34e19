"""DuckDB SQL equivalents of the plans in :mod:`soundloom.plans.updates`."""

from soundloom.plans.sound_sql import IS_USABLE, VECTORS_CTE, format_columns
from soundloom.schema import CATALOG_SCHEMA

UPSERTS_CTE = """
    upserts AS (
        SELECT DISTINCT * FROM track_updates WHERE change_type = 'upsert' AND track_id IS NOT NULL)"""

LATEST_UPDATES_CTE = """
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY track_id) AS n_updates
        FROM (SELECT DISTINCT * FROM track_updates)
        WHERE change_type IN ('upsert', 'delete') AND track_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

CATALOG_UPSERT = f"""
    WITH {LATEST_UPDATES_CTE}
    SELECT {", ".join(CATALOG_SCHEMA)}, update_id AS last_update_id FROM latest WHERE change_type = 'upsert'
    UNION ALL
    SELECT *, NULL FROM tracks ANTI JOIN latest USING (track_id)"""

UPDATES_SCALED = f"""
    WITH {VECTORS_CTE}, {UPSERTS_CTE}
    SELECT update_id, track_id, {format_columns("coalesce({c} / spread_{c}, 0) AS scaled_{c}")}
    FROM upserts, stats WHERE {IS_USABLE}"""

_WEEKLY_DRIFT_TEMPLATE = """
    SELECT week_start, '{c}' AS feature, count(*) AS n_updates, avg({c}) AS week_mean,
           (avg({c}) - mean_{c}) / spread_{c} AS mean_shift,
           stddev_samp({c}) / spread_{c} AS spread_ratio
    FROM dated, stats GROUP BY week_start, mean_{c}, spread_{c}"""

FEATURE_DRIFT = f"""
    WITH {VECTORS_CTE}, {UPSERTS_CTE},
    dated AS (SELECT *, date_trunc('week', changed_at)::DATE AS week_start FROM upserts WHERE {IS_USABLE})
    {format_columns(_WEEKLY_DRIFT_TEMPLATE, separator=" UNION ALL ")}"""
