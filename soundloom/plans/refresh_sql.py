"""DuckDB SQL equivalent of :mod:`soundloom.plans.refresh`, computed by comparing two full builds."""

from soundloom.plans.sound_sql import (
    IS_USABLE,
    VECTORS_CTE,
    Z_VECTOR,
    featured_neighbours_sql,
)
from soundloom.plans.updates_sql import CATALOG_UPSERT

SIMILAR_TRACKS_REFRESH = f"""
    WITH {VECTORS_CTE},
    updated AS MATERIALIZED (
        SELECT track_id, {Z_VECTOR} AS v FROM ({CATALOG_UPSERT}), stats WHERE {IS_USABLE})
    SELECT seed_id, track_id, a.rank AS old_rank, b.rank AS new_rank, b.score AS new_score
    FROM ({featured_neighbours_sql("vectors")}) a
    FULL JOIN ({featured_neighbours_sql("updated")}) b USING (seed_id, track_id)"""
