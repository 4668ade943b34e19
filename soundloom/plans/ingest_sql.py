"""DuckDB SQL for the results of :mod:`soundloom.plans.ingest`."""

from soundloom.plans.sound_sql import format_columns

CATALOG_EXPORT = f"""
    SELECT * REPLACE ({format_columns("nullif({c}, '') AS {c}", ["title", "artists", "album", "genre"])})
    FROM tracks"""
