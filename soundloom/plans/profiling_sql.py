"""DuckDB SQL equivalents of the plans in :mod:`soundloom.plans.profiling`."""

from soundloom.plans.sound_sql import format_columns
from soundloom.schema import CATALOG_SCHEMA, NUMERIC_COLUMNS

TOP_TRACKS_PREVIEW = """
    SELECT (row_number() OVER (ORDER BY popularity DESC NULLS LAST, track_id))::INT AS position,
           track_id, title, artists, genre, popularity
    FROM tracks QUALIFY position <= 100"""


def _column_profile_sql(name: str, data_type: str) -> str:
    is_valid = {
        "string": f"trim({name}, ' ') <> ''",
        "double": f"isfinite({name})",
    }.get(data_type, "true")
    measure = {"string": f"length({name})", "date": "NULL", "boolean": "NULL"}.get(
        data_type, name
    )
    measure = f"CASE WHEN {is_valid} THEN {measure}::DOUBLE END"
    return f"""
        SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(*) FILTER (NOT {is_valid}) AS n_unusable,
               count(DISTINCT {name}) FILTER ({is_valid}) AS n_distinct,
               min({measure}) AS min_value, max({measure}) AS max_value, avg({measure}) AS mean_value
        FROM tracks"""


CATALOG_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(*column) for column in CATALOG_SCHEMA.items()
)

# Unpivot to one row per track and feature, with the feature's expected range.
FEATURE_VALUES_CTE = f"""
    cells AS (
        SELECT *, CASE feature WHEN 'loudness' THEN -60 ELSE 0 END AS low,
               CASE feature WHEN 'loudness' THEN 0 WHEN 'tempo' THEN 250 ELSE 1 END AS high
        FROM (SELECT track_id, genre, unnest([{format_columns("'{c}'")}]) AS feature,
                     unnest([{format_columns("{c}")}]) AS value
              FROM tracks))"""

TRACK_VALIDATION = f"""
    WITH {FEATURE_VALUES_CTE}
    SELECT * FROM (
        SELECT track_id, feature AS column_name,
               CASE WHEN value IS NULL THEN 'missing'
                    WHEN NOT isfinite(value) THEN 'not_finite'
                    WHEN value NOT BETWEEN low AND high OR (feature = 'tempo' AND value = 0)
                        THEN 'out_of_range' END AS problem
        FROM cells
        UNION ALL
        SELECT track_id, 'timbre',
               CASE WHEN timbre IS NULL THEN 'missing'
                    WHEN len(timbre) <> 24 THEN 'wrong_length'
                    WHEN len([x FOR x IN timbre IF isfinite(x)]) < 24 THEN 'not_finite'
                    WHEN len([x FOR x IN timbre IF x = 0]) = 24 THEN 'zero_vector' END
        FROM tracks LEFT JOIN track_timbre USING (track_id))
    WHERE problem IS NOT NULL"""

FEATURE_HISTOGRAMS = f"""
    WITH {FEATURE_VALUES_CTE},
    binned AS (
        SELECT feature, value,
               CASE WHEN value < low THEN -1 WHEN value > high THEN 20
                    ELSE least(floor(20 * (value - low) / (high - low)), 19) END AS bin
        FROM cells WHERE isfinite(value)),
    grid AS (SELECT feature, bin FROM unnest([{format_columns("'{c}'")}]) f(feature), range(-1, 21) b(bin))
    SELECT feature, grid.bin::INT AS bin, count(value) AS n_tracks,
           count(value) / nullif(sum(count(value)) OVER (PARTITION BY feature), 0) AS share
    FROM grid LEFT JOIN binned USING (feature, bin) GROUP BY feature, grid.bin"""

FEATURE_CORRELATIONS = f"""
    WITH cells AS (
        SELECT track_id, unnest({list(NUMERIC_COLUMNS)}) AS name,
               unnest([{format_columns("{c}::DOUBLE", NUMERIC_COLUMNS)}]) AS x
        FROM tracks WHERE {format_columns("isfinite({c}::DOUBLE)", NUMERIC_COLUMNS, " AND ")}),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY name ORDER BY x)
                  + (count(*) OVER (PARTITION BY name, x) - 1) / 2 AS r
        FROM cells),
    found AS (
        SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
               min(a.x) < max(a.x) AND min(b.x) < max(b.x) AS both_vary,
               corr(a.x, b.x) AS of_values, corr(a.r, b.r) AS of_ranks
        FROM ranked a JOIN ranked b USING (track_id) GROUP BY ALL)
    SELECT column_a, column_b, coalesce(n, 0) AS n_tracks,
           CASE WHEN both_vary THEN of_values END AS pearson,
           CASE WHEN both_vary THEN of_ranks END AS spearman
    FROM unnest({list(NUMERIC_COLUMNS)}) a(column_a)
    JOIN unnest({list(NUMERIC_COLUMNS)}) b(column_b) ON column_a < column_b
    LEFT JOIN found USING (column_a, column_b)"""
