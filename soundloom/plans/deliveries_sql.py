"""DuckDB SQL for the results of :mod:`soundloom.plans.deliveries`."""

from soundloom.plans.sound_sql import clean, format_columns
from soundloom.schema import CATALOG_SCHEMA, TRACK_DETAIL_COLUMNS

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "boolean": "(?i)true|false",
}


def parsed(expr: str, data_type: str) -> str:
    """Build SQL that casts a string expression to ``data_type``, yielding null for invalid values."""
    if data_type == "string":
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}') THEN try_cast({expr} AS {data_type}) END"


def _type_inference_cases(*data_types: str) -> str:
    return " ".join(
        f"WHEN count({parsed('text', t)}) = count(text) THEN '{t}'" for t in data_types
    )


# Aggregate expression returning the first type that fits every non-null value of the ``text`` column.
INFERRED_TYPE = f"""
    CASE WHEN count(text) = 0 THEN 'string'
         {_type_inference_cases("int", "bigint")}
         WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]{{1,38}}'))
             THEN 'decimal(' || max(length(ltrim(text, '+-'))) || ',0)'
         {_type_inference_cases("double", "date", "timestamp", "boolean")}
         ELSE 'string' END"""

_RECORDS_CTE = r"""
    lines AS (
        SELECT file_id, landed_at, unnest(found) AS line, generate_subscripts(found, 1) AS nth
        FROM (SELECT *, regexp_extract_all(ltrim(csv_text, chr(65279)), '("[^"]*"|[^"\r\n])+') AS found
              FROM delivery_files)),
    split AS MATERIALIZED (
        SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                   FOR f IN regexp_extract_all(',' || line, ',(("[^"]*")+|[^,]*)', 1)] AS fields
        FROM lines),
    headers AS (SELECT file_id, fields AS header FROM split WHERE nth = 1),
    records AS (SELECT * FROM split JOIN headers USING (file_id) WHERE nth > 1)"""

_TYPED_COLUMNS = ", ".join(
    parsed(f"fields[list_position(known_as, '{name}')]", data_type) + f" AS {name}"
    for name, data_type in CATALOG_SCHEMA.items()
)

_TYPED_CTE = f"""{_RECORDS_CTE},
    typed AS (
        SELECT file_id, landed_at, nth, {_TYPED_COLUMNS}, len(fields) <> len(header) AS is_ragged
        FROM (SELECT *, [{clean("h")} FOR h IN header] AS known_as FROM records))"""

DELIVERIES_READ = f"WITH {_TYPED_CTE} SELECT * EXCLUDE (landed_at, nth) FROM typed"

DELIVERY_SCHEMA_REPORT = f"""
    WITH {_RECORDS_CTE},
    titles AS (
        SELECT *, count(*) OVER (PARTITION BY file_id, lower(title)) AS uses
        FROM (SELECT file_id, unnest(header) AS title, generate_subscripts(header, 1) - 1 AS i
              FROM headers)),
    cells AS (SELECT titles.*, fields[i + 1] AS text FROM titles LEFT JOIN records USING (file_id))
    SELECT file_id, i::INT AS position,
           CASE WHEN title IS NULL THEN '_c' || i WHEN uses > 1 THEN title || i ELSE title END AS name,
           {INFERRED_TYPE} AS data_type, count(text) AS n_values,
           coalesce({clean("title")} IN {tuple(CATALOG_SCHEMA)}, false) AS in_catalog
    FROM cells GROUP BY file_id, i, title, uses"""

_LATEST_VALUE_TEMPLATE = "first({c} ORDER BY landed_at DESC, file_id DESC, nth DESC) FILTER ({c} IS NOT NULL) AS {c}"

DELIVERIES_MERGE = f"""
    WITH {_TYPED_CTE},
    delivered AS (
        SELECT track_id, {format_columns(_LATEST_VALUE_TEMPLATE, TRACK_DETAIL_COLUMNS)}, count(*) AS n
        FROM typed WHERE NOT is_ragged AND track_id IS NOT NULL GROUP BY track_id)
    SELECT track_id, {format_columns("coalesce(d.{c}, t.{c}) AS {c}", TRACK_DETAIL_COLUMNS)}, coalesce(n, 0) AS n_records
    FROM tracks t FULL JOIN delivered d USING (track_id)"""
