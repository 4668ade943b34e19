"""Parse RFC 4180 files stored in a string column, each with its own header.

Spark's CSV reader applies one schema to all files and ``from_csv`` parses a single record, so
records and fields are extracted with regular expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    transform,
    trim,
    when,
)

from soundloom.functions.sql_text import quoted, string_literal
from soundloom.functions.values import infer_common_type, parse_as, infer_type_code

# Possessive quantifiers prevent backtracking, so long fields cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"

# Records from files above this size are repartitioned across tasks in fixed-size chunks.
_LARGE_FILE_BYTES = 2**20
_RECORDS_PER_CHUNK = 1000


def read_records(
    files: DataFrame,
    text_col: str,
    schema: Mapping[str, str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Parse each data record into ``passthrough_cols``, ``place``, the ``schema`` columns and ``is_ragged``.

    Each column maps to the first header with the same name, ignoring case and surrounding spaces.
    Missing, empty or unparseable fields become null. ``place`` is the record number within the
    file, and ``is_ragged`` flags records whose field count differs from the header's.
    """
    quoted_cols = [quoted(name) for name in passthrough_cols]
    field_indices = ", ".join(
        f"int(array_position(names, {string_literal(name.lower())})) - 1"
        for name in schema
    )
    indexed_df = files.withColumn(
        "names", transform(_parse_header(text_col), lambda name: lower(trim(name)))
    ).selectExpr(
        *quoted_cols,
        quoted(text_col),
        "size(names) AS width",
        f"array({field_indices}) AS slots",
    )
    raw_df = _explode_records(indexed_df, text_col).selectExpr(
        *quoted_cols,
        "place",
        *[
            f"get(fields, slots[{i}]) AS {quoted(name)}"
            for i, name in enumerate(schema)
        ],
        "size(fields) != width AS is_ragged",
    )
    return raw_df.withColumns(
        {name: parse_as(name, dtype) for name, dtype in schema.items()}
    )


def infer_schemas(files: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Infer each file's schema, returning ``position, header, name, data_type, n_values`` per column.

    ``name`` follows Spark's rules for CSV headers: blank names become ``_c<position>``, and
    duplicate names (case-insensitive) get their position appended.
    """
    file_id = quoted(id_col)
    header_count = count("*").over(Window.partitionBy(file_id, lower("header")))
    names_df = files.select(
        file_id, posexplode(_parse_header(text_col)).alias("position", "header")
    ).withColumn(
        "name",
        when(isnull("header"), expr("concat('_c', position)"))
        .when(header_count > 1, expr("concat(header, position)"))
        .otherwise(col("header")),
    )
    types_df = (
        _explode_records(files.select(file_id, quoted(text_col)), text_col)
        .select(file_id, posexplode_outer("fields").alias("position", "text"))
        .withColumn("kind", infer_type_code("text"))
        .groupBy(file_id, "position")
        .agg(
            infer_common_type("text", "kind").alias("data_type"),
            count("text").alias("n_values"),
        )
    )
    return names_df.join(types_df, [id_col, "position"], "left").fillna(
        {"data_type": "string", "n_values": 0}
    )


def _fields(record_expr: str) -> Column:
    """Split a record, given as a SQL expression, into unquoted fields. Empty fields become null."""
    raw_fields = f"regexp_extract_all(concat(',', {record_expr}), {string_literal(f',({_FIELD_PATTERN})')}, 1)"
    return expr(f"""
        transform({raw_fields}, field ->
            CASE WHEN field IN ('', '""') THEN NULL
                 WHEN startswith(field, '"') AND endswith(field, '"')
                     THEN replace(substring(field, 2, length(field) - 2), '""', '"')
                 ELSE field END)""")


def _parse_header(text_col: str) -> Column:
    """Return the fields of a file's first record, or null if the file has no records."""
    return _fields(
        f"nullif(regexp_extract({quoted(text_col)}, {string_literal(_RECORD_PATTERN)}, 1), '')"
    )


def _explode_records(files: DataFrame, text_col: str) -> DataFrame:
    """Explode the text column into ``place`` and ``fields``, with one row per data record."""
    text = quoted(text_col)
    other_cols = [quoted(name) for name in files.columns if name != text_col]
    records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")
    is_large = octet_length(text) > _LARGE_FILE_BYTES
    small_df, large_df = (
        files.where(size_filter).select(
            *other_cols, posexplode(records).alias("place", "record")
        )
        for size_filter in (~is_large, is_large)
    )
    return (
        small_df.union(
            large_df.repartition(*other_cols, expr(f"place div {_RECORDS_PER_CHUNK}"))
        )
        .where("place > 0")
        .select(*other_cols, "place", _fields("record").alias("fields"))
    )
