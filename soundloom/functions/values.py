"""Strict parsing and type inference for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from soundloom.functions.sql_text import quoted, string_literal

# Accepted formats for each type. A plain cast is more lenient: it accepts "yes" as a boolean and
# "2024" as a date.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": r"(?i:true|false)",
}

# Inferred types from narrowest to widest. Each numeric type covers the range of those before it.
_INFERRED_TYPES = (
    "int",
    "bigint",
    "decimal",
    "double",
    "date",
    "timestamp",
    "boolean",
    "string",
)
_MAX_DECIMAL_DIGITS = 38


def _matches_type_sql(text: str, sql_type: str) -> str:
    pattern = rf"\A(?:{_TYPE_PATTERNS[sql_type]})\z"
    return f"{text} RLIKE {string_literal(pattern)}"


def _parse_sql(text: str, sql_type: str) -> str:
    return (
        f"if({_matches_type_sql(text, sql_type)}, try_cast({text} AS {sql_type}), NULL)"
    )


def _digit_count_sql(text: str) -> str:
    return f"length(trim(LEADING '+-' FROM {text}))"


def parse_as(name: str, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``, returning null for invalid values."""
    return expr(
        quoted(name) if sql_type == "string" else _parse_sql(quoted(name), sql_type)
    )


def infer_type_code(name: str) -> Column:
    """Return the code of the narrowest type that can represent each string, or null for null input."""
    text = quoted(name)
    code_of = _INFERRED_TYPES.index
    return expr(f"""
        CASE WHEN {text} IS NULL THEN NULL
             WHEN {_matches_type_sql(text, "bigint")} THEN
                 CASE WHEN try_cast({text} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1}
                          THEN {code_of("int")}
                      WHEN try_cast({text} AS bigint) IS NOT NULL THEN {code_of("bigint")}
                      WHEN {_digit_count_sql(text)} <= {_MAX_DECIMAL_DIGITS} THEN {code_of("decimal")}
                      ELSE {code_of("double")} END
             WHEN {_matches_type_sql(text, "double")} THEN {code_of("double")}
             WHEN {_parse_sql(text, "date")} IS NOT NULL THEN {code_of("date")}
             WHEN {_parse_sql(text, "timestamp_ntz")} IS NOT NULL THEN {code_of("timestamp")}
             WHEN {_matches_type_sql(text, "boolean")} THEN {code_of("boolean")}
             ELSE {code_of("string")} END""")


def infer_common_type(text_col: str, type_code_col: str) -> Column:
    """Return the name of the narrowest type that can represent all strings in a group.

    ``type_code_col`` holds their :func:`infer_type_code` values. An all-null group is inferred as ``string``.
    """
    text = quoted(text_col)
    type_code = quoted(type_code_col)
    code_of = _INFERRED_TYPES.index
    return expr(f"""
        CASE WHEN max({type_code}) = {code_of("decimal")}
                 THEN concat('decimal(', max({_digit_count_sql(text)}), ',0)')
             WHEN max({type_code}) <= {code_of("double")} OR min({type_code}) = max({type_code})
                 THEN array({", ".join(map(string_literal, _INFERRED_TYPES))})[max({type_code})]
             ELSE 'string' END""")
