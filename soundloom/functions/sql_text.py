"""Helpers for building SQL fragments.

Expressions over many columns are built as SQL strings, because every ``Column`` operation is a
JVM call and a few hundred of them take longer than a small job.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a SQL double literal that round-trips exactly, including NaN and infinity."""
    return f"double('{float(value)!r}')"


def string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    """Build an Arrow schema from a mapping of column names to SQL types."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
