"""Create DataFrames from driver-side values, such as model parameters or reports."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from soundloom.functions.sql_text import arrow_schema


def create_small_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema(schema)))
