"""Read input tables stored as ``<name>.parquet`` files or directories in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from soundloom.functions.sql_text import to_ddl
from soundloom.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive.

    A backlog is processed in micro-batches of about ``batch_bytes``, each with at least one file.
    """
    # The streaming file source rejects a plain file path, but accepts a glob that matches either
    # a file or a directory.
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
