"""Bringing results back to the documents that they were computed from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, substring, unhex

from soundloom.functions.sql_text import quoted
from soundloom.llm.batches import text_bytes

# The type of a list of half-open ranges of words or lines, counted from 0.
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def digest(value: Column | str) -> Column:
    """128 bits of SHA-256, which stand for a text without collisions even among trillions."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key(id_col: str, text_col: str) -> Column:
    """A document's identity: a digest of id and text, because ids alone may be null or repeated."""
    prefix = concat_ws("", col(quoted(id_col)).cast("string"), lit("\0"))
    return digest(concat(prefix.cast("binary"), text_bytes(text_col))).alias("key")


def unique_column_name(stem: str, *tables: DataFrame) -> str:
    """A column name that none of the tables has."""
    taken = {name.lower() for table in tables for name in table.columns}
    while stem in taken:
        stem += "_"
    return stem


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, in place of any columns with their names."""
    name = unique_column_name("_result", docs)
    computed = docs.withColumn(name, struct)
    fields = computed.schema[name].dataType.names
    return computed.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Add the columns of ``results``, which has at most one row for each ``key``; else nulls."""
    name = unique_column_name("_key", docs, results)
    results = results.withColumnRenamed("key", name)
    keyed = docs.withColumn(name, key).drop(
        *(column for column in results.columns if column != name)
    )
    return keyed.join(hint_hash_join(results), name, "left").drop(name)


def hint_hash_join(narrow: DataFrame) -> DataFrame:
    """Mark the side of a join that has one row for each key, so that the other needs no sorting."""
    return narrow.hint("shuffle_hash")
