"""Helpers for passing text to NumPy code in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from soundloom.functions.sql_text import arrow_schema, to_ddl, quoted

# Intermediate arrays are about 20 times the size of the input text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**19

Fields = Mapping[str, str]
Columns = Mapping[str, Any]


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast pickles its class by reference, and executors may lack it."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object together with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty. Invalid UTF-8 bytes are preserved."""
    return coalesce(col(quoted(name)), lit("")).cast("binary")


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` bytes in the ``text`` column."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(lengths + 64) - lengths) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def per_text(
    batch_fn: Callable[[pa.RecordBatch], Columns],
    fields: Fields,
    text: Column,
    **extra_columns: Column
) -> Column:
    """Apply ``batch_fn`` to slices of ``text`` and ``extra_columns``, returning a struct of ``fields`` per row."""
    schema = arrow_schema(fields)

    def process_batches(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        ):
            yield pa.record_batch(
                dict(batch_fn(batch)), schema=schema
            ).to_struct_array()

    # Mark the UDF nondeterministic, or the optimizer would re-evaluate it for each filter on its result.
    udf = arrow_udf(process_batches, to_ddl(fields)).asNondeterministic()
    return udf(
        struct(
            text.alias("text"),
            *(value.alias(name) for name, value in extra_columns.items())
        )
    )


def flat_map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    fields: Fields,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows with schema ``fields``. Requires a ``text`` column."""
    schema = arrow_schema(fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(dict(batch_fn(batch)), schema=schema)

    return df.mapInArrow(process_batches, to_ddl(fields))


def group_into_lists(
    rows: np.ndarray, n_rows: int, values: np.ndarray | Columns
) -> pa.ListArray:
    """Group values, or a mapping of struct fields, into one list per row. Input must be sorted by ``rows``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(offsets, values)


def entries(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into an array of row indexes and one array per named field."""
    structs = lists.flatten()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return [
        np.repeat(np.arange(len(lists)), lengths),
        *(structs.field(name).to_numpy() for name in fields),
    ]
