"""Compute document lengths in flat, separator-delimited token files that have no index."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from soundloom.functions.sql_text import to_ddl
from soundloom.llm.documents import hint_hash_join
from soundloom.llm.prefix_sums import exclusive_scan
from soundloom.workspace import store

_BLOCK_SCAN_FIELDS = {
    "path": "string",
    "block": "bigint",
    "ends": "array<bigint>",
    "open_end": "bigint",
}

# Target number of bytes scanned per task.
_BYTES_PER_TASK = 128 * 2**20


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(path, length)`` for each file in a directory or glob, without reading its contents."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(col("_metadata.file_path").alias("path"), "length")


def document_lengths(
    files: DataFrame, separator: int, dtype: str = "<u2", block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return ``(path, document, start, n_tokens, terminated)`` for each document in the token files.

    ``files`` contains each file's ``path``, as a URI that Arrow can open, and its ``length`` in bytes.
    Each file is a flat ``dtype`` array of documents terminated by ``separator``. ``document`` is a
    zero-based index within the file, ``start`` is a token offset, and ``n_tokens`` excludes the
    separator.

    Files of any size are scanned in independent blocks. A prefix scan over per-block summaries then
    gives each block the number of preceding documents and the end offset of the last one, so a
    document may span any number of blocks.

    Consecutive separators produce an empty document. Tokens after the last separator form a document
    with ``terminated`` set to false, and an incomplete token at the end of a file is ignored. Empty
    files and rows containing a null are skipped, and files are deduplicated by path.
    """
    token_bytes = np.dtype(dtype).itemsize
    block_tokens = max(1, block_bytes // token_bytes)
    file_sizes = (
        files.where("path IS NOT NULL")
        .groupBy("path")
        .agg(expr(f"max(length) div {token_bytes} AS size"))
        .where("size > 0")
    )
    total_tokens = file_sizes.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        total_tokens * token_bytes // _BYTES_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    block_scans = store(
        file_sizes.selectExpr(
            "path",
            "size",
            f"explode(sequence(0, (size - 1) div {block_tokens})) AS block",
        )
        .repartition(n_partitions)
        .mapInArrow(
            partial(_scan_blocks, separator, dtype, block_tokens),
            to_ddl(_BLOCK_SCAN_FIELDS),
        )
        .selectExpr("*", "size(ends) AS found", "array_max(ends) AS last_end")
        .where("found > 0")
    )
    summaries = block_scans.select("path", "block", "found", "last_end")
    block_offsets = exclusive_scan(
        summaries,
        ["path"],
        "block",
        before=("sum", "found"),
        previous=("max", "last_end"),
    )
    return (
        block_scans.select("path", "block", "ends", "open_end")
        .join(hint_hash_join(block_offsets), ["path", "block"])
        .selectExpr("*", "posexplode(ends) AS (i, end)")
        .withColumn("start", expr("coalesce(get(ends, i - 1), previous, -1) + 1"))
        .selectExpr(
            "path",
            "nvl(before, 0) + i AS document",
            "start",
            "end - start AS n_tokens",
            "NOT end <=> open_end AS terminated",
        )
    )


def token_totals(lengths: DataFrame) -> DataFrame:
    """Aggregate ``document_lengths`` output into ``n_documents``, ``n_tokens`` and ``longest`` per file."""
    return lengths.groupBy("path").agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def _scan_blocks(
    separator: int, dtype: str, block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets: separators, plus EOF if the last document is unterminated."""
    token_bytes = np.dtype(dtype).itemsize
    for row in (row for batch in batches for row in batch.to_pylist()):
        start = row["block"] * block
        stop = min(start + block, row["size"])
        filesystem, path = fs.FileSystem.from_uri(row["path"])
        with filesystem.open_input_file(path) as file:
            tokens = np.frombuffer(
                file.read_at((stop - start) * token_bytes, start * token_bytes),
                dtype,
                stop - start,
            )
        ends = start + np.flatnonzero(tokens == separator)
        unterminated_end = (
            stop if stop == row["size"] and tokens[-1] != separator else None
        )
        yield pa.record_batch(
            {
                "path": [row["path"]],
                "block": [row["block"]],
                "ends": [
                    (
                        ends
                        if unterminated_end is None
                        else np.append(ends, unterminated_end)
                    )
                ],
                "open_end": pa.array([unterminated_end], pa.int64()),
            }
        )
