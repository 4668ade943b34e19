"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from soundloom.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Makes Spark delete a query's shuffle files when it ends, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Falls back to a temporary directory only if the setting is absent and Spark runs in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="soundloom-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame backed by a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    Prefer this to a checkpoint for large intermediate results: Parquet is smaller and supports
    column pruning, and the upstream shuffle files are deleted immediately.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``store`` that writes to a dedicated directory, which is deleted on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda df: _write_and_read_back(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = filesystem.resolve_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    # Only the caller that enabled the setting disables it, so threads sharing a session cannot leave it on.
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)
