"""Minimal Hadoop FileSystem helpers that work on any storage Spark supports."""

import re

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    filesystem, pattern = resolve_path(spark, f"{escape_glob(parent)}/*/{file_name}")
    matched_paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.globStatus(pattern)
    )
    # Fetch the Java array as a single string to avoid one Py4J call per element.
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        matched_paths, ""
    )
    return re.findall(rf"/([^/]+)/{re.escape(file_name)}[,}}]", listing)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()
