"""Versioned output directories that stay consistent when a job is interrupted or rerun.

Jobs never overwrite data. Each writes its tables to a new numbered version directory and then adds
a commit marker, and readers only see committed versions::

    <output>/00000003-<tag>-<random>/catalog/part-...parquet
                                    /quarantine/part-...parquet
                                    /_COMMITTED

All tables in a version therefore become visible atomically, even on storage without atomic
renames. Nothing is ever deleted; cleaning up old versions is left to the directory's owner.
Concurrent writers to the same directory are not supported.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from soundloom.sources.filesystem import escape_glob, list_folders_containing, touch

_COMMIT_MARKER = "_COMMITTED"

# Tag for versions that contain a full table rather than a delta.
SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class Version:
    """A single output version, stored as a directory of named tables."""

    spark: SparkSession
    folder: str
    number: int
    tag: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(table), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(escape_glob(self.path(table)))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.path(table)))


@dataclass(frozen=True)
class Output:
    """An output directory containing numbered versions."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = sorted(list_folders_containing(self.spark, self.folder, _COMMIT_MARKER))
        return [self._version(name) for name in names]

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        return versions[-1]

    def read_all(
        self, table: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read the union of ``table`` across ``versions``, defaulting to all committed versions."""
        versions = versions or self.versions() or [self.latest()]
        return self.spark.read.parquet(
            *[escape_glob(version.path(table)) for version in versions]
        )

    @contextmanager
    def commit(
        self, tag: str = "data", version_number: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version and commit it only if the block exits without an exception."""
        if version_number is None:
            version_number = max(
                (version.number + 1 for version in self.versions()), default=0
            )
        version = self._version(f"{version_number:08d}-{tag}-{uuid.uuid4().hex[:12]}")
        yield version
        touch(self.spark, version.path(_COMMIT_MARKER))

    def build_once(self, tag: str, build_fn: Callable[[Version], object]) -> Version:
        """Return the latest version if it matches ``tag``; otherwise create one with ``build_fn``.

        Using a :func:`fingerprint` of the inputs as the tag lets a restarted job skip completed
        stages unless their inputs have changed.
        """
        versions = self.versions()
        if versions and versions[-1].tag == tag:
            return versions[-1]
        with self.commit(tag) as version:
            build_fn(version)
        return version

    def _version(self, name: str) -> Version:
        number, _, suffix = name.partition("-")
        return Version(
            self.spark, f"{self.folder}/{name}", int(number), suffix.rpartition("-")[0]
        )


def versions_since_snapshot(versions: list[Version]) -> list[Version]:
    """Return the latest snapshot and all later versions, or all versions if there is no snapshot."""
    snapshot_indices = [
        i for i, version in enumerate(versions) if version.tag == SNAPSHOT
    ]
    return versions[max(snapshot_indices, default=0) :]


def fingerprint(*inputs: object) -> str:
    """Return a short hash of the given parameters and DataFrame contents, ignoring row order."""
    parts = [
        (
            tuple(
                part.selectExpr(
                    "count(*)", "sum(cast(xxhash64(*) AS decimal(38, 0)))"
                ).first()
            )
            if isinstance(part, DataFrame)
            else part
        )
        for part in inputs
    ]
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
