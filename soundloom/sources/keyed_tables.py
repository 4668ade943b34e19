"""A merge-on-read table that supports updates by key without rewriting unchanged rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from soundloom.operators.joins import split_by_keys
from soundloom.sources.outputs import SNAPSHOT, Output, Version, versions_since_snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A table stored in a :class:`Output` as a snapshot plus one delta per later run.

    ``merge`` reduces all rows for a key to its current row. It only receives changed keys, so
    reads avoid shuffling the rest of the snapshot as long as the deltas are small. After
    ``snapshot_every`` deltas, the next run compacts the table into a new snapshot.
    """

    output: Output
    name: str
    key: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 20

    def read(self) -> DataFrame:
        return self._current(
            versions_since_snapshot(self.output.versions() or [self.output.latest()])
        )

    def change(self, changes: DataFrame, initial: DataFrame, **logs: DataFrame) -> None:
        """Atomically commit ``changes`` and the run's ``logs``. The first run seeds the table with ``initial``."""
        if not self.output.versions():
            self._commit(
                SNAPSHOT, initial, {name: log.limit(0) for name, log in logs.items()}
            )
        active_versions = versions_since_snapshot(self.output.versions())
        if len(active_versions) > self.snapshot_every:
            self._commit(SNAPSHOT, self._current(active_versions, changes), logs)
        else:
            self._commit("changes", changes, logs)

    def _commit(self, tag: str, df: DataFrame, logs: Mapping[str, DataFrame]) -> None:
        with self.output.commit(tag) as version:
            for name, table in {self.name: df, **logs}.items():
                version.write(name, table)

    def _current(
        self, versions: list[Version], pending_changes: DataFrame | None = None
    ) -> DataFrame:
        snapshot, *deltas = versions
        if not deltas:
            return snapshot.read(self.name)
        changes = self.output.read_all(self.name, deltas)
        if pending_changes is not None:
            changes = changes.unionByName(pending_changes)
        matched_df, unmatched_df = split_by_keys(
            snapshot.read(self.name), changes, self.key
        )
        return unmatched_df.unionByName(self.merge(matched_df.unionByName(changes)))
