"""Helpers for starting streaming queries and writing their micro-batches exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from soundloom.sources.outputs import SNAPSHOT, Output, Version, versions_since_snapshot

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``out_dir``, so it resumes after a restart.

    The query triggers every ``interval``, such as ``"1 minute"``. Without an interval, it processes
    all available input and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(spark):
        return (
            writer.option("checkpointLocation", f"{out_dir}/progress")
            .trigger(**trigger)
            .start()
        )


def load_or_create_static_table(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Load a static table, building and saving it on the first run so that restarts use the same data."""
    saved = Output(spark, path).build_once(
        "fixed", lambda version: version.write("rows", build_df())
    )
    return saved.read("rows")


@dataclass(frozen=True)
class BatchLog:
    """A streaming sink that commits each micro-batch's tables as one version of a :class:`Output`.

    Reading a table returns the union of all batches. If the table has a function in ``merges``, such
    as a sum by key, it is applied to that union. Each batch therefore writes only a delta, and every
    ``snapshot_every`` batches the merged table is compacted into a snapshot to keep reads cheap.
    """

    merges: Mapping[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    snapshot_every: int = 50

    def start(
        self,
        stream: DataFrame,
        transform_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
        out_dir: str,
        interval: str | None,
    ) -> StreamingQuery:
        """Write the tables returned by ``transform_batch`` for each micro-batch of new or updated rows."""
        # The directory has a single writer, so list it once and track new versions in memory.
        versions = versions_since_snapshot(
            _batch_output(stream.sparkSession, out_dir).versions()
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            output = _batch_output(batch.sparkSession, out_dir)
            # Fully evaluate the batch once, even when it is replayed after a restart,
            # because evaluation is what commits the state store.
            batch.persist().count()
            try:
                if not versions or versions[-1].number < batch_id:
                    version = self._commit(
                        output, versions, batch_id, transform_batch(batch)
                    )
                    versions[:] = versions_since_snapshot([*versions, version])
                elif versions[-1].number > batch_id:
                    raise RuntimeError(
                        f"The stream's progress is behind the tables in {out_dir}"
                    )
            finally:
                batch.unpersist()

        writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
        return start(stream.sparkSession, writer, out_dir, interval)

    def next_batch(self, spark: SparkSession, out_dir: str) -> int:
        """Return the last committed batch id plus one, or 0 if no batch has been committed."""
        return max(
            (
                version.number + 1
                for version in _batch_output(spark, out_dir).versions()
            ),
            default=0,
        )

    def read(
        self, spark: SparkSession, out_dir: str, table: str, first_batch: int = 0
    ) -> DataFrame:
        """Read a table as of the last committed batch. Tables not in ``merges`` start at ``first_batch``."""
        output = _batch_output(spark, out_dir)
        if table not in self.merges:
            return output.read_all(
                table,
                [
                    version
                    for version in output.versions()
                    if version.number >= first_batch
                ],
            )
        return self.merges[table](
            output.read_all(table, versions_since_snapshot(output.versions()))
        )

    def _commit(
        self,
        output: Output,
        versions: list[Version],
        batch_id: int,
        tables: Mapping[str, DataFrame],
    ) -> Version:
        is_snapshot = len(versions) >= self.snapshot_every
        with output.commit(SNAPSHOT if is_snapshot else "batch", batch_id) as version:
            for name, df in tables.items():
                if is_snapshot and name in self.merges:
                    df = self.merges[name](
                        output.read_all(name, versions).unionByName(df)
                    )
                version.write(name, df)
        return version


def _batch_output(spark: SparkSession, out_dir: str) -> Output:
    return Output(spark, f"{out_dir}/batches")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already set.

    Deduplicating without a watermark keeps every id in state, which would outgrow the heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
