"""Streaming jobs that process catalog CSV files and track updates as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from soundloom.functions.numbers import all_finite, deviation
from soundloom.functions.text import genre_label
from soundloom.operators.ranking import top_per_group
from soundloom.plans.ingest import scan_catalog
from soundloom.plans.updates import get_invalid_updates, to_track_states
from soundloom.schema import FEATURES
from soundloom.streaming.sinks import BatchLog


def _get_latest_stats(rows: DataFrame) -> DataFrame:
    return top_per_group(rows, ["genre", "feature"], [desc("n_values")], 1)


def _merge_track_states(states: DataFrame) -> DataFrame:
    """Return the latest state and total ``n_updates`` for each track."""
    state = struct(*states.drop("track_id", "n_updates").columns)
    return (
        states.groupBy("track_id")
        .agg(
            max_by(state, struct("changed_at", "last_update_id")).alias("state"),
            F.sum("n_updates").alias("n_updates"),
        )
        .select("track_id", "state.*", "n_updates")
    )


_BATCH_LOG = BatchLog(
    {"feature_stats": _get_latest_stats, "tracks": _merge_track_states}
)


def start_feature_stats(
    spark: SparkSession, csv_dir: str, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Watch a directory for catalog exports and maintain feature statistics for each genre."""
    valid_df = scan_catalog(spark, csv_dir, streaming=True).where("reason IS NULL")
    stats = (
        valid_df.unpivot(
            [genre_label().alias("genre")], list(FEATURES), "feature", "value"
        )
        .where(all_finite("value"))
        .groupBy("genre", "feature")
        .agg(
            count("*").alias("n_values"),
            avg("value").alias("mean"),
            deviation("value").alias("deviation"),
        )
    )
    return _BATCH_LOG.start(
        stats, lambda batch_df: {"feature_stats": batch_df}, out_dir, trigger_interval
    )


def read_feature_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return ``(genre, feature, n_values, mean, deviation)`` over all files processed so far."""
    return _BATCH_LOG.read(spark, out_dir, "feature_stats")


def start_track_states(
    updates: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest state of each changed track. Out-of-order updates never overwrite newer state."""

    def build_batch_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        states = to_track_states(batch_df).withColumn("n_updates", lit(1))
        return {
            "tracks": _merge_track_states(states),
            "quarantine": get_invalid_updates(batch_df),
        }

    return _BATCH_LOG.start(
        updates.dropDuplicates(["update_id"]),
        build_batch_tables,
        out_dir,
        trigger_interval,
    )


def read_track_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the catalog columns plus ``is_deleted``, ``changed_at``, ``last_update_id`` and ``n_updates``."""
    return _BATCH_LOG.read(spark, out_dir, "tracks")


def read_invalid_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the quarantined updates, each with its rejection ``reason``."""
    return _BATCH_LOG.read(spark, out_dir, "quarantine")
