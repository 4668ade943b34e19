"""Incremental aggregations over the plays stream.

Streaming state is used only to deduplicate plays, on an id that is evenly distributed across tasks.
Each micro-batch is pre-aggregated before the catalogue join, to reduce skew from popular tracks, and
is stored as a delta. Sums are commutative, so plays may arrive arbitrarily late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from soundloom.functions.periods import hour_start
from soundloom.operators.joins import lookup
from soundloom.plans.moods import MoodModel
from soundloom.plans.sound import filter_usable
from soundloom.schema import FEATURES, MIN_LISTEN_MS
from soundloom.streaming.sinks import BatchLog, load_or_create_static_table


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_plays", "n_skipped", "n_late")]
    return counts.groupBy("hour_start", "mood_id").agg(*sums)


def _merge_taste_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("listener_id").agg(
        F.sum("n_listens").alias("n_listens"),
        F.sum("total_ms").alias("total_ms"),
        F.max("last_played_at").alias("last_played_at"),
        *[
            expr(f"sum(mean_{name} * total_ms) / sum(total_ms) AS mean_{name}")
            for name in FEATURES
        ],
    )


_BATCH_LOG = BatchLog(
    {"hourly_plays": _merge_hourly_counts, "taste_profiles": _merge_taste_profiles}
)


def start_hourly_plays(
    plays: DataFrame,
    tracks: DataFrame,
    moods: DataFrame,
    out_dir: str,
    interval: str | None = None,
    late_after_hours: int = 24,
) -> StreamingQuery:
    """Count plays and skips per mood and event-time hour, counting late arrivals separately."""
    track_moods = load_or_create_static_table(
        plays.sparkSession,
        f"{out_dir}/track_moods",
        lambda: MoodModel.fit(tracks, moods).track_moods(tracks).drop("vector"),
    )
    is_late = f"received_at > played_at + INTERVAL {late_after_hours} HOURS"

    def transform_batch(batch: DataFrame) -> dict[str, DataFrame]:
        by_track = batch.groupBy(
            hour_start("played_at").alias("hour_start"), "track_id"
        ).agg(
            expr(f"count_if(NOT {is_late}) AS n_plays"),
            expr(f"count_if(NOT {is_late} AND skipped) AS n_skipped"),
            expr(f"count_if({is_late}) AS n_late"),
        )
        return {
            "hourly_plays": _merge_hourly_counts(
                lookup(by_track, track_moods, "track_id")
            )
        }

    events = plays.select("play_id", "track_id", "played_at", "received_at", "skipped")
    deduplicated = events.dropna(subset=["played_at", "track_id"]).dropDuplicates(
        ["play_id"]
    )
    return _BATCH_LOG.start(deduplicated, transform_batch, out_dir, interval)


def read_hourly_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return ``(hour_start, mood_id, n_plays, n_skipped, n_late)``; late plays count only in ``n_late``."""
    return _BATCH_LOG.read(spark, out_dir, "hourly_plays")


def start_taste_profiles(
    plays: DataFrame, tracks: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each listener's mean audio features, weighted by listening time."""
    features = filter_usable(tracks).selectExpr(
        "track_id", *[f"{name} AS mean_{name}" for name in FEATURES]
    )

    def transform_batch(batch: DataFrame) -> dict[str, DataFrame]:
        by_track = batch.groupBy("listener_id", "track_id").agg(
            count("*").alias("n_listens"),
            F.sum("ms_played").alias("total_ms"),
            F.max("played_at").alias("last_played_at"),
        )
        return {
            "taste_profiles": _merge_taste_profiles(
                lookup(by_track, features, "track_id")
            )
        }

    listens = (
        plays.select("play_id", "listener_id", "track_id", "played_at", "ms_played")
        .where(col("ms_played") >= MIN_LISTEN_MS)
        .dropna(subset=["listener_id", "track_id"])
    )
    return _BATCH_LOG.start(
        listens.dropDuplicates(["play_id"]), transform_batch, out_dir, interval
    )


def read_taste_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each listener's ``n_listens``, ``total_ms``, ``last_played_at`` and ``mean_<feature>``."""
    return _BATCH_LOG.read(spark, out_dir, "taste_profiles")
