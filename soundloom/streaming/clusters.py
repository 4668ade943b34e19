"""Streaming mood tagging and incremental cluster updates from the change feed."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from soundloom.functions.periods import week_start
from soundloom.functions.vectors import vector_sum
from soundloom.operators.kmeans import assign_clusters
from soundloom.operators.ranking import top_per_group
from soundloom.plans.moods import MoodModel
from soundloom.plans.sound import Z_COLUMNS, filter_usable
from soundloom.plans.updates import upserts
from soundloom.sources.outputs import Output
from soundloom.sources.summaries import create_small_df
from soundloom.streaming.sinks import BatchLog, start

_TAGS_SCHEMA = "update_id bigint, track_id bigint, mood_id bigint, distance double"
_CENTRES_SCHEMA = {
    "week": "date",
    "total_weight": "bigint",
    "mood_id": "bigint",
    "weight": "bigint",
    **dict.fromkeys(Z_COLUMNS, "double"),
}


class _Centres(NamedTuple):
    """Cluster centres and their vector counts after a given week; ``week`` is None for the initial state."""

    week: date | None
    weights: np.ndarray
    points: np.ndarray

    @classmethod
    def before(cls, history: DataFrame, week: date) -> "_Centres":
        previous = _get_latest_centres(
            history.where(isnull("week") | (col("week") < week))
        )
        rows = (
            previous.orderBy("mood_id")
            .select("week", "weight", array(*Z_COLUMNS))
            .collect()
        )
        weeks, weights, points = zip(*rows)
        return cls(weeks[0], np.array(weights), np.array(points))

    def after(self, week: date, vectors: DataFrame) -> "_Centres":
        sums = self.points * self.weights[:, None]
        weights = self.weights.copy()
        cluster_totals = (
            assign_clusters(vectors, "vector", self.points)
            .groupBy("cluster")
            .agg(count("*"), vector_sum("vector", len(Z_COLUMNS)))
        )
        for cluster, n_vectors, total in cluster_totals.collect():
            weights[cluster] += n_vectors
            sums[cluster] += total
        return _Centres(week, weights, sums / weights[:, None])

    def rows(self, mood_ids: Sequence[int]) -> list[tuple]:
        return [
            (self.week, int(self.weights.sum()), mood_id, int(weight), *point)
            for mood_id, weight, point in zip(mood_ids, self.weights, self.points)
        ]


def _get_latest_revisions(centres: DataFrame) -> DataFrame:
    """Return the latest revision per week and mood. A recomputed week has a higher ``total_weight``."""
    return top_per_group(centres, ["week", "mood_id"], [desc("total_weight")], 1)


def _get_first_batch_per_week(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy("week").agg(F.min("batch").alias("batch"))


_BATCH_LOG = BatchLog(
    {"centres": _get_latest_revisions, "weeks": _get_first_batch_per_week}
)


def start_mood_tagging(
    updates: DataFrame,
    tracks: DataFrame,
    moods: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each upsert exactly once, tagged with its nearest mood, or null unless all features are finite."""
    tagged = _load_or_create_model(tracks, moods, out_dir).tag(upserts(updates))
    writer = tagged.select(
        "update_id", "track_id", "mood_id", "distance"
    ).writeStream.format("parquet")
    return start(
        updates.sparkSession,
        writer.option("path", f"{out_dir}/tags"),
        out_dir,
        interval,
    )


def read_mood_tags(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return ``(update_id, track_id, mood_id, distance)`` for the upserts processed so far."""
    return spark.read.schema(_TAGS_SCHEMA).parquet(f"{out_dir}/tags")


def start_cluster_centres(
    updates: DataFrame,
    tracks: DataFrame,
    moods: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the mood centres from incoming tracks using mini-batch k-means, one mini-batch per week.

    Each week's vectors are assigned to the centres as of the start of that week. Each centre then
    becomes the mean of its initial position and all vectors assigned to it so far. Both the vectors
    and the weekly centres are stored. A micro-batch recomputes only from its earliest week onwards,
    normally just the current week, and reads only the batches written since those weeks first
    appeared. The result is therefore independent of micro-batch boundaries and arrival order.
    """
    model = _load_or_create_model(tracks, moods, out_dir)
    usable_upserts = upserts(
        filter_usable(updates), week_start("received_at").alias("week")
    )

    def transform_batch(batch: DataFrame) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        state = _Centres(None, np.ones(len(model.ids)), model.centres)
        vectors = batch
        if batch_id := _BATCH_LOG.next_batch(spark, out_dir):
            earliest_week = batch.agg(F.min("week")).first()[0] or date.max
            state = _Centres.before(
                _BATCH_LOG.read(spark, out_dir, "centres"), earliest_week
            )
            is_affected = col("week") >= earliest_week
            first_batch = (
                _BATCH_LOG.read(spark, out_dir, "weeks")
                .where(is_affected)
                .agg(F.min("batch"))
                .first()[0]
            )
            if first_batch is not None:
                vectors = (
                    _BATCH_LOG.read(spark, out_dir, "vectors", first_batch)
                    .where(is_affected)
                    .union(batch)
                )
        rows = state.rows(model.ids)
        for (week,) in sorted(vectors.select("week").distinct().collect()):
            state = state.after(week, vectors.where(col("week") == week))
            rows += state.rows(model.ids)
        weeks = _get_first_batch_per_week(batch.withColumn("batch", lit(batch_id)))
        return {
            "vectors": batch,
            "weeks": weeks,
            "centres": create_small_df(spark, _CENTRES_SCHEMA, rows),
        }

    return _BATCH_LOG.start(
        usable_upserts.select("week", model.scaler.vector()),
        transform_batch,
        out_dir,
        interval,
    )


def read_cluster_centres(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each mood's current ``weight`` and centre, with the centre in z-scores."""
    return _get_latest_centres(_BATCH_LOG.read(spark, out_dir, "centres")).select(
        "mood_id", "weight", *Z_COLUMNS
    )


def _load_or_create_model(
    tracks: DataFrame, moods: DataFrame, out_dir: str
) -> MoodModel:
    """Load the saved model, or fit and save it on the first run, so labels are stable across restarts."""
    output = Output(tracks.sparkSession, f"{out_dir}/model")
    if versions := output.versions():
        return MoodModel.load(versions[-1])
    model = MoodModel.fit(tracks, moods)
    with output.commit() as version:
        model.save(version)
    return model


def _get_latest_centres(centres: DataFrame) -> DataFrame:
    return top_per_group(centres, ["mood_id"], [desc("week")], 1)
