"""Train and apply a model that predicts the probability of a listener skipping a track."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from soundloom.functions.sql_text import double_literal
from soundloom.functions.vectors import cosine_score, unpack_vector, vector_mean
from soundloom.operators.joins import lookup
from soundloom.operators.metrics import classification_report
from soundloom.operators.scaling import Scaler
from soundloom.plans.sound import Z_COLUMNS, fit_scaler, build_track_vectors
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output, Version
from soundloom.workspace import materialize

_INPUT_COLUMNS = ("listener_odds", "track_odds", "taste_fit", *Z_COLUMNS)
_TRACK_COUNT_COLUMNS = ("track_plays", "track_skips")

# Pseudo-count of plays used to smooth skip rates towards the overall rate.
_PRIOR_PLAYS = 10

_MIN_PROBABILITY = 1e-6


class SkipModel(NamedTuple):
    """Logistic regression on a track's audio features and on listener and track statistics.

    The statistics are too large to collect to the driver, so they stay in two DataFrames: play and
    skip counts per track, and the same counts plus the mean feature vector per listener. Unseen
    listeners and tracks fall back to the overall skip rate.
    """

    scaler: Scaler
    listeners: DataFrame
    tracks: DataFrame
    overall_rate: float
    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0,) * len(_INPUT_COLUMNS)

    @classmethod
    def fit(
        cls, training_plays: DataFrame, scaler: Scaler, version: Version
    ) -> "SkipModel":
        """Fit the model on plays with a ``vector`` and a non-null ``skipped`` label, and store it.

        If the plays already have ``track_plays`` and ``track_skips`` columns computed over the training
        set, the join to the track counts is skipped, both here and in :meth:`predict`.
        """
        n_plays, n_skips = training_plays.selectExpr(
            "count(*)", "count_if(skipped)"
        ).first()
        listener_stats = training_plays.groupBy("listener_id").agg(
            count("*").alias("listener_plays"),
            count_if("skipped").alias("listener_skips"),
            vector_mean("vector", len(FEATURES)).alias("taste"),
        )
        tables = version.write("listeners", listener_stats), version.write(
            "tracks", _count_plays_and_skips(training_plays)
        )
        model = cls(scaler, *tables, overall_rate=(n_skips + 0.5) / (n_plays + 1))
        if n_plays:
            examples = VectorAssembler(
                inputCols=list(_INPUT_COLUMNS), outputCol="features"
            ).transform(model._with_inputs(training_plays, are_counted=True))
            examples = materialize(
                examples.selectExpr("features", "double(skipped) AS label")
            )
            lr_model = LogisticRegression(regParam=1e-4, maxIter=20, tol=1e-4).fit(
                examples
            )
            model = model._replace(
                intercept=lr_model.intercept, weights=tuple(lr_model.coefficients)
            )
        param_cols = {
            name: lit(getattr(model, name)) for name in ("overall_rate", "intercept")
        }
        param_cols["weights"] = lit([float(weight) for weight in model.weights])
        version.write("model", scaler.to_frame(version.spark).withColumns(param_cols))
        return model

    @classmethod
    def load(cls, version: Version) -> "SkipModel":
        model_params = version.read("model")
        rate, intercept, weights = model_params.select(
            "overall_rate", "intercept", "weights"
        ).first()
        tables = version.read("listeners"), version.read("tracks")
        return cls(
            Scaler.from_frame(model_params), *tables, rate, intercept, tuple(weights)
        )

    def predict(self, plays: DataFrame) -> DataFrame:
        """Add ``skip_probability`` to plays with ``listener_id``, ``track_id`` and ``vector`` columns."""
        terms = [
            f"{double_literal(weight)} * {name}"
            for name, weight in zip(_INPUT_COLUMNS, self.weights)
        ]
        probability = (
            f"1 / (1 + exp(-({' + '.join([double_literal(self.intercept), *terms])})))"
        )
        clipped = f"least(greatest({probability}, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
        inputs = self._with_inputs(plays, are_counted=False)
        return inputs.selectExpr(*plays.columns, f"{clipped} AS skip_probability")

    def _with_inputs(self, plays: DataFrame, are_counted: bool) -> DataFrame:
        """Add the model's input features. Training plays use leave-one-out counts to limit target leakage."""
        own_play, own_skip = ("1", "int(skipped)") if are_counted else ("0", "0")

        def log_odds_sql(entity: str) -> str:
            prior = double_literal(_PRIOR_PLAYS * self.overall_rate)
            skips = f"(nvl({entity}_skips, 0) - {own_skip} + {prior})"
            return f"ln({skips} / (nvl({entity}_plays, 0) - {own_play} + {_PRIOR_PLAYS} - {skips}))"

        if not set(_TRACK_COUNT_COLUMNS) <= set(plays.columns):
            plays = lookup(plays, self.tracks, "track_id", "left")
        return lookup(plays, self.listeners, "listener_id", "left").select(
            "*",
            expr(log_odds_sql("listener")).alias("listener_odds"),
            expr(log_odds_sql("track")).alias("track_odds"),
            cosine_score("vector", "taste", len(FEATURES)).alias("taste_fit"),
            *unpack_vector("vector", Z_COLUMNS),
        )


def predict_skips(
    plays: DataFrame, tracks: DataFrame, out_dir: str, cutoff: date
) -> DataFrame:
    """Train on plays before ``cutoff`` and predict ``skip_probability`` for plays on or after it.

    Stores the model, the ``predictions`` and a ``report`` with their ROC AUC and log loss.
    """
    scaler = fit_scaler(tracks)
    is_holdout = f"played_at >= timestamp_ntz'{cutoff}' AS is_later"
    distinct_plays = materialize(
        plays.selectExpr("play_id", "listener_id", "track_id", "skipped", is_holdout)
        .dropna(subset=["listener_id", "track_id", "is_later"])
        .distinct()
    )
    is_training = "NOT is_later AND skipped IS NOT NULL"
    # Attach all track features in a single join, while the play rows are still narrow. A duplicate
    # track row fans out its plays in that join, so sum the counts per track_id to match.
    track_features = materialize(
        build_track_vectors(tracks, scaler=scaler)
        .join(
            _count_plays_and_skips(distinct_plays.where(is_training)),
            "track_id",
            "left",
        )
        .withColumns(
            {
                name: F.sum(name).over(Window.partitionBy("track_id"))
                for name in _TRACK_COUNT_COLUMNS
            }
        )
    )
    enriched_plays = materialize(lookup(distinct_plays, track_features, "track_id"))
    with Output(plays.sparkSession, out_dir).commit() as version:
        model = SkipModel.fit(enriched_plays.where(is_training), scaler, version)
        output_cols = [
            "play_id",
            "listener_id",
            "track_id",
            "skipped",
            "skip_probability",
        ]
        predictions = version.write(
            "predictions",
            model.predict(enriched_plays.where("is_later")).select(output_cols),
        )
        version.write(
            "report", classification_report(predictions, "skipped", "skip_probability")
        )
    return predictions


def _count_plays_and_skips(plays: DataFrame) -> DataFrame:
    return (
        plays.groupBy("track_id")
        .agg(count("*"), count_if("skipped"))
        .toDF("track_id", *_TRACK_COUNT_COLUMNS)
    )
