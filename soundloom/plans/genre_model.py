"""Train a classifier on audio features to predict genres for unlabelled tracks."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr

from soundloom.functions.text import clean_text
from soundloom.plans.sound import filter_usable
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output

# Labelled tracks whose id is divisible by this are held out as the test set.
_HOLDOUT_MODULUS = 5


def predict_genres(tracks: DataFrame, out_dir: str) -> DataFrame:
    """Predict a genre, with a confidence score, for usable tracks that are held out or unlabelled.

    Stores the ``model``, an MLlib pipeline from feature columns to ``predicted_genre``, along with
    the ``predictions`` and a ``report`` of the accuracy on the held-out tracks.
    """
    split_expr = f"if(genre IS NULL, 'unlabelled', if(track_id % {_HOLDOUT_MODULUS} = 0, 'test', 'train'))"
    dataset = filter_usable(tracks).select(
        "track_id", clean_text("genre").alias("genre"), *FEATURES
    )
    dataset = dataset.withColumn("role", expr(split_expr))
    training = dataset.where("role = 'train'")
    to_score = dataset.where("role != 'train'")

    with Output(tracks.sparkSession, out_dir).commit() as version:
        if training.isEmpty():
            scored = to_score.selectExpr(
                "*", "string(NULL) predicted_genre", "double(NULL) confidence"
            )
        else:
            model = fit_genre_model(training)
            model.save(version.path("model"))
            confidence = array_max(vector_to_array(col("probability")))
            scored = model.transform(to_score).withColumn("confidence", confidence)
        predictions = version.write(
            "predictions",
            scored.select("track_id", "role", "genre", "predicted_genre", "confidence"),
        )
        accuracy = "avg(double(predicted_genre = genre)) AS accuracy"
        version.write(
            "report", predictions.selectExpr("count(genre) AS n_test_tracks", accuracy)
        )
    return predictions


def fit_genre_model(training: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression, lightly regularized to avoid overfitting rare genres."""
    label_indexer = StringIndexer(inputCol="genre", outputCol="label").fit(training)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_genre",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training))
