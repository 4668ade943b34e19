"""Evaluation metrics for predicted probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from soundloom.operators.prepare import project
from soundloom.operators.ranking import running_total


def classification_report(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with ``n_rows``, the exact ROC AUC (``roc_area``) and ``log_loss``.

    Labels must be boolean. Rows with a missing label or probability are ignored.
    """
    threshold_stats = (
        project(df, {label_col: "label", probability_col: "p"})
        .dropna()
        .groupBy("p")
        .agg(
            expr("count_if(label) AS n_true"),
            expr("count_if(NOT label) AS n_false"),
            expr("-sum(ln(if(label, p, 1 - p))) AS loss"),
        )
    )
    return running_total(
        threshold_stats, [], ["p"], col("n_false"), "false_so_far"
    ).selectExpr(
        "nvl(sum(n_true + n_false), 0) AS n_rows",
        "try_divide(sum(n_true * (false_so_far - n_false / 2)), double(sum(n_true)) * sum(n_false)) AS roc_area",
        "sum(loss) / sum(n_true + n_false) AS log_loss",
    )
