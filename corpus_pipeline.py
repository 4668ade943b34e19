"""Five-stage pipeline that turns raw documents into a training sequence layout.

Each stage takes the Spark session, the documents output by the previous stage, and the input table
directory. Every stage except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from soundloom.llm.decontamination import drop_contaminated
from soundloom.llm.documents import unique_column_name
from soundloom.llm.line_dedup import drop_repeated_lines
from soundloom.llm.near_dedup import drop_near_duplicates
from soundloom.llm.queries import read_table, sequence_layout, toxicity_model
from soundloom.workspace import scratch, store


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on confirmed toxic examples."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name("score", docs)
    return model.score(docs, out=score_col).where(col(score_col) < 0.5).drop(score_col)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a 4096-token sequence."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with scratch(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
