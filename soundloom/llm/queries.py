"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from soundloom.llm.decontamination import find_contamination
from soundloom.llm.html_text import extract_main_text
from soundloom.llm.license_templates import CORE_LICENSE_NAMES
from soundloom.llm.licenses import scan_licenses
from soundloom.llm.line_dedup import remove_repeated_lines
from soundloom.llm.near_dedup import near_duplicate_classes
from soundloom.llm.packing import pack, tokenize_and_chunk
from soundloom.llm.substring_dedup import remove_repeated_passages
from soundloom.llm.tokenizer import TextEncoder
from soundloom.llm.top_k import quantize, top_inner_products
from soundloom.llm.toxicity import ToxicityModel, fit_toxicity

# Tokenizer vocabulary used for sequence packing, and its end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Maximum number of confirmed toxic documents used to fit the classifier. Their ids are broadcast.
MAX_CONFIRMED = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and where it mentions the four most common licenses."""

    def format_labels(spans_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{spans_col}.label")), ",")

    return (
        scan_licenses(_read_texts(spark, data_dir))
        .withColumn(
            "base",
            F.filter(
                "license_spans", lambda span: span["name"].isin(*CORE_LICENSE_NAMES)
            ),
        )
        .select(
            "doc_id",
            "n_words",
            size("base").cast("bigint").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("license_spans").alias("labels"),
            coalesce(array_max("license_spans.coverage"), lit(0.0)).alias("score"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a digest of each remaining text."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and count the removed lines."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items and a digest of the matched item ids."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's placement in 4096-token sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(docs, TextEncoder(TOKENIZER_FILE, by_word=True), END_ID)
    checksummed = chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack(checksummed, ["doc_id", "piece", "ids_crc32"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document in the training sequences."""
    return sequence_layout(_read_texts(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return near_duplicate_classes(_read_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on documents labelled toxic. Labels of 0 only help estimate the class prior.

    Held-out and null labels are ignored. If a document has multiple labels, the maximum is used.
    """
    train_labels = (
        labels.where(~is_held_out() & isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    toxic_labels = (
        train_labels.where("toxic = 1").orderBy(xxhash64("doc_id")).limit(MAX_CONFIRMED)
    )
    confirmed_docs = docs.join(broadcast(toxic_labels), "doc_id", "left_semi")
    return fit_toxicity(confirmed_docs, docs, prior, max_confirmed=MAX_CONFIRMED)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    return (
        toxicity_model(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            expr("int(score >= 0.5) AS predicted"),
        )
    )
