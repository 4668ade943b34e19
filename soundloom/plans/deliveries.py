"""Ingest distributors' CSV deliveries, whose schemas vary from file to file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from soundloom.functions.text import clean_text
from soundloom.operators.joins import lookup
from soundloom.schema import CATALOG_SCHEMA, TRACK_DETAIL_COLUMNS
from soundloom.sources.csv_texts import infer_schemas, read_records
from soundloom.sources.keyed_tables import KeyedTable
from soundloom.sources.outputs import Output
from soundloom.workspace import materialize


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read UTF-8 files as ``(file_id, landed_at, csv_text)``, the input to this module's jobs.

    ``file_id`` is a hash of the path and modification time, so an overwritten file is a new delivery.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), timestamp_ntz'1970-01-01') AS landed_at",
        "make_valid_utf8(string(content)) AS csv_text",
    )


def read_deliveries(files: DataFrame) -> DataFrame:
    """Parse every delivered record into the catalogue schema, plus ``file_id`` and ``is_ragged``."""
    return read_records(files, "csv_text", CATALOG_SCHEMA, ["file_id"]).drop("place")


def infer_delivery_schemas(files: DataFrame) -> DataFrame:
    """Infer each delivered file's schema and flag the columns that are in the catalogue schema."""
    in_catalog = coalesce(clean_text("header").isin(*CATALOG_SCHEMA), lit(False))
    return infer_schemas(files, "csv_text", "file_id").select(
        "file_id",
        "position",
        "name",
        "data_type",
        "n_values",
        in_catalog.alias("in_catalog"),
    )


def merge_deliveries(tracks: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Upsert records from unprocessed files into the stored catalogue, and return the catalogue.

    ``tracks`` is the initial catalogue, used when nothing is stored yet. Each column takes its latest
    non-null parsed value, so a file that lacks a column erases nothing. ``n_records`` counts a track's
    accepted records. A run writes only the delivered tracks, and commits them atomically with the list
    of merged ``files`` and the ``quarantine``, so an interrupted run neither loses nor duplicates a file.
    """
    catalog = _merged_catalog_table(tracks.sparkSession, out_dir)
    if previous_versions := catalog.output.versions():
        files = lookup(
            files,
            catalog.output.read_all("files", previous_versions),
            "file_id",
            "left_anti",
        )

    reject_reason = expr(
        "if(is_ragged, 'wrong_field_count', if(track_id IS NULL, 'no_track_id', NULL))"
    )
    records = materialize(
        read_records(files, "csv_text", CATALOG_SCHEMA, ["file_id", "landed_at"])
        .withColumn("reason", reject_reason)
        .drop("is_ragged")
    )
    accepted = records.where("reason IS NULL").selectExpr(
        "*", "1L AS n_records", "struct(landed_at, file_id, place) AS arrival"
    )
    catalog.change(
        _merge_latest_values(accepted).withColumn(
            "arrival", lit(len(previous_versions) + 1)
        ),
        initial=tracks.selectExpr(*CATALOG_SCHEMA, "0L AS n_records", "0 AS arrival"),
        files=files.select("file_id"),
        quarantine=records.where("reason IS NOT NULL"),
    )
    return read_merged_catalog(tracks.sparkSession, out_dir)


def read_merged_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest catalogue committed by :func:`merge_deliveries`."""
    return _merged_catalog_table(spark, out_dir).read().drop("arrival")


def _merged_catalog_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        Output(spark, out_dir), "catalog", "track_id", _merge_latest_values
    )


def _merge_latest_values(rows: DataFrame) -> DataFrame:
    """Return one row per track with each column's latest non-null value by ``arrival``."""
    latest_values = [
        expr(f"max_by({name}, if({name} IS NULL, NULL, arrival)) AS {name}")
        for name in TRACK_DETAIL_COLUMNS
    ]
    return rows.groupBy("track_id").agg(
        *latest_values,
        F.sum("n_records").alias("n_records"),
        F.max("arrival").alias("arrival"),
    )
