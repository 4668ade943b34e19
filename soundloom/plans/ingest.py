"""Inspecting, loading, comparing and exporting the catalogue as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    every,
    expr,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from soundloom.functions.sql_text import to_ddl
from soundloom.functions.values import infer_common_type, infer_type_code
from soundloom.operators.joins import lookup
from soundloom.operators.prepare import schema_report
from soundloom.operators.ranking import first_rows, top_per_group
from soundloom.schema import CATALOG_SCHEMA, FEATURES, TRACK_DETAIL_COLUMNS
from soundloom.sources.csv_files import (
    malformed_line_reason,
    list_files,
    parse_lines,
    read_csv,
    read_lines,
    read_standard_csv,
    scan_csv,
    write_standard_csv,
)
from soundloom.sources.filesystem import escape_glob
from soundloom.sources.outputs import Output, Version, fingerprint
from soundloom.sources.summaries import create_small_df
from soundloom.workspace import scratch

# Lenient schema for exploring an export: dates and booleans stay strings, and float features halve the size.
RAW_SCHEMA = CATALOG_SCHEMA | dict.fromkeys(FEATURES, "float")
RAW_SCHEMA |= {"release_date": "string", "is_explicit": "string"}

DROPPED_SCHEMA = {"reason": "string", "n_rows": "bigint"}


def inspect_csv(spark: SparkSession, path: str) -> DataFrame:
    """Infer the schema of CSV files as ``(position, name, data_type, nullable, first_value)``.

    Column names come from the header of the first file in path order. Each type is the narrowest
    that fits the column across all files. Unlike Spark's schema inference, this does not parse a
    duration such as ``03:47`` as a timestamp or treat another file's header as data.
    """
    first_file = (
        list_files(spark, path).where("length > 0").agg(F.min("path")).first()[0]
    )
    if first_file is None:
        raise FileNotFoundError(f"There is no CSV content at {path}")
    header = read_csv(spark, escape_glob(first_file), infer=False)
    column_info = schema_report(header).drop("data_type")

    fields = [f"field_{i}" for i in range(len(header.columns))]
    rows = read_csv(
        spark,
        path,
        schema=to_ddl(dict.fromkeys(fields, "string")),
        recursiveFileLookup=True,
    )
    cells = posexplode(array(*fields))
    inferred_types = (
        rows.select(cells.alias("position", "text"))
        .withColumn("kind", infer_type_code("text"))
        .groupBy("position")
        .agg(infer_common_type("text", "kind").alias("data_type"))
    )
    first_values = first_rows(rows).select(cells.alias("position", "first_value"))
    return (
        column_info.join(inferred_types, "position", "left")
        .join(first_values, "position", "left")
        .fillna("string", "data_type")
        .select("position", "name", "data_type", "nullable", "first_value")
    )


def scan_raw_catalog(
    spark: SparkSession, path: str, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read an export with the lenient schema, keeping the raw text of malformed rows."""
    return scan_csv(spark, path, RAW_SCHEMA, mode).drop("line")


def scan_catalog(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read an export with the catalogue schema, adding a rejection ``reason`` to invalid rows."""
    missing_id = when(isnull("track_id"), "missing_track_id")
    lines = scan_csv(spark, path, CATALOG_SCHEMA, streaming=streaming)
    return lines.withColumn(
        "reason", coalesce(malformed_line_reason(len(CATALOG_SCHEMA)), missing_id)
    )


def deduplicate_tracks(lines: DataFrame) -> DataFrame:
    """Keep the valid row that sorts first for each track, so the result is independent of input order."""
    order = [asc_nulls_last(name) for name in TRACK_DETAIL_COLUMNS]
    return top_per_group(
        lines.where("reason IS NULL").select(*CATALOG_SCHEMA), ["track_id"], order, 1
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated catalogue from an export without writing it."""
    return deduplicate_tracks(scan_catalog(spark, path))


def load_catalog(spark: SparkSession, path: str, out_dir: str) -> Version:
    """Load an export into the ``catalog`` table, with one row per track.

    Invalid rows go to ``quarantine``, and ``dropped`` counts the excluded rows by reason.
    The export is read and parsed once, or skipped if the same files were already loaded.
    """

    def write_tables(version: Version) -> None:
        with scratch(spark) as materialize_temp:
            lines = scan_catalog(spark, path).drop("corrupt_record")
            lines = materialize_temp(
                lines.withColumn("line", when(isnotnull("reason"), col("line")))
            )
            catalog = version.write("catalog", deduplicate_tracks(lines))
            invalid_lines = lines.where("reason IS NOT NULL").select(
                "file_name", "line", "reason"
            )
            quarantine = version.write("quarantine", invalid_lines)
            n_duplicates = lines.where("reason IS NULL").count() - catalog.count()
        duplicate_summary = create_small_df(
            spark, DROPPED_SCHEMA, [("repeated_track_id", n_duplicates)]
        )
        version.write(
            "dropped", duplicate_summary.union(quarantine.groupBy("reason").count())
        )

    return Output(spark, out_dir).build_once(
        fingerprint(list_files(spark, path)), write_tables
    )


def load_valid_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Append files that pass validation to the ``rows`` table, and return a report on every file.

    Loading is atomic per file and idempotent: later runs skip file names that were already loaded.
    """
    output = Output(spark, out_dir)
    previous_versions = output.versions()
    with scratch(spark) as materialize_temp, output.commit() as version:
        lines = materialize_temp(
            parse_lines(
                read_lines(spark, path).where("is_header OR line != ''"), CATALOG_SCHEMA
            ).select(
                "file_name",
                *CATALOG_SCHEMA,
                when(col("is_header"), col("line") == ",".join(CATALOG_SCHEMA)).alias(
                    "header_ok"
                ),
                when(
                    ~col("is_header"), malformed_line_reason(len(CATALOG_SCHEMA))
                ).alias("fault"),
            )
        )
        report = version.write("report", _build_file_report(lines))
        new_files = report.where("accepted").select("file_name")
        if previous_versions:
            already_loaded = output.read_all("report", previous_versions).where(
                "accepted"
            )
            new_files = new_files.join(already_loaded, "file_name", "left_anti")
        rows = lines.where("header_ok IS NULL").select("file_name", *CATALOG_SCHEMA)
        version.write("rows", lookup(rows, new_files, "file_name", "left_semi"))

    loaded_counts = (
        output.read_all("rows").groupBy("file_name").agg(count("*").alias("n_loaded"))
    )
    return report.join(loaded_counts, "file_name", "left").fillna(0)


def _build_file_report(lines: DataFrame) -> DataFrame:
    """Summarise validation errors per file. Expects ``header_ok`` to be non-null only on header lines."""
    counts = lines.groupBy("file_name").agg(
        every("header_ok").alias("header_ok"),
        expr("count_if(header_ok IS NULL) AS n_lines"),
        expr("count_if(fault = 'too_few_fields') AS n_short"),
        expr("count_if(fault = 'too_many_fields') AS n_long"),
        expr("count_if(fault = 'unreadable_value') AS n_unparsed"),
    )
    return counts.withColumn(
        "accepted", expr("header_ok AND n_short + n_long + n_unparsed = 0")
    )


def diff_snapshots(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Return the tracks that an export adds, removes or changes, with the changed column names.

    CSV cannot distinguish empty strings from nulls, so they are treated as equal.
    """
    values_sql = ", ".join(
        f"nullif({name}, '') AS {name}" if CATALOG_SCHEMA[name] == "string" else name
        for name in TRACK_DETAIL_COLUMNS
    )
    old = stored.selectExpr("track_id", f"struct({values_sql}) AS old")
    new = export.selectExpr("track_id", f"struct({values_sql}) AS new")
    changed_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in TRACK_DETAIL_COLUMNS
    )
    return (
        old.join(new, "track_id", "full")
        .where("NOT old <=> new")
        .selectExpr(
            "track_id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS status",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_sql})) AS changed_columns",
        )
    )


def export_catalog(tracks: DataFrame, out_dir: str) -> DataFrame:
    """Write the catalogue as standard CSV files, and return the data read back from them."""
    spark = tracks.sparkSession
    with Output(spark, out_dir).commit() as version:
        write_standard_csv(tracks, version.path("csv"))
    return read_standard_csv(spark, escape_glob(version.path("csv")), tracks.schema)
