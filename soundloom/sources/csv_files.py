"""Read and write CSV files with a header line."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_csv,
    inline,
    isnotnull,
    lit,
    regexp_count,
    regexp_extract,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from soundloom.functions.sql_text import to_ddl, quoted
from soundloom.sources.filesystem import depth

PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")

# RFC 4180 escapes quotes by doubling them, whereas Spark uses a backslash. An explicit lineSep
# stops the parser from normalizing line breaks inside values. Unless charToEscapeQuoteEscaping
# is set, the parser defaults it to NUL and strips NUL characters from values.
_STANDARD_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches one field in Spark's default CSV dialect, including the leading comma.
_FIELD_PATTERN = r',(?:"(?:[^"\\]++|\\.)*+")?+[^,]*+'


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    infer: bool = True,
    **options: object,
) -> DataFrame:
    """Read CSV files with Spark's defaults, taking column names from the header.

    The schema is inferred in an extra pass unless ``schema`` is given or ``infer`` is false. Other
    options are passed to Spark's reader.
    """
    defaults = {"header": True, "inferSchema": infer and schema is None}
    return spark.read.options(**defaults | options).csv(path, schema=schema)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    mode: str = "PERMISSIVE",
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read all CSV files under ``path``, mapping fields to ``schema`` by position.

    Returns ``file_name``, the raw ``line``, the parsed columns and ``corrupt_record``, which holds the
    line if it has the wrong field count or an unparseable value. ``PERMISSIVE`` keeps malformed lines
    with the fields that could be parsed, ``DROPMALFORMED`` drops them and ``FAILFAST`` raises on the
    first one. Header lines and empty lines are skipped.
    """
    if mode not in PARSE_MODES:
        raise ValueError(f"mode must be one of {PARSE_MODES}, not {mode!r}")
    lines = read_lines(spark, path, streaming).where("NOT is_header AND line != ''")
    parsed_df = parse_lines(lines.drop("is_header"), schema)
    if mode == "DROPMALFORMED":
        return parsed_df.where("corrupt_record IS NULL")
    if mode == "FAILFAST":
        error_expr = "raise_error(concat('MALFORMED line in ', file_name, ': ', line))"
        parsed_df = parsed_df.where(f"if(corrupt_record IS NULL, true, {error_expr})")
    return parsed_df


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Return ``(file_name, line, is_header)`` for every raw line in the files under ``path``."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path, recursiveFileLookup=True).select(
        _relative_file_name(spark, path).alias("file_name"),
        col("value").alias("line"),
        expr(
            "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening"
        ),
    )
    return lines.mapInArrow(
        _mark_headers, "file_name string, line string, is_header boolean"
    )


def parse_lines(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse ``line`` and append the typed columns and ``corrupt_record``.

    With column pruning, a CSV scan validates only the selected fields, so a line could be malformed
    in one query and valid in another. A single ``from_csv`` expression always parses every field.
    """
    options = {
        "columnNameOfCorruptRecord": "corrupt_record",
        "dateFormat": "yyyy-MM-dd",
        "enableDateTimeParsingFallback": "false",
    }
    # from_csv ends a record at U+FFFF, so temporarily replace it with a carriage return, which no line contains.
    unsafe_char = lit("\uffff")
    placeholder = lit("\r")
    fields = {**schema, "corrupt_record": "string"}
    parsed = from_csv(
        replace("line", unsafe_char, placeholder), to_ddl(fields), options
    )
    restored = {
        name: replace(quoted(name), placeholder, unsafe_char)
        for name, dtype in fields.items()
        if dtype == "string"
    }
    return lines.select("*", inline(array(parsed))).withColumns(restored)


def malformed_line_reason(n_columns: int) -> Column:
    """Return the reason a :func:`scan_csv` line is malformed, or null if it is valid."""
    n_fields = regexp_count(concat(lit(","), "corrupt_record"), lit(_FIELD_PATTERN))
    return (
        when(n_fields < n_columns, "too_few_fields")
        .when(n_fields > n_columns, "too_many_fields")
        .when(isnotnull("corrupt_record"), "unreadable_value")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(path, length, modificationTime)`` for the files under ``path`` without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "length", "modificationTime")


def write_standard_csv(
    df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write RFC 4180 files, limiting rows per file because multiline CSV is not splittable."""
    df.write.options(
        **_STANDARD_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_standard_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by :func:`write_standard_csv`, failing on any malformed record."""
    return read_csv(
        spark,
        path,
        schema=schema,
        multiLine=True,
        mode="FAILFAST",
        **_STANDARD_CSV_OPTIONS,
    )


def _mark_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first line of each file's first block as a header. Assumes a task reads blocks sequentially."""
    prev_marker = pa.array([0])
    for batch in batches:
        block_markers = batch["opening"]
        marker_changed = pc.not_equal(
            block_markers, pa.concat_arrays([prev_marker, block_markers[:-1]])
        )
        is_header = pc.and_(marker_changed, pc.not_equal(block_markers, 0))
        yield batch.drop_columns("opening").append_column("is_header", is_header)
        prev_marker = block_markers[-1:]


def _relative_file_name(spark: SparkSession, root: str) -> Column:
    """Return the file path relative to ``root``. A subdirectory of ``part-`` files counts as one file."""
    root_pattern = rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{depth(spark, root)}}}/"
    relative_pattern = r"([^/]++(?:/(?!part-\d[^/]*+$)[^/]++)*+)"
    encoded_path = regexp_extract(
        "_metadata.file_path", root_pattern + relative_pattern, 1
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
