"""Deduplicate runs of consecutive lines with a suffix array, keeping the first occurrence."""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from soundloom.functions.sql_text import quoted
from soundloom.llm.batches import Columns, per_text, text_bytes
from soundloom.llm.documents import (
    SPANS_TYPE,
    digest,
    document_key,
    hint_hash_join,
    with_struct_fields,
    join_results,
)
from soundloom.llm.prefix_sums import BAND_SIZE, exclusive_scan
from soundloom.llm.suffix_array import prefix_ranks, previous_factors
from soundloom.operators.ranking import running_total
from soundloom.workspace import Materializer, scratch, store


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = BAND_SIZE,
) -> DataFrame:
    """Remove duplicate runs of consecutive lines that contain at least one alphanumeric character.

    Any Unicode letter or digit counts, so a closing brace or blank line is removed only as part of a
    duplicate run that has one. Lines are split on ``\\n`` and compared byte for byte. Documents are
    ordered by id, and duplicates within a document are also removed. The first occurrence of every
    line is kept. To preserve short duplicates, set a minimum run length with ``min_lines`` or
    ``min_chars``; the latter excludes each line's leading and trailing whitespace.

    The text is replaced by the remaining lines, and ``n_lines``, ``n_removed`` and ``removed_spans``
    are added. All rows are returned; a null text becomes empty, and an empty text has no lines. Null
    ids sort last, and ties on id are broken by digest. Rows with the same id and text are treated as
    one document and get the same result. ``block`` limits the number of suffixes per task.
    """
    key = document_key(id_col, text_col)
    with scratch(docs.sparkSession) as materialize:
        rank_levels = prefix_ranks(
            _find_repeated_lines(
                _hash_lines(docs, id_col, text_col, materialize), materialize, block
            ),
            materialize,
            block,
        )
        factors = previous_factors(rank_levels, materialize, block)
        run_span = struct(col("line").alias("start"), expr("line + length AS stop"))
        duplicate_runs = store(
            rank_levels[0]
            .join(hint_hash_join(factors.where(col("length") >= min_lines)), "pos")
            .groupBy("key")
            .agg(sort_array(collect_list(run_span)).alias("removed_spans"))
        )
    fields = {
        text_col: "string",
        "n_lines": "bigint",
        "n_removed": "bigint",
        "removed_spans": SPANS_TYPE,
    }
    delete_runs = partial(_delete_runs, text_col, min_chars)
    return with_struct_fields(
        join_results(docs, key, duplicate_runs),
        per_text(delete_runs, fields, text_bytes(text_col), runs=col("removed_spans")),
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Apply ``remove_repeated_lines``, drop rows with all lines removed, and return only the input columns."""
    other_cols = [name for name in docs.columns if name != text_col]
    packed_df = docs.select(
        col(quoted(id_col)).alias("doc_id"),
        col(quoted(text_col)).alias("text"),
        struct(*map(quoted, other_cols)).alias("others"),
    )
    deduplicated_df = remove_repeated_lines(packed_df, **options).where(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return deduplicated_df.select(
        *(
            (col("others")[name] if name in other_cols else col("text")).alias(name)
            for name in docs.columns
        )
    )


def _hash_lines(
    docs: DataFrame, id_col: str, text_col: str, materialize: Materializer
) -> DataFrame:
    """Return ``(key, id, lines)`` for each distinct non-empty document, with one digest per line."""
    text = col(quoted(text_col))
    return materialize(
        docs.where(text != "")
        .select(
            document_key(id_col, text_col),
            col(quoted(id_col)).alias("id"),
            transform(split(text, "\n"), digest).alias("lines"),
        )
        .dropDuplicates(["key"])
    )


def _find_repeated_lines(
    digests: DataFrame, materialize: Materializer, band_size: int
) -> DataFrame:
    """Return the lines that occur more than once as suffix array elements, with their ``key`` and ``line``.

    Positions are global offsets in corpus order. A unique line cannot be part of a duplicate run, so
    it only terminates a sequence and is excluded from the suffix array.
    """
    line_counts = (
        digests.select(explode("lines").alias("content")).groupBy("content").count()
    )
    duplicate_lines = materialize(
        line_counts.where("count > 1").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    symbol_ids = exclusive_scan(
        duplicate_lines, [], "serial", band_size, smaller=("sum", "count")
    )

    doc_offsets = running_total(
        digests, [], [asc_nulls_last("id"), "key"], size("lines") + 1, "end"
    )
    doc_window = Window.partitionBy("key").orderBy("line")
    sequence_window = Window.partitionBy("key", "island")
    return (
        doc_offsets.selectExpr(
            "key", "end - size(lines) AS origin", "posexplode(lines) AS (line, content)"
        )
        .join(hint_hash_join(symbol_ids), "content")
        .selectExpr(
            "key", "bigint(line)", "origin + line AS pos", "nvl(smaller, 0) AS symbol"
        )
        .withColumn("island", col("line") - row_number().over(doc_window))
        .withColumns(
            {
                "start": F.min("pos").over(sequence_window),
                "stop": F.max("pos").over(sequence_window) + 1,
            }
        )
        .drop("island")
    )


def _delete_runs(text_col: str, min_chars: int, batch: pa.RecordBatch) -> Columns:
    result = {text_col: [], "n_lines": [], "n_removed": [], "removed_spans": []}
    for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
        lines = text.decode(errors="replace").split("\n") if text else []
        spans = _find_spans_to_delete(lines, runs, min_chars) if runs else []
        retained_spans = zip(
            [0, *(stop for _, stop in spans)],
            [*(start for start, _ in spans), len(lines)],
        )
        retained_lines = [
            line for start, stop in retained_spans for line in lines[start:stop]
        ]
        for column, value in zip(
            result.values(),
            (
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
                spans,
            ),
        ):
            column.append(value)
    return result


def _find_spans_to_delete(
    lines: list[str], runs: list[dict], min_chars: int
) -> list[tuple[int, int]]:
    """Merge the runs that contain an alphanumeric character and meet ``min_chars``. ``runs`` must be sorted."""
    cumulative_chars = [0, *accumulate(len(line.strip()) for line in lines)]
    spans = []
    cumulative_alnum_lines = [
        0,
        *accumulate(any(map(str.isalnum, line)) for line in lines),
    ]
    for run in runs:
        start, stop = run["start"], run["stop"]
        if (
            cumulative_alnum_lines[stop] > cumulative_alnum_lines[start]
            and cumulative_chars[stop] - cumulative_chars[start] >= min_chars
        ):
            if spans and start <= spans[-1][1]:
                start, prev_stop = spans.pop()
                stop = max(stop, prev_stop)
            spans.append((start, stop))
    return spans
