"""Small synthetic test corpora and reference implementations of the tokenization rules."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "_key",
    "_result",
    "_kept",
    "_number",
    "id",
    "node",
    "pos",
    "row",
    "label",
    "a.b`c",
)


def prose(seed: object, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, a duplicate row, and different texts sharing an id."""
    texts = [
        None,
        "",
        " \n\t ",
        "?!",
        "ÄÖ ü   日本語\x00\x85 x",
        "y" * 100_000,
        prose("long", 150_000),
    ]
    duplicate_row = (first_id - 1, prose("twice", 60))
    shared_id_rows = [
        (i, prose((i, n), 40)) for i in (None, first_id - 2) for n in range(2)
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *shared_id_rows,
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame plus passthrough and conflicting columns, each holding its own name."""
    extras = (*PASSTHROUGH_COLUMNS, *conflicting_columns)
    schema = "doc_id bigint, text string" + "".join(
        f", c{i} string" for i in range(len(extras))
    )
    return (
        spark.createDataFrame([(*row, *extras) for row in rows], schema)
        .toDF("doc_id", "text", *extras)
        .coalesce(3)
    )


def collect_result_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that the passthrough columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def verbatim_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
