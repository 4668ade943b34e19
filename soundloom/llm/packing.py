"""Pack tokenized documents into training sequences, splitting only those longer than a sequence."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from soundloom.functions.sql_text import quoted
from soundloom.llm.arrays import concat_ranges
from soundloom.llm.batches import Columns, flat_map_texts, share, text_bytes
from soundloom.llm.bin_plan import Placement, plan_bins
from soundloom.llm.documents import unique_column_name, with_struct_fields
from soundloom.llm.tokenizer import TOKENIZER_SLICE_BYTES, TextEncoder
from soundloom.operators.ranking import number_rows
from soundloom.workspace import store


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and return ``(id, piece, start, length, token_ids)`` chunks.

    Only documents longer than ``capacity`` are split, and only the last chunk can be shorter.
    ``token_ids`` holds little-endian uint32 values. A null or empty text yields just ``end_id``.
    Document ids are passed through, so they may be null, and duplicate rows each produce chunks.
    """
    texts = docs.select(
        col(quoted(id_col)).alias("id"), text_bytes(text_col).alias("text")
    )
    fields = {
        "id": texts.dtypes[0][1],
        "piece": "int",
        "start": "bigint",
        "length": "bigint",
        "token_ids": "binary",
    }
    chunk_fn = partial(
        _chunk_batch, share(docs.sparkSession, encoder), end_id, capacity
    )
    return flat_map_texts(
        texts, chunk_fn, fields, TOKENIZER_SLICE_BYTES
    ).withColumnRenamed("id", id_col)


def pack(
    chunks: DataFrame,
    order_by: Sequence[str],
    capacity: int = 4096,
    length_col: str = "length",
) -> DataFrame:
    """Bin-pack chunks contiguously into sequences, adding ``sequence_id`` and ``offset`` columns.

    Packing is planned for the whole corpus from the length histogram, which has at most ``capacity``
    rows. Chunks of equal length are numbered by the ``order_by`` columns, and each row number maps
    to a placement in the plan. Ties are broken arbitrarily.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    chunks = store(chunks)
    length = col(quoted(length_col))
    counts = dict(
        chunks.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    plan = np.array(sorted(plan_bins(counts, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )

    # Break ties by file path and row index, so that even identical chunks are spread across tasks.
    metadata = chunks.metadataColumn("_metadata")
    rows = chunks.select(
        struct("*").alias("piece"),
        xxhash64(metadata.file_path, metadata.row_index).alias("tie"),
    )
    numbered = number_rows(
        rows,
        [],
        [*(col("piece")[name] for name in [length_col, *order_by]), "tie"],
        "number",
    )
    row_number_col = unique_column_name("_number", chunks)
    placement = _lookup_placement(
        share(chunks.sparkSession, plan), col(row_number_col) - 1
    )
    return with_struct_fields(
        numbered.select("piece.*", col("number").alias(row_number_col)), placement
    ).drop(row_number_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, token_ids, offsets)``, with one start offset per chunk."""
    chunks = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(chunks["token_ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"), chunks["offset"].alias("offsets")
    )


def _chunk_batch(
    encoder: Broadcast, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, token_counts = encoder.value.encode(batch["text"], end_id)
    n_chunks = -(-token_counts // capacity)
    rows = np.arange(len(batch)).repeat(n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    lengths = np.minimum(token_counts[rows] - chunk_idx * capacity, capacity)
    return {
        "id": batch["id"].take(rows),
        "piece": chunk_idx,
        "start": chunk_idx * capacity,
        "length": lengths,
        "token_ids": [
            chunk.tobytes()
            for chunk in np.split(
                token_ids.astype("<u4", copy=False), np.cumsum(lengths)[:-1]
            )
        ],
    }


def _lookup_placement(plan: Broadcast, position: Column) -> Column:
    """Look up a chunk's sequence and offset by its zero-based position among all chunks sorted by length."""

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup(positions: pa.Array) -> pa.Array:
        placements = Placement(*plan.value.T)
        positions = positions.to_numpy()
        n_chunks = placements.n_bins * placements.per_bin
        starts = np.cumsum(n_chunks) - n_chunks
        idx = np.searchsorted(starts, positions, "right") - 1
        bins, slots = np.divmod(positions - starts[idx], placements.per_bin[idx])
        columns = [
            placements.first_bin[idx] + bins,
            placements.offset[idx] + slots * placements.size[idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup(position)
