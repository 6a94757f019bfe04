"""Concat-and-chunk sequence packing: concatenate documents into one token stream and split it into fixed windows.

The first pass tokenizes and records each document's offset within its partition. Prefix sums over the
partition totals convert these to global offsets, and the second pass splits at window boundaries.
Tokens are not shuffled until the sequences are assembled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    rpad,
    struct,
    transform,
    when,
)

from sidewise.llm.frames import attach, frugal_jobs, map_batches, ensure_min_parallelism
from sidewise.llm.kernels.arrays import to_binary_array
from sidewise.llm.kernels.texts import iter_chunks
from sidewise.llm.vocabulary import BroadcastTokenizer
from sidewise.operators.scratch import materialize

BYTES_PER_TOKEN_ID = 4
ENCODING_BATCH_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id``, and split the token stream into sequences.

    Returns one row per document segment in a sequence: ``doc_id``, ``start`` (token offset within the
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence,
    ``doc_offset`` of the document in the stream, and ``ids`` as little-endian unsigned 32-bit
    integers. Only the last sequence can be partial. The stream preserves input order.

    A null or empty text yields only ``end_id``, and invalid bytes are replaced with U+FFFD. Duplicate rows and
    rows with a null id are packed normally and can be distinguished by ``doc_offset``; nothing is ranked, so
    there are no ties. A very long text is tokenized in a single task, using memory proportional to its
    length, and spans as many sequences as needed. An empty table produces no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    tokenize = partial(
        _tokenize,
        tokenizer=BroadcastTokenizer(docs.sparkSession, tokenizer_path),
        end_id=end_id,
    )
    texts = ensure_min_parallelism(
        docs.select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text"))
    )
    schema = "doc_id long, part long, within long, doc_tokens long, ids binary"
    # Materialize so that both passes see the same offsets even if a task is retried.
    with frugal_jobs(docs.sparkSession):
        tokens = materialize(map_batches(texts, tokenize, schema))

    partition_totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("base"),
    )
    tokens_with_offsets = attach(tokens, partition_offsets, ["part"]).withColumn(
        "doc_offset", col("base") + col("within")
    )

    sequence_ids = expr(
        f"sequence(doc_offset DIV {window}, (doc_offset + doc_tokens - 1) DIV {window})"
    )
    doc_offset = col("doc_offset")
    window_offset = col("sequence_id") * window
    segment_offset = greatest(doc_offset, window_offset)
    start = segment_offset - doc_offset
    length = (
        least(doc_offset + col("doc_tokens"), window_offset + window) - segment_offset
    )
    return tokens_with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_offset - window_offset).alias("offset"),
        "doc_offset",
        col("ids")
        .substr(
            (BYTES_PER_TOKEN_ID * start + 1).cast("int"),
            (BYTES_PER_TOKEN_ID * length).cast("int"),
        )
        .alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per ``sequence_id``.

    ``length`` is the token count excluding padding. ``ids`` is padded to the window size unless that
    length is a power of two. ``boundaries`` lists each segment's ``offset``, ``length``, ``doc_id`` and
    ``start``, which a trainer needs to mask cross-document attention.
    """
    sorted_segments = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    length = col("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(window)
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(BYTES_PER_TOKEN_ID, "little"))
    return (
        segments.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_segments.alias("parts"))
        .select(
            "sequence_id",
            "length",
            rpad(
                concatenated_ids,
                (BYTES_PER_TOKEN_ID * padded_length).cast("int"),
                padding,
            ).alias("ids"),
            transform("parts", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    chunk_offset = 0
    for chunk in iter_chunks(batches, ENCODING_BATCH_BYTES):
        ids, offsets = tokenizer.encoder().encode(chunk["text"])
        ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "part": np.full(chunk.num_rows, partition_id),
                "within": chunk_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        chunk_offset += len(ids)
