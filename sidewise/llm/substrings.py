"""Exact substring deduplication with a sharded suffix array and Burrows-Wheeler transform.

A full corpus is too large to index on one machine, and sharding by document would miss duplicates across
shards. Instead, each window gets a content-defined anchor and the index is sharded by anchor, so all
occurrences of a window are colocated in one shard.

Hashes are used only to route windows and to prune those with a unique anchor. Every duplicate is found by
interval expansion within a shard. Byte-identical ranges are indexed as two representatives, whose spans
are then joined back to all copies. An anchor that is still skewed, for example at the edge of a very common
passage, is first salted and indexed in parts, which resolves all windows that repeat within a part. Each
part's windows are then deduplicated and resharded by longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sidewise.llm.frames import attach, distilled, map_batches, ensure_min_parallelism
from sidewise.llm.kernels.anchors import find_anchored_segments, merge_spans
from sidewise.llm.kernels.bwt import find_repeat_and_first_starts, find_repeat_starts
from sidewise.llm.kernels.texts import TextBuffer, iter_chunks
from sidewise.operators.in_task.groups import Kernel, map_colocated_groups
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import (
    dispatch_by_group_size,
    lookup_join,
    get_max_group_rows,
)

SLICE_BYTES = 1 << 17
SHARD_BYTES = 1 << 19
SHARDS_PER_TASK = 4

# Anchors with at most FEW_PLACES occurrences can share a routing key if they occur in the same HOME_BYTES block of a text.
# Copies of a passage then reach their shard as long ranges instead of many overlapping segments.
FEW_PLACES, HOME_BYTES = 64, 4_096

# Ids may be null or duplicated, so a text is keyed by its id and a content hash.
TEXT_KEY = ["id", "version"]
# A piece holds the ``text`` from offset ``start`` and owns the windows that start in its first ``owned`` bytes.
# Windows have two lengths, ``shortest`` and ``longest``; anchors are computed from the shortest.
WINDOW_COLUMNS = ["owned", "shortest", "longest"]
SLICE_KEY = [*TEXT_KEY, "shortest", "start"]
SEGMENT_SCHEMA = (
    "id long, version long, shortest int, start int, stop int, anchor long, places long"
)
SPAN_SCHEMA = "id long, version long, length int, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, report_length: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs at another position.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may occur within one
    document and may overlap. All occurrences are matched against the original input and removed, so no
    tie-breaking is needed. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start`` and
    ``end``, and the ``kept`` bytes. If a shorter ``report_length`` is given, the same search also returns
    the duplicate spans for that length as ``reported``.

    Each input row produces one output row, including rows with a null id, and empty input produces no rows.
    A null text is treated as empty. Very long texts are searched in slices. Duplicate rows match each other.
    Other columns are ignored.
    """
    report_lengths = {} if report_length is None else {"reported": report_length}
    rows = _add_duplicate_spans(docs, {"spans": min_length, **report_lengths})
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return rows.select(
        "row.doc_id",
        n_bytes,
        "spans",
        _bytes_outside_spans("spans").alias("kept"),
        *report_lengths,
    )


def strip_duplicate_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Strip the spans found by ``remove_duplicate_substrings`` from ``text``, preserving all columns.

    Spans are widened to character boundaries so the text stays valid UTF-8. Documents that become
    empty are dropped. Documents without duplicates, including null texts, are returned unchanged.
    """
    continuation_sql = "substr(text, {} + 1, 1) BETWEEN X'80' AND X'BF'"
    # A UTF-8 character has at most three continuation bytes.
    boundary_sql = f"aggregate(sequence(1, 3), span.{{}}, (at, _) -> if({continuation_sql.format('at')}, at + {{}}, at))"
    widened_spans = f"transform(spans, span -> struct({boundary_sql.format('start', -1)} AS start, {boundary_sql.format('end', 1)} AS end))"
    no_duplicates = F.size("spans") == 0
    text = when(no_duplicates, col("row.text")).otherwise(
        _bytes_outside_spans(widened_spans).cast("string")
    )
    rows = _add_duplicate_spans(docs, {"spans": min_length}).filter(
        no_duplicates | (text != "")
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _add_duplicate_spans(docs: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a duplicate-span column for each of one or two named lengths."""
    if min(lengths.values()) < 1:
        raise ValueError("A repeat must be at least one byte long")
    rows = docs.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("text").alias("version"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
    )
    spans = _find_spans_by_text(rows.select(*TEXT_KEY, "text"), lengths)
    return attach(rows, spans, TEXT_KEY, "left").withColumns(
        {name: coalesce(name, array()) for name in lengths}
    )


def _bytes_outside_spans(spans: str) -> Column:
    """Concatenate the bytes of ``text`` that are not covered by any span."""
    starts = f"concat(array(0), ({spans}).end)"
    ends = f"concat(({spans}).start, array(octet_length(text)))"
    parts = f"zip_with({starts}, {ends}, (start, end) -> hex(substr(text, start + 1, end - start)))"
    return expr(f"if(size(spans) = 0, text, unhex(array_join({parts}, '')))")


@distilled
def _find_spans_by_text(texts: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Find each text's duplicate spans. Long texts are split into overlapping slices, with each window in exactly one."""
    shortest = min(lengths.values())
    longest = max(lengths.values())
    n_windows = octet_length("text") - shortest + 1
    start = col("start")
    slices = ensure_min_parallelism(texts.filter(n_windows > 0))
    slices = slices.withColumn(
        "start", explode(sequence(lit(0), n_windows - 1, lit(SLICE_BYTES)))
    ).withColumns(
        {
            "text": col("text").substr(start + 1, lit(SLICE_BYTES + longest - 1)),
            "owned": least(n_windows - start, lit(SLICE_BYTES)),
            "shortest": lit(shortest),
            "longest": lit(longest),
        }
    )
    span_aggregations = (
        collect_set(when(col("length") == length, struct("start", "end"))).alias(name)
        for name, length in lengths.items()
    )
    search_regions = slices.selectExpr(
        *SLICE_KEY, "substr(text, 1, owned + shortest - 1) AS text"
    )
    spans_by_text = (
        _find_duplicate_spans(slices, search_regions, slack=3 * shortest // 4)
        .groupBy(*TEXT_KEY)
        .agg(*span_aggregations)
    )
    span_fields = ", ".join(
        f"{name} array<struct<start int, end int>>" for name in lengths
    )
    return map_batches(
        spans_by_text, _merge_span_batches, f"id long, version long, {span_fields}"
    )


def _find_duplicate_spans(
    pieces: DataFrame, search_regions: DataFrame, slack: int
) -> DataFrame:
    """Find spans covering all duplicate windows in ``search_regions``, which are substrings of the pieces' texts.

    Anchors are ``slack`` bytes shorter than the windows.
    """
    candidates = materialize(
        _fetch(pieces, _find_candidate_ranges(search_regions, slack))
    )
    indexed_bytes = F.sum(least("count", lit(2)) * octet_length("text")).alias("bytes")
    distinct_ranges = Snapshot(
        candidates.groupBy("label", "route", *WINDOW_COLUMNS, "text").count(),
        indexed_bytes,
    )

    def select_representatives(df: DataFrame) -> DataFrame:
        up_to_two_copies = "explode(sequence(1, least(count, 2)))"
        return df.selectExpr(
            "label.*", "0 AS start", "route", *WINDOW_COLUMNS, "text", up_to_two_copies
        )

    def search_unskewed(unskewed: DataFrame) -> DataFrame:
        return _index(
            select_representatives(unskewed),
            distinct_ranges.totals["bytes"] or 0,
            _search,
            SPAN_SCHEMA,
        )

    def search_skewed(skewed: DataFrame) -> DataFrame:
        routes = skewed.groupBy("route").agg(
            ceil(count("*") / max_group_rows).alias("parts"), indexed_bytes
        )
        routes = Snapshot(routes, F.sum("bytes").alias("bytes"))
        salted_route = xxhash64("route", pmod("label.id", "parts"))
        salted = select_representatives(
            skewed.join(routes.rows, "route").withColumn("route", salted_route)
        )
        partial_results = _index(
            salted,
            routes.totals["bytes"],
            _deduplicate_shard,
            f"{SPAN_SCHEMA}, text binary",
        )

        # Process each length separately from here, since ranges that match on short windows can still differ on long ones.
        per_length = skewed.select(
            "label.*",
            "text",
            explode(array_distinct(array(*WINDOW_COLUMNS[1:]))).alias("shortest"),
        )
        per_length = per_length.withColumns(
            {"start": lit(0), "longest": col("shortest")}
        )
        first_occurrences = partial_results.filter("text IS NOT NULL").selectExpr(
            *TEXT_KEY, "length AS shortest", "start", "text"
        )
        return (
            partial_results.filter("text IS NULL")
            .drop("text")
            .unionByName(
                _find_duplicate_spans(per_length, first_occurrences, slack // 8)
            )
        )

    # With zero slack an anchor is a full window, so its ranges differ only in length and need no skew handling.
    max_group_rows = min(SHARD_BYTES >> 10, get_max_group_rows(pieces.sparkSession))
    matches = (
        dispatch_by_group_size(
            distinct_ranges.rows,
            ["route"],
            search_unskewed,
            search_skewed,
            max_group_rows,
        )
        if slack
        else search_unskewed(distinct_ranges.rows)
    )
    spans = collect_set(struct("length", "start", "end")).alias("spans")
    matched_ranges = lookup_join(
        candidates,
        matches.groupBy(struct(*TEXT_KEY).alias("label")).agg(spans),
        ["label"],
    )
    shifted_span = "struct(span.length AS length, start + span.start AS start, start + span.end AS end)"
    return matched_ranges.selectExpr(
        *TEXT_KEY, f"inline(transform(spans, span -> {shifted_span}))"
    )


def _find_candidate_ranges(search_regions: DataFrame, slack: int) -> DataFrame:
    """Find each piece's runs of possibly duplicate windows. ``heads`` and ``tails`` bound the runs, each with one routing key."""
    segments = Snapshot(
        map_batches(
            search_regions, partial(_split_into_segments, slack=slack), SEGMENT_SCHEMA
        )
    )
    min_block_hash = F.min(
        xxhash64(*TEXT_KEY, "shortest", expr(f"start DIV {HOME_BYTES}"))
    )
    route = (
        when(F.sum("places") <= FEW_PLACES, min_block_hash)
        .otherwise(col("anchor"))
        .alias("route")
    )
    routes = (
        segments.rows.groupBy("anchor")
        .agg(route, F.sum("places").alias("all"))
        .filter("all > 1")
        .drop("all")
    )

    routed = lookup_join(segments.rows, routes, ["anchor"]).selectExpr(
        *TEXT_KEY,
        "shortest",
        f"start - start % {SLICE_BYTES} AS start",
        "struct(start, stop, route) AS part",
    )
    run_boundary_sql = "filter(parts, (part, n) -> NOT (get(parts, {0}).{1} <=> part.{2} AND get(parts, {0}).route = part.route))"
    candidate_ranges = materialize(
        routed.groupBy(*SLICE_KEY)
        .agg(sort_array(collect_set("part")).alias("parts"))
        .withColumn("heads", expr(run_boundary_sql.format("n - 1", "stop", "start")))
        .withColumn(
            "tails", expr(run_boundary_sql.format("n + 1", "start", "stop"))["stop"]
        )
        .drop("parts")
    )
    segments.discard()
    return candidate_ranges


def _fetch(pieces: DataFrame, wanted: DataFrame) -> DataFrame:
    """Extract the bytes of the ``wanted`` ranges, with a 128-bit ``label`` used to join spans back to all identical ranges."""
    matched_pieces = attach(
        pieces, wanted.select(SLICE_KEY), SLICE_KEY, "left_semi"
    ).join(wanted, SLICE_KEY)
    content_sql = (
        "substr(text, head.start - start + 1, stop - head.start + longest - 1)"
    )
    range_sql = f"struct(head.route AS route, head.start AS start, stop - head.start AS owned, {content_sql} AS text)"
    ranges = matched_pieces.selectExpr(
        *TEXT_KEY,
        "shortest",
        "longest",
        f"inline(zip_with(heads, tails, (head, stop) -> {range_sql}))",
    )
    hash_columns = ["route", *WINDOW_COLUMNS, "text"]
    label = struct(
        xxhash64(*hash_columns).alias("id"),
        xxhash64(*reversed(hash_columns)).alias("version"),
    )
    return ranges.withColumn("label", label)


def _index(ranges: DataFrame, size: int, kernel: Kernel, output: str) -> DataFrame:
    """Shard the ranges by routing key and run ``kernel`` on each shard.

    Indexing costs far more than reading, so the partition count is derived from the shard size
    instead of being left to adaptive query execution.
    """
    n_partitions = (
        size // (SHARDS_PER_TASK * SHARD_BYTES)
        + ranges.sparkSession.sparkContext.defaultParallelism
    )
    shard = pmod(
        F.hash("route"), n_partitions * (size // (n_partitions * SHARD_BYTES) + 1)
    ).alias("shard")
    sharded = ranges.select(shard, *TEXT_KEY, *WINDOW_COLUMNS, "text").repartitionById(
        n_partitions, "shard"
    )
    return materialize(
        map_colocated_groups(sharded, ["shard"], kernel, output).drop("shard")
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], slack: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, SLICE_BYTES):
        window_lengths = chunk["shortest"].to_numpy()
        for window_length in np.unique(window_lengths).tolist():
            pieces = chunk.filter(window_lengths == window_length)
            texts = TextBuffer.of(pieces["text"])
            starts, stops, anchors, occurrences = find_anchored_segments(
                texts, window_length, window_length - slack
            )
            piece_indices = np.searchsorted(texts.borders, starts, "right") - 1
            shift = (pieces["start"].to_numpy() - texts.borders[:-1])[piece_indices]
            position_columns = {
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
            }
            key_columns = {
                name: pieces[name].take(piece_indices)
                for name in (*TEXT_KEY, "shortest")
            }
            yield pa.record_batch(
                key_columns
                | position_columns
                | {"anchor": anchors.view(np.int64), "places": occurrences}
            )


def _search(shard: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the spans covered by duplicate windows in each range, for each window length."""
    texts = TextBuffer.of(shard["text"])
    repeat_starts = find_repeat_starts(texts, _count_windows(shard))
    return _build_span_columns(
        shard,
        [
            _find_covered_spans(texts, length, starts, length)
            for length, starts in repeat_starts
        ],
    )


def _deduplicate_shard(shard: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Like ``_search``, but also return runs of first-occurrence windows as extra rows with a non-null ``text``."""
    texts = TextBuffer.of(shard["text"])
    results = []
    contents = []
    for length, repeat_starts, first_starts in find_repeat_and_first_starts(
        texts, _count_windows(shard)
    ):
        in_bounds = (
            first_starts + length
            <= texts.borders[np.searchsorted(texts.borders, first_starts, "right")]
        )
        spans = _find_covered_spans(texts, length, repeat_starts, length)
        runs = _find_covered_spans(texts, length, first_starts[in_bounds], 1)
        row_ids, _, starts, ends = runs
        bounds = zip(
            texts.borders[row_ids] + starts, texts.borders[row_ids] + ends + length - 1
        )
        contents += [None] * len(spans[0]) + [
            texts.data[start:end].tobytes() for start, end in bounds
        ]
        results += [spans, runs]
    return _build_span_columns(shard, results) | {
        "text": np.array(contents, dtype=object)
    }


def _count_windows(shard: pa.RecordBatch) -> dict[int, np.ndarray]:
    """Count the windows owned by each range, keyed by window length."""
    owned, shortest, longest = (shard[name].to_numpy() for name in WINDOW_COLUMNS)
    return {
        n: owned * ((shortest == n) | (longest == n))
        for n in np.union1d(shortest, longest).tolist()
    }


def _find_covered_spans(
    texts: TextBuffer, length: int, starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge the ``width``-byte intervals at ``starts`` and return each span's row, window length, start and end."""
    row_ids = np.searchsorted(texts.borders, starts, "right") - 1
    row_ids, starts, ends = _merge_spans_by_row(
        row_ids,
        starts - texts.borders[row_ids],
        starts - texts.borders[row_ids] + width,
    )
    return row_ids, np.full(len(row_ids), length, np.int32), starts, ends


def _build_span_columns(
    shard: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]
) -> dict[str, np.ndarray]:
    row_ids, *spans = map(np.concatenate, zip(*found))
    return {name: shard[name].to_numpy()[row_ids] for name in TEXT_KEY} | dict(
        zip(["length", "start", "end"], spans)
    )


def _merge_span_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_span_lists(span_lists: pa.ListArray) -> pa.ListArray:
        bounds = (
            span_lists.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        row_ids, *spans = _merge_spans_by_row(
            span_lists.value_parent_indices().to_numpy(), *bounds
        )
        offsets = np.searchsorted(row_ids, np.arange(len(span_lists) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        )

    for batch in batches:
        columns = [
            batch[name] if name in TEXT_KEY else merge_span_lists(batch[name])
            for name in batch.column_names
        ]
        yield pa.record_batch(columns, batch.column_names)


def _merge_spans_by_row(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_offsets = row_ids.astype(np.int64) << 32
    starts, ends = merge_spans(row_offsets + starts, row_offsets + ends)
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)
