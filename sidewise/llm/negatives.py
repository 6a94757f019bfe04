"""Hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Vectors are quantised and packed into bit planes once. Anchors are then processed in size-bounded waves.
Each wave is broadcast to the candidate partitions, first to find the positives and then the negatives.
All scores are exact, and tasks emit only the top-k candidates for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    row_number,
    sort_array,
    try_subtract,
    when,
    xxhash64,
)

from sidewise.llm.frames import (
    attach,
    distilled,
    run_in_waves,
    map_batches,
    ensure_min_parallelism,
)
from sidewise.llm.kernels.arrays import to_binary_array, lengths_to_offsets
from sidewise.llm.kernels.bitplanes import (
    SubsetSumTables,
    group_count,
    pack_planes,
    unpack_planes,
)
from sidewise.llm.kernels.texts import TextBuffer
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import lookup_join
from sidewise.operators.versions import latest

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
MAX_SQUARED_LENGTH = 2.0**62
NO_SCORE, MAX_SCORE = -(2**63), 2**63 - 1

# Scoring batch sizes, chosen so that the lookup tables and sums fit in the CPU cache.
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 128, 1_024
ROW_OVERHEAD_BYTES = 32

PACKED_SCHEMA = (
    "id long, label long, is_anchor boolean, dimension int, base long, planes binary"
)
RESULT_COLUMNS = ("anchor_id", "band", "id", "score")


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each anchor gets up to ``positives`` positives, and each positive up to ``negatives`` negatives.
    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score:
    lower scores are too easy, and higher ones may be mislabelled positives. Components are multiplied by
    ``scale`` and rounded down. A wave holds at most ``anchor_bytes`` of packed vectors plus one more
    vector, and each task also buffers about ``candidate_bytes`` of candidates.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256
    anchor_bytes: int = 2 << 20
    candidate_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "Counts must be at least 1, and the percentages in order from 0 to 100"
            )


@distilled
def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine training triples for rows matching ``is_anchor``, using ``vec_id``, ``label`` and ``embedding``.

    A row's score is the inner product of its quantised vector with the anchor's. Positives are the
    top-scoring other rows with the anchor's label. A positive's negatives are the top-scoring rows with
    a different label within its score band (inclusive). Ties are broken by the smaller id. Returns
    ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    its quantised norm is at least 2 ** 31, where scores could overflow. Vectors are only compared with
    those of the same dimension, which may be zero or very large. Rows are deduplicated by id, using a
    content hash as the tie-breaker. An empty table, an anchor without positives and a positive with an
    empty band produce no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    non_null_df = vectors.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL"
    ).select(
        col("vec_id").cast("long").alias("id"),
        xxhash64("label").alias("label"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
        "embedding",
    )
    packed_df = map_batches(
        ensure_min_parallelism(non_null_df),
        partial(_pack_embeddings, scale=settings.scale),
        PACKED_SCHEMA,
    )
    packed_df = latest(
        packed_df.withColumn("content", xxhash64(*packed_df.columns)),
        ["id"],
        ["content"],
    ).drop("content")
    row_bytes = octet_length("planes") + ROW_OVERHEAD_BYTES
    snapshot = Snapshot(
        packed_df, F.sum(when(col("is_anchor"), row_bytes)).alias("anchors")
    )

    num_waves = (snapshot.totals["anchors"] or 0) // settings.anchor_bytes + 1
    anchors = snapshot.rows.filter("is_anchor")
    candidates = ensure_min_parallelism(snapshot.rows)
    if num_waves == 1:
        return _mine_triples(anchors, candidates, settings)
    ordered_anchors = materialize(
        add_running_columns(anchors, [], ["id"], "place", sums={"bytes": row_bytes})
    )

    def mine_wave(wave_index: int) -> DataFrame:
        start_byte = wave_index * settings.anchor_bytes
        wave_anchors = ordered_anchors.filter(
            col("bytes").between(start_byte, start_byte + settings.anchor_bytes - 1)
        )
        return _mine_triples(wave_anchors.select(anchors.columns), candidates, settings)

    return run_in_waves(spark, num_waves, mine_wave)


def build_training_examples(triples: DataFrame, passages: DataFrame) -> DataFrame:
    """Group mined triples by anchor and positive, and join the ``text`` from ``passages`` on ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, the ``anchor`` and ``positive`` texts, and ``negatives`` sorted by
    ``rank``, each with its ``negative_id``, ``text`` and ``margin`` (positive score minus negative score).

    A triple is dropped if any of its texts is missing, null or empty, so empty tables produce no rows. Long
    texts are not truncated. Passages are deduplicated by id, keeping the text that sorts last, and duplicate
    triples are removed. Other columns are ignored. Only passages referenced by a triple are deduplicated and
    joined. The join handles skew: triples of a negative shared by many anchors are split across tasks.
    """
    margin = try_subtract("positive_score", "negative_score").alias("margin")
    distinct_triples = triples.select(
        "anchor_id", "positive_id", "rank", "negative_id", margin
    ).distinct()
    referenced_ids = distinct_triples.select(
        explode(array("anchor_id", "positive_id", "negative_id")).alias("id")
    ).distinct()
    texts = passages.select(col("vec_id").cast("long").alias("id"), "text").filter(
        "text != ''"
    )
    texts = materialize(
        latest(attach(texts, referenced_ids, ["id"], "left_semi"), ["id"], ["text"])
    )

    def join_text(df: DataFrame, role: str) -> DataFrame:
        return lookup_join(df, texts.toDF(f"{role}_id", role), [f"{role}_id"])

    negatives = sort_array(
        collect_list(expr("struct(rank, negative_id, negative AS text, margin)"))
    )
    pairs = (
        join_text(distinct_triples, "negative")
        .groupBy("anchor_id", "positive_id")
        .agg(negatives.alias("negatives"))
    )
    return join_text(join_text(pairs, "positive"), "anchor").select(
        "anchor_id", "positive_id", "anchor", "positive", "negatives"
    )


def _mine_triples(
    anchors: DataFrame, candidates: DataFrame, settings: MiningSettings
) -> DataFrame:
    unbounded_band = expr(
        f"array(struct({NO_SCORE + 1}L AS low, {MAX_SCORE}L AS high))"
    )
    positives = _rank_top_candidates(
        anchors.withColumn("bands", unbounded_band),
        candidates,
        settings,
        same_label=True,
    )
    positives = positives.selectExpr(
        "anchor_id", "rank - 1 AS band", "id AS positive_id", "score AS positive_score"
    )

    one_percent = "CAST(positive_score AS DECIMAL(19)) * 0.01"
    low = f"ceil({one_percent} * {settings.lowest_percent})"
    high = f"floor({one_percent} * {settings.highest_percent})"
    bands = sort_array(
        collect_list(
            expr(f"struct(band, bigint({low}) AS low, bigint({high}) AS high)")
        )
    )
    anchors_with_bands = anchors.join(
        positives.groupBy(col("anchor_id").alias("id")).agg(bands.alias("bands")), "id"
    )
    negatives = _rank_top_candidates(
        anchors_with_bands, candidates, settings, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _rank_top_candidates(
    anchors: DataFrame,
    candidates: DataFrame,
    settings: MiningSettings,
    same_label: bool,
) -> DataFrame:
    """Return the top-k candidates in each of the anchors' score ``bands``, with their ``rank``.

    Candidates are scored map-side, so frequent labels and duplicate vectors do not cause skew.
    """
    top_k = settings.positives if same_label else settings.negatives
    broadcast_anchors = anchors.sparkSession.sparkContext.broadcast(
        anchors.toArrow().combine_chunks()
    )
    search = partial(
        _search,
        wave=broadcast_anchors,
        block_bytes=settings.candidate_bytes,
        count=top_k,
        same_label=same_label,
    )
    scored_df = map_batches(
        candidates, search, ", ".join(f"{name} long" for name in RESULT_COLUMNS)
    )
    rank = row_number().over(
        Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "id")
    )
    top_k_df = materialize(
        scored_df.withColumn("rank", rank).filter(col("rank") <= top_k)
    )
    broadcast_anchors.destroy()
    return top_k_df


def _pack_embeddings(
    batches: Iterable[pa.RecordBatch], scale: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            # Null components become NaN, so their vectors fail the norm check below.
            components = (
                rows["embedding"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .astype(np.float64)
            )
            with np.errstate(over="ignore"):
                quantised = np.floor(scale * components).reshape(
                    rows.num_rows, dimension
                )
                is_valid = np.square(quantised).sum(axis=1) < MAX_SQUARED_LENGTH
            bases, planes, bit_depths = pack_planes(
                quantised[is_valid].astype(np.int64)
            )
            used_planes = planes[np.arange(planes.shape[1]) < bit_depths[:, None]]
            packed_columns = {
                "dimension": np.full(len(bases), dimension, np.int32),
                "base": bases,
                "planes": to_binary_array(
                    used_planes.ravel(),
                    lengths_to_offsets(bit_depths * planes.shape[2]),
                ),
            }
            yield pa.record_batch(
                {
                    name: rows[name].filter(is_valid)
                    for name in ("id", "label", "is_anchor")
                }
                | packed_columns
            )


def _search(
    batches: Iterable[pa.RecordBatch],
    wave: Broadcast[pa.Table],
    block_bytes: int,
    count: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, block_bytes):
        for anchors in wave.value.to_batches():
            yield pa.record_batch(_search_block(anchors, block, count, same_label))


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about ``size`` bytes, so each anchor's lookup tables are reused for many candidates."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _search_block(
    wave: pa.RecordBatch, block: pa.RecordBatch, count: int, same_label: bool
) -> dict[str, np.ndarray]:
    anchor_dims = wave["dimension"].to_numpy()
    candidate_dims = block["dimension"].to_numpy()
    results = [np.empty((len(RESULT_COLUMNS), 0), np.int64)]
    for dimension in np.intersect1d(anchor_dims, candidate_dims):
        candidates = block.filter(candidate_dims == dimension).sort_by("id")
        for anchors in _slice_batch(
            wave.filter(anchor_dims == dimension).sort_by("label"), ANCHORS_AT_ONCE
        ):
            eligible = (
                candidates.filter(np.isin(candidates["label"], anchors["label"]))
                if same_label
                else candidates
            )
            results.append(_top_k_per_band(anchors, eligible, count, same_label))
    return dict(zip(RESULT_COLUMNS, np.concatenate(results, axis=1)))


def _top_k_per_band(
    anchors: pa.RecordBatch, candidates: pa.RecordBatch, count: int, same_label: bool
) -> np.ndarray:
    """Return the top ``count`` candidates per anchor and band. Candidates must be sorted by id to break ties."""
    tables = SubsetSumTables(
        unpack_planes(*_load_bitplanes(anchors), anchors["dimension"][0].as_py())
    )
    bands = anchors["bands"].flatten()
    band_counts = anchors["bands"].value_lengths().to_numpy()
    lows, highs = (
        _pad_sequences(bands.field(bound).to_numpy(), band_counts, MAX_SCORE)
        for bound in ("low", "high")
    )
    best_scores, best_ids = np.full((2, *lows.shape, 2 * count), NO_SCORE)
    row_indices = np.arange(anchors.num_rows)
    anchor_ids = anchors["id"].to_numpy()
    labels = anchors["label"].to_numpy()

    for chunk in _slice_batch(candidates, CANDIDATES_AT_ONCE):
        scores = tables.scores(*_load_bitplanes(chunk))
        candidate_ids = chunk["id"].to_numpy()
        label_matches = labels[:, None] == chunk["label"].to_numpy()
        scores[
            (
                ~label_matches | (anchor_ids[:, None] == candidate_ids)
                if same_label
                else label_matches
            )
        ] = NO_SCORE
        for band, high in enumerate(highs.T):
            remaining = np.where(scores <= high[:, None], scores, NO_SCORE)
            for slot in range(count, 2 * count):
                best_idx = remaining.argmax(axis=1)
                best_scores[:, band, slot], best_ids[:, band, slot] = (
                    remaining[row_indices, best_idx],
                    candidate_ids[best_idx],
                )
                remaining[row_indices, best_idx] = NO_SCORE
        order = np.argsort(~best_scores, axis=2, stable=True)
        best_scores, best_ids = (
            np.take_along_axis(values, order, axis=2)
            for values in (best_scores, best_ids)
        )

    anchor_idx, band, _ = in_band = np.nonzero(
        best_scores[:, :, :count] >= lows[:, :, None]
    )
    return np.stack(
        [anchor_ids[anchor_idx], band, best_ids[in_band], best_scores[in_band]]
    )


def _load_bitplanes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bases and bit planes of vectors with the same dimension, zero-padding omitted high planes."""
    packed = TextBuffer.of(batch["planes"])
    num_groups = group_count(batch["dimension"][0].as_py())
    planes = _pad_sequences(packed.data, np.diff(packed.borders), 0)
    return batch["base"].to_numpy(), planes.reshape(
        batch.num_rows, planes.shape[1] // max(num_groups, 1), num_groups
    )


def _pad_sequences(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(lengths), lengths.max()), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _slice_batch(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(offset, size) for offset in range(0, batch.num_rows, size))
