"""Weighted source mixing for corpora in which a document may belong to several sources.

Word counts are aggregated by membership pattern, and a min-cost flow allocates each pattern's words to
its sources. Every document gets a seeded hash as its sampling key (the ``lot`` column). A pattern's
documents, ordered by key and repeated for each epoch, form a sequence in which each source takes one
contiguous range. Ranges are defined by their boundary keys, so sampling needs no sort or shuffle of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidewise.llm.flows import (
    MembershipPattern,
    Source,
    allocate_capped_shares,
    solve_word_allocation,
)
from sidewise.llm.frames import attach, collect_with_limit, ensure_min_parallelism
from sidewise.llm.kernels.texts import WORD_PATTERN
from sidewise.operators.scratch import materialize

MAX_SLICE_ROWS = 50_000
MIN_SLICE_BITS = 6

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``volume`` is the size of the mix as a multiple of the corpus size, and ``max_epochs`` caps how often a
    document is sampled. The flow is solved on the driver, with time and memory that scale with the number
    of membership patterns. Set ``max_patterns`` to raise an error if there are more than expected.
    """

    volume: float = 1.0
    max_epochs: int = 4
    seed: int = 0
    steps_per_epoch: int = 16
    max_patterns: int | None = None


@dataclass(frozen=True)
class MixPlan:
    """A solved sampling plan. ``quotas`` has one row per ``source`` with its ``source_size`` and ``target``."""

    quotas: DataFrame
    _docs: DataFrame
    _sized: DataFrame
    _stretches: DataFrame
    _pattern: Column
    _lot: Column

    def selection(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``sources``, ``size`` (word count), ``taken_for``
        (the source each sampled copy counts towards) and ``taken`` (total words sampled).
        """
        selection_df = attach(
            self._sized, self._stretches, ["sources"], "left"
        ).withColumn("taken_for", _sampled_sources())
        return selection_df.selectExpr(
            "doc_id", "sources", "size", "taken_for", "size * size(taken_for) AS taken"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once per sampled copy, in a seeded random order."""
        keyed_docs = self._docs.select(
            struct("*").alias("row"),
            self._pattern.alias("sources"),
            self._lot.alias("lot"),
        )
        copies = attach(keyed_docs, self._stretches, ["sources"]).select(
            "row", "lot", posexplode(_sampled_sources())
        )
        keyed_copies = copies.select("row", xxhash64("lot", "pos").alias("place"))
        return (
            keyed_copies.repartition("place")
            .sortWithinPartitions("place")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of whole documents from ``doc_id``, ``text`` and ``source_col`` (a source or array of sources).

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources sorted
    by code point, nulls last. The volume is split by weight, with each source capped at ``max_epochs`` times
    its size. Each source meets its target to within one document per pattern, unless overlapping sources
    together request more than their documents can supply. A given seed yields the same mix regardless of
    row order or partitioning.

    Null is a valid source, and a source without a weight is allocated nothing. Documents with a null or
    empty source array are never sampled. A null or empty text has size 0. Long texts are never split: they
    are included or skipped, whichever is closer to the target, and included on a tie. IDs may be null.
    Duplicate rows all count and are sampled together. Empty input gives an empty mix. Other columns do not
    affect sampling.
    """
    source_array = (
        col(source_col)
        if dict(docs.dtypes)[source_col].startswith("array")
        else array(source_col)
    )
    pattern = array_sort(
        array_distinct(coalesce(source_array.cast("array<string>"), array()))
    )
    sampling_key = shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "text"), 1)
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    projected_docs = ensure_min_parallelism(
        docs.select("doc_id", "text", pattern.alias("sources"))
    )
    doc_sizes = materialize(
        projected_docs.select(
            "doc_id", "sources", sampling_key.alias("lot"), word_count.alias("size")
        )
    )

    pattern_stats = doc_sizes.groupBy("sources").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    pattern_stats = collect_with_limit(
        pattern_stats.orderBy("sources"), settings.max_patterns, "membership patterns"
    )
    sizes = {tuple(row.sources): row.words for row in pattern_stats}
    source_sizes, targets = _compute_targets(sizes, weights, settings)
    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_word_allocation(
        sizes, quotas, settings.max_epochs, settings.steps_per_epoch
    )

    sampling_ranges = _stretches(
        doc_sizes, sizes, flows, max((row.rows for row in pattern_stats), default=0)
    )
    summary = [
        (source, source_sizes[source], target) for source, target in targets.items()
    ]
    summary = _table(
        docs.sparkSession, summary, "source string, source_size long, target double"
    )
    return MixPlan(summary, docs, doc_sizes, sampling_ranges, pattern, sampling_key)


def _compute_targets(
    sizes: Mapping[MembershipPattern, int], weights: Weights, settings: MixSettings
) -> tuple[Counter, dict]:
    source_sizes: Counter = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    caps = {source: settings.max_epochs * source_sizes[source] for source in sources}
    total_words = settings.volume * sum(sizes.values())
    return source_sizes, allocate_capped_shares(
        total_words, weights(sources) if callable(weights) else weights, caps
    )


def _stretches(
    doc_sizes: DataFrame,
    sizes: Mapping[MembershipPattern, int],
    flows: Mapping[MembershipPattern, Mapping[Source, int]],
    max_pattern_rows: int,
) -> DataFrame:
    """Compute where each source's range ends within a pattern: after full ``epochs`` plus the keys up to ``cut``.

    Sampling keys are bucketed into slices by their leading bits. Per-slice totals identify the slice that
    contains each boundary, and only that slice is scanned in order, so skewed patterns are safe. A document
    that straddles a boundary is assigned to the side containing its midpoint.
    """
    boundaries = [
        (list(pattern), source_index, source, *divmod(end_offset, sizes[pattern] or 1))
        for pattern, flow in flows.items()
        for source_index, (source, end_offset) in enumerate(
            zip(flow, accumulate(flow.values()))
        )
    ]
    boundaries = _table(
        doc_sizes.sparkSession,
        boundaries,
        "sources array<string>, turn int, source string, epochs int, rest long",
    )

    def sum_preceding_words(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    slice_bits = max(MIN_SLICE_BITS, (max_pattern_rows // MAX_SLICE_ROWS).bit_length())
    sliced_docs = doc_sizes.withColumn("slice", shiftright("lot", 63 - slice_bits))
    slice_totals = sliced_docs.groupBy("sources", "slice").agg(
        F.sum("size").alias("size")
    )
    boundary_slices = (
        slice_totals.withColumn("before", sum_preceding_words(["sources"], "slice"))
        .join(boundaries, "sources")
        .where("before < rest AND rest <= before + size")
        .selectExpr("sources", "slice", "turn", "rest - before AS wanted")
    )
    midpoint_in_range = 2 * sum_preceding_words(["sources", "turn"], "lot") + col(
        "size"
    ) <= 2 * col("wanted")
    cutoffs = (
        attach(sliced_docs, boundary_slices, ["sources", "slice"])
        .groupBy("sources", "turn", "wanted", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn("inside", midpoint_in_range)
        .groupBy("sources", "turn")
        .agg(
            coalesce(F.max(when(col("inside"), col("lot"))), F.min("lot") - 1).alias(
                "cut"
            )
        )
    )
    boundary_struct = struct(
        "turn", "source", "epochs", coalesce("cut", lit(-1)).alias("cut")
    )
    resolved_boundaries = boundaries.join(cutoffs, ["sources", "turn"], "left")
    return resolved_boundaries.groupBy("sources").agg(
        array_sort(collect_list(boundary_struct)).alias("ends")
    )


def _sampled_sources() -> Column:
    """Return the source of each sampled copy of a document, one entry per time a source's range covers its key."""
    boundaries = col("ends")

    def count_copies_up_to(boundary: Column) -> Column:
        return coalesce(
            boundary["epochs"] + (col("lot") <= boundary["cut"]).cast("int"), lit(0)
        )

    def repeat_source(boundary: Column, index: Column) -> Column:
        return array_repeat(
            boundary["source"],
            count_copies_up_to(boundary)
            - count_copies_up_to(get(boundaries, index - 1)),
        )

    return coalesce(flatten(transform(boundaries, repeat_source)), array())


def _table(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
