"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Candidate pairs are never materialized. Buckets with the same minimum document ID mostly contain the same
duplicates, so they are merged into one candidate cluster (the ``circle`` column). Documents are assigned
to cells of bounded size, each of which compares full shingle sets and emits only a spanning forest of
the resulting links. This runs in two passes:

1. Each candidate is assigned to one cell, along with the minimum-ID document across all its clusters.
   This links almost all duplicates, however many there are, at linear cost.
2. Clusters that still span several components are tiled, and every document outside the largest
   component is compared with the rest of the cluster, so no link in any bucket is missed. Boilerplate
   text can fill a cluster with unrelated documents; these are pruned first by counting unique shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from sidewise.llm.frames import attach, distilled, map_batches, ensure_min_parallelism
from sidewise.llm.kernels.arrays import to_binary_array, mix64, segment_sums, union_find
from sidewise.llm.kernels.superminhash import (
    compute_band_hashes,
    pairwise_intersection_sizes,
    compute_shingle_sets,
    compute_signatures,
)
from sidewise.llm.kernels.texts import TextBuffer, iter_chunks
from sidewise.llm.linking import (
    find_connected_components,
    find_contracted_components,
    random_tile,
    relabel_components,
)
from sidewise.operators.in_task.groups import map_groups
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import dispatch_by_keys, lookup_join

SKETCH_CHUNK_BYTES = 2 << 20
MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash near-duplicate detection.

    Documents are linked if the Jaccard similarity of their word shingles is at least ``threshold``.
    Bands use as many rows as possible while keeping the false negative probability at the threshold
    within ``miss_chance``. A tile holds about ``tile_docs`` documents or ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    miss_chance: float = 1e-5
    seed: int = 0
    tile_docs: int = 400
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and a shingle needs a word"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @property
    def band_rows(self) -> int:
        row_counts = range(1, MAX_BAND_ROWS + 1)
        return max(
            (
                n
                for n in row_counts
                if (1 - self.threshold**n) ** self.bands <= self.miss_chance
            ),
            default=1,
        )


@distilled
def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Group near-duplicate documents by the shingles of their full ``text``.

    Text is split on ASCII whitespace, lowercasing only A-Z. A text shorter than the shingle size is
    treated as a single shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID
    in the connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    There is one output row per input row, so empty input gives empty output. Null texts and texts
    without words are never linked. Neither are rows with a null ID, which are kept and have a null
    component. Rows that share an ID are treated as one document with the links of all their texts, so
    duplicate rows do not affect the grouping. The threshold is inclusive. Each text is shingled in a
    single task, using memory proportional to its length. Other columns are ignored.
    """
    texts = ensure_min_parallelism(
        docs.select(col("doc_id").cast("long").alias("id"), "text")
    )
    schema = "id long, size long, digest binary, buckets array<long>"
    sketches = materialize(
        map_batches(texts, partial(_sketch_batches, settings=settings), schema)
    )

    # Deduplicate identical shingle sets so that only the smallest ID of each enters the candidate search.
    valid_sketches = sketches.filter("id IS NOT NULL AND size > 0")
    digest_counts = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("original"), count("*").alias("rows")
    )
    valid_sketches = attach(
        valid_sketches,
        digest_counts.filter("rows > 1").drop("rows"),
        ["digest"],
        "left",
    )
    representatives = valid_sketches.filter("coalesce(original, id) = id")
    tile_fraction = greatest(
        lit(1 / settings.tile_docs), col("size") / settings.tile_shingles
    )
    members = _build_candidate_clusters(
        representatives.select(
            "id", tile_fraction.alias("load"), explode("buckets").alias("bucket")
        )
    )

    candidates = attach(texts, members.select("id").distinct(), ["id"])
    sets = map_batches(
        candidates,
        partial(_shingle_batches, settings=settings),
        "id long, shingles binary",
    )
    sets = materialize(sets.distinct())
    exact_links = valid_sketches.selectExpr("id", "original AS root").dropna()
    components = find_connected_components(
        materialize(
            _verify_candidates(_assign_initial_cells(members), sets, settings).union(
                exact_links
            )
        )
    )

    labelled_members = materialize(
        relabel_components(members.withColumn("component", col("id")), components)
    )
    component_merges = find_contracted_components(
        materialize(
            _verify_candidates(
                _build_remaining_cells(labelled_members, sets, settings), sets, settings
            )
        )
    )

    labelled_docs = relabel_components(
        relabel_components(
            sketches.selectExpr("id", "size", "id AS component"), components
        ),
        component_merges,
    )
    return labelled_docs.selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "component <=> id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the smallest-ID document of each component, with all its columns. Rows sharing an ID are deduplicated."""
    id_counts = (
        near_duplicates(docs, settings).dropna().groupBy("doc_id", "kept").count()
    )
    duplicate_ids = id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    canonical_row = min_by("row", to_json("row")).alias("row")
    deduplicated = (
        attach(keyed_docs, duplicate_ids.filter("kept"), ["doc_id"])
        .groupBy("doc_id")
        .agg(canonical_row)
    )
    return (
        attach(keyed_docs, duplicate_ids, ["doc_id"], "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _build_candidate_clusters(bucket_entries: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket, with the bucket's minimum ID as the cluster key (``circle``)."""
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("id").alias("circle"), count("*").alias("members")
    )
    collisions = lookup_join(bucket_entries, buckets.filter("members > 1"), ["bucket"])
    return materialize(collisions.select("circle", "id", "load").distinct())


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Assign each candidate to one cell of its leader, the minimum ID across its clusters.

    The leader and two of its candidates are replicated to all of the leader's cells to connect them.
    """
    candidates = members.groupBy("id").agg(
        F.min("circle").alias("leader"), F.max("load").alias("load")
    )
    hubs = array(
        "leader", min_by("id", xxhash64("id")), max_by("id", xxhash64("id"))
    ).alias("hubs")
    leaders = materialize(
        candidates.groupBy("leader").agg(
            ceil(F.sum("load")).cast("int").alias("tiles"), hubs
        )
    )
    non_hubs = candidates.join(leaders, "leader").filter(
        ~array_contains("hubs", col("id"))
    )
    non_hubs = non_hubs.select(
        "leader", random_tile("leader", col("tiles")).alias("tile"), "id"
    )
    leader_tiles = leaders.selectExpr("*", "explode(sequence(0, tiles - 1)) AS tile")
    assignments = non_hubs.union(
        leader_tiles.select("leader", "tile", explode(array_distinct("hubs")))
    )
    return assignments.selectExpr(
        "xxhash64(leader, tile) AS cell", "id", "id AS component"
    )


def _find_multi_component_clusters(labelled_members: DataFrame) -> DataFrame:
    """Return clusters spanning several components, with the largest as ``main`` and tile counts for it and the rest."""
    component_loads = labelled_members.groupBy("circle", "component").agg(
        F.sum("load").alias("load")
    )
    cluster_stats = component_loads.groupBy("circle").agg(
        count("*").alias("parts"),
        F.max(struct("load", "component")).alias("main"),
        F.sum("load").alias("total"),
    )
    non_main_tiles = (
        ceil(col("total") - col("main.load")).cast("int").alias("stray_tiles")
    )
    main_tiles = ceil("main.load").cast("int").alias("main_tiles")
    return cluster_stats.filter("parts > 1").select(
        "circle", col("main.component").alias("main"), non_main_tiles, main_tiles
    )


def _prune_unmatchable_sets(
    sets: DataFrame, settings: MinHashSettings, members: DataFrame
) -> DataFrame:
    """Drop members with too many shingles unique to their own set to reach the threshold with any other member."""
    member_sets = sets.join(members, "id", "left_semi").withColumn(
        "set", xxhash64("id", "shingles")
    )
    by_shingle = map_batches(
        member_sets, _explode_shingles, "set long, shingle long"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        count("*").alias("sets"), F.min("set").alias("set")
    ).filter("sets = 1")
    set_size = octet_length("shingles") / 8
    threshold = settings.exact_threshold
    is_matchable = (
        set_size - coalesce("count", lit(0))
    ) * threshold.denominator >= set_size * threshold.numerator
    matchable_ids = (
        member_sets.join(unique_shingles.groupBy("set").count(), "set", "left")
        .filter(is_matchable)
        .select("id")
    )
    return materialize(members.join(matchable_ids, "id", "left_semi"))


def _build_remaining_cells(
    labelled_members: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build a cell for each pair of tiles in a cluster, skipping pairs entirely within its largest component."""
    split_clusters = Snapshot(
        _find_multi_component_clusters(labelled_members),
        bool_or(col("stray_tiles") > 1).alias("crowded"),
    )
    if split_clusters.totals["crowded"]:
        oversized_clusters = split_clusters.rows.filter("stray_tiles > 1").select(
            "circle"
        )
        labelled_members = dispatch_by_keys(
            labelled_members,
            oversized_clusters,
            lambda df: df,
            partial(_prune_unmatchable_sets, sets, settings),
        )
        split_clusters = Snapshot(_find_multi_component_clusters(labelled_members))

    in_main = col("component") == col("main")
    non_main_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    tile = when(in_main, non_main_tiles + random_tile("circle", main_tiles)).otherwise(
        random_tile("circle", non_main_tiles)
    )
    paired_tiles = sequence(
        lit(0), when(in_main, non_main_tiles).otherwise(non_main_tiles + main_tiles) - 1
    )
    return (
        labelled_members.join(split_clusters.rows, "circle")
        .select(
            "id",
            "component",
            "circle",
            tile.alias("tile"),
            explode(paired_tiles).alias("other"),
        )
        .filter("tile != other")
        .selectExpr(
            "xxhash64(circle, least(tile, other), greatest(tile, other)) AS cell",
            "id",
            "component",
        )
    )


def _verify_candidates(
    cells: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare the documents in each cell by exact Jaccard similarity and return links between matching components."""
    kernel = partial(_find_spanning_links, threshold=settings.exact_threshold)
    return map_groups(
        cells.join(sets, "id"), ["cell"], kernel, "id long, root long"
    ).drop("cell")


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, SKETCH_CHUNK_BYTES):
        shingles, offsets = compute_shingle_sets(
            TextBuffer.of(chunk["text"]), settings.shingle_words
        )
        signatures = compute_signatures(
            shingles, offsets, settings.bands * settings.band_rows, settings.seed
        )
        buckets = compute_band_hashes(signatures, settings.bands).view(np.int64)
        digests = np.column_stack(
            [
                segment_sums(hashes.view(np.int64), offsets)
                for hashes in (shingles, mix64(shingles))
            ]
        )
        row_offsets = np.arange(chunk.num_rows + 1)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "size": np.diff(offsets),
                "digest": to_binary_array(digests, 2 * row_offsets),
                "buckets": pa.ListArray.from_arrays(
                    settings.bands * row_offsets, buckets.ravel()
                ),
            }
        )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = to_binary_array(
            *compute_shingle_sets(TextBuffer.of(chunk["text"]), settings.shingle_words)
        )
        yield pa.record_batch({"id": chunk["id"], "shingles": sets})


def _explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = TextBuffer.of(batch["shingles"])
        set_ids = np.repeat(batch["set"].to_numpy(), np.diff(offsets) // 8)
        yield pa.record_batch({"set": set_ids, "shingle": data.view(np.int64)})


def _find_spanning_links(
    cell: pa.RecordBatch, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Return a spanning forest that links each component to the smallest one connected to it within the cell."""
    data, offsets = TextBuffer.of(cell["shingles"])
    sizes = np.diff(offsets) // 8
    intersections = np.triu(
        pairwise_intersection_sizes(data.view(np.uint64), offsets // 8), 1
    )
    src, dst = np.nonzero(
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    ids, node_indices = np.unique(cell["component"].to_numpy(), return_inverse=True)
    roots = ids[union_find(len(ids), node_indices[src], node_indices[dst])]
    return {"id": ids[roots != ids], "root": roots[roots != ids]}
