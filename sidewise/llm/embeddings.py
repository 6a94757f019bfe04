"""Find near-duplicate vectors using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table buckets vectors
by a few quantised Gaussian projections, and pairs that share a bucket are verified by cosine similarity.

Hashing is two-tiered to avoid shuffling each vector once per table. A few coarse tables, sized per label,
partition the vectors into roughly task-sized buckets. The many fine tables are applied within each task.
Oversized coarse buckets are split into tiles, and each pair of tiles is compared in one cell. Instead of
all pairs, a cell returns a link count and one spanning edge per vector. Each pair is counted only in the
first coarse table in which it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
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
from sidewise.llm.kernels.arrays import mix64, union_find
from sidewise.llm.linking import find_connected_components, random_tile
from sidewise.operators.in_task.groups import map_groups
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import lookup_join

TABLE_BITS = 12
HASH_BATCH_ROWS = 1024
MIN_PROJECTIONS = 10
VERIFY_BATCH_ROWS = 128
TABLES_PER_WAVE = 4


@dataclass(frozen=True)
class EmbeddingSettings:
    """Near-duplicate search settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``; closer pairs with higher probability.
    ``relative_width`` is the quantisation step as a multiple of the distance at the threshold. A task holds
    at most about ``2 * tile_rows`` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.999
    relative_width: float = 3.0
    seed: int = 0
    tile_rows: int = 8_192

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")


class LshTables:
    """LSH tables with enough projections that false collisions are rare among ``rows`` vectors, and enough
    tables to reach the target recall. ``coarse`` tables instead minimise the number of cells per vector.
    """

    def __init__(self, settings: EmbeddingSettings, rows: int, coarse: bool = False):
        self._seed = [settings.seed, coarse]
        self._width = settings.relative_width * math.sqrt(2 - 2 * settings.threshold)
        p_near = collision_probability(settings.relative_width)
        p_far = collision_probability(self._width / math.sqrt(2))

        def required_tables(num_projections: int) -> int:
            return (
                math.ceil(
                    math.log1p(-settings.recall)
                    / math.log1p(-(p_near**num_projections))
                )
                if num_projections
                else 1
            )

        def estimate_cells(num_projections: int) -> float:
            return required_tables(num_projections) * max(
                rows * p_far**num_projections / settings.tile_rows, 1
            )

        max_projections = max(
            MIN_PROJECTIONS, math.ceil(math.log(max(rows, 1), 1 / p_far))
        )
        candidates = [
            num_projections
            for num_projections in range(max_projections + 1)
            if not required_tables(num_projections) >> TABLE_BITS
        ]
        self.projections = (
            min(candidates, key=estimate_cells) if coarse else candidates[-1]
        )
        self.count = required_tables(self.projections)
        self._by_dimension: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def keys(self, unit_vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return each unit vector's bucket key in the first ``num_tables`` tables."""
        directions, offsets = self._projections(unit_vectors.shape[1])
        num_hashes = num_tables * self.projections
        multipliers = mix64(np.arange(self.projections)).view(np.int64)
        keys = []
        for chunk in np.split(
            unit_vectors, range(HASH_BATCH_ROWS, len(unit_vectors), HASH_BATCH_ROWS)
        ):
            quantised = np.floor(
                chunk @ directions[:num_hashes].T + offsets[:num_hashes]
            ).astype(np.int64)
            keys.append(
                quantised.reshape(len(chunk), num_tables, self.projections)
                @ multipliers
            )
        return np.concatenate(keys)

    def _projections(self, dimension: int) -> tuple[np.ndarray, np.ndarray]:
        if dimension not in self._by_dimension:
            rng = np.random.default_rng([*self._seed, dimension])
            num_hashes = self.count * self.projections
            self._by_dimension[dimension] = rng.normal(
                0, 1 / self._width, (num_hashes, dimension)
            ), rng.random(num_hashes)
        return self._by_dimension[dimension]


def collision_probability(ratio: float) -> float:
    """Return the probability that two vectors collide in one projection quantised at ``ratio`` times their distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


@distilled
def near_duplicate_vectors(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Link rows with the same ``label`` by the cosine similarity of their ``embedding``, in double precision.

    Returns ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (smallest ID in
    the connected component) and ``kept`` (whether that is the row's own ID). Identical vectors are
    deduplicated before the search.

    Each input row produces one output row. A row has no links if its label or ID is null, or if its vector
    is null, empty, zero or has a null or non-finite element; a null ID is kept, with a null component.
    Vectors can have any dimension, but different dimensions never link. The threshold is inclusive.
    Duplicate rows link to each other, and rows with the same ID share a component. Empty input returns
    no rows. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_finite_nonzero = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite_nonzero
    content_hash = struct(
        xxhash64("label", vector).alias("high"), F.hash("label", vector).alias("low")
    )
    hashed_df = vectors.select(
        col("vec_id").cast("long"),
        when(is_valid, content_hash).alias("content"),
        "label",
        "embedding",
    )

    deduplicated = hashed_df.dropna(subset=["content"]).groupBy(
        "content", "label", "embedding"
    )
    deduplicated = deduplicated.agg(
        F.min("vec_id").alias("original"), count("*").alias("copies")
    )
    points_df = materialize(
        deduplicated.withColumn("id", xxhash64("content", "original"))
    )
    matches_df = _search(points_df, settings)

    id_mapping_df = lookup_join(
        hashed_df.select("vec_id", "content"),
        points_df.drop("label", "embedding"),
        ["content"],
        "left",
    )
    id_mapping_df = materialize(id_mapping_df.drop("content"))
    edges_df = matches_df.selectExpr("original AS id", "root").union(
        id_mapping_df.selectExpr("vec_id", "original")
    )
    components_df = find_connected_components(
        materialize(edges_df.distinct())
    ).withColumnRenamed("id", "vec_id")
    link_counts_df = lookup_join(
        id_mapping_df,
        matches_df.groupBy("id").agg(F.sum("links").alias("links")),
        ["id"],
        "left",
    )
    component_id = coalesce("component", "vec_id")
    return link_counts_df.join(components_df, "vec_id", "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _search(points_df: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return the link count and union-find ``root`` of each distinct vector, for every cell in which it has links."""
    # A pair must collide in both tiers, so each tier needs the square root of the target recall.
    tier_settings = replace(settings, recall=math.sqrt(settings.recall))
    space = xxhash64("label", size("embedding")).alias("space")
    points_df = ensure_min_parallelism(
        points_df.select("id", "original", "copies", space, "embedding")
    )
    points_df = attach(
        points_df,
        points_df.groupBy("space").agg(count("*").alias("population")),
        ["space"],
    )
    bucketed = map_batches(
        points_df,
        partial(_add_lsh_buckets, settings=tier_settings),
        f"{points_df.schema.toDDL()}, buckets array<long>",
    )
    bucketed = Snapshot(bucketed, F.max(size("buckets")).alias("tables"))
    find_links = partial(
        _find_links_in_cell,
        settings=tier_settings,
        fine=LshTables(tier_settings, 2 * settings.tile_rows),
    )

    def search_wave(wave_index: int) -> DataFrame:
        buckets = F.slice("buckets", wave_index * TABLES_PER_WAVE + 1, TABLES_PER_WAVE)
        exploded_df = bucketed.rows.withColumn("bucket", explode(buckets)).drop(
            "buckets"
        )
        bucket_sizes_df = (
            exploded_df.groupBy("bucket")
            .agg(count("*").alias("members"))
            .filter("members > 1")
        )
        num_tiles = ceil(col("members") / settings.tile_rows).cast("int")
        cells_df = (
            attach(exploded_df, bucket_sizes_df, ["bucket"])
            .withColumn("tile", random_tile("bucket", num_tiles))
            .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
            .withColumns(
                {"low": least("tile", "other"), "high": greatest("tile", "other")}
            )
        )
        cell_cols = ["bucket", "space", "low", "high"]
        return map_groups(
            cells_df,
            cell_cols,
            find_links,
            "id long, original long, links long, root long",
        ).drop(*cell_cols)

    return run_in_waves(
        points_df.sparkSession,
        math.ceil((bucketed.totals["tables"] or 1) / TABLES_PER_WAVE),
        search_wave,
    )


def _rescale_vectors(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Rescale vectors of equal dimension and return them with their L2 norms.

    Scaling by a power of two keeps the squares in floating-point range without adding rounding error.
    """
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _add_lsh_buckets(
    batches: Iterable[pa.RecordBatch], settings: EmbeddingSettings
) -> Iterator[pa.RecordBatch]:
    """Add each vector's coarse LSH buckets. The high bits of a bucket ID hold its table index."""
    for batch in batches:
        shapes = np.column_stack(
            [
                batch["population"].to_numpy(),
                batch["embedding"].value_lengths().to_numpy(),
            ]
        )
        for shape in np.unique(shapes, axis=0):
            rows = batch.filter((shapes == shape).all(axis=1))
            tables = LshTables(settings, shape[0], coarse=True)
            keys = (
                tables.keys(
                    np.divide(*_rescale_vectors(rows["embedding"])), tables.count
                )
                + rows["space"].to_numpy()[:, None]
            )
            buckets = np.arange(tables.count) << 63 - TABLE_BITS | (
                mix64(keys) >> TABLE_BITS + 1
            ).view(np.int64)
            bucket_lists = pa.ListArray.from_arrays(
                tables.count * np.arange(rows.num_rows + 1), buckets.ravel()
            )
            yield rows.append_column("buckets", bucket_lists)


def _find_links_in_cell(
    cell: pa.RecordBatch, settings: EmbeddingSettings, fine: LshTables
) -> dict[str, np.ndarray]:
    ids, original_ids, copy_counts, tiles = (
        cell[name].to_numpy() for name in ("id", "original", "copies", "tile")
    )
    low_tile, high_tile, bucket, population = (
        cell[name][0].as_py() for name in ("low", "high", "bucket", "population")
    )
    left_indices = np.flatnonzero(tiles == low_tile)
    right_indices = np.flatnonzero(tiles == high_tile)
    vectors, norms = _rescale_vectors(cell["embedding"])
    earlier_table_keys = LshTables(settings, population, coarse=True).keys(
        vectors / norms, bucket >> 63 - TABLE_BITS
    )
    collisions = _collision_bitsets(
        fine.keys(vectors / norms, fine.count), left_indices, right_indices
    )

    link_counts, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(left_indices), VERIFY_BATCH_ROWS):
        rows = left_indices[start : start + VERIFY_BATCH_ROWS]
        bits = collisions[start : start + VERIFY_BATCH_ROWS].view(np.uint8)
        is_candidate = np.unpackbits(
            bits, axis=1, count=len(right_indices), bitorder="little"
        ).view(bool)
        is_candidate &= (rows[:, None] < right_indices) | (low_tile != high_tile)
        has_candidate = is_candidate.any(axis=0)
        columns = right_indices[has_candidate]
        cosines = vectors[rows] @ vectors[columns].T / (norms[rows] * norms[columns].T)
        src, dst = np.nonzero(
            is_candidate[:, has_candidate] & (cosines >= settings.threshold)
        )
        src, dst = rows[src], columns[dst]
        for keys in earlier_table_keys.T:
            keys_differ = keys[src] != keys[dst]
            src, dst = src[keys_differ], dst[keys_differ]
        link_counts += (
            np.bincount(src, copy_counts[dst], len(ids))
            + np.bincount(dst, copy_counts[src], len(ids))
        ).astype(np.int64)
        roots = union_find(len(ids), roots[src], roots[dst])[roots]
    result = {
        "id": ids,
        "original": original_ids,
        "links": link_counts,
        "root": original_ids[roots],
    }
    return {name: column[link_counts > 0] for name, column in result.items()}


def _collision_bitsets(
    keys: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return a bitset per left vector, marking the right vectors that share a bucket with it in any table.

    Bucket membership is also stored as a bitset, which avoids enumerating pairs in buckets with many near-duplicates.
    """
    num_words = len(right_indices) // 64 + 1
    collisions = np.zeros((len(left_indices), num_words), "<u8")
    bit_positions = np.arange(len(right_indices), dtype=np.uint64)[:, None]
    chunk_size = (1 << 20) // (len(keys) * num_words) + 1
    for chunk in np.split(
        mix64(keys + np.arange(keys.shape[1])),
        range(chunk_size, keys.shape[1], chunk_size),
        axis=1,
    ):
        unique_keys, buckets = np.unique_inverse(chunk)
        bucket_bitsets = np.zeros((len(unique_keys), num_words), "<u8")
        np.bitwise_or.at(
            bucket_bitsets,
            (buckets[right_indices], bit_positions // 64),
            1 << bit_positions % 64,
        )
        collisions |= np.bitwise_or.reduce(bucket_bitsets[buckets[left_indices].T])
    return collisions
