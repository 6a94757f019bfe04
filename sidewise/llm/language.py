"""Compression-based language identification: predict the language whose model gives a text the shortest code length.

N-gram counts are stored in a table. If it is small enough, the context trees are broadcast instead of shuffling the texts.
Otherwise the trees are sharded by language and by the byte before the symbol, and each text's n-grams are
shuffled to those shards. Code lengths are summed as integers, so both strategies give identical results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    nullif,
    octet_length,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sidewise.llm.counting import (
    GROUP_SHIFT,
    fetch_sorted,
    collect_top_keys,
    key_totals,
    iter_rows,
)
from sidewise.llm.frames import (
    PortableBroadcast,
    frugal_jobs,
    run_in_waves,
    map_batches,
    get_max_broadcast_bytes,
    ensure_min_parallelism,
    get_shuffle_partitions,
)
from sidewise.llm.kernels.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
)
from sidewise.llm.kernels.parcels import (
    PAYLOAD_SCHEMA,
    CountAccumulator,
    count_keys,
    delta_encode_keys,
    delta_decode_keys,
    pack_arrays,
    payloads_to_batch,
    read_counts,
    pack_counts_by_address,
    unpack_arrays,
)
from sidewise.llm.kernels.ppm import ALPHABET_SIZE, ContextTree, extract_byte_ngrams
from sidewise.llm.kernels.texts import TextBuffer, iter_chunks
from sidewise.operators.scratch import Snapshot

UNDETERMINED = "und"
MAX_ORDER = 5
SCORING_CHUNK_BYTES = 2 << 20
UNITS_PER_BIT = 1 << 24

NGRAM_BYTES = 16
GRAMS_PER_SHARD = 1 << 20
# The preceding byte is skewed toward a few values, so more partitions than this would not make them smaller.
MAX_BYTE_PARTS = 16

# Ids may be null or duplicated, so the join key is a hash of the id plus a hash of the text.
TEXT_KEY = ["id", "version"]
PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts by language. ``grams`` has ``size`` rows, each with a ``key`` and its ``total`` count.

    A key packs a language index and ``order + 1`` bytes. If the model is pruned, ``kept`` holds the sorted retained keys.
    """

    order: int
    languages: list[str]
    grams: DataFrame
    size: int
    kept: np.ndarray | None = None

    @property
    def counts(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Collect each language's retained n-grams and their counts to the driver for inspection."""
        keys, totals = fetch_sorted(self.grams)
        is_retained = np.isin(keys, keys if self.kept is None else self.kept)
        return {
            language: _slice_by_language(keys[is_retained], i, totals[is_retained])
            for i, language in enumerate(self.languages)
        }


@dataclass(frozen=True)
class _ShardLayout:
    """Each shard covers one of ``parts`` preceding-byte partitions for one of ``groups`` ranges of ``width`` languages."""

    parts: int
    groups: int
    width: int

    def part_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (mix64(ngrams >> 8 & 0xFF) % self.parts).astype(np.intp)

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> GROUP_SHIFT).astype(
            np.intp
        ) // self.width * self.parts + self.part_of(keys)


def collect_language_sizes(docs_df: DataFrame) -> dict[str, int]:
    """Return the total ``text`` size in bytes for each non-null ``lang``, sorted by language."""
    sizes_df = (
        docs_df.filter("lang IS NOT NULL")
        .groupBy("lang")
        .agg(coalesce(F.sum(octet_length("text")), lit(0)))
    )
    return dict(sorted(sizes_df.collect()))


def language_index(languages: Sequence[str]) -> Column:
    """Return the zero-based index of ``lang`` in ``languages``, or null if it is absent."""
    language_array = lit(list(languages)).cast("array<string>")
    return nullif(array_position(language_array, col("lang")), lit(0)) - 1


def train_language_model(
    labelled_df: DataFrame, order: int = 3, max_grams: int | None = None
) -> LanguageModel:
    """Count the byte n-grams of each full ``text``, grouped by ``lang``. Keys support up to 65,536 languages.

    The model retains every n-gram unless ``max_grams`` is set. In that case each language retains its most
    frequent full-length n-grams, up to an equal share of the limit, and encodes the rest by escaping to shorter
    contexts, which are always counted over all text. Rows with a null language or no text are ignored,
    and an empty table gives an empty model. Duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    sizes = collect_language_sizes(labelled_df)
    languages = [language for language, size in sizes.items() if size]
    if len(languages) > 1 << 64 - GROUP_SHIFT:
        raise ValueError(
            f"There are {len(languages)} values of lang, more than a key has room for"
        )
    texts_df = ensure_min_parallelism(
        labelled_df.select(language_index(languages).alias("language"), "text").dropna()
    )
    with frugal_jobs(labelled_df.sparkSession):
        totals_df = key_totals(
            texts_df, partial(_iter_ngram_keys, order=order), sum(sizes.values())
        )
        snapshot = Snapshot(totals_df, count("*").alias("size"))
    retained_keys = (
        None
        if max_grams is None
        else collect_top_keys(snapshot.rows, max_grams // max(len(languages), 1))[0]
    )
    return LanguageModel(
        order, languages, snapshot.rows, snapshot.totals["size"], retained_keys
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, waves: int = 3
) -> DataFrame:
    """Predict each row's language by scoring its full ``text`` under every language in the model.

    Returns ``doc_id``, ``lang_pred``, its ``score`` (the posterior probability under equal priors)
    and its ``code_bits``. Ties go to the language that sorts first. Texts that are null, empty or have no
    letters get ``und`` with score 0 and null bits, as do all texts if the model is empty. Memory use is
    proportional to text length for very long texts. Each input row produces one output row, including
    duplicates and rows with a null id, so an empty table produces none. Other columns are ignored.

    A model larger than ``spark.sidewise.maxBroadcastBytes`` is sharded, and texts are scored in ``waves`` passes.
    """
    spark = docs_df.sparkSession
    scorable_text = when(
        col("text").rlike(r"\p{L}") & lit(bool(model.languages)), col("text")
    )
    texts_df = ensure_min_parallelism(
        docs_df.select(col("doc_id").cast("long"), scorable_text.alias("text"))
    )
    if NGRAM_BYTES * model.size > get_max_broadcast_bytes(spark):
        return _identify_in_shards(texts_df, model, waves)
    trees = _build_context_trees(
        *fetch_sorted(model.grams), range(len(model.languages)), model.order, model.kept
    )
    identify = partial(
        _identify_batches,
        trees=PortableBroadcast(spark, trees),
        languages=model.languages,
        order=model.order,
    )
    return map_batches(texts_df, identify, f"doc_id long, {PREDICTION_SCHEMA}")


def _identify_in_shards(
    texts_df: DataFrame, model: LanguageModel, waves: int
) -> DataFrame:
    """Score texts against a sharded model, replicating shards as far as the shuffle partitions allow to avoid hot keys."""
    spark = texts_df.sparkSession
    num_languages = len(model.languages)
    target_shards = model.size // GRAMS_PER_SHARD + 1
    width = -(-num_languages // (target_shards // MAX_BYTE_PARTS + 1))
    shards = _ShardLayout(
        min(target_shards, MAX_BYTE_PARTS), -(-num_languages // width), width
    )
    num_shards = shards.parts * shards.groups
    lanes = get_shuffle_partitions(spark) // (waves * num_shards) + 1

    symbol_counts = np.zeros((num_languages, ALPHABET_SIZE), np.int64)
    by_symbol = model.grams.groupBy(
        shiftrightunsigned("key", GROUP_SHIFT), col("key").bitwiseAND(0xFF)
    )
    language_ids, symbols, totals = (
        column.to_numpy() for column in by_symbol.sum("total").toArrow().columns
    )
    symbol_counts[language_ids, symbols] = totals
    score_requests = partial(
        _answers,
        shards=shards,
        order=model.order,
        roots=PortableBroadcast(spark, (model.kept, symbol_counts)),
    )

    def replicate(
        payloads_df: DataFrame, num_copies: int, stride: int, is_request: bool
    ) -> DataFrame:
        address_expr = f"explode(sequence(address, address + {(num_copies - 1) * stride}, {stride})) AS address"
        return payloads_df.selectExpr(
            address_expr, f"{is_request} AS is_request", "parcel"
        )

    model_shards_df = map_batches(
        model.grams, partial(_pack_model_shards, shards=shards), PAYLOAD_SCHEMA
    )
    keyed_df = texts_df.withColumns(
        {"id": xxhash64("doc_id"), "version": xxhash64("text")}
    )

    def score_wave(number: int) -> DataFrame:
        wave_df = keyed_df.filter(
            col("text").isNotNull() & (pmod("id", waves) == number)
        )
        requests_df = map_batches(
            wave_df,
            partial(
                _build_scoring_requests, shards=shards, lanes=lanes, order=model.order
            ),
            PAYLOAD_SCHEMA,
        )
        combined_df = replicate(model_shards_df, lanes, num_shards, False).union(
            replicate(requests_df, shards.groups, shards.parts, True)
        )
        combined_df = combined_df.repartitionById(
            lanes * num_shards, col("address").cast("int")
        )
        schema = "id long, version long, shard int, units array<long>"
        scores_df = map_batches(
            combined_df.sortWithinPartitions("address", "is_request"),
            score_requests,
            schema,
        )
        code_lengths = flatten(
            sort_array(collect_set(struct("shard", "units")))["units"]
        ).alias("units")
        combine_scores = partial(
            _combine_shard_scores, shards=shards, languages=model.languages
        )
        return map_batches(
            scores_df.groupBy(*TEXT_KEY).agg(code_lengths),
            combine_scores,
            f"id long, version long, {PREDICTION_SCHEMA}",
        )

    predictions_df = keyed_df.join(
        run_in_waves(spark, waves, score_wave), TEXT_KEY, "left"
    )
    return predictions_df.select("doc_id", "lang_pred", "score", "code_bits").fillna(
        {"lang_pred": UNDETERMINED, "score": 0.0}
    )


def _iter_ngram_keys(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        language_bits = chunk["language"].to_numpy().astype(np.uint64) << GROUP_SHIFT
        yield np.repeat(language_bits, np.diff(texts.borders)) | extract_byte_ngrams(
            texts, order
        )


def _slice_by_language(
    keys: np.ndarray, number: int, *aligned_arrays: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the n-grams of language ``number`` from the sorted keys, and the matching slice of each aligned array."""
    min_key = np.uint64(number << GROUP_SHIFT)
    ngram_mask = np.uint64((1 << GROUP_SHIFT) - 1)
    key_range = slice(
        np.searchsorted(keys, min_key),
        np.searchsorted(keys, min_key | ngram_mask, "right"),
    )
    return keys[key_range] & ngram_mask, *(
        values[key_range] for values in aligned_arrays
    )


def _build_context_trees(
    keys: np.ndarray,
    totals: np.ndarray,
    language_ids: Iterable[int],
    order: int,
    retained_keys: np.ndarray | None,
    symbol_counts: np.ndarray | None = None,
) -> list[ContextTree]:
    def build_tree(number: int) -> ContextTree:
        retained_ngrams = (
            None
            if retained_keys is None
            else _slice_by_language(retained_keys, number)[0]
        )
        root_counts = None if symbol_counts is None else symbol_counts[number]
        return ContextTree(
            *_slice_by_language(keys, number, totals),
            order,
            retained_ngrams,
            root_counts,
        )

    return list(map(build_tree, language_ids))


def _quantized_code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    return np.rint(UNITS_PER_BIT * tree.bits(ngrams)).astype(np.int64)


def _distinct_ngrams(texts: TextBuffer, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and each byte's index into them. The model is static, so each needs only one lookup."""
    encoded = pa.array(extract_byte_ngrams(texts, order)).dictionary_encode()
    return encoded.dictionary.to_numpy().astype(
        np.uint64
    ), encoded.indices.to_numpy().astype(np.intp)


def _build_predictions(
    code_lengths: np.ndarray, languages: Sequence[str], is_scored: np.ndarray
) -> dict[str, pa.Array]:
    """Build the prediction columns from a language-by-text matrix of quantized code lengths for the ``is_scored`` rows."""
    best_ids = np.full(len(is_scored), len(languages))
    score = np.zeros(len(is_scored))
    min_bits = np.zeros(len(is_scored))
    if is_scored.any():
        bits = code_lengths / UNITS_PER_BIT
        best_ids[is_scored], min_bits[is_scored] = bits.argmin(axis=0), bits.min(axis=0)
        score[is_scored] = 1 / np.exp2(min_bits[is_scored] - bits).cumsum(axis=0)[-1]
    labels = pa.array([*languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(best_ids),
        "score": pa.array(score),
        "code_bits": pa.array(min_bits, mask=~is_scored),
    }


def _identify_batches(
    batches: Iterable[pa.RecordBatch],
    trees: PortableBroadcast,
    languages: Sequence[str],
    order: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, SCORING_CHUNK_BYTES):
        texts = TextBuffer.of(chunk["text"])
        is_scored, (ngrams, ngram_ids) = np.diff(texts.borders) > 0, _distinct_ngrams(
            texts, order
        )
        starts = texts.borders[:-1][is_scored]
        code_lengths = np.array(
            [
                np.add.reduceat(
                    _quantized_code_lengths(tree, ngrams)[ngram_ids], starts
                )
                for tree in trees.value
            ]
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"]}
            | _build_predictions(code_lengths, languages, is_scored)
        )


def _pack_model_shards(
    batches: Iterable[pa.RecordBatch], shards: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, totals = (
            column.to_numpy().view(np.uint64) for column in batch.sort_by("key").columns
        )
        yield pack_counts_by_address(keys, totals, shards.of_keys(keys))


def _build_scoring_requests(
    batches: Iterable[pa.RecordBatch], shards: _ShardLayout, lanes: int, order: int
) -> Iterator[pa.RecordBatch]:
    """Build one request per chunk and byte partition, containing its distinct n-grams and their counts per text."""
    base_address = (
        TaskContext.get().partitionId() % lanes * shards.parts * shards.groups
    )
    for chunk in iter_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        ngrams, ngram_ids = _distinct_ngrams(texts, order)
        # Sort by partition, then by descending frequency, so a text's n-gram ids are close together and give small deltas.
        sort_order = np.lexsort([-np.bincount(ngram_ids), shards.part_of(ngrams)])
        pairs, counts = count_keys(
            np.array(
                [
                    offsets_to_segment_ids(texts.borders),
                    np.argsort(sort_order)[ngram_ids],
                ],
                np.uint32,
            )
        )
        offsets = lengths_to_offsets(
            np.bincount(shards.part_of(ngrams), minlength=shards.parts)
        ).tolist()

        payloads = []
        key_columns = [chunk[name].to_numpy() for name in TEXT_KEY]
        for address, (low, high) in enumerate(pairwise(offsets), base_address):
            in_partition = (pairs[1] >= low) & (pairs[1] < high)
            deltas = delta_encode_keys(
                np.array([pairs[0, in_partition], pairs[1, in_partition] - low])
            )
            payloads.append(
                (
                    address,
                    pack_arrays(
                        *key_columns,
                        ngrams[sort_order[low:high]],
                        *deltas,
                        counts[in_partition],
                    ),
                )
            )
        yield payloads_to_batch(payloads)


def _answers(
    batches: Iterable[pa.RecordBatch],
    shards: _ShardLayout,
    order: int,
    roots: PortableBroadcast,
) -> Iterator[pa.RecordBatch]:
    """Score each shard replica's requests as a stream, using trees built from the count rows that precede them."""
    retained_keys, symbol_counts = roots.value
    for address, rows in groupby(iter_rows(batches), itemgetter(0)):
        shard = address % (shards.parts * shards.groups)
        accumulator = CountAccumulator()
        trees = None
        language_ids = range(len(symbol_counts))[
            shard // shards.parts * shards.width :
        ][: shards.width]
        for _, is_request, parcel in rows:
            if is_request:
                trees = trees or _build_context_trees(
                    *accumulator.totals(),
                    language_ids,
                    order,
                    retained_keys,
                    symbol_counts,
                )
                yield _score_request(parcel, trees, shard, shards.width)
            else:
                accumulator.add(*read_counts(parcel))


def _score_request(
    parcel: bytes, trees: Sequence[ContextTree], shard: int, width: int
) -> pa.RecordBatch:
    ids, versions, ngrams, *deltas, counts = unpack_arrays(parcel)
    text_indices, ngram_ids = delta_decode_keys(deltas)
    offsets = np.searchsorted(text_indices, np.arange(len(ids) + 1))
    code_lengths = np.zeros((len(ids), width), np.int64)
    for column, tree in zip(code_lengths.T, trees):
        column[:] = segment_sums(
            _quantized_code_lengths(tree, ngrams)[ngram_ids] * counts.view(np.int64),
            offsets,
        )
    code_length_lists = pa.ListArray.from_arrays(
        width * np.arange(len(ids) + 1), code_lengths.ravel()
    )
    columns = [
        ids.view(np.int64),
        versions.view(np.int64),
        np.full(len(ids), shard, np.int32),
        code_length_lists,
    ]
    return pa.record_batch(columns, [*TEXT_KEY, "shard", "units"])


def _combine_shard_scores(
    batches: Iterable[pa.RecordBatch], shards: _ShardLayout, languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_shard = (
            batch["units"]
            .flatten()
            .to_numpy()
            .reshape(-1, shards.groups, shards.parts, shards.width)
        )
        code_lengths = (
            by_shard.sum(axis=2).reshape(batch.num_rows, -1).T[: len(languages)]
        )
        predictions = _build_predictions(
            code_lengths, languages, np.ones(batch.num_rows, bool)
        )
        yield pa.record_batch({name: batch[name] for name in TEXT_KEY} | predictions)
