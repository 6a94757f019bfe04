"""Train a sharded Kneser-Ney trigram model on trusted text and compute document perplexity.

Trigram and bigram counts grow with the training corpus, so they are stored in a sharded table. Document
trigram counts are shuffled to those shards in waves and reduced to sums of log-probabilities. The vocabulary
also grows: common words and their unigram counts are broadcast, and rare words are joined to the texts.

To avoid leakage from scoring a model's own training data, each language has two models. Each is trained on
one fold (half) of the trusted texts, and every text is scored by the model from the other fold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_set,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from sidewise.llm.counting import (
    Counts,
    RoutingHop,
    fetch_sorted,
    key_totals,
    partial_counts,
    partial_sums,
    route_payloads,
    merge_partial_counts,
    iter_rows,
)
from sidewise.llm.frames import (
    PortableBroadcast,
    attach,
    run_in_waves,
    map_batches,
    ensure_min_parallelism,
    get_shuffle_partitions,
)
from sidewise.llm.kernels import kneser_ney as kn
from sidewise.llm.kernels.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from sidewise.llm.kernels.parcels import (
    CountAccumulator,
    group_by_address,
    count_keys,
    delta_encode_keys,
    delta_decode_keys,
    gaps,
    pack_arrays,
    pack_counts,
    payloads_to_batch,
    read_counts,
    argsort_with_run_offsets,
    unpack_arrays,
)
from sidewise.llm.kernels.texts import TextBuffer, iter_chunks
from sidewise.llm.language import language_index, collect_language_sizes
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import Snapshot, materialize

MAX_BROADCAST_WORDS = 2_000_000
WORDS_PER_SHARD = 1_500_000
REQUEST_BATCH_BYTES = 4 << 20
TRIGRAMS_PER_LOOKUP = 1 << 18
# Number of equally likely out-of-vocabulary words that each word shape represents.
SPELLINGS_PER_SHAPE = 1 << 20
# Costs are fixed-point integers in units of 1/256 nat, so sums do not depend on summation order.
COST_SCALE = 256

TABLE_SCHEMA = "shard long, order int, copy boolean, load long, parcel binary"
REQUEST_ORDER = 4

# Summary key bit layout: (model, 0, unigram id) or (model, n-gram order, count).
MODEL_SHIFT, ORDER_SHIFT = 34, 32


@dataclass(frozen=True)
class TrigramModel:
    """A trained, sharded Kneser-Ney trigram model.

    ``tables`` holds the trigram and bigram counts by shard, and ``load`` is the sum of the trigram counts.
    ``rare`` holds any words that do not fit in the broadcast ``vocabulary``: their ``key``, ``id`` and unigram ``total``.
    """

    languages: list[str]
    shards: kn.ShardPartitioner
    tables: DataFrame
    load: int
    vocabulary: PortableBroadcast
    rare: DataFrame | None
    smoothing: PortableBroadcast


@dataclass(frozen=True)
class _SmoothingParams:
    """Kneser-Ney smoothing parameters.

    ``unigrams`` holds the common unigram counts and ``shapes`` the word shape keys. For each model, ``totals``
    is the sum of all unigram counts and ``spread`` is the discounted mass redistributed to each word.
    ``discounts`` is indexed by (order - 1, model, count).
    """

    unigrams: kn.SortedLookup
    shapes: np.ndarray
    totals: np.ndarray
    spread: np.ndarray
    discounts: np.ndarray


@dataclass(frozen=True)
class _ShardRouting:
    """Routes requests to partitions: one per shard, followed by replicas of the heavily loaded shards.

    ``helped`` holds the shard id of each replica, sorted. Replicas keep frequent contexts from becoming hot keys.
    """

    shards: kn.ShardPartitioner
    helped: np.ndarray

    @property
    def count(self) -> int:
        return self.shards.count + len(self.helped)

    def of_trigrams(self, keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        shard = self.shards.of_trigrams(keys)
        replica_counts = np.bincount(self.helped, minlength=self.shards.count)
        replica = salts % (replica_counts[shard] + 1)
        return np.where(
            replica,
            self.shards.count + lengths_to_offsets(replica_counts)[shard] + replica - 1,
            shard,
        )


def train_trigram_model(
    trusted: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> TrigramModel:
    """Train trigram models on the full ``text`` of each row, per ``lang``. Null is treated as its own language.

    Text is split on ASCII whitespace, preserving case and punctuation. A model's vocabulary contains the
    words it has seen at least twice. Any other word maps to its word shape, such as "capitals and symbols",
    with a fixed extra cost. Null texts are ignored, and rows are not deduplicated.

    Words beyond ``max_broadcast_words`` are looked up with a join, which is slower but gives the same scores.
    """
    spark = trusted.sparkSession
    # Trusted texts are usually filtered from a much larger corpus; snapshot them to avoid rescanning it on each pass.
    trusted_snapshot = Snapshot(
        trusted.select("lang", "text"), F.sum(octet_length("text")).alias("bytes")
    )
    languages = list(collect_language_sizes(trusted_snapshot.rows))
    texts = ensure_min_parallelism(
        trusted_snapshot.rows.select(
            _model_index(languages).alias("model"), "text"
        ).dropna()
    )

    vocab_sizes, word_counts = np.zeros((2, 2 * len(languages) + 2), np.int64)
    shift = 64 - len(vocab_sizes).bit_length()
    entries = _build_vocabulary_entries(
        texts, shift, most_words=(trusted_snapshot.totals["bytes"] or 0) // 2
    )
    for model, *stats in (
        entries.groupBy("model")
        .agg(F.count("*"), expr("sum(if(shape, total, 0))"))
        .collect()
    ):
        vocab_sizes[model], word_counts[model] = stats
    shards = kn.ShardPartitioner(
        int(word_counts.sum()) // WORDS_PER_SHARD
        + spark.sparkContext.defaultParallelism,
        int(vocab_sizes.max()),
    )
    common, rare = entries, None
    if vocab_sizes.sum() > max_broadcast_words:
        is_common = col("shape") | (
            col("rank") <= max_broadcast_words // int(np.count_nonzero(vocab_sizes))
        )
        common = entries.filter(is_common)
        rare = entries.filter(~is_common).select("key", "id", "unigram")
    vocabulary = PortableBroadcast(
        spark,
        kn.Vocabulary(
            kn.SortedLookup(*fetch_sorted(common.select("key", "id"))), shift
        ),
    )

    texts = _with_rare_words(texts, vocabulary, rare)
    trigram_counts = partial_counts(
        texts,
        partial(_extract_training_trigrams, vocabulary=vocabulary),
        shards.of_trigrams,
        shards.count,
    )
    trigram_snapshot = Snapshot(
        merge_partial_counts(trigram_counts, _build_trigram_table, TABLE_SCHEMA),
        F.sum("load").alias("load"),
    )
    trigrams = trigram_snapshot.rows
    load = trigram_snapshot.totals["load"] or 0
    trusted_snapshot.discard()
    # Lower-order n-grams use continuation counts: the number of distinct words that precede them.
    continuation_counts = partial_counts(
        trigrams.select("parcel"),
        _extract_continuation_bigrams,
        lambda keys: shards.of_bigrams(keys)[0],
        shards.count,
    )
    tables = trigrams.union(
        materialize(
            merge_partial_counts(
                continuation_counts,
                partial(_build_bigram_tables, shards=shards),
                TABLE_SCHEMA,
            )
        )
    )

    primary_tables = tables.filter("NOT copy").select("order", "parcel")
    summary = materialize(
        key_totals(primary_tables, _extract_summary_keys, int(vocab_sizes.sum()))
    )
    unigrams = summary.filter(_summary_ngram_order() == 0).withColumnRenamed(
        "key", "unigram"
    )
    if rare is not None:
        rare, unigrams = materialize(rare.join(unigrams, "unigram")), unigrams.join(
            rare, "unigram", "left_anti"
        )
    shapes, _ = fetch_sorted(entries.filter("shape").select("unigram", "id"))
    smoothing = _SmoothingParams(
        kn.SortedLookup(*fetch_sorted(unigrams)),
        shapes,
        *_compute_smoothing_params(summary, vocab_sizes),
    )
    return TrigramModel(
        languages,
        shards,
        tables,
        load,
        vocabulary,
        rare,
        PortableBroadcast(spark, smoothing),
    )


def compute_perplexities(
    docs: DataFrame, model: TrigramModel, waves: int = 3
) -> DataFrame:
    """Compute the ``perplexity`` of each ``doc_id`` over its ``tokens``: the words of ``text`` plus an end token.

    Rows with the same id are scored as one document. Rows are dropped if the id or text is null, or if
    no model was trained for their ``lang``. Other columns are ignored.

    Shuffled requests use about as much disk as the texts. Increase ``waves`` to reduce peak disk usage.
    """
    spark = docs.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    # Replicate each shard in proportion to its load, for about ``num_partitions`` replicas across all waves.
    num_replicas = expr(
        f"int(load * {num_partitions} DIV {waves * max(model.load, 1)})"
    )
    replica_shards = model.tables.filter("order = 3").select(
        explode(array_repeat("shard", num_replicas))
    )
    routing = _ShardRouting(
        model.shards, np.sort(replica_shards.toArrow()[0].to_numpy())
    )
    replicas = pa.table(
        {
            "shard": routing.helped,
            "address": np.arange(model.shards.count, routing.count),
        }
    )
    tables = model.tables.selectExpr("shard AS address", "parcel", "order").union(
        model.tables.join(broadcast(spark.createDataFrame(replicas)), "shard").select(
            "address", "parcel", "order"
        )
    )

    out_of_fold_model = _model_index(model.languages).bitwiseXOR(1)
    texts = ensure_min_parallelism(
        docs.select(
            col("doc_id").cast("long"), out_of_fold_model.alias("model"), "text"
        ).dropna()
    )
    build_requests = partial(
        _build_requests,
        lanes=routing,
        vocabulary=model.vocabulary,
        smoothing=model.smoothing,
    )

    def score_wave(wave_index: int) -> DataFrame:
        wave_texts = _with_rare_words(
            texts.filter(pmod(xxhash64("doc_id"), waves) == wave_index),
            model.vocabulary,
            model.rare,
        )
        requests = route_payloads(
            wave_texts,
            build_requests,
            partial(_forward_requests, lanes=routing),
            routing.count,
        )
        colocated_df = (
            tables.union(requests.withColumn("order", lit(REQUEST_ORDER)))
            .repartitionById(routing.count, col("address").cast("int"))
            .sortWithinPartitions("address", "order")
        )
        score_requests = partial(_answers, smoothing=model.smoothing)
        partitioner = partial(_partition_document_sums, addresses=num_partitions)
        partial_scores = partial_sums(
            colocated_df, score_requests, partitioner, num_partitions
        )
        return merge_partial_counts(
            partial_scores,
            _build_document_totals,
            "doc_id long, cost long, tokens long",
        )

    perplexity = exp(col("cost") / col("tokens") / COST_SCALE)
    return run_in_waves(spark, waves, score_wave).select(
        "doc_id", perplexity.alias("perplexity"), "tokens"
    )


def _model_index(languages: list[str]) -> Column:
    """Return the model index for a row's language and fold. Identical texts hash to the same fold."""
    language = when(col("lang").isNull(), len(languages)).otherwise(
        language_index(languages)
    )
    return 2 * language + pmod(xxhash64("text"), 2)


def _extract_entry_keys(
    batches: Iterable[pa.RecordBatch], shift: int
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches):
        yield from kn.compute_vocabulary_keys(
            TextBuffer.of(chunk["text"]), chunk["model"].to_numpy(), shift
        )[:2]


def _build_vocabulary_entries(
    texts: DataFrame, shift: int, most_words: int
) -> DataFrame:
    """Return each model's words and shapes seen at least twice. Singletons estimate the probability of unseen words."""
    totals = key_totals(
        texts, partial(_extract_entry_keys, shift=shift), most_words, min_count=2
    )
    totals = materialize(totals.withColumn("model", shiftrightunsigned("key", shift)))
    ranked = add_running_columns(totals, ["model"], [desc("total"), "key"], "rank")
    entry_id = col("rank") + (kn.FIRST_ID - 1)
    is_shape = col("key").bitwiseAND(kn.WORD_FLAG) == 0
    unigram_key = shiftleft("model", MODEL_SHIFT) + entry_id
    return materialize(
        ranked.withColumns({"id": entry_id, "unigram": unigram_key, "shape": is_shape})
    )


def _with_rare_words(
    texts: DataFrame, vocabulary: PortableBroadcast, rare: DataFrame | None
) -> DataFrame:
    """Add a column listing the ``rare`` entries that occur in each text. Extra entries in a list are harmless."""
    if rare is None:
        return texts
    texts = texts.withColumn("digest", xxhash64("model", "text"))
    lookup_keys = map_batches(
        texts,
        partial(_extract_uncommon_words, vocabulary=vocabulary),
        "digest long, key long",
    )
    rare_by_digest = (
        lookup_keys.join(rare, "key")
        .groupBy("digest")
        .agg(collect_set(struct(*rare.columns)).alias("rare"))
    )
    return attach(texts, rare_by_digest, ["digest"], "left")


def _extract_uncommon_words(
    batches: Iterable[pa.RecordBatch], vocabulary: PortableBroadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        keys, _, offsets = kn.compute_vocabulary_keys(
            TextBuffer.of(chunk["text"]),
            chunk["model"].to_numpy(),
            vocabulary.value.shift,
        )
        words = pa.table(
            {
                "digest": chunk["digest"].take(offsets_to_segment_ids(offsets)),
                "key": keys.view(np.int64),
            }
        )
        uncommon = words.filter(find_in_sorted(vocabulary.value.ids.keys, keys) < 0)
        yield from uncommon.group_by(["digest", "key"], use_threads=False).aggregate(
            []
        ).to_batches()


def _build_rare_lookup(chunk: pa.RecordBatch, key: str, value: str) -> kn.SortedLookup:
    """Build a lookup from the ``key`` field to the ``value`` field of the rare entries joined to the texts."""
    if "rare" not in chunk.schema.names:
        return kn.SortedLookup(np.empty(0, np.uint64), np.empty(0, np.int64))
    entries = chunk["rare"].flatten()
    return kn.SortedLookup.of(
        entries.field(key).to_numpy(), entries.field(value).to_numpy()
    )


def _extract_trigrams(
    chunk: pa.RecordBatch, vocabulary: PortableBroadcast
) -> tuple[np.ndarray, np.ndarray]:
    rare_ids = _build_rare_lookup(chunk, "key", "id")
    return kn.trigrams(
        TextBuffer.of(chunk["text"]),
        chunk["model"].to_numpy(),
        vocabulary.value,
        rare_ids,
    )


def _extract_training_trigrams(
    batches: Iterable[pa.RecordBatch], vocabulary: PortableBroadcast
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches):
        yield _extract_trigrams(chunk, vocabulary)[0]


def _build_trigram_table(
    shard: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return _build_table_row(shard, 3, False, keys, counts)


def _extract_continuation_bigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for (payload,) in iter_rows(batches):
        yield read_counts(payload)[0][kn.BIGRAM_FIELDS]


def _build_bigram_tables(
    home: int, keys: np.ndarray, counts: np.ndarray, shards: kn.ShardPartitioner
) -> pa.RecordBatch:
    last_shards = shards.of_bigrams(keys)[1]
    shard_masks = (
        (shard, last_shards >= shard) for shard in range(home, last_shards.max() + 1)
    )
    return pa.concat_batches(
        [
            _build_table_row(shard, 2, shard > home, keys[:, mask], counts[mask])
            for shard, mask in shard_masks
        ]
    )


def _build_table_row(
    shard: int, order: int, copy: bool, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    metadata = {
        "shard": [shard],
        "order": pa.array([order], pa.int32()),
        "copy": [copy],
        "load": [counts.sum()],
    }
    return pa.record_batch(metadata | {"parcel": [pack_counts(keys, counts)]})


def _encode_unigram_keys(models: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return models.astype(np.uint64) << MODEL_SHIFT | ids


def _extract_summary_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield unigram keys, and count-of-counts keys that encode the order and count in place of the word id."""
    for order, payload in iter_rows(batches):
        keys, counts = read_counts(payload)
        yield (
            _encode_unigram_keys(keys[kn.MODEL], counts.view(np.uint64))
            | order << ORDER_SHIFT
        )[counts <= 4]
        if order == 2:
            yield _encode_unigram_keys(keys[kn.MODEL], keys[-1])


def _summary_ngram_order() -> Column:
    return shiftright(col("key") % (1 << MODEL_SHIFT), ORDER_SHIFT)


def _compute_smoothing_params(
    summary: DataFrame, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the smoothing ``totals``, ``spread`` and ``discounts`` over both common and rare words."""
    count_bucket = when(_summary_ngram_order() == 0, least("total", lit(5))).otherwise(
        col("key") % (1 << ORDER_SHIFT)
    )
    grouped = summary.groupBy(
        shiftright("key", MODEL_SHIFT), _summary_ngram_order(), count_bucket
    )
    totals = np.zeros(len(sizes), np.int64)
    counts_of_counts = np.zeros((3, len(sizes), 5), np.int64)
    for model, order, frequency, num_keys, total in grouped.agg(
        F.count("*"), F.sum("total")
    ).collect():
        if order:
            counts_of_counts[order - 1, model, frequency - 1] = total
        else:
            counts_of_counts[0, model, frequency - 1] = num_keys
            totals[model] += total
    discounts = np.array(
        [
            kn.estimate_discounts(order_counts[:, :4])
            for order_counts in counts_of_counts
        ]
    )
    discounted_mass = (counts_of_counts[0] * discounts[0][:, [1, 2, 3, 3, 3]]).sum(
        axis=1
    )
    # Add 2 to the vocabulary size for the end-of-text and unknown-shape tokens.
    return totals, discounted_mass / (sizes + 2), discounts


def _build_requests(
    batches: Iterable[pa.RecordBatch],
    lanes: _ShardRouting,
    vocabulary: PortableBroadcast,
    smoothing: PortableBroadcast,
    hop: RoutingHop,
) -> Iterator[pa.RecordBatch]:
    """Build requests from each document's trigram counts. Trigrams ending in a rare word include its unigram count."""
    trained_models = np.flatnonzero(smoothing.value.totals)
    for chunk in iter_chunks(batches, REQUEST_BATCH_BYTES):
        chunk = chunk.filter(
            np.isin(chunk["model"].to_numpy(), trained_models)
        ).sort_by("doc_id")
        ids = chunk["doc_id"].to_numpy()
        models = chunk["model"].to_numpy()
        trigrams, lengths = _extract_trigrams(chunk, vocabulary)
        trigrams[kn.MODEL] = np.repeat(np.arange(len(ids)), lengths)
        trigrams, counts = count_keys(trigrams)
        last_word_keys = _encode_unigram_keys(
            models[trigrams[kn.MODEL]], trigrams[kn.WORD]
        )
        rare_counts = _build_rare_lookup(chunk, "unigram", "total").get(
            last_word_keys, 0
        )
        yield _pack_requests(ids, models, trigrams, [counts, rare_counts], lanes, hop)


def _forward_requests(
    parcels: Iterable[bytes], lanes: _ShardRouting, hop: RoutingHop
) -> Iterator[pa.RecordBatch]:
    for ids, lengths, trigrams, *counts in _unpack_requests(parcels):
        offsets = lengths_to_offsets(lengths)
        models, trigrams[kn.MODEL] = trigrams[
            kn.MODEL, offsets[:-1]
        ], offsets_to_segment_ids(offsets)
        yield _pack_requests(ids, models, trigrams, counts, lanes, hop)


def _pack_requests(
    ids: np.ndarray,
    models: np.ndarray,
    trigrams: np.ndarray,
    counts: list[np.ndarray],
    lanes: _ShardRouting,
    hop: RoutingHop,
) -> pa.RecordBatch:
    """Serialize one payload per address, with the trigrams routed there, their counts and their documents.

    Each document has one model, so the model field of ``trigrams`` holds the document's index in ``ids`` instead.
    """
    doc_indices, payloads = trigrams[kn.MODEL], []
    for address, indices in group_by_address(
        hop(lanes.of_trigrams(trigrams, (mix64(ids) >> 1).view(np.int64)[doc_indices]))
    ):
        offsets = run_offsets(doc_indices[indices])
        request_docs = doc_indices[indices[offsets[:-1]]]
        request_keys = trigrams.take(indices, axis=1)
        fields = (
            delta_encode_keys(request_keys[:2])[1],
            request_keys[kn.EARLIER],
            request_keys[kn.WORD],
            *(column[indices] for column in counts),
        )
        payloads.append(
            (
                address,
                pack_arrays(
                    gaps(ids[request_docs]),
                    models[request_docs],
                    np.diff(offsets),
                    *fields,
                ),
            )
        )
    return payloads_to_batch(payloads)


def _answers(
    batches: Iterable[pa.RecordBatch], smoothing: PortableBroadcast
) -> Iterator[Counts]:
    """Load each address's n-gram counts, which sort first, then score its streamed requests and sum by document.

    Each output key holds the high and low 32 bits of the document id, then 0 for the cost or 1 for the token count.
    """
    params: _SmoothingParams = smoothing.value
    for _, address_rows in groupby(iter_rows(batches), itemgetter(0)):
        accumulators = {2: CountAccumulator(), 3: CountAccumulator()}
        for order, accumulator in accumulators.items():
            accumulator.add(np.empty((order + 1, 0), np.uint32), np.empty(0, np.int64))
        for order, rows in groupby(address_rows, itemgetter(2)):
            payloads = map(itemgetter(1), rows)
            if order != REQUEST_ORDER:
                for payload in payloads:
                    accumulators[order].add(*read_counts(payload))
                continue
            ngram_tables = {
                n: kn.NgramTable(*accumulators.pop(n).totals(), params.discounts[n - 1])
                for n in (2, 3)
            }
            for ids, lengths, keys, counts, rare_counts in _unpack_requests(payloads):
                for metric, values in enumerate(
                    (
                        _compute_trigram_costs(keys, rare_counts, ngram_tables, params)
                        * counts,
                        counts,
                    )
                ):
                    sum_keys = np.array(
                        [ids >> 32, ids, np.full_like(ids, metric)]
                    ).astype(np.uint32)
                    yield sum_keys, segment_sums(values, lengths_to_offsets(lengths))


def _partition_document_sums(keys: np.ndarray, addresses: int) -> np.ndarray:
    """Hash-partition by blocks of consecutive document ids, which compress better together."""
    return mix64(_decode_document_ids(keys) >> 10) % addresses


def _decode_document_ids(keys: np.ndarray) -> np.ndarray:
    return (keys[0].astype(np.uint64) << 32 | keys[1]).view(np.int64)


def _unpack_requests(parcels: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    """Decode payloads into batches of document ids, trigrams per document, trigram keys, counts and rare word counts."""
    buffer, num_trigrams = [], 0
    for payload in parcels:
        id_deltas, models, lengths, previous_deltas, earlier, word, *counts = (
            unpack_arrays(payload)
        )
        lengths = lengths.view(np.int64)
        doc_indices, previous = delta_decode_keys(
            [gaps(offsets_to_segment_ids(lengths_to_offsets(lengths))), previous_deltas]
        )
        keys = np.array([models[doc_indices], previous, earlier, word], np.uint32)
        buffer.append(
            (
                np.cumsum(id_deltas),
                lengths,
                keys,
                *(column.view(np.int64) for column in counts),
            )
        )
        num_trigrams += len(word)
        if num_trigrams >= TRIGRAMS_PER_LOOKUP:
            yield [np.concatenate(column, axis=-1) for column in zip(*buffer)]
            buffer, num_trigrams = [], 0
    if buffer:
        yield [np.concatenate(column, axis=-1) for column in zip(*buffer)]


def _compute_trigram_costs(
    keys: np.ndarray,
    rare_counts: np.ndarray,
    ngram_tables: dict[int, kn.NgramTable],
    params: _SmoothingParams,
) -> np.ndarray:
    """Return each trigram's scaled negative log-probability. Lookups are deduplicated and sorted for cache locality."""
    sort_order, offsets = argsort_with_run_offsets(keys, stable=False)
    unique_indices = sort_order[offsets[:-1]]
    keys = keys.take(unique_indices, axis=1)
    model = keys[kn.MODEL]
    unigram_keys = _encode_unigram_keys(keys[kn.MODEL], keys[kn.WORD])
    unigram_counts = params.unigrams.get(unigram_keys, 0) + rare_counts[unique_indices]
    probs = (
        unigram_counts
        - params.discounts[0, model, np.minimum(unigram_counts, 3)]
        + params.spread[model]
    ) / params.totals[model]
    probs = ngram_tables[3].interpolate(
        keys, ngram_tables[2].interpolate(keys[kn.BIGRAM_FIELDS], probs)
    )
    probs[
        (keys[kn.WORD] == kn.UNKNOWN)
        | (find_in_sorted(params.shapes, unigram_keys) >= 0)
    ] /= SPELLINGS_PER_SHAPE
    costs = np.empty(len(sort_order), np.int64)
    costs[sort_order] = np.repeat(
        np.rint(-COST_SCALE * np.log(probs)), np.diff(offsets)
    )
    return costs


def _build_document_totals(
    _: int, keys: np.ndarray, totals: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": _decode_document_ids(keys[:, ::2]),
            "cost": totals[::2],
            "tokens": totals[1::2],
        }
    )
