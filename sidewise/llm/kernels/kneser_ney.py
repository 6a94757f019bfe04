"""Integer-encoded word trigrams and interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A trigram key has four 32-bit fields: the model, the previous word, the word before that, and the current word.
Dropping the last field gives the context, and dropping context fields gives the lower-order n-grams.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sidewise.llm.kernels.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)
from sidewise.llm.kernels.texts import TextBuffer

MODEL, PREVIOUS, EARLIER, WORD = range(4)
BIGRAM_FIELDS = [MODEL, PREVIOUS, WORD]

# Special token ids. From FIRST_ID on, ids are assigned to a model's vocabulary by descending frequency.
START, END, UNKNOWN, FIRST_ID = range(4)

# A 64-bit vocabulary key holds the model in its top bits, followed by either a word hash with this flag set or a word shape.
WORD_FLAG = 1

# Discounts for counts of 0, 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Word shape bit flags: the byte classes a word contains, and whether it starts with a capital.
LETTER = 1
CAPITAL = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16
FIRST_CAPITAL = 32
SENTENCE_PUNCTUATION = b".,;:?!'\"()-"


class SortedLookup(NamedTuple):
    """A lookup table of sorted keys and their values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedLookup:
        """Build a lookup from key-value pairs that may be unsorted and contain duplicates."""
        keys, first_indices = np.unique(keys.view(np.uint64), return_index=True)
        return cls(keys, values[first_indices])

    def get(self, query_keys: np.ndarray, default: int) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(query_keys), default)
        indices = find_in_sorted(self.keys, query_keys)
        return np.where(indices < 0, default, self.values[indices])


class Vocabulary(NamedTuple):
    """Token ids by vocabulary key. Each key stores its model index shifted left by ``shift`` bits."""

    ids: SortedLookup
    shift: int


def compute_vocabulary_keys(
    texts: TextBuffer, model_ids: np.ndarray, shift: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word key and shape key of each word under its text's model, and the per-text word offsets."""
    words = texts.words()
    byte_classes = _build_byte_class_table()[texts.data]
    byte_classes[words.starts[byte_classes[words.starts] == CAPITAL]] = FIRST_CAPITAL
    model_bits = np.repeat(model_ids.astype(np.uint64) << shift, np.diff(words.borders))
    word_bits = WORD_FLAG | texts.hashes(words.starts, words.ends) >> 64 - shift
    return (
        model_bits | word_bits,
        model_bits | np.bitwise_or.reduceat(byte_classes, words.starts) << 1,
        words.borders,
    )


def trigrams(
    texts: TextBuffer,
    model_ids: np.ndarray,
    common_vocab: Vocabulary,
    rare_vocab: SortedLookup,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a trigram per word and per end of text, using ids from both vocabularies, and each text's trigram count."""
    word_keys, shape_keys, offsets = compute_vocabulary_keys(
        texts, model_ids, common_vocab.shift
    )
    ids = common_vocab.ids.get(word_keys, UNKNOWN)
    for lookup, keys in ((rare_vocab, word_keys), (common_vocab.ids, shape_keys)):
        missing = ids == UNKNOWN
        ids[missing] = lookup.get(keys[missing], UNKNOWN)

    counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(counts + 3)
    tokens = np.full(padded_offsets[-1], START, np.uint32)
    tokens[ranges(padded_offsets[:-1] + 2, counts)] = ids
    tokens[padded_offsets[1:] - 1] = END
    positions = np.flatnonzero(tokens != START)
    trigram_models = np.repeat(model_ids.astype(np.uint32), counts + 1)
    return (
        np.stack(
            [
                trigram_models,
                tokens[positions - 1],
                tokens[positions - 2],
                tokens[positions],
            ]
        ),
        counts + 1,
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts, indexed by count, from each row's number of n-grams that occur 1, 2, 3 and 4 times."""
    n = counts_of_counts.astype(np.float64)
    count = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        estimated = (
            count
            - (count + 1) * n[:, :1] / (n[:, :1] + 2 * n[:, 1:2]) * n[:, 1:] / n[:, :-1]
        )
    valid = ((estimated > 0) & (estimated < count)).all(axis=1, keepdims=True)
    return np.where(valid, np.pad(estimated, ((0, 0), (1, 0))), FALLBACK_DISCOUNTS)


class NgramTable:
    """Sorted n-grams of one order and their counts. Every context present must include all of its n-grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        # Build a trie with one level per field. A path packs the parent node id and the field value.
        self._levels = []
        nodes = np.zeros(len(counts), np.int64)
        for field in keys[:-1]:
            paths = nodes << 32 | field
            offsets = run_offsets(paths)
            self._levels.append(paths[offsets[:-1]])
            nodes = offsets_to_segment_ids(offsets)
        self._grams = nodes << 32 | keys[-1]
        ngram_discounts = discounts[keys[MODEL], np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, offsets[:-1])
        # The trailing sentinel values are the defaults for unseen n-grams and contexts.
        self._own = np.append(
            (counts - ngram_discounts) / np.repeat(totals, np.diff(offsets)), 0.0
        )
        self._passed_on = np.append(
            np.add.reduceat(ngram_discounts, offsets[:-1]) / totals, 1.0
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's discounted probability plus its backoff weight times the lower-order probability."""
        nodes = np.zeros(len(lower_order_probs), np.int64)
        for level, field in zip(self._levels, keys):
            nodes = find_in_sorted(level, nodes << 32 | field)
        return (
            self._own[find_in_sorted(self._grams, nodes << 32 | keys[-1])]
            + self._passed_on[nodes] * lower_order_probs
        )


class ShardPartitioner:
    """Partition n-gram counts so that a single shard can compute a trigram's full probability.

    Each previous word is assigned a shard range proportional to its expected frequency under Zipf's law.
    A rare word gets a fraction of one shard. A frequent word spans many shards: its trigrams are
    distributed across them by the word before it, and its bigrams are replicated to all of them.
    """

    def __init__(self, count: int, vocabulary_size: int):
        self.count, self._size = count, vocabulary_size

    def of_trigrams(self, keys: np.ndarray) -> np.ndarray:
        low, width = self._stretch(keys)
        # Fibonacci hashing: multiplying by 2 ** 16 over the golden ratio spreads the most frequent words evenly.
        hashed = keys[EARLIER] * 40503 & 0xFFFF
        return (low + (width * hashed >> 16)) >> 16

    def of_bigrams(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard that need each bigram."""
        low, width = self._stretch(keys)
        return low >> 16, (low + (width * 0xFFFF >> 16)) >> 16

    def _stretch(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's shard range as (start, width), in 1/65536 of a shard. Special tokens rank after all words."""
        num_ranks = self._size + FIRST_ID
        rank = (keys[PREVIOUS].astype(np.int64) - FIRST_ID) % num_ranks + 1
        scale = ((self.count << 16) - 1) / _approx_log2(num_ranks + 1)
        low, high = (
            (_approx_log2(bound) * scale).astype(np.int64) for bound in (rank, rank + 1)
        )
        return low, high - low


def _approx_log2(values: np.ndarray | int) -> np.ndarray:
    """Approximate log2 by linear interpolation between powers of two, so rounding is identical on every machine."""
    mantissa, exponent = np.frexp(values)
    return exponent + 2 * mantissa - 2


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.full(256, SYMBOL, np.uint8)
    byte_classes[list(b" \t\n\v\f\r")] = 0
    byte_classes[ord("a") : ord("z") + 1] = byte_classes[0x80:] = LETTER
    byte_classes[ord("A") : ord("Z") + 1] = CAPITAL
    byte_classes[ord("0") : ord("9") + 1] = DIGIT
    byte_classes[list(SENTENCE_PUNCTUATION)] = PUNCTUATION
    return byte_classes
