"""Compute shingle sets, SuperMinHash signatures (Ertl, 2017), and exact intersection sizes for small groups of sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from sidewise.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)
from sidewise.llm.kernels.texts import TextBuffer, ngram_hashes

FRACTION_BITS = 40
FRACTION_MASK = (1 << FRACTION_BITS) - 1
UNSET = np.iinfo(np.int64).max
MAX_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(texts: TextBuffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word shingle hashes of each text, and the per-text offsets.

    A text with fewer than ``size`` words has a single shingle of all its words. A text with no words has none.
    """
    texts = texts.lowered()
    words = texts.words()
    word_counts = np.diff(words.borders)
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(word_counts + size)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], word_counts)] = texts.hashes(
        words.starts, words.ends
    )
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    shingles = ngram_hashes(padded_hashes, size)[
        ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)

    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return (
        mix64(shingles[is_distinct[:-1]]),
        lengths_to_offsets(is_distinct[:-1])[offsets],
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int, seed: int
) -> np.ndarray:
    """Return ``num_slots`` values per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element seeds its own random permutation of the slots and gives the slot at rank ``j`` the candidate
    value ``j`` plus a random fraction. Each slot keeps its minimum candidate. An element's ranks are all
    distinct, so it cannot fill many slots by chance, which reduces the variance. Once all of a set's slots
    are filled, higher ranks cannot change them and the set stops early. A large set needs only one iteration.
    """
    signatures = np.full((len(offsets) - 1, num_slots), UNSET)
    set_ids = np.arange(len(signatures))
    sizes = np.diff(offsets)
    rng_state = elements ^ mix64(np.array([seed]))
    swaps = np.empty((0, len(elements)), np.int16)
    for rank in range(num_slots):
        rng_state += GOLDEN_GAMMA
        random_bits = mix64(rng_state)
        swap = (
            rank
            + (
                (random_bits >> FRACTION_BITS) * (num_slots - rank)
                >> 64 - FRACTION_BITS
            )
        ).astype(np.int16)
        # One Fisher-Yates shuffle step: trace the sampled index back through the earlier swaps.
        slot = swap.copy()
        for prev_rank in range(rank - 1, -1, -1):
            slot[slot == swaps[prev_rank]] = prev_rank
        candidates = (random_bits & FRACTION_MASK).view(np.int64) + (
            rank << FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1),
            np.repeat(set_ids * num_slots, sizes) + slot,
            candidates,
        )

        unfinished = (sizes > 0) & (signatures[set_ids].max(axis=1) == UNSET)
        if not unfinished.any():
            break
        active_indices = np.flatnonzero(np.repeat(unfinished, sizes))
        set_ids = set_ids[unfinished]
        sizes = sizes[unfinished]
        rng_state = rng_state[active_indices]
        swaps = np.vstack([swaps.take(active_indices, axis=1), swap[active_indices]])
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of adjacent slots. Hashes are salted by position, so they depend on the band index."""
    salted = mix64(signatures.view(np.uint64) + mix64(np.arange(signatures.shape[1])))
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2)


def pairwise_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every pair of sets. The diagonal is not meaningful."""
    num_sets = len(offsets) - 1
    order = np.argsort(elements)
    frequencies = np.diff(run_offsets(elements[order]))
    rows = offsets_to_segment_ids(offsets)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    columns = offsets_to_segment_ids(lengths_to_offsets(frequencies[frequencies > 1]))

    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    block_width = MAX_MATRIX_CELLS // num_sets
    for start, stop in pairwise(run_offsets(columns // block_width)):
        incidence = np.zeros(
            (num_sets, columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
