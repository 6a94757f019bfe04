"""Find the suffixes of a set of strings that share a long prefix, using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the breadth-first interval expansion of Beller, Gog,
Ohlebusch and Schnattinger (2013), which finds LCP values in increasing order and can stop at a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import inf

import numpy as np

from sidewise.llm.kernels.arrays import (
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    segment_sums,
)
from sidewise.llm.kernels.texts import TextBuffer

SENTINEL = 0


def find_repeat_starts(
    texts: TextBuffer, counts_by_length: Mapping[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, yield the positions in ``texts.data`` where a repeated substring of that length starts.

    ``counts_by_length`` maps each length to the number of leading positions to consider in each text.
    A single LCP computation, capped at the maximum length, is shared by all lengths.
    """
    return (
        (length, repeat_starts)
        for length, repeat_starts, _ in find_repeat_and_first_starts(
            texts, counts_by_length
        )
    )


def find_repeat_and_first_starts(
    texts: TextBuffer, counts_by_length: Mapping[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``find_repeat_starts``, but also yield the position of each distinct substring's first occurrence."""
    symbols = np.insert(texts.data.astype(np.uint16) + 1, texts.borders[1:], SENTINEL)
    suffixes = build_suffix_array(symbols, max(counts_by_length))
    lcp = common_prefixes(symbols[suffixes - 1], max(counts_by_length))
    for length, position_counts in counts_by_length.items():
        is_eligible, is_repeated, is_first = np.zeros((3, len(symbols)), bool)
        is_eligible[
            ranges(
                texts.borders[:-1] + np.arange(len(position_counts)), position_counts
            )
        ] = True
        intervals = np.flatnonzero(lcp < length)
        eligible_by_rank = is_eligible[suffixes]
        is_byte = symbols != SENTINEL
        is_repeated[suffixes] = np.repeat(
            segment_sums(eligible_by_rank, intervals) > 1, np.diff(intervals)
        )
        # An interval with no eligible positions maps to the final SENTINEL, which is filtered out below.
        is_first[
            np.minimum.reduceat(
                np.where(eligible_by_rank, suffixes, len(symbols) - 1), intervals[:-1]
            )
        ] = True
        yield length, np.flatnonzero(
            (is_repeated & is_eligible)[is_byte]
        ), np.flatnonzero(is_first[is_byte])


def build_suffix_array(symbols: np.ndarray, depth: float = inf) -> np.ndarray:
    """Sort suffixes by prefix doubling. Every string ends with ``SENTINEL``, and sentinels sort by position.

    Suffixes that share their first ``depth`` symbols may be in any order, as no shorter string's interval splits them.
    """
    size = len(symbols)
    prefixes, step, prefix_bits = _pack_prefixes(symbols)
    keys, suffixes = _sort_with_indices(prefixes, prefix_bits)
    # A prefix that reaches the end of its string is already in its final position.
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (
        keys[1:] % (1 << prefix_bits // step) == SENTINEL
    )
    rank = np.empty(size, np.int32)
    rank[suffixes] = np.maximum.accumulate(np.arange(size) * is_boundary[:-1])

    while step < depth and len(
        tied := np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    ):
        # In duplicated text most groups of tied suffixes stay tied, so only sort the groups that split.
        next_rank = rank[step:][suffixes[tied]]
        is_group_start = is_boundary[tied]
        group_ids = np.cumsum(is_group_start)
        is_split = np.zeros(len(tied), bool)
        is_split[
            group_ids[1:][(next_rank[1:] != next_rank[:-1]) & ~is_group_start[1:]]
        ] = True
        to_sort = np.flatnonzero(is_split[group_ids])
        keys, order = _sort_with_indices(
            group_ids[to_sort] << size.bit_length() | next_rank[to_sort],
            2 * size.bit_length(),
        )
        rows = tied[to_sort]
        suffixes[rows] = starts = suffixes[rows][order]
        is_boundary[rows] = is_group_start = np.diff(keys, prepend=-1) != 0
        rank[starts], step = np.maximum.accumulate(rows * is_group_start), 2 * step
    return suffixes


def common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP array: entry ``i`` is the common prefix length of rows ``i - 1`` and ``i``, capped at ``limit``.

    Rows that start with the same string form an interval. Prepending a symbol to that string gives another
    interval, and if its end boundary is unvisited, the two rows at that boundary first differ at the string's
    last symbol. Only such intervals are extended further. Boundaries that are never visited keep ``limit``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)

    # Intervals are scanned run by run. For each run, precompute the previous and next rows with the same symbol.
    run_bounds = run_offsets(bwt).astype(np.int32)
    row_to_run = offsets_to_segment_ids(run_bounds).astype(np.int32)
    run_symbols = bwt[run_bounds[:-1]]
    prev_row = symbol_order[lf_mapping[run_bounds[:-1]] - 1]
    next_row = symbol_order[(lf_mapping[run_bounds[1:] - 1] + 1) % size]
    prev_row = np.where(
        (bwt[prev_row] == run_symbols) & (prev_row < run_bounds[:-1]), prev_row, -1
    ).astype(np.int32)
    next_row = np.where(
        (bwt[next_row] == run_symbols) & (next_row >= run_bounds[1:]), next_row, size
    ).astype(np.int32)
    prev_row[run_symbols == SENTINEL], next_row[run_symbols == SENTINEL] = size, -1
    run_shifts = lf_mapping[run_bounds[:-1]] - run_bounds[:-1]
    run_ends = np.where(run_symbols == SENTINEL, 0, run_bounds[1:])

    boundaries = np.union1d(
        np.arange(np.count_nonzero(bwt == SENTINEL)), run_offsets(bwt[symbol_order])
    )
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[boundaries] = 0
    starts, stops = boundaries[:-1], boundaries[1:]
    for length in range(1, limit):
        if not len(starts):
            break
        # Fast path: most intervals lie within a single run and only need to be shifted.
        first_run = row_to_run[starts]
        is_single_run = stops <= run_ends[first_run]
        shifts = run_shifts[first_run[is_single_run]]
        single_starts = starts[is_single_run] + shifts
        single_stops = stops[is_single_run] + shifts
        multi_run = np.flatnonzero(~is_single_run)

        counts = row_to_run[stops[multi_run] - 1] - first_run[multi_run] + 1
        run_ids = ranges(first_run[multi_run], counts)
        start = starts[multi_run].repeat(counts)
        stop = stops[multi_run].repeat(counts)
        shifts = run_shifts[run_ids]
        starts = np.append(
            single_starts,
            np.sort(
                (np.maximum(run_bounds[run_ids], start) + shifts)[
                    prev_row[run_ids] < start
                ]
            ),
        )
        stops = np.append(
            single_stops,
            np.sort(
                (np.minimum(run_bounds[run_ids + 1], stop) + shifts)[
                    next_row[run_ids] >= stop
                ]
            ),
        )
        unvisited = lcp[stops] == limit
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp


def _pack_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Return each suffix's prefix packed into an integer (zeroed after a ``SENTINEL``), plus its symbol and bit counts."""
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    prefix_length = (63 - len(symbols).bit_length()) // symbol_bits
    encoded = np.pad(codes.astype(np.uint16)[symbols], (0, prefix_length))
    prefixes = np.zeros(len(symbols), np.int64)
    within_string = True
    for offset in range(prefix_length):
        symbol = encoded[offset : offset + len(symbols)] * within_string
        prefixes <<= symbol_bits
        prefixes |= symbol
        within_string = symbol != SENTINEL
    return prefixes, prefix_length, prefix_length * symbol_bits


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. When both fit in one integer, sorting them packed is fastest."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
