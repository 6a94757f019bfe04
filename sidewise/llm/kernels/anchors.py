"""Split texts into overlapping segments so that identical windows get the same anchor regardless of position."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sidewise.llm.kernels.arrays import (
    MIX_MULTIPLIER_1,
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_2,
    ranges,
    run_offsets,
)
from sidewise.llm.kernels.texts import TextBuffer

POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Half-open ranges of window start positions, each with its anchor's hash and occurrence count (``places``)."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    places: np.ndarray


def find_anchored_segments(
    texts: TextBuffer, window: int, anchor_length: int
) -> Segments:
    """Group all windows of the texts into segments by anchor. Each text must be at least one window long.

    A window's anchor is its substring of ``anchor_length`` with the lowest hash, with ties going to the
    leftmost (winnowing; Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor,
    and a segment holds up to ``window`` such windows. Every window belongs to exactly one segment.

    Identical windows select distinct occurrences of their anchor, so a window whose anchor occurs only
    once has no duplicate.
    """
    hashes = _substring_hashes(texts, anchor_length)
    sort_keys = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(sort_keys, window - anchor_length + 1)

    within_text = np.ones(len(minimizers), bool)
    inner_offsets = texts.borders[1:-1]
    within_text[
        ranges(inner_offsets - window + 1, np.full(len(inner_offsets), window - 1))
    ] = False
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
        within_text[1:] != within_text[:-1]
    )
    starts = np.flatnonzero(is_boundary[:-1] & within_text)
    stops = np.flatnonzero(is_boundary[1:] & within_text) + 1
    anchors = hashes[minimizers[starts] & POSITION_MASK]

    # Merge consecutive occurrences of the same anchor, which text with a short period produces.
    run_bounds = np.union1d(
        run_offsets(anchors), np.searchsorted(starts, texts.borders)
    )
    starts = starts[run_bounds[:-1]]
    stops = stops[run_bounds[1:] - 1]
    anchors = anchors[run_bounds[:-1]]
    segment_counts = (stops - starts - 1) // window + 1
    run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = starts[run_ids] + window * ranges(0, segment_counts)
    return Segments(
        starts,
        np.minimum(starts + window, stops[run_ids]),
        anchors[run_ids],
        np.diff(run_bounds)[run_ids],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into maximal intervals."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _substring_hashes(texts: TextBuffer, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position. Each iteration doubles the bytes covered."""
    covered = min(length, 8)
    hashes = texts.limbs()[: len(texts.data) - covered + 1] & ((1 << 8 * covered) - 1)
    hashes *= MIX_MULTIPLIER_1
    while covered < length:
        step = min(covered, length - covered)
        hashes ^= hashes >> 32
        shifted = hashes[step:]
        hashes = hashes[:-step] * MIX_MULTIPLIER_2
        hashes += shifted
        covered += step
    hashes *= GOLDEN_GAMMA
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
