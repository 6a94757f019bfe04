"""Compute code lengths with prediction by partial matching (Cleary and Witten, 1984), escape method C.

An n-gram is packed into an integer with the symbol in the lowest byte and the preceding bytes above it,
so masking off the top byte maps a context tree node to its parent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sidewise.llm.kernels.arrays import find_in_sorted, run_offsets, segment_sums
from sidewise.llm.kernels.texts import TextBuffer

ALPHABET_SIZE = 256
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF


def extract_byte_ngrams(texts: TextBuffer, order: int) -> np.ndarray:
    """Return one packed n-gram per byte, made up of that byte and the ``order`` bytes before it."""
    ngrams = texts.data.astype(np.min_scalar_type(ALPHABET_SIZE ** (order + 1) - 1))
    shifted = texts.data
    text_starts = texts.borders[texts.borders < len(texts.data)]
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[text_starts] = PADDING_BYTE
        ngrams |= shifted.astype(ngrams.dtype) << 8 * lag
    return ngrams


class _TreeLevel(NamedTuple):
    """The nodes at one tree depth. Holds a count per n-gram and, per context, the total count, the escape
    weight, and the total count of the same symbols in the parent context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from all of its n-gram counts.

    If ``retained_ngrams`` is given, all other full-length n-grams are pruned and their weight goes to the escape.
    They still count toward their own and all shorter contexts, so a retained n-gram's code length is unchanged.

    If ``symbol_counts`` covers the whole language, the n-grams whose symbol follows a given set of bytes are
    enough to encode any symbol after those bytes, because only the root depends on the other n-grams.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        retained_ngrams: np.ndarray | None = None,
        symbol_counts: np.ndarray | None = None,
    ):
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                _truncate_ngrams(ngrams, depth), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts).astype(np.int64)
            if depth == 0 and symbol_counts is not None:
                level_ngrams = np.flatnonzero(symbol_counts).astype(np.uint64)
                level_counts = symbol_counts[symbol_counts > 0]
            offsets = run_offsets(level_ngrams >> 8)
            weights = np.repeat(
                segment_sums(level_counts + 1, offsets), np.diff(offsets)
            )
            if depth == order and retained_ngrams is not None:
                is_retained = np.isin(level_ngrams, retained_ngrams)
                level_ngrams = level_ngrams[is_retained]
                level_counts = level_counts[is_retained]
                weights = weights[is_retained]
                offsets = run_offsets(level_ngrams >> 8)
            parent_counts = np.ones_like(level_counts)
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    find_in_sorted(
                        parent.grams, _truncate_ngrams(level_ngrams, depth - 1)
                    )
                ]
            contexts = level_ngrams[offsets[:-1]] >> 8
            totals = segment_sums(level_counts, offsets)
            excluded = segment_sums(parent_counts, offsets)
            self._levels.append(
                _TreeLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    weights[offsets[:-1]] - totals,
                    excluded,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's symbol.

        Encoding starts in the longest known context. If the symbol was never seen there, an escape is
        encoded and that context's symbols are excluded from the next shorter context.
        """
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            queries = _truncate_ngrams(ngrams[pending], depth)
            context_idx = find_in_sorted(level.contexts, queries >> 8)
            ngram_idx = find_in_sorted(level.grams, queries)
            has_context = context_idx >= 0
            rows = pending[has_context]
            nodes = context_idx[has_context]
            matches = ngram_idx[has_context]
            weight = np.where(matches >= 0, level.counts[matches], level.escapes[nodes])
            probs[rows] *= weight / (
                level.totals[nodes] - excluded[rows] + level.escapes[nodes]
            )
            excluded[rows] = level.excluded[nodes]
            pending = pending[ngram_idx < 0]
        probs[pending] /= ALPHABET_SIZE - excluded[pending]
        return -np.log2(probs)


def _truncate_ngrams(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & (ALPHABET_SIZE ** (depth + 1) - 1)
