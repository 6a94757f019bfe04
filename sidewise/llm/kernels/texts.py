"""Store a batch of texts in one UTF-8 byte buffer, with words and lines represented as byte spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sidewise.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    ranges,
    run_offsets,
)

# Spark regular expression that matches the same words as ``TextBuffer.words``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows, each with up to ``size`` bytes of ``text`` plus at most one extra row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // size)
        ):
            yield batch.slice(start, stop - start)


class WordSpans(NamedTuple):
    """Byte spans of words. The words of text ``i`` are at indices ``borders[i]:borders[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray


class TextBuffer(NamedTuple):
    """Concatenated texts and their offsets. Text ``i`` is ``data[borders[i]:borders[i + 1]]``."""

    data: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column. Nulls are treated as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        is_upper = self.data - ord("A") < 26
        return self._replace(data=self.data | (is_upper.view(np.uint8) << 5))

    def words(self) -> WordSpans:
        """Tokenize the texts on ASCII whitespace and return the word spans."""
        in_word = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.borders] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.borders))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts on line feeds and return the start and end offset of each line."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        return np.sort(np.append(self.borders[:-1], newlines + 1)), np.sort(
            np.append(self.borders[1:], newlines)
        )

    def limbs(self) -> np.ndarray:
        """Return the eight-byte window starting at each position as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit content hash of each span. Spans must be non-empty."""
        windows, lengths = self.limbs(), ends - starts
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = mix64(windows[starts] & masks[np.minimum(lengths, 8)]) + lengths.view(
            np.uint64
        )

        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        tail_offsets = 8 * ranges(1, tail_counts)
        tails = (
            windows[starts[span_ids] + tail_offsets]
            & masks[np.minimum(lengths[span_ids] - tail_offsets, 8)]
        )
        np.add.at(
            hashes, span_ids, mix64(tails + tail_offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(hashes)


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the polynomial hash of the ``size`` words starting at each position, zero-padded after the last word."""
    hashes = word_hashes.copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += word_hashes[offset:]
    return hashes
