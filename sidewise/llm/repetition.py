"""Repetition quality filters based on the fraction of a text covered by duplicate word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, try_divide, when

from sidewise.llm.frames import map_batches, ensure_min_parallelism
from sidewise.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    is_duplicated,
    offsets_to_segment_ids,
)
from sidewise.llm.kernels.texts import TextBuffer, WordSpans, ngram_hashes, iter_chunks

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 8
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)

# Maximum fraction of characters in duplicate n-grams, keyed by n-gram size (Rae et al., 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filters. A value equal to its threshold passes."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_dup_line_share: float = 0.3
    max_dup_line_char_share: float = 0.2
    max_dup_ngram_char_share: Mapping[int, float] = field(
        default_factory=NGRAM_LIMITS.copy
    )


def flag_repetition(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the metrics from ``measure_repetition`` with pass/fail flags.

    ``base_failed`` marks texts that are too short (including null and empty ones) or have too many
    words in repeated windows. ``exceeded`` lists the coverage metrics above their threshold. A text
    is ``kept`` if neither applies. A value equal to its threshold passes.

    Each input row produces one output row, including duplicates and rows with a null id. Empty input
    produces no rows. Very long texts are processed in full by a single task, using memory proportional
    to their length. Other columns are ignored.
    """

    def name_if_exceeded(numerator: str, denominator: str, limit: float) -> Column:
        return when(try_divide(numerator, denominator) > limit, numerator)

    exceeded = array(
        name_if_exceeded("n_dup_lines", "n_lines", thresholds.max_dup_line_share),
        name_if_exceeded(
            "dup_line_chars", "word_chars", thresholds.max_dup_line_char_share
        ),
        *(
            name_if_exceeded(f"dup_{n}gram_chars", "word_chars", limit)
            for n, limit in thresholds.max_dup_ngram_char_share.items()
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_word_percent * n_words
    )
    return (
        measure_repetition(docs, list(thresholds.max_dup_ngram_char_share))
        .withColumns({"base_failed": base_failed, "exceeded": array_compact(exceeded)})
        .withColumn("kept", ~col("base_failed") & (F.size("exceeded") == 0))
    )


def measure_repetition(
    docs: DataFrame, ngram_sizes: Sequence[int] = tuple(NGRAM_LIMITS)
) -> DataFrame:
    """Compute repetition metrics over the full ``text`` of each row, without a shuffle.

    Words are delimited by ASCII whitespace, and character counts are the code points within words.
    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols`` and:

    - ``n_lines``: lines with at least one word.
    - ``n_dup_lines``, ``dup_line_chars``: lines that duplicate an earlier line, and their characters.
    - ``n_repeat_words``: words in eight-word windows that occur more than once.
    - ``dup_Ngram_chars``, for each size N: characters in N-grams that occur more than once.

    The first occurrence of a repeated window is included, and overlaps are counted once.

    Each input row produces one output row, including duplicates and rows with a null id. All metrics
    are zero for a null text. Other columns are ignored.
    """
    sizes = sorted({*ngram_sizes, BASE_WINDOW})
    metric_names = [*METRIC_COLUMNS, *(f"dup_{size}gram_chars" for size in sizes)]
    schema = ", ".join(f"{name} long" for name in ["doc_id", *metric_names])
    texts = ensure_min_parallelism(docs.select(col("doc_id").cast("long"), "text"))
    return map_batches(
        texts, partial(_measure_batches, sizes=sizes, names=metric_names), schema
    )


def _measure_batches(
    batches: Iterable[pa.RecordBatch], sizes: list[int], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        metrics = _measure_texts(TextBuffer.of(chunk["text"]), sizes)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"]}
            | {name: metrics[name].astype(np.int64) for name in names}
        )


def _measure_texts(texts: TextBuffer, sizes: list[int]) -> dict[str, np.ndarray]:
    words = texts.words()
    text_ids = offsets_to_segment_ids(words.borders)
    sum_by_text = partial(np.bincount, minlength=len(words.borders) - 1)
    char_offsets = lengths_to_offsets(_count_code_points(texts, words))
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )

    first_word, end_word, is_duplicate = _find_duplicate_lines(texts, words, text_ids)
    metrics = {
        "n_words": np.diff(words.borders),
        "word_chars": np.diff(char_offsets[words.borders]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.borders)),
        "n_lines": sum_by_text(text_ids[first_word]),
        "n_dup_lines": sum_by_text(text_ids[first_word], is_duplicate),
        "dup_line_chars": sum_by_text(
            text_ids[first_word],
            is_duplicate * (char_offsets[end_word] - char_offsets[first_word]),
        ),
    }
    for size, starts in _find_repeated_ngrams(
        texts.hashes(words.starts, words.ends), text_ids, words.borders, sizes
    ):
        ends = np.minimum(starts + size, np.append(starts[1:], len(text_ids)))
        metrics[f"dup_{size}gram_chars"] = sum_by_text(
            text_ids[starts], char_offsets[ends] - char_offsets[starts]
        )
        if size == BASE_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(text_ids[starts], ends - starts)
    return metrics


def _count_code_points(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Count the code points in each word as its byte length minus its UTF-8 continuation bytes."""
    continuations = np.flatnonzero(texts.data >> 6 == 0b10)
    word_indices = np.searchsorted(words.starts, continuations, "right") - 1
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _find_duplicate_lines(
    texts: TextBuffer, words: WordSpans, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's start and exclusive end word index, and whether it duplicates an earlier line in its text."""
    starts, ends = texts.lines()
    first_word = np.searchsorted(words.starts, starts)
    end_word = np.searchsorted(words.starts, ends)
    has_words = end_word > first_word
    first_word = first_word[has_words]
    end_word = end_word[has_words]
    hashes = texts.hashes(starts[has_words], ends[has_words]) + mix64(
        text_ids[first_word]
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return first_word, end_word, is_duplicate


def _find_repeated_ngrams(
    word_hashes: np.ndarray,
    text_ids: np.ndarray,
    text_offsets: np.ndarray,
    sizes: list[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, yield the start word indices of n-grams that occur more than once in their text.

    An n-gram can only repeat if its prefix does, so only those rolling hashes are extended by the next word.
    """
    starts = np.arange(len(text_ids))
    remaining_words = text_offsets[text_ids + 1] - starts
    hashes = ngram_hashes(word_hashes, sizes[0]) + mix64(text_ids)
    for size in range(sizes[0], sizes[-1] + 1):
        in_bounds = remaining_words[starts] >= size
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        if size > sizes[0]:
            hashes = hashes * GOLDEN_GAMMA + word_hashes[starts + size - 1]
        is_repeated = is_duplicated(hashes)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        if size in sizes:
            yield size, starts
