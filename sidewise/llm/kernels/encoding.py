"""Encode texts as token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sidewise.llm.kernels.arrays import to_binary_array
from sidewise.llm.kernels.texts import TextBuffer

MAX_MEMO_BYTES = 64 << 20
WORDS_PER_TEXT = 128
TEXTS_PER_CALL = 16

# A single-token word inserted between other words to delimit their token ids.
SEPARATOR = " `"
# Matches words whose boundaries are preserved next to a separator: they start and end as ``_find_word_starts`` requires.
SEPARABLE_PATTERN = r"(?s)^[ \n].*[!-~\x{C0}-\x{7FF}]$"
# Synthetic text used to detect whether tokenization depends on context across word boundaries.
PROBE_TEXT = (
    " One  can't\ttell, 12 34\r\nÉté à\x0b<s> .\x0c. etc... e.g. it's.\n\nso,the end.\n"
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, padding or truncation.

    Most tokenizers pre-tokenize on whitespace and punctuation, so a word has the same ids in any
    context. In that case each distinct word is encoded once and cached, which is much faster.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._mark = self._whole(pa.array([SEPARATOR])).values.to_numpy()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self.by_word: bool = self._word_by_word(pa.array([PROBE_TEXT])).equals(
            self._whole(pa.array([PROBE_TEXT]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Null texts produce no ids."""
        ids = (self._word_by_word if self.by_word else self._whole)(
            texts.cast(pa.string()).fill_null("")
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _word_by_word(self, column: pa.Array) -> pa.ListArray:
        texts = TextBuffer.of(column)
        starts = _find_word_starts(texts)
        words = (
            to_binary_array(texts.data, starts).view(pa.string()).dictionary_encode()
        )
        ids = self._remembered(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(starts, texts.borders)), ids.values
        )

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words through the cache. A full cache stops growing, since frequent words appear early."""
        cache_matches = pc.index_in(self._known_words, words)
        indices = np.full(len(words), -1)
        indices[cache_matches.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(indices < 0)
        is_separable = pc.match_substring_regex(
            words.take(misses), SEPARABLE_PATTERN
        ).to_numpy(zero_copy_only=False)
        misses = np.append(misses[is_separable], misses[~is_separable])
        num_separable = is_separable.sum()
        indices[misses], new_words = len(self._known_words) + np.arange(
            len(misses)
        ), words.take(misses)
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._marked(new_words[:num_separable]),
                self._whole(new_words[num_separable:]),
            ]
        )
        if ids.nbytes + self._known_words.nbytes + new_words.nbytes <= MAX_MEMO_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def _marked(self, words: pa.Array) -> pa.ListArray:
        """Encode words joined by separators for speed, falling back to one at a time if a word contains the separator."""
        delimited_words = pc.binary_join_element_wise(words, SEPARATOR, "")
        chunks = pa.ListArray.from_arrays(
            [*range(0, len(words), WORDS_PER_TEXT), len(words)], delimited_words
        )
        ids = self._whole(pc.binary_join(chunks, "")).values.to_numpy()
        separator_indices = np.flatnonzero(np.isin(ids, self._mark))
        if len(self._mark) != 1 or len(separator_indices) != len(words):
            return self._whole(words)
        return pa.ListArray.from_arrays(
            np.append(0, separator_indices - np.arange(len(separator_indices))),
            np.delete(ids, separator_indices),
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, max(len(texts), 1), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.concat_arrays(chunks)


def _find_word_starts(texts: TextBuffer) -> np.ndarray:
    """Return word start offsets: text boundaries, each space or newline after a visible one- or two-byte
    character, and each period or comma after a lowercase letter."""
    prev_bytes = texts.data[:-1]
    curr_bytes = texts.data[1:]
    after_visible = prev_bytes - ord("!") <= ord("~") - ord("!")
    after_visible[1:] |= prev_bytes[:-1] - 0xC3 <= 0xDF - 0xC3
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[1:-1] = after_visible & (
        (curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))
    )
    is_start[1:-1] |= (prev_bytes - ord("a") < 26) & (
        (curr_bytes == ord(".")) | (curr_bytes == ord(","))
    )
    is_start[texts.borders] = True
    return np.flatnonzero(is_start)
