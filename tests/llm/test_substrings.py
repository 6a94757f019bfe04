import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewise.llm import queries, substrings
from sidewise.llm.kernels import bwt
from sidewise.llm.kernels.anchors import find_anchored_segments
from sidewise.llm.kernels.bwt import (
    SENTINEL,
    common_prefixes,
    find_repeat_starts,
    build_suffix_array,
)
from sidewise.llm.kernels.texts import TextBuffer
from sidewise.llm.recipe import read_table
from sidewise.llm.substrings import (
    remove_duplicate_substrings,
    strip_duplicate_substrings,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_unique_text
from tests.support import collect_sorted_rows

STRINGS = st.lists(
    st.text("ab\x00é", max_size=40).map(str.encode), min_size=1, max_size=6
)


def count_windows(texts, length):
    return Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )


def brute_force_repeated_substrings(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = count_windows(texts, length)
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return expected


@settings(deadline=None)
@given(STRINGS, st.integers(1, 12))
def test_interval_expansion_computes_lcp_array_capped_at_limit(strings, limit):
    symbols = np.array(
        [
            symbol
            for text in strings
            for symbol in (*(byte + 1 for byte in text), SENTINEL)
        ],
        np.uint16,
    )
    suffix_array = build_suffix_array(symbols)
    suffixes = [text[i:] for text in strings for i in range(len(text) + 1)]
    ordered_suffixes = [suffixes[i] for i in suffix_array]
    assert ordered_suffixes == sorted(suffixes)
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(ordered_suffixes, ordered_suffixes[1:])
    ]
    assert common_prefixes(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
        0,
    ]
    assert common_prefixes(
        symbols[build_suffix_array(symbols, limit) - 1], limit
    ).tolist() == [0, *expected_lcp, 0]

    search_bounds = dict.fromkeys(
        [limit, (limit + 1) // 2], np.array([len(text) for text in strings])
    )
    for length, starts in find_repeat_starts(
        TextBuffer.of(pa.array(strings)), search_bounds
    ):
        counts = count_windows(strings, length)
        is_repeated = [
            counts[text[i : i + length]] > 1
            for text in strings
            for i in range(len(text))
        ]
        assert starts.tolist() == np.flatnonzero(is_repeated).tolist()


@settings(deadline=None)
@given(STRINGS, st.integers(1, 20), st.integers(0, 10))
def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(
    strings, anchor_length, extra_length
):
    window = anchor_length + extra_length
    strings = [text.ljust(window, b"a") for text in strings]
    data = b"".join(strings)
    window_counts = Counter()
    anchors = {}
    anchor_counts = Counter()
    for start, stop, anchor, occurrences in zip(
        *find_anchored_segments(TextBuffer.of(pa.array(strings)), window, anchor_length)
    ):
        assert 0 < stop - start <= window
        anchor_counts[anchor] += occurrences
        for content, count in count_windows(
            [data[start : stop + window - 1]], window
        ).items():
            window_counts[content] += count
            assert anchors.setdefault(content, anchor) == anchor
    assert window_counts == count_windows(strings, window)
    assert all(
        anchor_counts[anchors[content]] > 1
        for content, count in window_counts.items()
        if count > 1
    )


@pytest.fixture(scope="module")
def rows():
    """Return rows with duplicate texts, fully or partially shared passages, periodic text and edge cases."""
    rng = random.Random(5)
    passage = generate_unique_text(1, 30)
    long_text = generate_unique_text(2, 45_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[131_000:131_200],
        "ab" * 30,
        "é" * 25,
        generate_unique_text(3, 8) * 2,
    ]
    for i in range(60):
        bounds = sorted(rng.choices(range(len(passage)), k=2)) if i % 2 else (0, None)
        prefix = generate_unique_text(100 + i, rng.randrange(20))
        suffix = generate_unique_text(200 + i, 9)
        texts.append(prefix + passage[slice(*bounds)] + suffix)
    texts += [f"<{generate_unique_text(4, 9)[:length]}>" for length in (38, 39, 40)] + [
        generate_unique_text(5, 20)
    ] * 30
    return [
        *enumerate(texts),
        (900, generate_unique_text(6, 20)),
        (900, generate_unique_text(6, 20)),
        (None, passage),
    ]


def test_removed_bytes_match_brute_force(spark, rows):
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows), 40)
    ) == brute_force_repeated_substrings(rows, 40)


@pytest.mark.parametrize(
    "limit", [500_000, 3], ids=["ordinary anchors", "crowded anchors"]
)
def test_supports_different_removal_and_report_lengths(spark, rows, group_limit, limit):
    expected = [
        (*removed, reported[2])
        for removed, reported in zip(
            brute_force_repeated_substrings(rows, 40),
            brute_force_repeated_substrings(rows, 24),
        )
    ]
    with group_limit(limit):
        assert (
            collect_sorted_rows(
                remove_duplicate_substrings(
                    documents(spark, rows), 40, report_length=24
                )
            )
            == expected
        )


@pytest.fixture
def common_passage(monkeypatch):
    """Return rows sharing one passage and, per anchor selection round, the count of fetched segments fully inside it."""
    passage = generate_unique_text(7, 60)[:70]
    rows = [
        (
            doc_id,
            f"{generate_unique_text(300 + doc_id, 9)}{passage}{generate_unique_text(900 + doc_id, 9)}",
        )
        for doc_id in range(400)
    ]
    fetch_counts = []
    original_fetch = substrings._fetch

    def fetch_and_count(chunks_df, requests_df):
        segments_df = original_fetch(chunks_df, requests_df)
        fetch_counts.append(
            sum(row.text in passage.encode() for row in segments_df.collect())
        )
        return segments_df

    monkeypatch.setattr(substrings, "_fetch", fetch_and_count)
    return rows, fetch_counts


def test_removal_does_not_resegment_each_copy_of_common_passage(
    spark, group_limit, common_passage
):
    rows, fetch_counts = common_passage
    with group_limit(100):
        assert collect_sorted_rows(
            remove_duplicate_substrings(documents(spark, rows), 40)
        ) == brute_force_repeated_substrings(rows, 40)
    assert len(fetch_counts) > 1 and sum(fetch_counts[1:]) < len(rows)


def test_removes_nothing_when_interval_expansion_finds_no_repeats(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(
        bwt,
        "common_prefixes",
        lambda transform, limit: np.zeros(len(transform) + 1, int),
    )
    assert not any(
        row.spans
        for row in remove_duplicate_substrings(documents(spark, rows), 40).collect()
    )


def test_repeated_substrings_query_matches_brute_force(spark, small_dir):
    rows = sorted(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(queries.repeated_substrings(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            size - len(unreported_bytes),
        )
        for (doc_id, size, spans, remaining_bytes), (*_, unreported_bytes) in zip(
            brute_force_repeated_substrings(rows, 400),
            brute_force_repeated_substrings(rows, 200),
        )
    ]


def test_strip_respects_utf8_boundaries_and_drops_only_fully_stripped_documents(spark):
    shared = "0123456789"
    docs = documents(
        spark, [f"aé{shared}🤖b", f"cĩ{shared}🤗d", shared, "", None, "short"]
    )
    stripped_df = strip_duplicate_substrings(docs, 10)
    assert stripped_df.columns == docs.columns
    assert collect_sorted_rows(stripped_df.select("doc_id", "text")) == [
        (0, "ab"),
        (1, "cd"),
        (3, ""),
        (4, None),
        (5, "short"),
    ]


def test_strip_does_not_resegment_each_copy_of_common_passage(
    spark, group_limit, common_passage
):
    rows, fetch_counts = common_passage
    with group_limit(100):
        stripped_rows = collect_sorted_rows(
            strip_duplicate_substrings(documents(spark, rows), 40).select(
                "doc_id", "text"
            )
        )
    assert stripped_rows == [
        (doc_id, remaining_bytes.decode(errors="ignore"))
        for doc_id, *_, remaining_bytes in brute_force_repeated_substrings(rows, 40)
    ]
    assert len(fetch_counts) > 1 and sum(fetch_counts[1:]) < len(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
