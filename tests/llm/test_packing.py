import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sidewise.llm import recipe
from sidewise.llm.kernels import encoding
from sidewise.llm.packing import assemble_sequences, pack_documents
from sidewise.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    "ΑΣ",
    "İ",
    "'s",
    "`",
    "a`b",
    "12",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["so", ".", ",", "é", "  "]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12).map(
        "".join
    ),
    max_size=5,
)


@pytest.fixture(scope="module", params=[recipe.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return encoding.Encoder(
        Path(path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_encoder_ids_match_reference_tokenizer(encoders, texts):
    assert encoders[0].by_word
    assert_same_ids(encoders, texts)


def test_ids_are_unchanged_when_cache_is_full(encoders, monkeypatch):
    assert_same_ids(encoders, ["known words"])
    monkeypatch.setattr(encoding, "MAX_MEMO_BYTES", 0)
    for _ in range(2):
        assert_same_ids(encoders, ["fresh and known", "words afresh"])


def test_packing_fills_sequences_and_round_trips_documents(spark):
    rng = random.Random(10)
    path = resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, length) for length in (*range(60), 50_000)
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    chunks_df = pack_documents(documents(spark, rows), path, end_id=1, window=64)
    sequences = (
        assemble_sequences(chunks_df, pad_id=0, window=64)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.length for row in sequences[:-1]} == {64}

    unpacked = []
    for row in sequences:
        ids, lengths = np.frombuffer(row.ids, "<u4").tolist(), [
            chunk.length for chunk in row.boundaries
        ]
        assert [chunk.offset for chunk in row.boundaries] == [
            sum(lengths[:i]) for i in range(len(lengths))
        ]
        for chunk in row.boundaries:
            if not chunk.start:
                unpacked.append([chunk.doc_id])
            assert (unpacked[-1][0], len(unpacked[-1]) - 1) == (
                chunk.doc_id,
                chunk.start,
            )
            unpacked[-1] += ids[chunk.offset : chunk.offset + chunk.length]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, unpacked)) == Counter(expected)


@pytest.mark.parametrize("tokens, padded", [(0, None), (3, 16), (4, 4), (16, 16)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, tokens, padded):
    chunks_df = pack_documents(
        documents(spark, [""] * tokens),
        resolve_tokenizer_path(recipe.PACKING_TOKENIZER),
        1,
        16,
    )
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(chunks_df, 7, 16).collect()
    ]
    assert sequences == ([[1] * tokens + [7] * (padded - tokens)] if tokens else [])


def test_boundary_records_include_checksum_of_ids(spark):
    chunks_df = recipe.pack_with_defaults(documents(spark, ["a " * 3_000]))
    records = recipe.to_boundary_records(chunks_df, "ids").orderBy("start").collect()
    assert [(row.start, row.length, row.doc_tokens) for row in records] == [
        (0, 2048, 3_001),
        (2048, 953, 3_001),
    ]
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in records)


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, string(X'61FF62')), (2, 'a\ufffdb') AS docs (doc_id, text)"
    )
    invalid_row, replacement_row = recipe.pack_with_defaults(docs).collect()
    assert invalid_row.ids == replacement_row.ids
