import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sidewise.llm import language, queries
from sidewise.llm.frames import MAX_BROADCAST_BYTES_KEY
from sidewise.llm.kernels.ppm import ContextTree, extract_byte_ngrams
from sidewise.llm.kernels.texts import TextBuffer
from sidewise.llm.language import identify_language, train_language_model
from sidewise.llm.recipe import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import collect_sorted_rows, session_settings


def iter_contexts_and_symbols(text, order):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield [padded[pos - depth : pos] for depth in range(order, -1, -1)], padded[pos]


def reference_code_length(training_texts, text, order):
    counts_by_context, bits = defaultdict(Counter), 0
    for contexts, symbol in (
        pair
        for training_text in training_texts
        for pair in iter_contexts_and_symbols(training_text, order)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    for contexts, symbol in iter_contexts_and_symbols(text, order):
        excluded = set()
        for symbol_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count
                for candidate, count in symbol_counts.items()
                if candidate not in excluded
            ) + len(symbol_counts)
            bits -= math.log2((symbol_counts[symbol] or len(symbol_counts)) / total)
            if symbol in symbol_counts:
                break
            excluded |= symbol_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [3, 5])
def test_code_lengths_and_scores_match_reference_ppm_coder(spark, order):
    rng = random.Random(8)
    texts_by_lang = {
        lang: [generate_text(rng, 40, lang) for _ in range(5)] for lang in SYLLABLES
    }
    labelled_rows = [
        (0, text, lang) for lang, texts in texts_by_lang.items() for text in texts
    ]
    model = train_language_model(
        documents(spark, [*labelled_rows, (1, "unlabelled", None), (2, None, "dd")]),
        order,
    )
    texts = [generate_text(rng, 30, lang) for lang in SYLLABLES] + [
        "z",
        "i",
        "Ärzte 🤖 \x00",
    ]
    for row in identify_language(documents(spark, texts), model).collect():
        bits = {
            lang: reference_code_length(training_texts, texts[row.doc_id], order)
            for lang, training_texts in texts_by_lang.items()
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert row[1:] == (
            best_lang,
            pytest.approx(score),
            pytest.approx(bits[best_lang]),
        )


@pytest.mark.parametrize(
    "kept", [None, slice(None, None, 2), slice(0)], ids=["whole", "half", "no gram"]
)
def test_byte_probabilities_sum_to_one_in_any_context(kept):
    ngrams, counts = np.unique(
        extract_byte_ngrams(TextBuffer.of(pa.array(["abracadabra", "cadbury"])), 2),
        return_counts=True,
    )
    tree = ContextTree(
        ngrams.astype(np.uint64), counts, 2, ngrams[kept] if kept else None
    )
    for context in (b"ra", b"za", b"zz", b"\xff\xff"):
        continuations = np.arange(256, dtype=np.uint64) | int.from_bytes(context) << 8
        assert np.exp2(-tree.bits(continuations)).sum() == pytest.approx(1)


def test_pruned_model_handles_edge_case_rows_and_ties(spark):
    text = generate_text(random.Random(9), 2_000)
    model = train_language_model(
        documents(spark, [(1, text, "y"), (2, text, "x")]), max_grams=100
    )
    assert 0 < sum(len(ngrams) for ngrams, _ in model.counts.values()) <= 100
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 -- 🤖"),
            (4, "ka " * 1_000_000),
            (4, "ka"),
            (None, "字"),
        ],
    )
    assert collect_sorted_rows(identify_language(docs_df, model).drop("code_bits")) == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "x", 0.5),
        (4, "x", 0.5),
        (None, "x", 0.5),
    ]


def test_pruned_model_uses_statistics_from_all_training_text(spark):
    training_texts = ["abab" * 50] * 3 + ["abac", "abaz", "xyz"]
    model = train_language_model(
        documents(spark, [(0, text, "aa") for text in training_texts]), max_grams=5
    )
    assert len(model.counts["aa"][0]) == 5
    texts = ["ababab", "q", "qyz"]
    bits = dict(
        identify_language(documents(spark, texts), model)
        .select("doc_id", "code_bits")
        .collect()
    )
    expected_bits = [reference_code_length(training_texts, text, 3) for text in texts]
    assert bits[0] == pytest.approx(expected_bits[0])
    # After an unseen byte, the next two back off to short contexts that occur only in pruned n-grams.
    assert bits[2] - bits[1] == pytest.approx(expected_bits[2] - expected_bits[1])


def test_ngrams_are_not_pruned_by_default(spark):
    # Synthetic text of random printable ASCII characters.
    text = (
        np.random.default_rng(1)
        .integers(33, 127, 2_200_000, np.uint8)
        .tobytes()
        .decode()
    )
    ngrams, counts = train_language_model(documents(spark, [(1, text, "aa")])).counts[
        "aa"
    ]
    assert len(ngrams) > 2_000_000 and counts.sum() == len(text)


@pytest.mark.parametrize(
    "order, max_grams, per_shard", [(3, None, 60), (2, 300, 150), (0, None, 1 << 20)]
)
def test_sharded_model_scores_match_broadcast_model(
    spark, monkeypatch, order, max_grams, per_shard
):
    rng = random.Random(10)
    labelled_df = documents(
        spark, [(0, generate_text(rng, 300, lang), lang) for lang in SYLLABLES]
    )
    model = train_language_model(labelled_df, order, max_grams)
    texts = [
        generate_text(rng, rng.randrange(1, 5), lang) for lang in list(SYLLABLES) * 10
    ] + ["i", "é", *EDGE_CASE_TEXTS]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    )
    expected = collect_sorted_rows(identify_language(docs_df, model))

    monkeypatch.setattr(language, "GRAMS_PER_SHARD", per_shard)
    monkeypatch.delattr(language, "fetch_sorted")
    with session_settings(spark, {MAX_BROADCAST_BYTES_KEY: 0}):
        assert (
            collect_sorted_rows(identify_language(docs_df, model, waves=2)) == expected
        )


def test_supports_600_languages(spark):
    rows = [
        (doc_id, f"word {doc_id} of its own", f"l{doc_id}") for doc_id in range(600)
    ]
    docs_df = documents(spark, rows)
    predictions_df = identify_language(docs_df, train_language_model(docs_df)).select(
        "doc_id", "lang_pred"
    )
    assert collect_sorted_rows(predictions_df) == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_language(documents(spark, ["words"]), model)
    ) == [(0, "und", 0, None)]
    assert identify_language(documents(spark, []), model).collect() == []


def test_document_languages_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
