import math
import random
from collections import Counter, defaultdict
from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import avg, col, pmod, xxhash64

from sidewise.llm import counting, perplexity, queries
from sidewise.llm.perplexity import (
    SPELLINGS_PER_SHAPE,
    compute_perplexities,
    train_trigram_model,
)
from sidewise.llm.quality import (
    BINS_PER_NAT,
    QualitySettings,
    drop_low_quality,
    judge_quality,
)
from sidewise.llm.recipe import read_table
from tests.llm.corpus import documents, generate_text
from tests.support import make_df, collect_sorted_rows


class ReferenceKneserNey:
    """Dictionary-based reference Kneser-Ney trigram model for texts of lowercase words."""

    def __init__(self, texts):
        counts = Counter(word for text in texts for word in text.split())
        self.words = {word for word, count in counts.items() if count > 1}
        trigrams = Counter(gram for text in texts for gram in self.trigrams(text))
        bigrams = Counter(gram[1:] for gram in trigrams)
        self.orders = [
            self.order(grams)
            for grams in (Counter(gram[1:] for gram in bigrams), bigrams, trigrams)
        ]

    def trigrams(self, text):
        tokens = [
            "<s>",
            "<s>",
            *(word if word in self.words else "<rare>" for word in text.split()),
            "</s>",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    @staticmethod
    def order(grams):
        n = Counter(grams.values())
        counts_by_context = defaultdict(dict)
        discounts = [0, 0.5, 1, 1.5]
        for gram, count in grams.items():
            counts_by_context[gram[:-1]][gram[-1]] = count
        if n[1] and n[2] and n[3]:
            estimated = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts = (
                [0, *estimated]
                if all(0 < d < k for k, d in enumerate(estimated, 1))
                else discounts
            )
        return counts_by_context, discounts

    def chance(self, gram):
        prob = 1 / len([*self.words, "<rare>", "</s>", "<unknown>"])
        for size, (counts_by_context, discounts) in enumerate(self.orders, 1):
            if counts := counts_by_context.get(gram[-size:-1]):
                gram_count = counts.get(gram[-1], 0)
                backoff_mass = sum(
                    discounts[min(count, 3)] for count in counts.values()
                )
                prob = (
                    gram_count - discounts[min(gram_count, 3)] + backoff_mass * prob
                ) / sum(counts.values())
        return prob

    def perplexity(self, text):
        grams = self.trigrams(text)
        probs = [
            self.chance(gram) / (SPELLINGS_PER_SHAPE if gram[-1] == "<rare>" else 1)
            for gram in grams
        ]
        return math.exp(-sum(map(math.log, probs)) / len(probs))


def test_sharded_perplexities_match_reference_trained_on_other_fold(spark):
    rng = random.Random(6)
    rows = [
        (n - 50, generate_text(rng, rng.randrange(150), lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 80)
    ]
    docs = documents(
        spark,
        rows + [(2**62 + i, generate_text(rng, 80, "cc"), None) for i in range(20)],
    )
    rows_with_fold = docs.select(
        "doc_id", "text", "lang", pmod(xxhash64("text"), 2).alias("half")
    ).collect()
    trusted_rows = [row for row in rows_with_fold if row.doc_id % 5]
    models = {
        (lang, fold): ReferenceKneserNey(
            [row.text for row in trusted_rows if (row.lang, row.half) == (lang, fold)]
        )
        for lang in ("aa", "bb", None)
        for fold in (0, 1)
    }
    model = models["aa", 0]
    vocabulary = [*model.words, "<rare>", "</s>", "<unknown>"]
    assert sum(
        model.chance(("ka", "lo", word)) for word in vocabulary
    ) == pytest.approx(1)
    expected = {
        row.doc_id: models[row.lang, 1 - row.half].perplexity(row.text)
        for row in rows_with_fold
    }
    scored = compute_perplexities(
        docs, train_trigram_model(docs.filter("doc_id % 5 != 0"))
    ).collect()
    assert {row.doc_id: row.perplexity for row in scored} == pytest.approx(
        expected, rel=0.003
    )
    assert {row.doc_id: row.tokens for row in scored} == {
        row.doc_id: len(row.text.split()) + 1 for row in rows_with_fold
    }


def assert_perplexities_match_reference(docs, trusted_df, **options):
    fold_col = pmod(xxhash64("text"), 2).alias("half")
    training_rows = trusted_df.select("text", fold_col).collect()
    models = [
        ReferenceKneserNey([row.text for row in training_rows if row.half == fold])
        for fold in (0, 1)
    ]
    rows = docs.select("doc_id", "text", fold_col).collect()
    expected = {row.doc_id: models[1 - row.half].perplexity(row.text) for row in rows}
    scored = compute_perplexities(
        docs, train_trigram_model(trusted_df, **options)
    ).collect()
    assert {row.doc_id: row.perplexity for row in scored} == pytest.approx(
        expected, rel=0.003
    )
    return models


def test_large_vocabulary_includes_every_word_seen_twice(spark):
    words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 70_000)
    ]
    # Trailing spaces change the text hash, so the same words appear in both folds.
    trusted_df = documents(
        spark, [(i, " ".join(words) + " " * i, "aa") for i in range(10)]
    )
    texts = [
        words[:40],
        words[30_000:30_040],
        words[-40:],
        words[:-40:-1],
        ["never", "taught", *words[-5:]],
    ]
    docs = documents(spark, [(i, " ".join(text), "aa") for i, text in enumerate(texts)])
    assert [
        len(model.words)
        for model in assert_perplexities_match_reference(docs, trusted_df)
    ] == [70_000, 70_000]


def test_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, group_limit
):
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randrange(150)) for _ in range(100)] + [
        "",
        "ka",
        "never taught",
    ]
    docs = documents(
        spark, [(i, text, "aa") for i, text in enumerate(texts + texts[:3])]
    )
    with group_limit(100):
        assert_perplexities_match_reference(
            docs, docs.filter("doc_id < 80"), max_broadcast_words=20
        )


def test_scores_are_independent_of_wave_count_shard_size_and_fan_out(
    spark, monkeypatch
):
    rng = random.Random(12)
    docs = documents(
        spark,
        [(i - 30, generate_text(rng, rng.randrange(150)), "aa") for i in range(100)],
    )
    expected = collect_sorted_rows(
        compute_perplexities(docs, train_trigram_model(docs), waves=1)
    )
    monkeypatch.setattr(counting, "FAN_OUT", 4)
    monkeypatch.setattr(perplexity, "WORDS_PER_SHARD", 700)
    assert (
        collect_sorted_rows(
            compute_perplexities(docs, train_trigram_model(docs), waves=2)
        )
        == expected
    )


def test_trains_separate_models_for_1100_languages(spark):
    rows = [
        (20 * lang + n, f"word{lang} " * 5 + " " * n, f"l{lang}")
        for lang in range(1_100)
        for n in range(20)
    ]
    docs = documents(
        spark,
        [
            (0, "word1099 " * 5, "l1099"),
            (1, "word1099 " * 5, "l999"),
            (2, "word999 " * 5, "l999"),
        ],
    )
    matched_1099, mismatched, matched_999 = collect_sorted_rows(
        compute_perplexities(docs, train_trigram_model(documents(spark, rows)), waves=1)
    )
    assert max(matched_1099[1], matched_999[1]) < 3 < 1_000 < mismatched[1]


def test_keeps_document_at_threshold(spark):
    rng = random.Random(13)
    docs = documents(spark, [(i, generate_text(rng, 100), "aa") for i in range(100)])
    scored = judge_quality(
        docs, docs, QualitySettings(fence=0, trusted_quantile=0.75, prior_words=0)
    ).collect()
    bins = [math.ceil(BINS_PER_NAT * math.log(row.perplexity)) for row in scored]
    threshold_bin = sorted(bins)[74]
    assert [row.threshold for row in scored] == pytest.approx(
        [math.exp(threshold_bin / BINS_PER_NAT)] * 100
    )
    assert [row.kept for row in scored] == [
        bin_index <= threshold_bin for bin_index in bins
    ] and threshold_bin + 1 in bins


def test_drops_low_quality_per_language_and_handles_edge_cases(spark):
    rng = random.Random(7)
    clean_rows = [
        (i, generate_text(rng, 200, lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 100)
    ]
    rows_to_keep = [
        (300, generate_text(rng, 300_000), "aa"),
        (301, "no model", "zz"),
        (302, "none", None),
    ]
    rows_to_keep += [(None, "no id", "aa"), clean_rows[0]]
    # Synthetic low-quality rows: spam, wrong language, null and blank text.
    rows_to_drop = [
        (400, "BUY!! NOW$$ " * 50, "aa"),
        (401, generate_text(rng, 200, "bb"), "aa"),
        (402, None, "aa"),
        (403, " ", "zz"),
    ]
    docs = documents(spark, clean_rows + rows_to_keep + rows_to_drop)
    trusted_df = make_df(spark, "doc_id long", [(n,) for n in [*range(120), 0, None]])
    filtered_df = drop_low_quality(docs, trusted_df)
    assert filtered_df.columns == docs.columns
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_rows(filtered_df.select("doc_id"))
    ) == Counter(row[0] for row in clean_rows + rows_to_keep)


def test_keeps_short_text_with_rare_words_but_rejects_short_spam(spark):
    rng = random.Random(8)
    clean_rows = [
        (i, generate_text(rng, rng.randrange(20, 300)), "aa") for i in range(200)
    ]
    # Synthetic short texts: one with two long in-language words, one with spam.
    docs = documents(
        spark, clean_rows + [(300, "kalomi nupera", "aa"), (301, "BUY!! NOW$$", "aa")]
    )
    scored_by_id = {
        row.doc_id: row
        for row in judge_quality(docs, docs.filter("doc_id < 200")).collect()
    }
    assert (
        scored_by_id[0].threshold
        < scored_by_id[300].perplexity
        <= scored_by_id[300].threshold
    )
    assert [doc_id for doc_id, row in scored_by_id.items() if not row.kept] == [301]


def test_rejects_heavily_duplicated_spam_without_changing_thresholds(spark):
    rng = random.Random(9)
    clean_rows = [(i, generate_text(rng, 200), "aa") for i in range(200)]
    # Synthetic spam making up a third of the rows.
    spam_rows = [(i, "BUY!! NOW$$ " * 50, "aa") for i in range(200, 300)]
    trusted_df = make_df(spark, "doc_id long", [(n,) for n in range(120)])
    scored_df = judge_quality(documents(spark, clean_rows + spam_rows), trusted_df)
    assert {row.doc_id for row in scored_df.filter("NOT kept").collect()} == set(
        range(200, 300)
    )
    assert collect_sorted_rows(scored_df.filter("doc_id < 200")) == collect_sorted_rows(
        judge_quality(documents(spark, clean_rows), trusted_df)
    )


def test_threshold_counts_duplicate_trusted_texts_once(spark):
    rng = random.Random(10)
    clean_rows = [(i, generate_text(rng, 200), "aa") for i in range(200)]
    # Synthetic spam mislabelled as trusted.
    docs = documents(
        spark, clean_rows + [(i, "BUY!! NOW$$ " * 50, "aa") for i in range(200, 300)]
    )
    assert {
        row.doc_id for row in judge_quality(docs, docs).filter("NOT kept").collect()
    } == set(range(200, 300))


@pytest.mark.parametrize(
    "texts", [[], ["some words"]], ids=["no documents", "no trusted documents"]
)
def test_skips_scoring_without_trusted_documents(spark, texts):
    scored_df = judge_quality(
        documents(spark, texts), make_df(spark, "doc_id long", [])
    )
    assert collect_sorted_rows(scored_df.select("perplexity", "kept")) == [
        (None, True)
    ] * len(texts)


def test_perplexity_filter_query_agrees_with_labels(spark, medium_dir):
    labelled_df = queries.perplexity_filter(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.3
