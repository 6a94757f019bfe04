"""Tests for URL classification. All URLs are synthetic."""

import random
import re
from functools import reduce

import numpy as np
import pytest
import xxhash

from sidewise.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_classifier
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import get_executed_plan, make_df, collect_sorted_rows

BUCKETS, PENALTY = 1_024, 1e-4
RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_rows(count, seed):
    rng, rows = random.Random(seed), []
    for i in range(count):
        parts = [generate_text(rng, 1) for _ in range(3)]
        if i % 2:
            parts[rng.randrange(3)] = rng.choice(["casino", "jackpot"])
        rows.append(
            (f"https://{parts[0]}-{parts[1]}.example/{parts[2]}?n={i}", bool(i % 2))
        )
    return rows


def reference_features(url):
    """Return the hash buckets of all character n-grams in the host and path. The seed, 42, matches Spark's xxhash64."""
    parts = (
        re.sub(r"[\s./_-]+", " ", f" {part.lower()} ")
        for part in re.search("://([^/?#]*)([^?#]*)", url).groups()
    )
    grams = {
        part[i : i + size]
        for part in parts
        for i in range(len(part))
        for size in (3, 4, 5)
    }
    hashes = (
        reduce(lambda seed, char: xxhash.xxh64_intdigest(char.encode(), seed), gram, 42)
        for gram in grams
    )
    return sorted({value % BUCKETS for value in hashes})


def pages(spark, urls):
    rows = [
        url if isinstance(url, tuple) else (page_id, url)
        for page_id, url in enumerate(urls)
    ]
    return with_clashing_columns(make_df(spark, "page_id long, url string", rows))


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(
        spark, "url string, blocked boolean", generate_labelled_rows(400, seed=1)
    )


@pytest.fixture(scope="module")
def classifier(spark, examples):
    incomplete_df = make_df(
        spark, examples.schema, [(None, True), ("https://unlabelled.example", None)]
    )
    return train_url_classifier(
        examples.union(examples).union(incomplete_df), BUCKETS, PENALTY
    )


def test_classifies_held_out_urls_accurately(spark, classifier):
    urls, labels = zip(*generate_labelled_rows(200, seed=2))
    predictions = collect_sorted_rows(
        classify_urls(pages(spark, urls), classifier).select("page_id", "verdict")
    )
    assert (
        np.mean(
            [(verdict == BLOCK) == labels[page_id] for page_id, verdict in predictions]
        )
        > 0.97
    )


def test_weights_minimise_loss_and_scores_match_reference(examples, classifier):
    rows = examples.collect()
    design_matrix = np.zeros((len(rows), BUCKETS + 1))
    for feature_vector, row in zip(design_matrix, rows):
        features = reference_features(row.url)
        feature_vector[features], feature_vector[-1] = len(features) ** -0.5, 1
    probs = 1 / (1 + np.exp(-design_matrix @ classifier.weights))
    gradient = (
        design_matrix.T @ (probs - [row.blocked for row in rows]) / len(rows)
        + PENALTY * classifier.weights
    )
    assert np.linalg.norm(gradient) < 1e-6
    scored_df = classify_urls(
        pages(examples.sparkSession, [row.url for row in rows]), classifier
    ).orderBy("page_id")
    np.testing.assert_allclose([row.block_chance for row in scored_df.collect()], probs)


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark, classifier):
    expected = {
        "https://casino.COM/jackpot": ("casino.com", "/jackpot", "com/"),
        "x://a.example.com/en/Page?q=/fr/#top": (
            "a.example.com",
            "/en/Page",
            "example.com/en/",
        ),
        "http://m.WWW.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://example.com?next=http://other.com/": ("example.com", "", None),
        "http://Éx.com:80/a\nb#c": ("Éx.com:80", "/a\nb", None),
        "http://telecom/" + "long/" * 20_000: ("telecom", "/" + "long/" * 20_000, None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    classified = (
        classify_urls(pages(spark, expected), classifier, RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.path, row.rule) for row in classified] == list(
        expected.values()
    )
    assert [row.verdict for row in classified[:4]] == [ALLOW, BLOCK, ALLOW, ALLOW]
    assert all(
        row.verdict == (BLOCK if row.block_chance > 0.5 else ALLOW)
        for row in classified[4:]
    )


def test_breaks_rule_length_ties_by_list_order(spark, classifier):
    rules = [UrlRule(BLOCK, "a.com", "/"), UrlRule(ALLOW, "com", "/en")]
    for ordered_rules in (rules, rules[::-1]):
        assert (
            classify_urls(pages(spark, ["http://a.com/en"]), classifier, ordered_rules)
            .first()
            .verdict
            == ordered_rules[0].verdict
        )


def test_raises_when_training_does_not_converge(examples):
    with pytest.raises(ArithmeticError, match="after 3 passes"):
        train_url_classifier(examples, BUCKETS, max_passes=3)


def test_classification_plan_has_no_python_udf_or_shuffle(spark, classifier):
    pages_df = spark.range(3).selectExpr(
        "id AS page_id", "'https://a.example/' || id AS url"
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange",
        get_executed_plan(classify_urls(pages_df, classifier)),
    )


def test_untrained_classifier_allows_all_urls_and_preserves_rows(spark, examples):
    untrained = train_url_classifier(examples.limit(0), BUCKETS)
    classified_df = classify_urls(
        pages(spark, [(1, "http://a/"), (1, "http://a/"), (None, None)]), untrained
    )
    assert collect_sorted_rows(classified_df.select("page_id", "verdict")) == [
        (1, ALLOW),
        (1, ALLOW),
        (None, ALLOW),
    ]
    assert classify_urls(pages(spark, []), untrained).collect() == []
