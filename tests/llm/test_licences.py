"""Tests for licence scanning. All files and notices are synthetic."""

import math
import random
import re

import pytest

from sidewise.llm import licences, queries
from sidewise.llm.licences import ScanSettings, drop_by_licence, scan_licences
from sidewise.llm.notices import TEMPLATES, LicenceTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    assert_matches_statement,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    get_shuffled_columns,
)

TEMPLATES_BY_NAME = {template.name: template for template in TEMPLATES}


def reference_tokenize(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def get_template_text(name):
    return re.sub(r"[\[\]]", "", TEMPLATES_BY_NAME[name].text)


def brute_force_matches(texts, templates, settings):
    """Match every template at every token offset of every text."""
    tokenized_docs = [reference_tokenize(text) for text in texts]
    matches_by_doc = [[] for _ in texts]
    for template in templates:
        words, phrases = template.parsed()
        idf = [
            math.log(
                (len(tokenized_docs) + 1)
                / (sum(word in tokens for tokens in tokenized_docs) + 0.5)
            )
            for word in words
        ]
        weights = [math.ceil(1_000 * value) for value in idf]
        rarest_positions = sorted(range(len(words)), key=lambda pos: -weights[pos])[
            : math.ceil(len(words) / 2)
        ]
        indexed_positions = {
            *rarest_positions[: settings.indexed_words],
            *(max(phrase, key=weights.__getitem__) for phrase in phrases),
        }

        for tokens, matches in zip(tokenized_docs, matches_by_doc):
            for start in range(-len(words), len(tokens)):

                def span_matches(span, slack):
                    offsets = range(
                        max(start + span[0] - slack, 0), start + span[0] + slack + 1
                    )
                    return any(
                        tokens[offset : offset + len(span)]
                        == words[span[0] : span[-1] + 1]
                        for offset in offsets
                    )

                if span_matches(phrases[0], 0) and all(
                    span_matches(phrase, settings.slack) for phrase in phrases
                ):
                    matched_weight = sum(
                        weights[pos]
                        for pos in indexed_positions
                        if span_matches([pos], settings.slack)
                    )
                    if (
                        score := matched_weight
                        / sum(weights[pos] for pos in indexed_positions)
                    ) >= settings.min_score:
                        matches.append(
                            (
                                start + phrases[0].start,
                                template.name,
                                template.label,
                                score,
                            )
                        )
    return [
        (len(tokens), sorted(matches))
        for tokens, matches in zip(tokenized_docs, matches_by_doc)
    ]


def run_licence_scan(spark, texts, *scan_args):
    rows = (
        scan_licences(documents(spark, texts), *scan_args).orderBy("doc_id").collect()
    )
    return [(row.n_words, [tuple(match) for match in row.matches]) for row in rows]


def apply_random_edits(rng, text):
    words = text.split()
    for _ in range(rng.randrange(6)):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(4)] = generate_text(
            rng, rng.choice([0, 1, 3, 12])
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    "settings",
    [ScanSettings(), ScanSettings(indexed_words=3, slack=0, min_score=0.9)],
    ids=repr,
)
def test_scan_matches_brute_force(spark, settings):
    rng = random.Random(1)
    notices_by_doc = [
        [
            apply_random_edits(rng, get_template_text(name))
            for name in rng.choices(list(TEMPLATES_BY_NAME), k=3)
        ]
        for _ in range(60)
    ]
    texts = [
        f" {generate_text(rng, rng.randrange(9))} ".join(notices)
        for notices in notices_by_doc
    ] + EDGE_CASE_TEXTS
    expected = brute_force_matches(texts, TEMPLATES, settings)
    assert run_licence_scan(spark, texts, TEMPLATES, settings) == expected
    assert sum(len(matches) for _, matches in expected) > 60


def test_tolerates_edits_only_outside_key_phrases(spark):
    mit = get_template_text("mit grant")
    gpl = get_template_text("gpl-3.0 notice")
    expected = {
        "/* "
        + mit.replace(
            "any person", "Ada Example Ltd and\n * any other person"
        ).upper(): {"mit"},
        mit.replace("without restriction", "with some restriction"): set(),
        gpl.replace("This program", "Widget"): {"gpl", "gpl-3.0"},
        gpl.replace("GNU General", "GNU Lesser General"): {"lgpl-3.0"},
        get_template_text("bsd grant").replace(
            "are permitted", "are not permitted"
        ): set(),
        "Photo: CC BY-NC 4.0; all_rights_reserved": {
            "cc-by",
            "cc-by-nc",
            "all-rights-reserved",
        },
        "// SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"},
        "# SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "An SPDX license identifier such as MIT": set(),
        "submit license, license MIT, MİT license, MIT license, apache licenses": set(),
    }
    assert [
        {match[2] for match in matches}
        for _, matches in run_licence_scan(spark, expected)
    ] == list(expected.values())


def test_min_score_is_inclusive_and_matches_may_overlap(spark):
    templates = [
        LicenceTemplate("half", "h", "[left] right the the"),
        LicenceTemplate("echo", "e", "[la la]"),
    ]
    texts = ["the left la la la", "the right"]
    (_, matches), _ = run_licence_scan(
        spark, texts, templates, ScanSettings(min_score=0.5)
    )
    assert matches == [(1, "half", "h", 0.5), (2, "echo", "e", 1), (3, "echo", "e", 1)]


def test_scans_long_text_without_truncation(spark):
    ((num_words, matches),) = run_licence_scan(
        spark, ["MIT License and more. " * 30_000 + "CC-BY"]
    )
    assert (num_words, len(matches), matches[-1][:3]) == (
        120_002,
        30_001,
        (120_000, "cc-by mention", "cc-by"),
    )


def test_returns_one_row_per_input_row_and_handles_empty_input(spark):
    rows = [
        (1, "cc by"),
        (1, "cc by"),
        (1, "mit license"),
        (None, "cc by"),
        (None, None),
    ]
    labels_df = scan_licences(documents(spark, rows)).selectExpr(
        "doc_id", "array_join(matches.label, ',')"
    )
    assert collect_sorted_rows(labels_df) == [
        (1, "cc-by"),
        (1, "cc-by"),
        (1, "mit"),
        (None, ""),
        (None, "cc-by"),
    ]
    assert run_licence_scan(spark, []) == [] and run_licence_scan(
        spark, ["cc by"], []
    ) == [(2, [])]


def test_drops_documents_with_blocked_licences_and_preserves_schema(spark):
    blocked_rows = [
        (1, "CC BY-NC 4.0"),
        (1, "CC BY-NC 4.0"),
        (None, "MIT License. All rights reserved."),
    ]
    allowed_rows = [
        (1, "CC BY 4.0"),
        (2, ""),
        (3, get_template_text("mit grant")),
        (None, None),
    ]
    filtered_df = drop_by_licence(
        documents(spark, blocked_rows + allowed_rows),
        ["cc-by-nc", "all-rights-reserved"],
    )
    assert (
        filtered_df.dtypes == documents(spark, allowed_rows).dtypes
        and collect_sorted_rows(filtered_df.select("doc_id", "text")) == allowed_rows
    )
    assert drop_by_licence(documents(spark, []), ["mit"]).isEmpty()
    with pytest.raises(ValueError, match="cc-nc"):
        drop_by_licence(filtered_df, ["cc-nc"])


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        run_licence_scan(spark, [], [LicenceTemplate("vague", "v", "some words")])


def test_scan_avoids_python_udfs_and_does_not_shuffle_text(spark, monkeypatch):
    stage_dfs = []
    original_materialize = licences.materialize
    original_attach = licences.attach
    monkeypatch.setattr(
        licences,
        "materialize",
        lambda df: stage_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(
        licences,
        "attach",
        lambda *args: stage_dfs.append(args[1]) or original_attach(*args),
    )
    docs_df = spark.range(0, 64, 1, 64).selectExpr(
        "id AS doc_id", "'MIT License ' || id AS text"
    )
    monkeypatch.setattr(
        type(docs_df), "rdd", property(lambda _: pytest.fail("the scan left Spark SQL"))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        stage_dfs.append(scan_licences(docs_df))
        assert not any(
            re.search("Python|Arrow|Pandas|RDD", get_executed_plan(stage_df))
            for stage_df in stage_dfs
        )
        partial_agg_columns, collected_columns = (
            columns
            for stage_df in stage_dfs
            for columns in get_shuffled_columns(stage_df)
        )
    assert partial_agg_columns == [
        "id",
        "version",
        "template",
        "start",
        "bit_or",
        "bit_or",
    ]
    assert collected_columns == [
        "id",
        "version",
        "template",
        "start",
        "here",
        "phrases_here",
    ]


def test_licence_labels_query_finds_all_mentions_and_adds_versions(spark, medium_dir):
    labelled_df = queries.licence_labels(spark, medium_dir)
    assert_matches_statement(
        labelled_df.drop("labels", "score"), "licence_mentions", medium_dir
    )
    distinct_results = set(
        collect_sorted_rows(labelled_df.select("base_labels", "labels", "score"))
    )
    assert distinct_results >= {
        ("", "", 0),
        ("gpl", "gpl,gpl-3.0", 1),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("mit", "mit", 1),
    }
