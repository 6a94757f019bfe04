"""Licence notice detection using a positional inverted index of each template's rarest words.

Template words are weighted by inverse document frequency (IDF) over the corpus, and only the rarest
are indexed. Each document's words are joined against these postings. Hits that imply the same template
start offset form a candidate, which matches if it scores high enough and contains every key phrase verbatim.

All text processing runs in Spark SQL, and only the hits are shuffled.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sidewise.llm.frames import attach
from sidewise.llm.notices import LICENCE_WORD_PATTERN, TEMPLATES, LicenceTemplate
from sidewise.operators.scratch import materialize

# Each posting of a template uses one bit of a signed 64-bit mask.
MAX_POSTINGS = 63
# Weights are stored as integer thousandths of a nat so that scores are reproducible across machines.
WEIGHT_UNITS = 1_000

# IDs may be null or duplicated, so the join key combines the ID with a content hash.
TEXT_KEY = ["id", "version"]
POSTING_SCHEMA = "word string, template int, position int, bit long, phrase_before string, phrase_after string"
TEMPLATE_SCHEMA = "template int, name string, label string, weights array<long>, phrases long, first_phrase int"


@dataclass(frozen=True)
class ScanSettings:
    """Indexing and matching settings for the licence scan.

    The rarer half of a template's words is indexed, up to ``indexed_words``, plus the rarest word of each
    key phrase. A word counts if it is within ``slack`` words of its expected position, which tolerates names
    and small edits. A match requires at least the fraction ``min_score`` of the indexed words' total weight.
    """

    indexed_words: int = 32
    slack: int = 8
    min_score: float = 0.6


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Find every occurrence of a licence template in the full ``text`` of each document.

    Returns ``doc_id``, ``n_words`` and ``matches``, ordered by position. Each match has ``word`` (the
    zero-based offset of the template's first key phrase), the ``template`` name, its ``label`` and a
    ``score`` (the fraction of the weight that matched). ``min_score`` is inclusive, and matches may
    overlap. When template words are equally rare, the earlier one is indexed.

    There is one output row per input row, including duplicates and null IDs, so empty input gives empty
    output. A null or empty text has no words and no matches. Time and memory are linear in the length
    of a text, regardless of how many notices it contains. Other columns are ignored.
    """
    scanned, matches = _find_matches(docs, templates, settings)
    return attach(scanned, matches, TEXT_KEY, "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def drop_by_licence(
    docs: DataFrame,
    excluded_labels: Collection[str],
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Drop documents in which ``scan_licences`` finds any of ``excluded_labels``, preserving all columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Rows with a shared or null
    ID are each evaluated on their own text. An unknown label raises ``ValueError``, since it would drop nothing.
    """
    if unknown_labels := set(excluded_labels) - {
        template.label for template in templates
    }:
        raise ValueError(
            f"No template has the label {', '.join(sorted(unknown_labels))}"
        )
    _, matches = _find_matches(
        docs,
        [template for template in templates if template.label in excluded_labels],
        settings,
    )
    keyed_docs = docs.select(struct("*").alias("row"), *_text_key())
    return attach(keyed_docs, matches.select(TEXT_KEY), TEXT_KEY, "left_anti").select(
        "row.*"
    )


def _text_key() -> list[Column]:
    return [struct("doc_id").alias("id"), xxhash64("text").alias("version")]


def _find_matches(
    docs: DataFrame, templates: Sequence[LicenceTemplate], settings: ScanSettings
) -> tuple[DataFrame, DataFrame]:
    """Return all scanned rows with ``n_words``, and the ``matches`` for each text that has any."""
    spark = docs.sparkSession
    texts = _rebalance_texts(docs.select("doc_id", "text"))
    postings, template_metadata = _index(
        templates, compute_idf_weights(texts, templates), settings
    )
    context_size = max(
        (len(phrase) - 1 for template in templates for phrase in template.parsed()[1]),
        default=0,
    )
    scanned = materialize(
        texts.withColumn("words", tokenize_licence_text(col("text"))).select(
            "doc_id",
            *_text_key(),
            size("words").cast("long").alias("n_words"),
            _extract_indexed_words(
                col("words"),
                sorted({posting["word"] for posting in postings}),
                context_size,
            ).alias("rare"),
        )
    )
    candidates = _intersect_postings(
        _join_postings(scanned, _create_lookup_table(spark, postings, POSTING_SCHEMA)),
        settings.slack,
    )
    return scanned, _verify_candidates(
        candidates,
        _create_lookup_table(spark, template_metadata, TEMPLATE_SCHEMA),
        settings.min_score,
    )


def _rebalance_texts(texts: DataFrame) -> DataFrame:
    """Repartition if non-empty partitions would leave most cores idle. The check does not read the text column."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = texts.select(spark_partition_id()).distinct().count()
    return (
        texts.repartition(parallelism)
        if 2 * non_empty_partitions < parallelism
        else texts
    )


def tokenize_licence_text(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z. Pure ASCII text uses the equivalent but much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(
        coalesce(lowercased, lit("")), lit(LICENCE_WORD_PATTERN), 0
    )


def compute_idf_weights(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> dict[str, int]:
    """Compute the inverse document frequency of each template word over all documents. Weights are always positive."""
    vocabulary = sorted(
        {word for template in templates for word in template.parsed()[0]}
    )
    matched_words = array_intersect(
        tokenize_licence_text(col("text")), _json_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    doc_frequencies = dict(
        docs.select(explode(array_append(matched_words, "")))
        .groupBy("col")
        .count()
        .collect()
    )
    return {
        word: math.ceil(
            WEIGHT_UNITS
            * math.log(
                (doc_frequencies.get("", 0) + 1) / (doc_frequencies.get(word, 0) + 0.5)
            )
        )
        for word in vocabulary
    }


def _index(
    templates: Sequence[LicenceTemplate],
    weights: Mapping[str, int],
    settings: ScanSettings,
) -> tuple[list[dict], list[dict]]:
    """Build the postings and per-template metadata. A template's key phrases take its lowest bits, in order."""
    postings, template_metadata = [], []
    for template_id, template in enumerate(templates):
        words, phrases = template.parsed()
        positions_by_rarity = sorted(
            range(len(words)), key=lambda position: -weights[words[position]]
        )
        indexed_positions = {
            next(
                position for position in positions_by_rarity if position in phrase
            ): phrase
            for phrase in phrases
        }
        for position in positions_by_rarity[
            : min(settings.indexed_words, (len(words) + 1) // 2)
        ]:
            indexed_positions.setdefault(position, None)
        if len(indexed_positions) > MAX_POSTINGS:
            raise ValueError(
                f"The template {template.name} has over {MAX_POSTINGS} key phrases and indexed words"
            )

        for bit, (position, phrase) in enumerate(indexed_positions.items()):
            posting = {
                "word": words[position],
                "template": template_id,
                "position": position,
                "bit": 1 << bit,
            }
            if phrase:
                posting["phrase_before"] = "".join(
                    f" {word}" for word in words[phrase.start : position]
                )
                posting["phrase_after"] = "".join(
                    f"{word} " for word in words[position + 1 : phrase.stop]
                )
            postings.append(posting)
        template_metadata.append(
            {
                "template": template_id,
                "name": template.name,
                "label": template.label,
                "weights": [weights[words[position]] for position in indexed_positions],
                "phrases": (1 << len(phrases)) - 1,
                "first_phrase": phrases[0].start,
            }
        )
    return postings, template_metadata


def _extract_indexed_words(
    words: Column, indexed_words: Sequence[str], context_size: int
) -> Column:
    """Extract each indexed word in a text, with its position and ``context_size`` words on either side."""

    def build_occurrence(position: Column) -> Column:
        left_context = F.slice(
            words,
            greatest(position - context_size, lit(0)) + 1,
            least(position, lit(context_size)),
        )
        return struct(
            position.alias("at"),
            words[position].alias("word"),
            concat(lit(" "), array_join(left_context, " ")).alias("before"),
            concat(
                array_join(F.slice(words, position + 2, context_size), " "), lit(" ")
            ).alias("after"),
        )

    return transform(
        array_compact(
            transform(
                words, lambda word, position: when(word.isin(indexed_words), position)
            )
        ),
        build_occurrence,
    )


def _join_postings(scanned: DataFrame, postings: DataFrame) -> DataFrame:
    """Join indexed words to their postings, returning one hit per pair with the implied template ``start`` offset."""
    matches_phrase = col("before").endswith(col("phrase_before")) & col(
        "after"
    ).startswith(col("phrase_after"))
    return (
        scanned.select(*TEXT_KEY, inline("rare"))
        .join(postings, "word")
        .select(
            *TEXT_KEY,
            "template",
            (col("at") - col("position")).cast("long").alias("start"),
            "bit",
            when(matches_phrase, col("bit")).otherwise(0).alias("phrase_bit"),
        )
    )


def _intersect_postings(hits: DataFrame, slack: int) -> DataFrame:
    """For each start offset, compute bitmasks of the postings and key phrases matched within ``slack`` words.

    Hits are aggregated before repartitioning by text, so heavily duplicated rows do not cause skew.
    """
    bitmask_aggs = bit_or("bit").alias("here"), bit_or("phrase_bit").alias(
        "phrases_here"
    )
    hits_by_start = (
        hits.groupBy(*TEXT_KEY, "template", "start")
        .agg(*bitmask_aggs)
        .repartition(*TEXT_KEY)
    )
    slack_window = (
        Window.partitionBy(*TEXT_KEY, "template")
        .orderBy("start")
        .rangeBetween(-slack, slack)
    )
    return hits_by_start.withColumns(
        {
            "found": bit_or("here").over(slack_window),
            "phrases_found": bit_or("phrases_here").over(slack_window),
        }
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_score: float
) -> DataFrame:
    """Score and filter candidates, then collect the matches for each text.

    To avoid duplicates, a match is reported only at the exact start offset implied by its first key phrase.
    """
    matched_weight_sql = "aggregate(transform(weights, (weight, bit) -> weight * bit_get(found, bit)), 0L, (sum, one) -> sum + one)"
    score = expr(
        f"{matched_weight_sql} / aggregate(weights, 0L, (sum, one) -> sum + one)"
    )
    match = expr("struct(start + first_phrase AS word, name AS template, label, score)")
    return (
        candidates.join(templates, "template")
        .withColumn("score", score)
        .filter(
            expr("bit_get(phrases_here, 0) = 1 AND phrases_found = phrases")
            & (col("score") >= min_score)
        )
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_list(match)).alias("matches"))
    )


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _create_lookup_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a broadcast lookup table. Its size depends on the templates, not on the corpus."""
    return broadcast(
        spark.range(0, 1, 1, 1).select(
            inline(_json_literal(rows, f"array<struct<{schema}>>"))
        )
    )
