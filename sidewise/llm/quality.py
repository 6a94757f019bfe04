"""Filter out documents whose perplexity under a model trained on trusted text is unusually high for their language."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    exp,
    floor,
    greatest,
    lit,
    log,
    struct,
    when,
)

from sidewise.llm.frames import attach, distilled
from sidewise.llm.kernels.texts import WORD_PATTERN
from sidewise.llm.perplexity import compute_perplexities, train_trigram_model
from sidewise.operators.scratch import materialize

# Log-perplexities are rounded up into this many bins per nat. Quantiles are exact on the binned values.
BINS_PER_NAT = 32


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the per-language perplexity threshold.

    The threshold is a Tukey fence: ``fence`` interquartile ranges above the third quartile of the
    held-out log-perplexities of the language's distinct trusted texts, and never below their
    ``trusted_quantile``. Untrusted documents do not affect it, so low-quality data cannot raise it.

    Unlike a percentile cutoff, this does not drop a fixed fraction: a clean language keeps every document.
    One rare word can dominate the score of a short text, so scores are smoothed by adding ``prior_words``
    pseudo-words at the language's median log-perplexity, which raises the threshold for short texts.
    """

    fence: float = 3.0
    trusted_quantile: float = 0.99
    prior_words: int = 10


@distilled
def judge_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Train a trigram model on documents with a trusted ``doc_id``, then score all documents by ``text`` and ``lang``.

    Returns ``doc_id``, ``lang``, ``trusted``, ``perplexity``, the ``threshold`` for the document's
    language and length, and ``kept``.

    Each input row produces one output row, and rows with the same id get the same perplexity. Null texts
    and texts without words are rejected. A row that cannot be scored, because its id is null or its language
    has too little trusted text, gets a null perplexity or threshold and is kept. Null is treated as a separate
    language, and the number of languages is unbounded. The threshold is inclusive. Very long texts are scored
    in full, using memory proportional to their length. Empty input produces no rows. Other columns are ignored.
    """
    doc_id = col("doc_id").cast("long")
    docs = docs.select(
        doc_id, "lang", when(col("text").rlike(WORD_PATTERN), col("text")).alias("text")
    )
    trusted_ids = trusted_ids.select(doc_id).distinct()
    model = train_trigram_model(attach(docs, trusted_ids, ["doc_id"], "left_semi"))

    scored = materialize(
        docs.selectExpr(
            "doc_id",
            "struct(lang) AS key",
            "text IS NULL AS blank",
            "xxhash64(text) AS digest",
        )
        .join(compute_perplexities(docs, model), "doc_id", "left")
        .join(trusted_ids.withColumn("trusted", lit(True)), "doc_id", "left")
        .withColumns(
            {
                "trusted": col("trusted").isNotNull(),
                "step": ceil(BINS_PER_NAT * log("perplexity")),
            }
        )
    )
    adjusted_limit = col("limit") + floor(
        (col("limit") - col("median")) * settings.prior_words / col("tokens")
    )
    return attach(
        scored, _compute_thresholds(scored, settings), ["key"], "left"
    ).select(
        "doc_id",
        "key.lang",
        "trusted",
        "perplexity",
        exp(adjusted_limit / BINS_PER_NAT).alias("threshold"),
        (~col("blank") & coalesce(col("step") <= adjusted_limit, lit(True))).alias(
            "kept"
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the documents that pass ``judge_quality``, with all their columns."""
    outliers = judge_quality(docs, trusted_ids, settings).filter(
        "NOT kept AND perplexity >= threshold"
    )
    rows = docs.filter(col("text").rlike(WORD_PATTERN)).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    return attach(
        rows, outliers.select("doc_id").distinct(), ["doc_id"], "left_anti"
    ).select("row.*")


def _compute_thresholds(scored: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute each language's median bin and highest accepted bin from a histogram of its distinct trusted texts."""
    trusted = scored.filter("trusted AND NOT blank").dropna(subset=["step"])
    histogram = trusted.groupBy("key", "step").agg(
        count_distinct("digest").alias("texts")
    )
    lang_window = Window.partitionBy("key")
    cdf = histogram.withColumn(
        "share",
        F.sum("texts").over(lang_window.orderBy("step"))
        / F.sum("texts").over(lang_window),
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("step")))

    q1, q3 = quantile(0.25), quantile(0.75)
    upper_fence = floor(q3 + settings.fence * (q3 - q1))
    limit = greatest(upper_fence, quantile(settings.trusted_quantile))
    return cdf.groupBy("key").agg(limit.alias("limit"), quantile(0.5).alias("median"))
