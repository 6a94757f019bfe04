"""URL filtering with explicit allow/block rules and a logistic regression fallback on character n-grams.

Parsing, feature extraction and scoring are all Spark SQL expressions, so executors run no Python. The model
is trained on the driver, using the features of a bounded sample of labeled URLs.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    format_string,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)

LBFGS_HISTORY_SIZE = 10
GRADIENT_TOLERANCE = 1e-6

# Maps a parameter vector to the objective's value and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class UrlRule(NamedTuple):
    """An allow/block rule that matches a lowercase host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def margin(self, features: Column) -> Column:
        """Return the log-odds of blocking, with the feature vector L2-normalized."""
        weights = from_json(
            lit(json.dumps(self.weights[:-1].tolist())), "array<double>"
        )
        return float(self.weights[-1]) + aggregate(
            features,
            struct(lit(0.0).alias("sum"), lit(0).alias("n")),
            lambda acc, bucket: struct(
                (acc["sum"] + weights[bucket]).alias("sum"), (acc["n"] + 1).alias("n")
            ),
            lambda acc: acc["sum"] / sqrt(greatest(acc["n"], lit(1))),
        )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is missing."""
    host, path = (
        coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def hash_ngrams(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of the character n-grams in the host and path.

    Separators are normalized to a space, so a word produces the same features in a host as in a path.
    """

    def hash_all_ngrams(chars: Column) -> Column:
        def hash_ngrams_at(_: Column, start: Column) -> Column:
            hashes = (xxhash64(F.slice(chars, start + 1, size)) for size in NGRAM_SIZES)
            return array(*(pmod(value, num_buckets).cast("int") for value in hashes))

        return flatten(transform(chars, hash_ngrams_at))

    normalized = (
        regexp_replace(format_string(" %s ", lower(part)), r"[\s./_-]+", " ")
        for part in (host, path)
    )
    return array_distinct(
        flatten(
            transform(array(*(split(part, "") for part in normalized)), hash_all_ngrams)
        )
    )


def train_url_classifier(
    labeled_df: DataFrame,
    num_buckets: int = 1 << 14,
    reg_param: float = 1e-5,
    max_examples: int = 20_000,
    max_passes: int = 10_000,
) -> UrlClassifier:
    """Fit an L2-regularized logistic regression to the ``url`` and ``blocked`` columns.

    After dropping nulls and duplicates, the ``max_examples`` rows with the lowest hash are sampled and their
    features collected to the driver once. Raises ``ArithmeticError`` if training does not converge within
    ``max_passes``. An empty training set yields a classifier that blocks nothing.
    """
    deduped_df = (
        labeled_df.select("url", col("blocked").cast("boolean").cast("double"))
        .dropna()
        .distinct()
    )
    sample_df = deduped_df.orderBy(xxhash64("url", "blocked")).limit(max_examples)
    examples = sample_df.select(
        "blocked", hash_ngrams(*split_url(col("url")), num_buckets).alias("features")
    ).collect()
    return UrlClassifier(
        _minimize_lbfgs(
            _build_loss_function(examples, num_buckets, reg_param),
            np.zeros(num_buckets + 1),
            max_passes,
        )
    )


def classify_urls(
    pages_df: DataFrame, classifier: UrlClassifier, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked, without a shuffle.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (null if none), the ``verdict``,
    and the predicted probability ``block_chance``. If no rule matches, the URL is blocked when that
    probability exceeds 0.5. Ties between rules of equal length go to the first one listed.

    The output has one row per input row, including duplicates and rows with a null ID. A null, empty or
    malformed URL is scored with an empty host and path. Long URLs are not truncated, and scoring time is
    linear in their length. Other columns are ignored.
    """
    host, path = split_url(col("url"))
    parsed_df = pages_df.select("page_id", host.alias("host"), path.alias("path"))
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matched_rule = coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name string, verdict string>"),
    )
    probability = 1 / (
        1
        + exp(-classifier.margin(hash_ngrams(host, path, len(classifier.weights) - 1)))
    )
    verdict = coalesce(
        "rule.verdict", when(col("block_chance") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return parsed_df.withColumns(
        {"rule": matched_rule, "block_chance": probability}
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "block_chance",
    )


def _build_loss_function(
    examples: Sequence[Row], num_buckets: int, reg_param: float
) -> Objective:
    """Build the objective: mean log loss plus an L2 penalty. The intercept is modeled as a constant feature."""
    labels = np.array([example.blocked for example in examples])
    feature_counts = np.array([len(example.features) for example in examples], np.intp)
    row_idx = np.repeat(np.arange(len(examples)), feature_counts + 1)
    col_idx = np.array(
        [bucket for example in examples for bucket in (*example.features, num_buckets)],
        np.intp,
    )
    values = np.where(
        col_idx == num_buckets, 1, np.maximum(feature_counts, 1)[row_idx] ** -0.5
    )
    count = max(len(examples), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = np.bincount(row_idx, weights[col_idx] * values, len(examples))
        loss = (np.logaddexp(0, margins) - labels * margins).sum()
        gradient = np.bincount(
            col_idx,
            ((1 + np.tanh(margins / 2)) / 2 - labels)[row_idx] * values,
            len(weights),
        )
        return (
            loss / count + reg_param * weights @ weights / 2,
            gradient / count + reg_param * weights,
        )

    return objective


def _minimize_lbfgs(objective: Objective, x: np.ndarray, max_passes: int) -> np.ndarray:
    """Minimize with L-BFGS and a backtracking line search, which needs far fewer passes than gradient descent."""
    value, gradient = objective(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step = -gradient
    for _ in range(max_passes):
        if np.linalg.norm(gradient) < GRADIENT_TOLERANCE:
            return x
        new_value, new_gradient = objective(x + step)
        if new_value > value + 1e-4 * gradient @ step:
            step = step / 2
            continue
        history = [*history, (step, new_gradient - gradient)][-LBFGS_HISTORY_SIZE:]
        x = x + step
        value = new_value
        gradient = new_gradient

        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = history[-1]
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    raise ArithmeticError(
        f"The gradient is still {np.linalg.norm(gradient):.1e} after {max_passes} passes"
    )
