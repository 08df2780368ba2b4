"""Allow or block pages by URL, using rules with a fallback to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and of the path.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyward.llm.batches import iter_text_chunks, mix64
from tallyward.llm.columns import with_struct_fields
from tallyward.runtime.workers import broadcast_object

ALLOW, BLOCK = "allow", "block"

_BUCKET_BITS = 18
_NGRAM_LENGTHS = range(3, 6)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_GRADIENT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression parameters: one weight per n-gram hash bucket, plus the intercept."""

    weights: np.ndarray
    intercept: float


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path is
    the remainder up to `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_url_classifier(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    penalty: float = 1e-4,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlClassifier:
    """Train the classifier on a hash-based sample of up to `sample_rows` distinct, non-null (URL, label) pairs.

    Labels are boolean, class weights are balanced, and `penalty` is the L2 regularisation strength. With no
    training examples, the classifier predicts a probability of 0.5 for every URL.
    """
    examples = labelled_df.select(
        col(url_column).alias("url"), col(label_column).cast("boolean").alias("blocked")
    )
    sample = (
        examples.dropna()
        .distinct()
        .orderBy(xxhash64("url", "blocked"))
        .limit(sample_rows)
    )
    hosts, paths, blocked = (
        sample.select(*extract_host_and_path(col("url")), "blocked").toArrow().columns
    )
    labels = blocked.to_numpy().astype(np.int64)
    weights = np.zeros(1 << _BUCKET_BITS)
    if not labels.size:
        return UrlClassifier(weights, 0.0)

    rows, buckets, values = map(
        np.concatenate,
        zip(
            _extract_ngram_features(hosts, field=0),
            _extract_ngram_features(paths, field=1),
        ),
    )
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    coefficients = _fit_logistic_regression(rows, columns, values, labels, penalty)
    weights[active_buckets] = coefficients[:-1]
    return UrlClassifier(weights, float(coefficients[-1]))


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the classifier's `block_probability`, the matching `rule` name, and the `verdict`.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is
    blocked when its probability exceeds `threshold`. Null or malformed URLs are classified with an empty host
    and path. URLs are never truncated, and all rows, including duplicates, are returned without a shuffle.
    Only `url_column` is read, and existing columns with an output name are overwritten. Empty input returns
    an empty result.
    """
    broadcast_model = broadcast_object(pages.sparkSession, classifier)

    def compute_logits(texts: pa.Array, field: int) -> np.ndarray:
        rows, buckets, values = _extract_ngram_features(texts, field)
        return np.bincount(
            rows, broadcast_model.value.weights[buckets] * values, len(texts)
        )

    def predict_block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        fields = enumerate([hosts, paths])
        logits = sum(
            np.concatenate(
                [compute_logits(chunk, field) for chunk in iter_text_chunks(texts)]
            )
            for field, texts in fields
        )
        return pa.array(_sigmoid(logits + broadcast_model.value.intercept))

    host, path = col("host"), col("path")
    probability = arrow_udf(predict_block_probability, "double").asNondeterministic()(
        host, path
    )
    scored_df = pages.withColumns(
        dict(zip(("host", "path"), extract_host_and_path(col(url_column))))
    )
    scored_df = scored_df.withColumn("block_probability", probability)

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    def matches_rule(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_decisions = [
        when(matches_rule(rule), build_decision(rule.name, lit(rule.verdict)))
        for rule in sorted_rules
    ]
    model_decision = build_decision(
        None, when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    )
    return with_struct_fields(scored_df, coalesce(*rule_decisions, model_decision))


def _extract_ngram_features(
    texts: pa.Array | pa.ChunkedArray, field: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's row index, hash bucket and value. The value is 1 / sqrt(n-gram count of its text)."""
    padded_texts = [f"^{text}$" for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(padded_texts)), [len(text) for text in padded_texts]
    )
    hashes = np.full(len(code_points) + 1, field << 32, np.uint64)
    rows = []
    buckets = []
    for length in range(1, _NGRAM_LENGTHS.stop):
        hashes = mix64(hashes[:-1] + code_points[length - 1 :])
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                text_indices[: len(hashes)] == text_indices[length - 1 :]
            )
            rows.append(text_indices[valid_starts])
            buckets.append(
                (hashes[valid_starts] >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            )
    rows = np.concatenate(rows)
    return rows, np.concatenate(buckets), np.bincount(rows)[rows] ** -0.5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression on a sparse matrix, running accelerated gradient descent to convergence.

    Return the coefficients followed by the intercept.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive.")
    width = columns.max(initial=-1) + 2
    all_rows = np.arange(len(labels))
    rows = np.append(rows, all_rows)
    columns = np.append(columns, np.full(len(labels), width - 1))
    flat_indices, inverse = np.unique(rows * width + columns, return_inverse=True)
    (rows, columns), values = np.divmod(flat_indices, width), np.bincount(
        inverse, np.append(values, np.ones(len(labels)))
    )
    sample_weights = 0.5 / np.bincount(labels)[labels]

    lipschitz = sample_weights @ np.bincount(rows, values * values) / 4 + penalty
    momentum = (lipschitz**0.5 - penalty**0.5) / (lipschitz**0.5 + penalty**0.5)
    coefficients = lookahead = np.zeros(width)
    while True:
        errors = sample_weights * (
            _sigmoid(np.bincount(rows, lookahead[columns] * values)) - labels
        )
        gradient = np.bincount(columns, errors[rows] * values) + penalty * lookahead
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            return lookahead
        coefficients, previous_coefficients = (
            lookahead - gradient / lipschitz,
            coefficients,
        )
        lookahead = coefficients + momentum * (coefficients - previous_coefficients)
