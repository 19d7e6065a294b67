"""A document quality classifier with site-level priors.

A logistic regression scores each text. The scores are pooled by path and by host in a hierarchical empirical
Bayes model (Jewell, 1975): the variance between paths and between hosts is estimated from the corpus, and a
site with few documents is shrunk towards its host and the global mean. The site's leave-one-out estimate
then serves as the prior for each document's own score.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
)

from tapewatch.functions.columns import ColumnOrName, as_column, fill_null
from tapewatch.functions.numeric import clamp
from tapewatch.llm.sampling import bounded_sample
from tapewatch.workspace import prepare_lookup_side, materialize_to_parquet

# ASCII character classes. Two additional classes cover the remaining ASCII characters and all non-ASCII bytes.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
]
_BYTE_CLASS_COUNT = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = bytes(
    next(
        (index for index, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
        len(_BYTE_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_FEATURE_COUNT = _BYTE_CLASS_COUNT**2 + 4
# Bound the prior away from 0 and 1 so a document's own score can outweigh it, even on a uniform site.
_MIN_PRIOR = 0.01


class TextClassifier(NamedTuple):
    """A logistic regression on byte and word statistics. ``prior_log_odds`` is the class prior of its training labels."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    def log_odds(self, text: ColumnOrName) -> Column:
        """Return the log odds that a text is high quality."""

        @arrow_udf("double")
        def predict_log_odds(texts: pa.Array) -> pa.Array:
            return pa.array(
                (_extract_features(texts) * self.weights).sum(axis=1) + self.intercept
            )

        return predict_log_odds(fill_null(text, "").cast("binary"))


class VarianceComponents(NamedTuple):
    """The mean score and the score variance within a path, between a host's paths and between hosts."""

    mean: float
    within: float
    paths: float
    hosts: float


def parse_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's lowercased host without ``www.`` and its top-level directory. Both are null if it is malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000, ridge: float = 1
) -> TextClassifier:
    """Fit a classifier on at most ``max_labelled`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Null labels and labels with no matching document are ignored. With no examples, every text gets probability 0.5.
    """

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)), pa.list_(pa.float64()))

    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    valid_labels = broadcast(
        bounded_sample(valid_labels, max_labelled, "doc_id", "quality")
    )
    labelled = docs.select(
        "doc_id", fill_null("text", "").cast("binary").alias("bytes")
    ).join(valid_labels, "doc_id")
    # Duplicate IDs can fan out in the join, so apply the sample limit again.
    examples = materialize_to_parquet(
        labelled.select(
            "doc_id", "quality", compute_features("bytes").alias("features")
        ),
        "examples",
    )
    sample = bounded_sample(examples, max_labelled, *examples.columns).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FEATURE_COUNT)
    )
    return _fit_logistic_regression(feature_matrix, sample["quality"].to_numpy(), ridge)


def score_documents(
    docs: DataFrame, classifier: TextClassifier, host: ColumnOrName, path: ColumnOrName
) -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and ``path`` with its quality probabilities and a ``kept`` flag.

    ``text_quality`` uses only the text. ``host_quality`` and ``path_quality`` are the site's leave-one-out
    posterior means, and ``quality`` combines ``path_quality`` with the text score. ``kept`` is ``quality >= 0.5``.
    A null host or path becomes an empty string. Null or blank text has quality 0. Duplicate rows are all
    counted and returned. Other columns are ignored, and no text is shuffled.
    """
    has_words = fill_null("text", "").rlike(r"\S")
    scored = docs.select(
        "doc_id",
        fill_null(as_column(host).cast("string"), "").alias("host"),
        fill_null(as_column(path).cast("string"), "").alias("path"),
        when(has_words, classifier.log_odds("text"))
        .otherwise(float("-inf"))
        .alias("log_odds"),
    )
    scored = materialize_to_parquet(scored, "ratings").withColumn(
        "text_quality", _sigmoid(col("log_odds"))
    )
    score = col("text_quality")
    n = col("n")
    total = col("total")
    aggregations = [
        count("*").cast("double").alias("n"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    ]
    path_stats = materialize_to_parquet(
        scored.groupBy("host", "path").agg(*aggregations), "paths"
    )
    components = _estimate_variance_components(path_stats)

    def compute_path_contribution(n: Column, total: Column) -> tuple[Column, Column]:
        """Return a path mean's precision as an estimate of its host, and its weighted residual from the global mean."""
        variance = n * components.paths + components.within
        return n / variance, (total - n * components.mean) / variance

    (weight, residual), (loo_weight, loo_residual) = compute_path_contribution(
        n, total
    ), compute_path_contribution(n - 1, total - score)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(weight).alias("host_weight"), F.sum(residual).alias("host_pull")
    )
    host_weight = col("host_weight") - weight + loo_weight
    host_residual = col("host_pull") - residual + loo_residual
    host_quality = components.mean + components.hosts * host_residual / (
        1 + components.hosts * host_weight
    )
    path_quality = host_quality + components.paths * (
        loo_residual - loo_weight * (host_quality - components.mean)
    )
    prior = clamp(col("path_quality"), _MIN_PRIOR, 1 - _MIN_PRIOR)
    quality = _sigmoid(
        col("log_odds") - classifier.prior_log_odds + log(prior / (1 - prior))
    )
    return (
        scored.join(
            prepare_lookup_side(
                path_stats.join(prepare_lookup_side(host_stats), "host")
            ),
            ["host", "path"],
        )
        .withColumns({"host_quality": host_quality, "path_quality": path_quality})
        .select(
            "doc_id",
            "host",
            "path",
            "text_quality",
            "host_quality",
            "path_quality",
            quality.alias("quality"),
        )
        .withColumn("kept", col("quality") >= 0.5)
    )


def _estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Compute method-of-moments estimates for an unbalanced nested ANOVA."""
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        *[F.sum(name).alias(name) for name in ("n", "total", "squares")],
        expr("sum(total * total / n) AS by_path"),
        expr("sum(n * n) AS n_squared"),
    )
    sums = host_stats.agg(
        count("*").alias("hosts"),
        *[F.sum(name).alias(name) for name in host_stats.columns[1:]],
        expr("sum(total * total / n) AS by_host"),
        expr("sum(n_squared / n) AS path_sizes"),
        expr("sum(n * n) AS host_n_squared"),
    ).first()
    if not sums.hosts:
        return VarianceComponents(0.5, 1.0, 0.0, 0.0)

    def estimate_variance(excess_squares: float, weight: float) -> float:
        return max(excess_squares, 0.0) / weight if weight > 0.5 else 0.0

    mean = sums.total / sums.n
    within = max(
        (sums.squares - sums.by_path + mean * (1 - mean)) / (sums.n - sums.paths + 1),
        1e-6,
    )
    between_paths = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within,
        sums.n - sums.path_sizes,
    )
    explained = (sums.hosts - 1) * within + (
        sums.path_sizes - sums.n_squared / sums.n
    ) * between_paths
    between_hosts = estimate_variance(
        sums.by_host - sums.total * mean - explained,
        sums.n - sums.host_n_squared / sums.n,
    )
    return VarianceComponents(mean, within, between_paths, between_hosts)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract byte-class bigram frequencies, word count, mean word length, and distinct and repeated word ratios."""
    features = np.zeros((len(texts), _FEATURE_COUNT))
    for row, text in zip(features, texts.to_pylist()):
        if words := text.split():
            classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
            bigram_counts = np.bincount(
                classes[:-1] * _BYTE_CLASS_COUNT + classes[1:],
                minlength=_BYTE_CLASS_COUNT**2,
            )
            consecutive_repeats = sum(map(bytes.__eq__, words, words[1:]))
            row[:-4] = np.sqrt(bigram_counts / len(text))
            row[-4:-2] = np.log([len(words), len(text) / len(words)])
            row[-2:] = len(set(words)) / len(words), consecutive_repeats / len(words)
    return features


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> TextClassifier:
    """Fit an L2-regularised logistic regression on standardised features using Newton's method."""
    if not len(features):
        return TextClassifier(np.zeros(_FEATURE_COUNT), 0.0, 0.0)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.02
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / scale
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    return TextClassifier(
        coefficients,
        float(weights[-1] - coefficients @ mean),
        float(np.log(prior_odds)),
    )
