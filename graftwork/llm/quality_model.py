"""Score document quality from text features and site-level priors.

A logistic regression model maps text metrics to ``evidence``, a log likelihood ratio. This updates
a hierarchical prior: each path's rate of good documents is shrunk towards its host's rate, and each
host's towards the corpus rate. The shrinkage strength is estimated from the variance between sites
(empirical Bayes). Text is scanned once; the remaining steps are aggregations over narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log, log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import guard_broadcast, join_aggregate
from graftwork.functions.staging import stage
from graftwork.llm.documents import sanitized_text
from graftwork.llm.measures import TextMetrics
from graftwork.llm.workers import make_row_udf

MAX_TRAINING_ROWS = 50_000

FEATURES = (
    "n_words",
    "mean_word_length",
    "symbols_per_word",
    "stops_per_word",
    "repeated_word_share",
    "distinct_word_share",
    "lettered_word_share",
    "dup_line_share",
    "capital_share",
    "digit_share",
)

_RIDGE = 1.0
_NEWTON_STEPS = 50
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e6
# Clip priors away from 0 and 1 so that text evidence can always outweigh them.
_MIN_PRIOR = 0.01


@dataclass(frozen=True)
class TextModel:
    """Linear model that maps log-transformed ``FEATURES`` to a log likelihood ratio."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    offset: float = 0.0

    def evidence(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.offset))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = MAX_TRAINING_ROWS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, host, path, evidence, host_prior, path_prior, score, kept)`` for each row.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). The text model is
    trained on at most ``max_training_rows`` labelled rows, while site priors use all documents.
    ``score`` is the probability that a document is good, and ``kept`` is ``score >= threshold``.

    Null labels are ignored and duplicate labels are averaged. Evidence is zero unless both classes
    are present. A null host or path falls back to the prior of its parent level. A text with no
    words scores 0. Duplicate rows are counted separately.
    """
    features_udf = make_row_udf(docs.sparkSession, _extract_features, "array<double>")
    features = features_udf(sanitized_text()).alias("features")
    features_df = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), features
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    features_df = stage(join_aggregate(features_df, doc_labels, ["doc_id"]))
    model, base_rate = _fit(*_sample_training_data(features_df, max_training_rows))

    def compute_posterior(prior: Column) -> Column:
        prior = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
        log_odds = F.col("evidence") + F.log(prior / (1 - prior))
        has_words = F.col("features")[FEATURES.index("n_words")] > 0
        return F.when(has_words, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)

    scored = features_df.withColumn("evidence", model.evidence(F.col("features")))
    scored = scored.withColumn(
        "good", F.coalesce("label", compute_posterior(F.lit(base_rate)))
    )
    score = compute_posterior(F.col("path_prior"))
    return _with_site_priors(scored).select(
        *("doc_id", "host", "path", "evidence", "host_prior", "path_prior"),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host (without ``www.``) and first directory, or nulls if it is malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1)


def _with_site_priors(scored: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean of ``good`` for each document's host and path."""
    good = F.col("good")
    sums = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    terms = scored.withColumns({"n": F.lit(1.0), "total": good, "squares": good * good})
    path_stats = stage(terms.groupBy("host", "path").agg(*sums))
    host_stats = stage(path_stats.groupBy("host").agg(*sums))
    corpus_rate = host_stats.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    prior = F.lit(corpus_rate)
    for site_stats, join_keys in (
        (host_stats, ["host"]),
        (path_stats, ["host", "path"]),
    ):
        known_sites = site_stats.dropna(subset=join_keys)
        strength = _estimate_prior_strength(known_sites, join_keys[:-1])
        smoothed_rate = (F.col("total") - good + strength * prior) / (
            F.col("n") - 1 + strength
        )
        scored = (
            scored.join(guard_broadcast(known_sites), join_keys, "left")
            .withColumn(f"{join_keys[-1]}_prior", F.coalesce(smoothed_rate, prior))
            .drop("n", "total", "squares")
        )
        prior = F.col(f"{join_keys[-1]}_prior")
    return scored


def _estimate_prior_strength(
    site_stats: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the prior's pseudo-count by the method of moments: the within-site variance
    divided by the variance between sites that share a parent."""
    n, total = F.col("n"), F.col("total")
    by_parent = site_stats.groupBy(*parent_keys).agg(
        F.sum(F.col("squares") - total * total / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    )
    moments = by_parent.agg(
        *(F.sum(name).alias(name) for name in by_parent.columns[-5:])
    ).first()
    if not moments.within_freedom or not moments.between_freedom:
        return _STRONGEST
    within_var = moments.within / moments.within_freedom
    between_var = (
        moments.between - moments.between_freedom * within_var
    ) / moments.weight
    return (
        min(max(within_var / between_var, _WEAKEST), _STRONGEST)
        if between_var > 0
        else _STRONGEST
    )


def _extract_features(text: str) -> list[float]:
    metrics = TextMetrics(text)
    return [log1p(getattr(metrics, name)) for name in FEATURES]


def _sample_training_data(
    features_df: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for up to ``max_rows`` labelled rows, sampled by id hash."""
    labelled = features_df.filter(F.col("label").isNotNull()).select(
        "doc_id", "features", "label"
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labelled.count(), 1)))
    rows = (
        labelled.filter(bucket < max_rows)
        .orderBy(bucket, *labelled.columns)
        .limit(max_rows)
        .toArrow()
    )
    features = rows["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, len(FEATURES)), rows["label"].to_numpy()


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[TextModel, float]:
    """Fit ridge logistic regression by Newton's method; return the model and smoothed base rate."""
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        return TextModel(), base_rate
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    l2_penalty = np.append(np.full(len(FEATURES), _RIDGE), 1e-6)
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = (design.T * (predicted * (1 - predicted))) @ design + np.diag(
            l2_penalty
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - l2_penalty * coefficients
        )
        coefficients += step
        if np.abs(step).max() < 1e-8:
            break
    weights = coefficients[:-1] / scale
    offset = coefficients[-1] - weights @ mean - log(base_rate / (1 - base_rate))
    return TextModel(tuple(weights.tolist()), float(offset)), base_rate
