"""Count-based classifiers for commits.

Training is one aggregation and scoring is one join, with no iteration over the data. Features are
hashed into a fixed number of buckets, which bounds the model size so that it can be broadcast.
All sums are over integers, so scores do not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.ordering import add_row_numbers

NUM_FEATURE_BUCKETS = 1 << 18

# Pseudo-count that smooths each feature's positive rate toward the base rate.
_PRIOR_EXAMPLES = 50
# Pseudo-count of failures added when estimating a rule's precision.
_PRIOR_FAILURES = 2

_FIXED_POINT_SCALE = 1_000_000
_CALIBRATION_STEPS = 32


def extract_commit_features(commits: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Return ``(full_sha, features)`` by hashing text column tokens and changed directories."""

    def hash_directories(path: Column) -> Column:
        parts = F.split(path, "/")
        depths = F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
        return F.transform(
            depths, lambda depth: hash_feature("files", F.slice(parts, 1, depth))
        )

    def hash_tokens(text_col: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text_col, F.lit(""))), F.lit("[a-z]{3,}"), 0
        )
        return F.transform(tokens, lambda token: hash_feature(text_col, token))

    features = F.concat(
        F.flatten(F.transform("files", hash_directories)), *map(hash_tokens, text_cols)
    )
    return commits.select("full_sha", F.array_distinct(features).alias("features"))


def hash_feature(field: str, value: Column) -> Column:
    """Hash a field name and value to a feature bucket."""
    return F.pmod(F.hash(F.lit(field), value), F.lit(NUM_FEATURE_BUCKETS))


def fit_feature_weights(examples: DataFrame, base_rate: float) -> DataFrame:
    """Fit a naive Bayes log-odds weight per feature from ``(features, positives, total)`` rows."""
    positives = F.sum("positives")
    total = F.sum("total")
    scaled_positives = (positives + _PRIOR_EXAMPLES * base_rate) / base_rate
    scaled_negatives = (total - positives + _PRIOR_EXAMPLES * (1 - base_rate)) / (
        1 - base_rate
    )
    weight = (F.log(scaled_positives / scaled_negatives) * _FIXED_POINT_SCALE).cast(
        "bigint"
    )
    return _explode_features(examples).groupBy("feature").agg(weight.alias("weight"))


def sum_feature_weights(
    df: DataFrame, weights: DataFrame, key: str, output_col: str = "evidence"
) -> DataFrame:
    """Sum the weights of each key's ``features``."""
    weighted = _explode_features(df).join(F.broadcast(weights), "feature")
    return weighted.groupBy(key).agg(
        (F.sum("weight") / _FIXED_POINT_SCALE).alias(output_col)
    )


def compute_smoothed_base_rate(train: DataFrame) -> float:
    """Return the Laplace-smoothed fraction of rows with a true ``label``, never exactly 0 or 1."""
    positives, total = train.agg(F.count_if("label"), F.count("*")).first()
    return (positives + 1) / (total + 2)


def fit_calibrated_score(train: DataFrame) -> Column:
    """Fit a sigmoid to ``train`` and return the probability of a true ``label`` given ``evidence``.

    Naive Bayes overcounts correlated words, so its raw probabilities are overconfident.
    The fit uses a log-scale histogram with at most a few hundred bins.
    """
    scaled_evidence = F.asinh("evidence")
    bins = train.groupBy(
        F.rint(scaled_evidence * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
    )
    bin_centers, positives, total = _collect_histogram(
        bins.agg(F.count_if("label"), F.count("*"))
    )
    design = np.column_stack([bin_centers, np.ones_like(bin_centers)])
    coefs = np.zeros(2)
    # Newton's method, with a unit L2 penalty to keep the coefficients finite on separable data.
    for _ in range(25):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T @ (design * (total * probs * (1 - probs))[:, None]) + np.eye(
            2
        )
        coefs -= np.linalg.solve(
            hessian, design.T @ (total * probs - positives) + coefs
        )
    slope, intercept = coefs.tolist()
    return 1 / (1 + F.exp(-(scaled_evidence * slope + intercept)))


def fit_decision_list(examples: DataFrame) -> DataFrame:
    """Compute each feature's most frequent label and error rate from ``(features, label)`` rows."""
    label_counts = (
        _explode_features(examples)
        .groupBy("feature", "label")
        .count()
        .groupBy("feature")
    )
    return label_counts.agg(
        (1 - F.max("count") / (F.sum("count") + _PRIOR_FAILURES)).alias("risk"),
        F.min(F.struct(-F.col("count"), "label"))["label"].alias("predicted"),
    )


def apply_decision_list(df: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Predict each key's label using the matching rule with the lowest error rate."""
    prediction = F.min(F.struct("risk", "predicted"))["predicted"]
    matched = _explode_features(df).join(F.broadcast(rules), "feature")
    return matched.groupBy(key).agg(prediction.alias("predicted"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the exact ROC AUC, or return None unless both classes are present.

    Uses the rank sum of the positive rows (Mann-Whitney U). Tied scores share their mean rank, so
    their order does not matter and a tie counts as one half.
    """
    ranked = add_row_numbers(
        scored.select("score", "label"), ["score"], "rank"
    ).groupBy("score")
    ties = ranked.agg(
        F.avg("rank").alias("rank"),
        F.count_if("label").alias("hits"),
        F.count("*").alias("size"),
    )
    sums = (
        F.sum(F.col("rank") * F.col("hits")),
        F.sum("hits"),
        F.sum(F.col("size") - F.col("hits")),
    )
    rank_sum, positives, negatives = ties.agg(*sums).first()
    if not positives or not negatives:
        return None
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of rows where ``predicted`` equals ``label``, or None for empty input."""
    is_correct = F.col("predicted").eqNullSafe(F.col("label"))
    return predictions.agg(F.avg(is_correct.cast("double"))).first()[0]


def _explode_features(df: DataFrame) -> DataFrame:
    return df.withColumn("feature", F.explode("features"))


def _collect_histogram(histogram: DataFrame) -> np.ndarray:
    return np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 3).T
