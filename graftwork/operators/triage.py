"""Train models on past decisions to classify and rank unreviewed commits.

A quarter of the commits, chosen by the last digit of their hash, is held out as the test set.
Models are trained only on the remaining commits and evaluated on the test set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import flag_matches, join_aggregate, union_all
from graftwork.functions.staging import stage, stage_concurrently
from graftwork.operators import learning
from graftwork.operators.fix_ledger import pending_fixes
from graftwork.operators.history import resolve_commits, get_resolved_fixes
from graftwork.operators.merging import LEDGER_KEY
from graftwork.operators.trees import extract_evidence_lines

HELD_OUT_DIGITS = ("0", "1", "2", "3")

_MESSAGE_COLUMNS = ("subject", "body")
_MESSAGE_AND_DIFF_COLUMNS = (*_MESSAGE_COLUMNS, "diff")


@dataclass(frozen=True)
class Predictions:
    """Per-row predictions, with the value of ``metric`` on the test set as ``quality``."""

    rows: DataFrame
    metric: str
    quality: float | None


def predict_subsystem(commits: DataFrame, fixes: DataFrame) -> Predictions:
    """Predict each commit's subsystem from its message and paths, using labels from the ledger."""
    subsystem_counts = get_resolved_fixes(
        fixes.groupBy("sha", "subsys").count(), commits
    )
    labels = subsystem_counts.groupBy("full_sha").agg(
        _most_frequent("subsys").alias("label")
    )
    labels, features = stage_concurrently(
        labels.withColumn("split", _assign_split("full_sha")),
        learning.extract_commit_features(commits, _MESSAGE_COLUMNS),
    )
    train = _part(labels, "train")

    rules = learning.fit_decision_list(features.join(train, "full_sha"))
    rule_predictions = learning.apply_decision_list(features, rules, "full_sha")
    majority_label = (
        train.groupBy("label").count().agg(_most_frequent("label")).first()[0]
    )
    predictions = stage(
        commits.select("full_sha")
        .join(labels, "full_sha", "left")
        .join(rule_predictions, "full_sha", "left")
        .select(
            "full_sha",
            _assign_split("full_sha").alias("split"),
            "label",
            F.coalesce("predicted", F.lit(majority_label)).alias("predicted"),
        )
    )
    return Predictions(
        predictions, "accuracy", learning.accuracy(_part(predictions, "test"))
    )


def predict_security_fix(commits: DataFrame, items: DataFrame) -> Predictions:
    """Score every commit by its similarity to the commits in the security ledger."""
    security_commits = resolve_commits(items.select("sha"), "sha", commits).select(
        "full_sha"
    )
    labels = flag_matches(commits.select("full_sha"), security_commits, "label")
    labels, features = stage_concurrently(
        labels.withColumn("split", _assign_split("full_sha")),
        learning.extract_commit_features(commits, _MESSAGE_AND_DIFF_COLUMNS),
    )
    train = _part(labels, "train")
    evidence = _compute_commit_evidence(
        features, train, learning.compute_smoothed_base_rate(train)
    )
    return _score_and_evaluate(
        labels.join(evidence, "full_sha", "left").fillna(0, ["evidence"]), "full_sha"
    )


def predict_refusal(
    tree: DataFrame, commits: DataFrame, fixes: DataFrame
) -> Predictions:
    """Score settled and pending commits by the probability that their branch blacklists them."""
    decisions = extract_evidence_lines(tree).select(*LEDGER_KEY, "blacklisted")
    examples = union_all([decisions, pending_fixes(fixes).select(*LEDGER_KEY)])
    examples = examples.groupBy(*LEDGER_KEY).agg(
        F.bool_or("blacklisted").alias("label")
    )
    labels, features = stage_concurrently(
        get_resolved_fixes(examples, commits).withColumn("split", _assign_split("sha")),
        learning.extract_commit_features(commits, _MESSAGE_AND_DIFF_COLUMNS),
    )
    train = _part(labels, "train")
    base_rate = learning.compute_smoothed_base_rate(train)

    branch_feature = learning.hash_feature("branch", F.col("branch"))
    branches = _count_labels(train, "branch").withColumn(
        "features", F.array(branch_feature)
    )
    branch_biases = learning.sum_feature_weights(
        branches, learning.fit_feature_weights(branches, base_rate), "branch", "habit"
    )
    raw_scores = labels.join(
        _compute_commit_evidence(features, train, base_rate), "full_sha", "left"
    )
    raw_scores = join_aggregate(raw_scores, branch_biases, ["branch"]).fillna(
        0, ["evidence", "habit"]
    )
    evidence = F.col("evidence") + F.col("habit")
    return _score_and_evaluate(
        raw_scores.withColumn("evidence", evidence), "branch", "sha"
    )


def _assign_split(sha_column: str) -> Column:
    is_held_out = F.substring(sha_column, -1, 1).isin(*HELD_OUT_DIGITS)
    return (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _part(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def _most_frequent(column: str) -> Column:
    return F.min(F.struct(-F.col("count"), column))[column]


def _count_labels(train: DataFrame, key: str) -> DataFrame:
    positives = F.count_if("label").alias("positives")
    return train.groupBy(key).agg(positives, F.count("*").alias("total"))


def _compute_commit_evidence(
    features: DataFrame, train: DataFrame, base_rate: float
) -> DataFrame:
    """Fit feature weights and sum them per commit.

    Labels are aggregated first, so a commit is processed once even if many branches label it.
    """
    weights = learning.fit_feature_weights(
        features.join(_count_labels(train, "full_sha"), "full_sha"), base_rate
    )
    return learning.sum_feature_weights(features, weights, "full_sha")


def _score_and_evaluate(raw_scores: DataFrame, *key_columns: str) -> Predictions:
    raw_scores = stage(raw_scores.select(*key_columns, "split", "label", "evidence"))
    score = learning.fit_calibrated_score(_part(raw_scores, "train"))
    predictions = raw_scores.select(
        *key_columns, "split", "label", score.alias("score")
    )
    auc = learning.area_under_roc(_part(predictions, "test"))
    return Predictions(predictions, "area under the ROC curve", auc)
