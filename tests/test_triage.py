"""Tests for the triage models: quality on the test split and absence of label leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from graftwork import Snapshot
from graftwork.operators import triage
from graftwork.operators.trees import BLACKLIST_FILE
from tests.support import rows


@pytest.fixture(scope="module")
def read(spark, data_root):
    return Snapshot.latest(spark, data_root / "sf0.01").read


def assert_scores_beat_baseline(predictions):
    test_rows = (
        predictions.rows.filter("split = 'test'").select("label", "score").collect()
    )
    labels, scores = map(np.array, zip(*test_rows))
    roc_auc = (
        np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() / 2 + 0.5
    )
    assert roc_auc >= 0.8
    assert predictions.quality == pytest.approx(roc_auc, abs=0.005)
    assert 0 <= scores.min() and scores.max() <= 1
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert np.mean((scores - labels) ** 2) < labels.var()


def test_predicts_subsystems_without_label_leakage(read):
    commits_df = read("commits")
    fixes_df = read("fixes")
    predictions = triage.predict_subsystem(commits_df, fixes_df)
    test_rows = predictions.rows.filter("split = 'test'").collect()
    assert predictions.quality == pytest.approx(
        np.mean([r.label == r.predicted for r in test_rows])
    )
    assert predictions.quality >= 0.8

    is_test_row = F.col("sha").isin([row.full_sha[:12] for row in test_rows])
    relabelled_df = fixes_df.withColumn(
        "subsys", F.when(is_test_row, "other").otherwise(F.col("subsys"))
    )
    new_predictions = triage.predict_subsystem(commits_df.repartition(5), relabelled_df)
    assert new_predictions.quality == 0
    columns = "full_sha", "predicted"
    assert rows(new_predictions.rows, *columns) == rows(predictions.rows, *columns)


def test_scores_security_fixes_without_label_leakage(read):
    commits_df = read("commits")
    cve_shas_df = read("cve_fixes").select("sha")
    predictions = triage.predict_security_fix(commits_df, cve_shas_df)
    assert_scores_beat_baseline(predictions)

    relabelled_df = cve_shas_df.union(
        predictions.rows.filter("split = 'test'").select("full_sha")
    )
    new_predictions = triage.predict_security_fix(
        commits_df.repartition(5), relabelled_df
    )
    assert new_predictions.quality is None
    assert rows(new_predictions.rows, "full_sha", "score") == rows(
        predictions.rows, "full_sha", "score"
    )


def test_scores_refusals_without_label_leakage(read):
    tree_df = read("tree_lines")
    commits_df = read("commits")
    fixes_df = read("fixes")
    predictions = triage.predict_refusal(tree_df, commits_df, fixes_df)
    assert_scores_beat_baseline(predictions)

    test_df = predictions.rows.filter("split = 'test'")
    blacklist_df = test_df.select(
        F.lit("source"), "branch", F.lit(BLACKLIST_FILE), F.xxhash64("sha"), "sha"
    )
    new_predictions = triage.predict_refusal(
        tree_df.union(blacklist_df), commits_df, fixes_df
    )
    assert new_predictions.quality is None
    columns = "branch", "sha", "score"
    assert rows(new_predictions.rows, *columns) == rows(predictions.rows, *columns)
