"""Queries that train models on past decisions. Each logs its metric on the holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from graftwork.operators import triage
from graftwork.sources.snapshots import read_tables

log = logging.getLogger(__name__)


def predict_subsystem(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each commit's subsystem, to route commits that no report has assigned."""
    tables = read_tables(spark, folder, "commits", "fixes")
    return _report_quality("subsystem", triage.predict_subsystem(*tables))


def predict_refusal(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a branch blacklists a commit, to rank its fixes for triage."""
    tables = read_tables(spark, folder, "tree_lines", "commits", "fixes")
    return _report_quality("refusal", triage.predict_refusal(*tables))


def predict_security_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a commit is a security fix, to find untracked security fixes."""
    tables = read_tables(spark, folder, "commits", "cve_fixes")
    return _report_quality("security fix", triage.predict_security_fix(*tables))


def _report_quality(model_name: str, predictions: triage.Predictions) -> DataFrame:
    log.info(
        "%s model: %s on held-out rows is %s",
        model_name,
        predictions.metric,
        predictions.quality,
    )
    return predictions.rows
