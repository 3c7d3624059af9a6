"""Workload planning queries: backlog trends, and backport batching and ordering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from graftwork.operators import backlog, planning
from graftwork.queries.rehearsal import AS_OF
from graftwork.sources.snapshots import read_table, read_tables


def backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly backlog changes per branch for both ledgers."""
    fixes, cve_items = read_tables(spark, folder, "fixes", "cve_fixes")
    return backlog.backlog_history(backlog.lifetimes(fixes, cve_items))


def backlog_aging(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Summarize the age of pending fixes per branch and subsystem, with totals."""
    return backlog.backlog_aging(read_table(spark, folder, "fixes"), now.date())


def approx_time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail percentiles of time to close fixes and CVE items per branch."""
    fixes, cve_items = read_tables(spark, folder, "fixes", "cve_fixes")
    return backlog.approx_time_to_close(backlog.lifetimes(fixes, cve_items))


def file_hotspots(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return the source files with the most pending fixes for each branch."""
    return planning.file_hotspots(*read_tables(spark, folder, "fixes", "commits"), top)


def backport_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Group each branch's pending fixes into independent batches with no files in common."""
    return planning.backport_batches(*read_tables(spark, folder, "fixes", "commits"))


def backport_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Group each branch's pending fixes into waves in dependency order."""
    return planning.backport_waves(
        *read_tables(spark, folder, "fixes", "commits", "tree_lines")
    )
