"""Queries that replay a stored table as a stream and return the final result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from graftwork.plans import listings
from graftwork.queries.rehearsal import AS_OF, create_dry_run_fork
from graftwork.sources.snapshots import Snapshot
from graftwork.streaming import ledgers, monitors
from graftwork.streaming.feeds import Feed


def stream_fix_reports(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Merge the landed reports as a stream and return the fix ledger."""
    snapshot, config = _prepare_replay(spark, folder, "landed_docs")
    ledgers.stream_reports(spark, config, snapshot.location, now).awaitTermination()
    return snapshot.refreshed().read("fixes")


def stream_cve_logs(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Merge the landed logs as a stream and return the CVE ledger with branch versions."""
    snapshot, config = _prepare_replay(spark, folder, "landed_docs")
    tree_lines = snapshot.read("tree_lines")
    ledgers.stream_logs(
        spark, config, snapshot.location, tree_lines, now
    ).awaitTermination()
    return listings.read_cve_items(snapshot.refreshed())


def stream_cve_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the recorded resolutions as a stream and return the CVE ledger."""
    snapshot, config = _prepare_replay(spark, folder, "cve_resolutions")
    ledgers.stream_resolutions(spark, config, snapshot.location).awaitTermination()
    return snapshot.refreshed().read("cve_fixes")


def stream_prune_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the tree lines and return the pruned fixes with their evidence."""
    snapshot, config = _prepare_replay(spark, folder, "tree_lines")
    ledgers.stream_prunes(spark, config, snapshot.location).awaitTermination()
    return snapshot.refreshed().read_or_empty("dropped_fixes").drop("done")


def stream_todo_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the review answers and count closed and pending fixes per subsystem and branch."""
    snapshot, config = _prepare_replay(spark, folder, "review_answers")
    fixes = snapshot.read("fixes")
    monitors.stream_todo_progress(
        spark, config, snapshot.location, fixes
    ).awaitTermination()
    return snapshot.refreshed().read("todo_progress")


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed, failed and empty files per feed and day."""
    snapshot, config = _prepare_replay(spark, folder, "landed_docs")
    monitors.stream_feed_health(spark, config, snapshot.location).awaitTermination()
    return snapshot.refreshed().read_or_empty("feed_health")


def stream_followup_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for newly landed commits that fix a commit already applied to a branch."""
    snapshot, config = _prepare_replay(spark, folder, "landed_docs")
    commits = snapshot.read("commits")
    tree_lines = snapshot.read("tree_lines")
    monitors.stream_followup_alerts(
        spark, config, snapshot.location, commits, tree_lines
    ).awaitTermination()
    return snapshot.refreshed().read("followup_alerts")


def landing_receipts(
    spark: SparkSession,
    folder: str,
    landing: str,
    now: datetime = AS_OF,
    by_name: bool = False,
) -> DataFrame:
    """Stream raw files from a landing folder into the ledgers and return a receipt per file."""
    snapshot = create_dry_run_fork(spark, folder).publish()
    config = Feed(landing, f"{snapshot.location}/progress")
    tree_lines = snapshot.read("tree_lines")
    ledgers.stream_raw_files(
        spark, config, snapshot.location, tree_lines, now, by_name
    ).awaitTermination()
    return (
        snapshot.refreshed().read_or_empty("receipts").drop("path", "modified", "size")
    )


def _prepare_replay(
    spark: SparkSession, folder: str, table: str
) -> tuple[Snapshot, Feed]:
    """Publish a dry-run fork and return it with a stream config that uses it as the source."""
    snapshot = create_dry_run_fork(spark, folder).publish()
    return snapshot, Feed(snapshot, f"{snapshot.location}/progress")
