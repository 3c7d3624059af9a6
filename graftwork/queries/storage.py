"""Queries that persist, export and audit both ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graftwork.functions.joins import union_all
from graftwork.operators import audit
from graftwork.plans import exchange, listings, upkeep
from graftwork.queries.rehearsal import create_dry_run_fork
from graftwork.sources.snapshots import Snapshot


def ledger_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Compact both ledgers into a new snapshot and read them back."""
    compacted = upkeep.compact_ledgers(create_dry_run_fork(spark, folder))
    return listings.union_ledgers(Snapshot.latest(spark, compacted.location))


def rows_left_after_retiring(
    spark: SparkSession, folder: str, retired: DataFrame
) -> DataFrame:
    """Return the rows remaining in both ledgers after retiring the ``(kind, name)`` pairs."""
    snapshot = upkeep.retire_names(create_dry_run_fork(spark, folder), retired)
    return listings.union_ledgers(snapshot).select("ledger", "id", "sha", "branch")


def export_fix_star(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fix ledger as a star schema and return its fact table."""
    snapshot = Snapshot.latest(spark, folder)
    return exchange.export_fixes(snapshot, snapshot.fork()).read("fix_facts")


def export_cve_star(spark: SparkSession, folder: str) -> DataFrame:
    """Export the CVE ledger as a star schema and return its fact table."""
    snapshot = Snapshot.latest(spark, folder)
    return exchange.export_cve_fixes(snapshot, snapshot.fork()).read("cve_facts")


def ledger_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger rows and edits that reference missing names, commits, trees or IDs."""
    read = Snapshot.latest(spark, folder).read
    fixes = read("fixes")
    cve_items = read("cve_fixes")
    known_keys = read("known_keys")
    commits = read("commits")
    tree_lines = read("tree_lines")
    answers = read("review_answers")
    resolutions = read("cve_resolutions")
    return union_all(
        [
            audit.find_ledger_problems(
                fixes, cve_items, known_keys, commits, tree_lines
            ),
            audit.find_orphaned_edits(answers, "review_answers", "fix_id", fixes),
            audit.find_orphaned_edits(
                resolutions, "cve_resolutions", "item_id", cve_items
            ),
        ]
    )
