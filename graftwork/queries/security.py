"""Queries that populate the CVE ledger and track its resolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from graftwork.operators import audit, cve_ledger, followups, pruning, security_logs
from graftwork.plans import cve_jobs, listings
from graftwork.queries.rehearsal import AS_OF, create_dry_run_fork
from graftwork.sources.snapshots import Snapshot, read_tables


def load_cve_logs(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Load all landed logs and return the CVE ledger with branch versions."""
    snapshot = create_dry_run_fork(spark, folder)
    loaded = cve_jobs.load_logs(
        snapshot, snapshot.read("tree_lines"), snapshot.read("landed_docs"), now
    )
    return listings.read_cve_items(loaded)


def register_cve_names(spark: SparkSession, folder: str) -> DataFrame:
    """Register names from the landed logs and resolutions, and return the new ones with IDs."""
    snapshot = create_dry_run_fork(spark, folder)
    tree_lines, docs, resolutions = map(
        snapshot.read, ("tree_lines", "landed_docs", "cve_resolutions")
    )
    _, new_names = cve_jobs.register_names(snapshot, tree_lines, docs, resolutions)
    return new_names


def record_cve_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Record the branch commit that resolved each item and return the CVE ledger."""
    snapshot = create_dry_run_fork(spark, folder)
    return cve_jobs.record_resolutions(snapshot, snapshot.read("cve_resolutions")).read(
        "cve_fixes"
    )


def refresh_cve_backlog(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Load logs, record fixes and return the CVE items that remain open."""
    snapshot = create_dry_run_fork(spark, folder)
    tree_lines, docs, resolutions = map(
        snapshot.read, ("tree_lines", "landed_docs", "cve_resolutions")
    )
    return listings.cve_worklist(
        cve_jobs.refresh(snapshot, tree_lines, docs, resolutions, now)
    )


def cve_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return open CVE items, oldest kernel first, with candidate fixes from other branches."""
    return listings.cve_worklist(Snapshot.latest(spark, folder))


def cve_candidate_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recorded branch fix to base backports on for each upstream security commit."""
    return cve_ledger.select_candidate_fixes(
        *read_tables(spark, folder, "cve_fixes", "cve_branches")
    )


def sorted_cve_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CVE ledger, oldest kernel first, and register the ``sorted_cve_ledger`` view."""
    sorted_items = cve_ledger.sort_items(
        *read_tables(spark, folder, "cve_fixes", "cve_branches")
    )
    return listings.register_temp_view(sorted_items, "sorted_cve_ledger")


def security_relevant_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending fixes that are also CVE items on the same branch."""
    return cve_ledger.security_relevant_fixes(
        *read_tables(spark, folder, "fixes", "cve_fixes")
    )


def cve_items_settled_in_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return open CVE items whose branch already contains or blacklists the upstream commit."""
    return pruning.find_settled_items(
        *read_tables(spark, folder, "cve_fixes", "tree_lines")
    )


def cve_reference_status(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize severity, fix progress and still-exposed branches per security reference."""
    cve_items, docs = read_tables(spark, folder, "cve_fixes", "landed_docs")
    return cve_ledger.summarize_references(
        cve_items, security_logs.extract_severity_scores(docs)
    )


def branch_version_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return branches with a stale recorded version, which makes their items sort incorrectly."""
    tables = read_tables(spark, folder, "cve_fixes", "cve_branches", "tree_lines")
    return audit.find_version_drift(*tables)


def untracked_security_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return branches that backported a vulnerability and have no CVE item for its fix."""
    tables = read_tables(spark, folder, "cve_fixes", "commits", "tree_lines")
    return followups.find_untracked_exposure(*tables)
