"""Queries for loading, reviewing and pruning the fix ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from graftwork.functions.staging import new_scratch_dir, stage
from graftwork.operators import audit, fix_ledger, names, pruning, reports
from graftwork.operators.trees import MAIN_PATCH_FOLDER
from graftwork.plans import cycles, exports, fix_jobs, listings
from graftwork.queries.rehearsal import AS_OF, create_dry_run_fork
from graftwork.sources.snapshots import Snapshot, read_table, read_tables
from graftwork.sources.storage import StoragePath


def load_fix_reports(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[str] | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return the fix ledger after loading landed reports from all feeds or the given subset."""
    store = create_dry_run_fork(spark, folder)
    docs = store.read("landed_docs")
    if feeds is not None:
        docs = docs.filter(docs["name"].isin(list(feeds)))
    return fix_jobs.load_reports(store, docs, now).read("fixes")


def overview_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending fixes per subsystem and branch after loading the landed reports."""
    return fix_ledger.todo_overview(load_fix_reports(spark, folder))


def register_fix_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names that the landed reports would add to the name table, with their new IDs."""
    store = create_dry_run_fork(spark, folder)
    _, new_names = fix_jobs.register_names(store, store.read("landed_docs"))
    return new_names


def todo_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending fixes per subsystem and branch."""
    return listings.work(Snapshot.latest(spark, folder))


def pending_fixes(
    spark: SparkSession,
    folder: str,
    subsys: str | None = None,
    branch: str | None = None,
) -> DataFrame:
    """Return pending fixes ordered by ID."""
    fixes = read_table(spark, folder, "fixes")
    return fix_ledger.pending_fixes(fixes, subsys, branch).orderBy("id")


def oneline_worklist(
    spark: SparkSession,
    folder: str,
    subsys: str | None = None,
    branch: str | None = None,
) -> DataFrame:
    """Return pending fixes with their commit subjects, numbered in review order."""
    return listings.get_worklist(Snapshot.latest(spark, folder), subsys, branch)


def review_dossier(
    spark: SparkSession,
    folder: str,
    subsys: str | None = None,
    branch: str | None = None,
    patch_folder: str = MAIN_PATCH_FOLDER,
) -> DataFrame:
    """Return review details or a suggested blacklist entry for each pending fix."""
    return listings.get_review_details(
        Snapshot.latest(spark, folder), subsys, branch, patch_folder
    )


def export_backport_queue(
    spark: SparkSession, folder: str, patch_folder: str = "patches.extra/"
) -> DataFrame:
    """Return the patch or blacklist entry that an export would write for each outstanding fix."""
    output_dir = new_scratch_dir(spark, "queue")
    queue = exports.export_queue(
        Snapshot.latest(spark, folder), output_dir, patch_folder
    )
    StoragePath(spark, output_dir).remove_at_exit()
    return queue


def sorted_fix_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fix ledger in report order and register it as the view ``sorted_fix_ledger``."""
    sorted_fixes = fix_ledger.sort_fixes(read_table(spark, folder, "fixes"))
    return listings.register_temp_view(sorted_fixes, "sorted_fix_ledger")


def mark_fixes_done(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fix ledger after applying the maintainers' review answers."""
    store = create_dry_run_fork(spark, folder)
    return fix_jobs.apply_answers(store, store.read("review_answers")).read("fixes")


def prune_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger rows that pruning would drop, each with one file as evidence."""
    fixes, tree = read_tables(spark, folder, "fixes", "tree_lines")
    return pruning.dropped_fixes(pruning.with_evidence(fixes, tree))


def prune_fix_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fix ledger without fixes already applied or blacklisted on their branch."""
    return _dry_run_prune(spark, folder).read("fixes")


def drop_orphan_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hashes, reasons and branches that pruning would remove from the name table."""
    return _dry_run_prune(spark, folder).read("dropped_names")


def prune_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fixes, hashes, reasons and branches that pruning would remove."""
    fixes, tree, known_keys = read_tables(
        spark, folder, "fixes", "tree_lines", "known_keys"
    )
    fixes_with_evidence = stage(
        pruning.with_evidence(fixes.drop("created", "updated"), tree)
    )
    orphans = names.flag_orphans(
        known_keys, pruning.filter_remaining_fixes(fixes_with_evidence)
    ).filter("is_orphan")
    return pruning.prune_summary(pruning.dropped_fixes(fixes_with_evidence), orphans)


def refresh_fix_backlog(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the backlog changes from applying answers, loading reports and pruning."""
    store = create_dry_run_fork(spark, folder)
    answers, docs, tree = map(
        store.read, ("review_answers", "landed_docs", "tree_lines")
    )
    return fix_jobs.refresh(store, answers, docs, tree, now).read("backlog_changes")


def cycle_journal(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Return the audit log for one refresh cycle of both ledgers, with each event's reason."""
    store = create_dry_run_fork(spark, folder)
    inputs = map(
        store.read, ("landed_docs", "review_answers", "cve_resolutions", "tree_lines")
    )
    return listings.journal(cycles.run_cycles(store, now.isoformat(), *inputs, now))


def returning_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidates that recur in reports despite being applied or blacklisted on the branch."""
    docs, fixes, tree = read_tables(spark, folder, "landed_docs", "fixes", "tree_lines")
    candidates = reports.extract_candidates(reports.parse_reports(docs))
    return pruning.returning_fixes(candidates, fixes, tree)


def done_without_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Find fixes marked done that are neither applied nor blacklisted on their branch."""
    return audit.done_without_evidence(
        *read_tables(spark, folder, "fixes", "tree_lines")
    )


def _dry_run_prune(spark: SparkSession, folder: str) -> Snapshot:
    store = create_dry_run_fork(spark, folder)
    return fix_jobs.prune(store, store.read("tree_lines"))
