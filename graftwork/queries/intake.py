"""Queries over landed reports, security logs and commit logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graftwork.functions.joins import flag_matches, union_all
from graftwork.functions.staging import run_concurrently, stage
from graftwork.operators import documents, merging, reports, security_logs
from graftwork.operators.merging import CVE, FIX, LedgerKind
from graftwork.plans import quarantine, upkeep
from graftwork.queries.rehearsal import create_dry_run_fork
from graftwork.sources.landing import read_documents
from graftwork.sources.snapshots import Snapshot, read_table


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode reports and security logs into an ordered, searchable table of lines."""
    return documents.explode_lines(read_table(spark, folder, "landed_docs"))


def file_lines(spark: SparkSession, paths: str | Sequence[str], kind: str) -> DataFrame:
    """Explode text files into lines, as in ``document_lines``.

    Files are read in the given or sorted order. Unreadable files produce no rows.
    """
    return documents.explode_lines(read_documents(spark, paths, kind))


def report_subsystems(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's subsystem and the line where its header ends."""
    headers = reports.parse_report_headers(read_table(spark, folder, "landed_docs"))
    return headers.select("doc_seq", "subsys", "separator_line")


def report_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Map each report line to its commit, to help debug unexpected candidates."""
    return reports.parse_report_blocks(read_table(spark, folder, "landed_docs"))


def report_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all candidate fixes with their upstream commit, branch, subsystem and reason."""
    entries = reports.parse_reports(read_table(spark, folder, "landed_docs"))
    return reports.extract_candidates(entries)


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each report's subsystem, listed commits and number of new candidates."""
    store = Snapshot.latest(spark, folder)
    entries = stage(reports.parse_reports(store.read("landed_docs")))
    new_candidates = merging.deduplicate_incoming(
        reports.extract_candidates(entries), store.read("fixes")
    )
    return reports.report_summary(entries, new_candidates)


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's additions and removals relative to its subsystem's previous report."""
    return reports.report_changes(
        reports.parse_reports(read_table(spark, folder, "landed_docs"))
    )


def approx_reported_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of candidate commits for each branch, per month and overall."""
    entries = reports.parse_reports(read_table(spark, folder, "landed_docs"))
    return reports.approx_reported_commits(entries)


def cve_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every backport request from the security logs, with its associated reference."""
    entries = security_logs.parse_logs(read_table(spark, folder, "landed_docs"))
    return security_logs.extract_cve_actions(entries)


def ingest_rejects(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return the reports, logs and log lines that would be quarantined, with rejection reasons."""
    store = create_dry_run_fork(spark, folder)
    docs = store.read("landed_docs")
    tree = store.read("tree_lines")
    return (
        quarantine.quarantine_invalid_documents(store, docs, tree, strict)
        .read("rejects")
        .drop("name")
    )


def skipped_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines skipped as duplicates, indicating whether any differing values are lost."""
    store = Snapshot.latest(spark, folder)
    docs = store.read("landed_docs")
    tree = store.read("tree_lines")

    def find_duplicates(kind: LedgerKind, lines: DataFrame) -> DataFrame:
        lines = stage(lines)
        ledger = store.read(kind.table)
        return merging.skipped_duplicates(
            kind, lines, ledger, merging.build_new_rows(kind, lines, ledger)
        )

    def find_report_duplicates() -> DataFrame:
        return find_duplicates(
            FIX, reports.extract_candidates(reports.parse_reports(docs))
        )

    def find_log_duplicates() -> DataFrame:
        return find_duplicates(
            CVE,
            security_logs.filter_valid_actions(security_logs.validate_logs(docs, tree)),
        )

    return union_all(
        run_concurrently(spark, find_report_duplicates, find_log_duplicates)
    )


def import_commit_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the commit log import and return all commits found in the logs."""
    store = create_dry_run_fork(spark, folder)
    _, imported_commits = upkeep.import_commit_logs(store, store.read("landed_docs"))
    return imported_commits


def import_commit_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all commit hunks after backfilling missing diffs from the commit logs.

    The ``filled`` column flags hunks of backfilled commits.
    """
    store = create_dry_run_fork(spark, folder)
    published, backfilled_shas = upkeep.import_commit_diffs(
        store, store.read("landed_docs")
    )
    hunks = published.read("commit_hunks")
    detail_columns = hunks.drop("full_sha", "hunk_no").columns
    return flag_matches(hunks, backfilled_shas, "filled").select(
        "full_sha", "hunk_no", "filled", *detail_columns
    )
