"""Table maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.staging import stage
from graftwork.operators import commit_logs, hunks, releases
from graftwork.operators.merging import CVE, FIX
from graftwork.operators.names import NAME_KEY, exclude_retired
from graftwork.plans import indexes
from graftwork.plans.quarantine import build_quarantine_append
from graftwork.sources.schemas import JOURNAL_SCHEMAS, LEDGER_SCHEMAS
from graftwork.sources.snapshots import (
    Append,
    Edit,
    MissingTableError,
    Replace,
    Snapshot,
    upsert,
)


def compact_ledgers(ledger: Snapshot) -> Snapshot:
    """Rewrite both ledgers and their branch and name tables.

    This compacts the small files left by repeated loads, including in the journals, and makes a
    fork's ledgers independent of the source snapshot.
    """
    fragmented_journals = [
        table for table in JOURNAL_SCHEMAS if len(ledger.files.get(table, ())) > 1
    ]
    tables = _list_stored_ledgers(ledger) + fragmented_journals
    return ledger.publish(**{table: Replace(ledger.read(table)) for table in tables})


def retire_names(ledger: Snapshot, retired_names: DataFrame) -> Snapshot:
    """Delete ``(kind, name)`` pairs, such as an end-of-life branch, and rows referencing them."""
    name_kinds = {
        FIX.table: FIX.name_kinds,
        CVE.table: CVE.name_kinds,
        "cve_branches": {"branch": CVE.name_kinds["branch"]},
    }

    def read_remaining_rows(table: str) -> DataFrame:
        if table == "known_keys":
            return ledger.read(table).join(retired_names, NAME_KEY, "left_anti")
        return exclude_retired(ledger.read(table), name_kinds[table], retired_names)

    return ledger.publish(
        **{
            table: Replace(read_remaining_rows(table))
            for table in _list_stored_ledgers(ledger)
        }
    )


def import_commit_logs(
    store: Snapshot, docs: DataFrame, strict: bool = False
) -> tuple[Snapshot, DataFrame]:
    """Append new commits from exported commit logs.

    Returns the published snapshot and all commits found in the logs.
    """
    records = commit_logs.split_commit_records(docs)
    invalid_records = commit_logs.invalid_records(records)
    rejects = build_quarantine_append(
        store, invalid_records, strict, "invalid_commit_records"
    )
    imported_commits = stage(
        commit_logs.deduplicate_imported_commits(
            records, store.read_or_empty("commits")
        )
    )
    commits_append = Append(imported_commits.filter("is_new"))
    published = store.publish(commits=commits_append, invalid_commit_records=rejects)
    return published, imported_commits


def import_commit_diffs(
    store: Snapshot, docs: DataFrame, strict: bool = False
) -> tuple[Snapshot, DataFrame]:
    """Import commits as in ``import_commit_logs`` and backfill missing diffs.

    Uses the first exported diff for each commit and updates ``commit_hunks``. Returns the
    published snapshot and the hashes of the backfilled commits.
    """
    records = stage(commit_logs.split_commit_records(docs))
    invalid_records = commit_logs.invalid_records(records)
    rejects = build_quarantine_append(
        store, invalid_records, strict, "invalid_commit_records"
    )
    existing_commits = store.read_or_empty("commits")
    new_commits = commit_logs.deduplicate_imported_commits(
        records, existing_commits
    ).filter("is_new")
    commits_without_diff = existing_commits.filter(F.col("diff").isNull()).withColumn(
        "is_new", F.lit(False)
    )
    backfilled = commit_logs.fill_missing_diffs(
        new_commits.unionByName(commits_without_diff),
        commit_logs.get_first_diffs(records),
    )
    changed_commits = stage(backfilled.filter(F.col("is_new") | F.col("filled")))

    draft = store.written(
        commits=upsert(changed_commits, "full_sha"), invalid_commit_records=rejects
    )
    if indexes.is_current(store, "commit_hunks"):
        index_change = Append(hunks.build_hunk_index(changed_commits))
    else:
        index_change = Replace(hunks.build_hunk_index(draft.read("commits")))
    published = indexes.updated(draft, "commit_hunks", index_change).publish()
    return published, changed_commits.filter("filled").select("full_sha")


def index_releases(store: Snapshot) -> Snapshot:
    """Rebuild a missing or stale release index for the listings, if commits and tags exist."""
    has_history = {"commits", "release_tags"} <= store.files.keys()
    if not has_history or indexes.is_current(store, "commit_releases"):
        return store
    first_releases = releases.find_first_releases(
        store.read("commits"), store.read("release_tags")
    )
    return indexes.updated(store, "commit_releases", Replace(first_releases)).publish()


def replace_tree(store: Snapshot, repo: str, branch: str, lines: DataFrame) -> Snapshot:
    """Overwrite one branch's tree with the given ``(path, line_no, line)`` rows.

    Data files containing only other trees are not rewritten. A file containing both this tree and
    others is split by branch, which only needs to happen once.
    """
    is_target_tree = (F.col("repo") == repo) & (F.col("branch") == branch)
    new_tree = lines.withColumns({"repo": F.lit(repo), "branch": F.lit(branch)})
    return store.publish(
        tree_lines=Edit(is_target_tree, lambda df: df.filter(~is_target_tree), new_tree)
    )


def _list_stored_ledgers(ledger: Snapshot) -> list[str]:
    """List the ledger tables that exist, since a team may use only one of the two ledgers."""
    tables = [table for table in LEDGER_SCHEMAS if table in ledger.files]
    if not tables:
        raise MissingTableError(f"no ledger at {ledger.location}")
    return tables
