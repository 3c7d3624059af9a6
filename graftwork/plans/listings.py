"""User-facing views of a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import union_all
from graftwork.functions.staging import stage
from graftwork.operators import (
    configs,
    cve_ledger,
    fix_ledger,
    history,
    pruning,
    releases,
    review,
)
from graftwork.operators.journal import build_full_journal
from graftwork.operators.merging import CVE, FIX
from graftwork.operators.trees import MAIN_PATCH_FOLDER
from graftwork.plans import indexes
from graftwork.sources.snapshots import Snapshot


def work(
    store: Snapshot,
    subsys: str | None = None,
    branch: str | None = None,
    oneline: bool = False,
    patch_folder: str = MAIN_PATCH_FOLDER,
) -> DataFrame:
    """Return a branch's pending fixes in ID order, or the backlog overview if none is specified."""
    if branch is None:
        return fix_ledger.todo_overview(store.read("fixes"))
    if oneline:
        return get_worklist(store, subsys, branch).orderBy("id")
    return get_review_details(store, subsys, branch, patch_folder).orderBy("id")


def get_worklist(
    store: Snapshot, subsys: str | None = None, branch: str | None = None
) -> DataFrame:
    """Return one summary line per pending fix, or no rows for an unknown subsystem or branch."""
    pending = fix_ledger.pending_fixes(store.read("fixes"), subsys, branch)
    return review.build_oneline_worklist(pending, store.read("commits"))


def get_review_details(
    store: Snapshot,
    subsys: str | None = None,
    branch: str | None = None,
    patch_folder: str = MAIN_PATCH_FOLDER,
) -> DataFrame:
    """Return review details per pending fix, or no rows for an unknown subsystem or branch."""
    fixes = store.read("fixes")
    return review.build_review_details(
        fix_ledger.pending_fixes(fixes, subsys, branch),
        fixes,
        store.read("commits"),
        lambda: get_first_releases(store),
        store.read("tree_lines"),
        read_build_config(store),
        patch_folder,
    )


def get_first_releases(store: Snapshot) -> DataFrame:
    """Return each tagged commit's first release, recomputed if the index is missing or stale."""
    if indexes.is_current(store, "commit_releases"):
        return store.read("commit_releases")
    return stage(
        releases.find_first_releases(store.read("commits"), store.read("release_tags"))
    )


def journal(
    store: Snapshot,
    ledger: str | None = None,
    event: str | None = None,
    branch: str | None = None,
) -> DataFrame:
    """Return the audit log of added, skipped, rejected, closed and dropped records, with reasons.

    Optionally filters by ledger, event and branch.
    """
    read = store.read_or_empty
    skipped = read("skipped_fixes").unionByName(read("skipped_items"))
    events = build_full_journal(
        read("ledger_events"), skipped, read("rejects"), read("dropped_fixes")
    )
    for column, value in (("ledger", ledger), ("event", event), ("branch", branch)):
        if value is not None:
            events = events.filter(F.col(column) == value)
    return events


def get_unsettled_pending_fixes(
    store: Snapshot, subsys: str | None = None, branch: str | None = None
) -> DataFrame:
    """Return pending fixes that are neither applied nor blacklisted on their branch.

    Only includes fixes whose hash resolves to exactly one commit.
    """
    pending = fix_ledger.pending_fixes(store.read("fixes"), subsys, branch)
    tree = store.read("tree_lines")
    if branch is not None:
        tree = tree.filter(F.col("branch") == branch)
    resolved = history.get_resolved_fixes(pending, store.read("commits"))
    return pruning.filter_remaining_fixes(pruning.with_evidence(resolved, tree))


def get_resolved_pending_fixes(store: Snapshot, *commit_columns: str) -> DataFrame:
    """Return pending fixes whose hash matches exactly one commit, with its ``commit_columns``."""
    pending = fix_ledger.pending_fixes(store.read("fixes"))
    return history.get_resolved_fixes(pending, store.read("commits"), *commit_columns)


def read_build_config(store: Snapshot) -> configs.BuildConfig:
    """Read the build configuration from the snapshot."""
    return configs.BuildConfig(
        store.read("conf_file_map"), store.read("conf_branch_map")
    )


def cve_worklist(store: Snapshot) -> DataFrame:
    """Return open security items, oldest kernel first."""
    return cve_ledger.cve_worklist(store.read("cve_fixes"), store.read("cve_branches"))


def read_cve_items(store: Snapshot) -> DataFrame:
    """Read the security ledger with each branch's kernel version."""
    return cve_ledger.with_kernel_versions(
        store.read("cve_fixes"), store.read("cve_branches")
    )


def union_ledgers(store: Snapshot) -> DataFrame:
    """Union the fix and security ledgers, filling missing columns with nulls."""
    combined_df = union_all(
        store.read(kind.table).withColumn("ledger", F.lit(kind.label))
        for kind in (FIX, CVE)
    )
    ledger_specific_columns = "subsys", "via", "done", "ref", "potential", "fixed_by"
    return combined_df.select(
        "ledger", "id", "sha", "branch", *ledger_specific_columns, "created", "updated"
    )


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df
