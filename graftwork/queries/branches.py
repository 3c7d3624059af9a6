"""Queries over the source trees of the product branches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graftwork.operators import audit, hunks, patch_matching, rebasing, sharing, trees
from graftwork.plans.listings import get_unsettled_pending_fixes
from graftwork.sources.snapshots import Snapshot, read_table, read_tables

# By default, match memory-safety patches and commits blacklisted because their code is not built.
DEFAULT_SEARCH_PATTERN = "use-after-free|double free|^[0-9a-f]{12,40} # not built"
DEFAULT_SEARCH_GLOBS = ("patches.*", "blacklist.conf")


def tree_search(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_SEARCH_PATTERN,
    globs: Sequence[str] = DEFAULT_SEARCH_GLOBS,
    repo: str = trees.SOURCE,
    branches: Sequence[str] | None = None,
    files_only: bool = False,
) -> DataFrame:
    """Search files matching the globs across all branches or the given subset."""
    tree = read_table(spark, folder, "tree_lines")
    return trees.search_tree(tree, pattern, globs, repo, branches, files_only)


def branch_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each branch's kernel version from its source tree."""
    return trees.extract_branch_versions(read_table(spark, folder, "tree_lines"))


def patch_commit_tags(spark: SparkSession, folder: str) -> DataFrame:
    """List the upstream commits applied on each branch, with their patch files."""
    return trees.patch_commit_tags(read_table(spark, folder, "tree_lines"))


def blacklist_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List the upstream commits blacklisted on each branch."""
    return trees.blacklist_entries(read_table(spark, folder, "tree_lines"))


def tree_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find commits both applied and blacklisted on a branch, or applied in multiple patch files."""
    return trees.tree_conflicts(read_table(spark, folder, "tree_lines"))


def series_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between a branch's series and patch folders that make pruning unreliable."""
    return audit.series_mismatches(read_table(spark, folder, "tree_lines"))


def branch_patch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the patch overlap and number of conflicting decisions for each pair of branches."""
    return sharing.compute_branch_overlap(read_table(spark, folder, "tree_lines"))


def reusable_backports(spark: SparkSession, folder: str) -> DataFrame:
    """Find a patch on another branch for each pending fix, preferring the oldest kernel."""
    return sharing.reusable_backports(
        *read_tables(spark, folder, "fixes", "tree_lines")
    )


def match_untagged_patches(
    spark: SparkSession, folder: str, threshold: float = 0.6
) -> DataFrame:
    """Match patches without a valid commit tag, which pruning misses, to upstream commits."""
    tree, commits = read_tables(spark, folder, "tree_lines", "commits")
    return patch_matching.match_untagged_patches(tree, commits, threshold)


def backport_fidelity(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each tagged backport has exactly the same changes as its upstream commit."""
    return hunks.backport_fidelity(*read_tables(spark, folder, "tree_lines", "commits"))


def backport_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find hunks of outstanding fixes that overlap lines already patched on their branch."""
    store = Snapshot.latest(spark, folder)
    commits = store.read("commits")
    tree = store.read("tree_lines")
    return hunks.backport_collisions(get_unsettled_pending_fixes(store), commits, tree)


def rebase_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patches, fixes and security items resolved by rebasing onto each newer version."""
    table_names = "fixes", "cve_fixes", "commits", "release_tags", "tree_lines"
    return rebasing.rebase_impact(*read_tables(spark, folder, *table_names))


def stable_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find commits in a branch's stable series that it has not applied, blacklisted or tracked."""
    tables = read_tables(spark, folder, "fixes", "commits", "tree_lines")
    return rebasing.stable_series_gaps(*tables)
