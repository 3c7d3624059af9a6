"""Queries about pending fixes that came through a stable series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graftwork.functions.staging import stage
from graftwork.operators import stable
from graftwork.operators.trees import MAIN_PATCH_FOLDER
from graftwork.plans.listings import get_resolved_pending_fixes
from graftwork.sources.snapshots import Snapshot


def stable_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the stable-series patch files for each pending fix."""
    store = Snapshot.latest(spark, folder)
    patches = stable.find_stable_patches(
        stage(get_resolved_pending_fixes(store)), store.read("tree_lines")
    )
    return patches.select("id", "path", "version", "full_sha")


def stable_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending fixes added to a stable series only as prerequisites, with their dependents."""
    store = Snapshot.latest(spark, folder)
    return stable.find_stable_dependencies(
        stage(get_resolved_pending_fixes(store)), store.read("tree_lines")
    )


def dependency_status(
    spark: SparkSession, folder: str, patch_folder: str = MAIN_PATCH_FOLDER
) -> DataFrame:
    """Check whether each prerequisite's dependent commit is in the ledger or in the tree."""
    status = _get_prerequisite_status(Snapshot.latest(spark, folder), patch_folder)
    return status.select("id", "branch", "dep", "tracked", "in_tree")


def blacklist_suggestions(
    spark: SparkSession, folder: str, patch_folder: str = MAIN_PATCH_FOLDER
) -> DataFrame:
    """Suggest blacklist entries for prerequisites whose dependent commit is not on the branch."""
    return stable.suggest_blacklist_entries(
        _get_prerequisite_status(Snapshot.latest(spark, folder), patch_folder)
    )


def stable_dependency_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each pending prerequisite transitively to its final dependent commit."""
    store = Snapshot.latest(spark, folder)
    commits = store.read("commits")
    tree = store.read("tree_lines")
    return stable.resolve_dependency_chains(
        get_resolved_pending_fixes(store), commits, tree
    )


def _get_prerequisite_status(store: Snapshot, patch_folder: str) -> DataFrame:
    fixes = store.read("fixes")
    tree = store.read("tree_lines")
    return stable.get_prerequisite_status(
        get_resolved_pending_fixes(store), fixes, tree, patch_folder
    )
