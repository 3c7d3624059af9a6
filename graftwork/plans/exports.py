"""Export the reviewed backlog as a backport queue for each branch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from graftwork.functions.staging import run_concurrently, stage
from graftwork.operators import queueing, stable
from graftwork.operators.trees import MAIN_PATCH_FOLDER
from graftwork.plans import listings
from graftwork.sources.files import write_files
from graftwork.sources.snapshots import Snapshot


def export_queue(
    store: Snapshot,
    output_dir: str,
    patch_folder: str = MAIN_PATCH_FOLDER,
    subsys: str | None = None,
    branch: str | None = None,
) -> DataFrame:
    """Write patches, series lines and blacklist entries for the fixes that branches still need.

    ``output_dir`` must be a new directory and is created atomically. The store is not modified.
    Returns the action taken for each fix.
    """
    pending = stage(listings.get_unsettled_pending_fixes(store, subsys, branch))

    def build_blacklist_entries() -> DataFrame:
        fixes = store.read("fixes")
        tree = store.read("tree_lines")
        status = stable.get_prerequisite_status(pending, fixes, tree, patch_folder)
        return stable.suggest_blacklist_entries(status)

    blacklist, releases = run_concurrently(
        store.spark, build_blacklist_entries, lambda: listings.get_first_releases(store)
    )
    commits = store.read("commits")
    queue = stage(
        queueing.build_backport_queue(
            pending, blacklist, commits, releases, patch_folder
        )
    )
    write_files(queueing.build_queue_files(queue), output_dir)
    return queue
