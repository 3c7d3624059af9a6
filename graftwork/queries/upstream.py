"""Queries over upstream history: hashes, trailers, releases and follow-up fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graftwork.functions.staging import run_concurrently
from graftwork.operators import descriptions, followups, history, releases
from graftwork.plans import listings
from graftwork.sources.snapshots import Snapshot, read_table, read_tables


def resolve_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each upstream hash in both ledgers to a commit, or flag it unknown or ambiguous."""
    fixes, cve_items, commits = read_tables(
        spark, folder, "fixes", "cve_fixes", "commits"
    )
    return history.resolve_hashes(
        fixes.select("sha").unionByName(cve_items.select("sha")), commits
    )


def fixes_trailers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the commits referenced by each commit's ``Fixes:`` trailers."""
    return history.extract_fixes_trailers(read_table(spark, folder, "commits"))


def touched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files changed by each commit, split into directory and file name."""
    return history.explode_changed_files(
        read_table(spark, folder, "commits").select("full_sha", "files")
    )


def containing_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first release tag that contains each commit."""
    snapshot = Snapshot.latest(spark, folder)
    hashes = snapshot.read("commits").select("full_sha")
    return releases.with_release(hashes, listings.get_first_releases(snapshot))


def described_release_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commit's release in ``git describe`` form, including the merge-parent suffix."""
    return descriptions.describe_commits(
        *read_tables(spark, folder, "commits", "release_tags")
    )


def trailer_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the release that introduced the bug referenced by each ``Fixes:`` trailer."""
    snapshot = Snapshot.latest(spark, folder)
    commits = snapshot.read("commits")
    trailers, first_releases = run_concurrently(
        spark,
        lambda: history.resolve_trailers(
            history.extract_fixes_trailers(commits), commits
        ),
        lambda: listings.get_first_releases(snapshot),
    )
    return releases.with_trailer_release(trailers, first_releases)


def release_defect_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of commits fixed later and the time to first fix for each release."""
    snapshot = Snapshot.latest(spark, folder)
    commits = snapshot.read("commits")
    first_releases, fix_links = run_concurrently(
        spark,
        lambda: listings.get_first_releases(snapshot),
        lambda: history.build_fix_links(commits),
    )
    return releases.release_defect_stats(commits, first_releases, fix_links)


def missing_followup_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return follow-up fixes to a branch's commits that are not applied, blacklisted or tracked."""
    tables = read_tables(spark, folder, "fixes", "commits", "tree_lines")
    return followups.find_missing_followups(*tables)


def followup_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transitive closure of follow-up fixes for each commit awaiting backport."""
    return followups.followup_closure(*read_tables(spark, folder, "fixes", "commits"))


def fix_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each pending fix's branch is affected by the bug."""
    tables = read_tables(
        spark, folder, "fixes", "commits", "release_tags", "tree_lines"
    )
    return followups.fix_applicability(*tables)
