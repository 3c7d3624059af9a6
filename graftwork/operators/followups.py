"""Find upstream follow-up fixes and the branches they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.hashes import SHORT_LENGTH, short_hash
from graftwork.functions.joins import flag_matches, join_aggregate, prefilter_by_keys
from graftwork.functions.staging import run_concurrently, stage
from graftwork.graphs.paths import shortest_depths
from graftwork.operators.fix_ledger import pending_fixes
from graftwork.operators.history import (
    build_fix_links,
    extract_fixes_trailers,
    resolve_commits,
    resolve_fixes,
    get_resolved_fixes,
)
from graftwork.operators.merging import LEDGER_KEY
from graftwork.operators.releases import find_first_versions
from graftwork.operators.trees import (
    extract_branch_versions,
    patch_commit_tags,
    find_settled_commits,
)


def find_missing_followups(
    fixes: DataFrame, commits: DataFrame, tree: DataFrame
) -> DataFrame:
    """Find fixes for backported commits that the branch has not applied, rejected or tracked."""
    return (
        _find_required_followups(commits, tree)
        .join(fixes, LEDGER_KEY, "left_anti")
        .join(commits.select("full_sha", "subject"), "full_sha")
        .select("branch", "full_sha", "target_sha", "subject")
    )


def find_untracked_exposure(
    items: DataFrame, commits: DataFrame, tree: DataFrame
) -> DataFrame:
    """Find branches that carry a vulnerable commit whose fix is not applied, rejected or tracked.

    A security fix is a commit with a ledger item on any branch; ``ref`` comes from its first item.
    """
    tracked = resolve_commits(items, "sha", commits).select(
        "id", "branch", "full_sha", "ref"
    )
    tracked = stage(tracked.dropna())
    security_fixes = tracked.groupBy("full_sha").agg(F.min_by("ref", "id").alias("ref"))
    return (
        join_aggregate(
            _find_required_followups(commits, tree),
            security_fixes,
            ["full_sha"],
            "inner",
        )
        .join(tracked, ["full_sha", "branch"], "left_anti")
        .select("branch", "full_sha", "target_sha", "ref")
    )


def followup_alerts(
    incoming: DataFrame, commits: DataFrame, settled: DataFrame
) -> DataFrame:
    """Return ``(branch, full_sha, target)`` for ``incoming`` commits not yet in ``commits`` that fix
    a commit the branch carries. ``settled`` is the output of ``find_settled_commits``.
    """
    links = stage(
        extract_fixes_trailers(incoming)
        .filter(F.length("target") >= SHORT_LENGTH)
        .select("full_sha", short_hash("target").alias("target"))
    )
    referenced_hashes = links.select(
        F.explode(F.array("target", short_hash("full_sha"))).alias("sha")
    )
    existing_commits = prefilter_by_keys(commits, links.select("full_sha"))
    new_links = links.join(existing_commits, "full_sha", "left_anti")
    alerts = _find_unsettled_followups(
        new_links, prefilter_by_keys(settled, referenced_hashes)
    )
    return alerts.select("branch", "full_sha", "target").distinct()


def followup_closure(fixes: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the transitive closure of follow-up fixes for each commit awaiting backport."""
    start_nodes = get_resolved_fixes(pending_fixes(fixes), commits).select(
        F.col("full_sha").alias("start")
    )
    edges = (
        build_fix_links(commits)
        .select("target_sha", "full_sha")
        .toDF("source", "target")
    )
    return shortest_depths(start_nodes, edges).toDF("full_sha", "followup_sha", "depth")


def fix_applicability(
    fixes: DataFrame, commits: DataFrame, tags: DataFrame, tree: DataFrame
) -> DataFrame:
    """Classify pending fixes by whether the branch has the bug in its base version or a patch."""
    with_commits = resolve_fixes(pending_fixes(fixes), commits).select(
        "id", "branch", "full_sha"
    )
    versions, links, staged_fixes, branches = run_concurrently(
        fixes.sparkSession,
        lambda: stage(find_first_versions(commits, tags)),
        lambda: stage(build_fix_links(commits)),
        lambda: stage(with_commits),
        lambda: stage(extract_branch_versions(tree)),
    )
    pending = staged_fixes.join(branches, "branch", "left")
    targets = (
        pending.join(links, "full_sha")
        .join(versions.toDF("target_sha", "target_kver"), "target_sha", "left")
        .withColumn("sha", short_hash("target_sha"))
    )
    has_bug = F.col("carried") | F.coalesce(
        F.col("target_kver") <= F.col("kver"), F.lit(False)
    )
    exposure = (
        flag_matches(targets, patch_commit_tags(tree).select(*LEDGER_KEY), "carried")
        .groupBy("id")
        .agg(F.bool_or(has_bug).alias("affected"))
    )
    verdict = (
        F.when(F.col("full_sha").isNull(), "unresolved")
        .when(F.col("kver").isNull(), "no_version")
        .when(F.col("fix_kver") <= F.col("kver"), "in_base")
        .when(F.col("affected").isNull(), "no_target")
        .when(F.col("affected"), "affected")
        .otherwise("not_affected")
    )
    return (
        pending.join(versions.toDF("full_sha", "fix_kver"), "full_sha", "left")
        .join(exposure, "id", "left")
        .select("id", "branch", "kver", "fix_kver", verdict.alias("verdict"))
    )


def _find_required_followups(commits: DataFrame, tree: DataFrame) -> DataFrame:
    links, settled = run_concurrently(
        tree.sparkSession,
        lambda: build_fix_links(commits),
        lambda: stage(find_settled_commits(tree).select(*LEDGER_KEY, "carried")),
    )
    return _find_unsettled_followups(
        links.withColumn("target", short_hash("target_sha")), settled
    )


def _find_unsettled_followups(links: DataFrame, settled: DataFrame) -> DataFrame:
    """Join links to branches that carry the ``target`` but have not applied or rejected the fix."""
    carried_commits = settled.filter("carried").select(
        "branch", F.col("sha").alias("target")
    )
    return (
        links.join(carried_commits, "target")
        .withColumn("sha", short_hash("full_sha"))
        .join(settled.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
    )
