"""Compare each branch against newer upstream versions and its own stable series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.hashes import short_hash
from graftwork.functions.joins import union_all
from graftwork.functions.staging import run_concurrently, stage, stage_concurrently
from graftwork.functions.text import capture
from graftwork.functions.versions import parse_version, format_version
from graftwork.operators import trees
from graftwork.operators.cve_ledger import open_items
from graftwork.operators.fix_ledger import pending_fixes
from graftwork.operators.history import resolve_commits
from graftwork.operators.merging import LEDGER_KEY
from graftwork.operators.releases import find_first_versions

_SETTLED_COUNT_COLUMNS = {
    "fix": "fixes_settled",
    "item": "items_settled",
    "patch": "patches_dropped",
}
_NEVER_SENTINEL = (1 << 31) - 1


def rebase_impact(
    fixes: DataFrame,
    items: DataFrame,
    commits: DataFrame,
    tags: DataFrame,
    tree: DataFrame,
) -> DataFrame:
    """Count the fixes, items and patches a rebase would settle, per branch and newer tagged version.

    Each is counted once, under the first version that includes it, followed by a cumulative sum
    over versions. A patch is dropped only once all its commits are included; untagged patches are
    always kept.
    """

    def select_hashes(kind: str, df: DataFrame, name: Column) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "branch", name.alias("name"), "sha")

    hashes = union_all(
        [
            select_hashes("fix", pending_fixes(fixes), F.col("id").cast("string")),
            select_hashes("item", open_items(items), F.col("id").cast("string")),
            select_hashes("patch", trees.patch_commit_tags(tree), F.col("path")),
        ]
    )
    # Safe to collect to the driver: the tag grammar allows at most 100,000 distinct versions.
    matched_tags = tags.join(commits, "full_sha", "left_semi")
    tag_versions = matched_tags.select(
        parse_version("tag", patterns.RELEASE_TAG)
    ).distinct()
    first_versions, resolved, branches, target_versions = run_concurrently(
        tree.sparkSession,
        lambda: stage(find_first_versions(commits, tags)),
        lambda: resolve_commits(stage(hashes), "sha", commits),
        lambda: stage(trees.extract_branch_versions(tree)),
        lambda: [
            version for (version,) in tag_versions.collect() if version is not None
        ],
    )
    # Avoid skew on null join keys: unresolved hashes get a non-matching key derived from the hash.
    counts = (
        resolved.withColumn(
            "full_sha", F.coalesce("full_sha", F.concat(F.lit("?"), "sha"))
        )
        .join(first_versions, "full_sha", "left")
        .groupBy("name", "kind", "branch")
        .agg(
            F.max(F.coalesce("first_kver", F.lit(_NEVER_SENTINEL))).alias("target_kver")
        )
        .groupBy("branch", "target_kver")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in _SETTLED_COUNT_COLUMNS
            )
        )
    )
    patch_counts = (
        trees.filter_patch_lines(tree)
        .groupBy("branch")
        .agg(F.count_distinct("path").alias("all"))
    )
    cumulative_window = Window.partitionBy("branch").orderBy("target_kver")
    return (
        branches.withColumn(
            "target_kver", F.explode(F.lit(target_versions).cast("array<int>"))
        )
        .join(counts, ["branch", "target_kver"], "left")
        .withColumns(
            {
                name: F.sum(F.zeroifnull(kind)).over(cumulative_window)
                for kind, name in _SETTLED_COUNT_COLUMNS.items()
            }
        )
        .filter(F.col("target_kver") > F.col("kver"))
        .join(patch_counts, "branch", "left")
        .withColumn("patches_kept", F.zeroifnull("all") - F.col("patches_dropped"))
        .select(
            "branch",
            "target_kver",
            "kver",
            *_SETTLED_COUNT_COLUMNS.values(),
            "patches_kept",
        )
    )


def stable_series_gaps(
    fixes: DataFrame, commits: DataFrame, tree: DataFrame
) -> DataFrame:
    """Find commits that a branch's stable series has queued, or released above the branch's patch
    level, and that the branch does not carry, blacklist or track in the ledger."""
    line, level = F.col("line"), F.col("level")
    stable_patches = (
        trees.filter_repo_lines(tree, trees.STABLE)
        .filter(line.startswith("commit ") | line.contains("pstream "))
        .filter(
            line.rlike(patterns.UPSTREAM_QUOTE)
            & F.col("path").rlike(patterns.SERIES_PATH)
        )
        .groupBy("path")
        .agg(
            F.min_by(capture(line, patterns.UPSTREAM_QUOTE), "line_no").alias("quoted")
        )
    )
    branches = trees.extract_branch_patch_levels(tree).withColumn(
        "series", format_version(F.col("kver"))
    )
    stable_patches, branches = stage_concurrently(stable_patches, branches)
    queued_series, released_series, release_level = (
        capture("path", patterns.SERIES_PATH, group) for group in (1, 2, 3)
    )
    return (
        resolve_commits(stable_patches, "quoted", commits)
        .filter(F.col("full_sha").isNotNull())
        .withColumns(
            {
                "series": F.coalesce(queued_series, released_series),
                "level": release_level.cast("int"),
            }
        )
        .join(branches, "series")
        .filter(level.isNull() | (level > F.col("patch_level")))
        .groupBy("full_sha", "branch", "series")
        .agg(F.min(level).alias("first_level"), F.min("path").alias("path"))
        .withColumn("sha", short_hash("full_sha"))
        .join(
            trees.extract_evidence_lines(tree).select(*LEDGER_KEY).distinct(),
            LEDGER_KEY,
            "left_anti",
        )
        .join(fixes, LEDGER_KEY, "left_anti")
        .join(commits.select("full_sha", "subject"), "full_sha")
        .select("branch", "full_sha", "series", "first_level", "path", "subject")
    )
