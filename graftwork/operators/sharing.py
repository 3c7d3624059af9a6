"""Find reusable backports and measure commit overlap between product branches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.staging import stage, stage_concurrently
from graftwork.operators.fix_ledger import pending_fixes
from graftwork.operators.merging import LEDGER_KEY
from graftwork.operators.trees import extract_branch_versions, extract_evidence_lines


def reusable_backports(fixes: DataFrame, tree: DataFrame) -> DataFrame:
    """Match pending fixes to patches on other branches, preferring the oldest kernel version.

    Fixes that their own branch already carries or blacklists are excluded.
    """
    first_patch = F.min(F.when(~F.col("blacklisted"), F.col("path")))
    settled_commits, versions = stage_concurrently(
        extract_evidence_lines(tree)
        .groupBy(*LEDGER_KEY)
        .agg(first_patch.alias("path")),
        extract_branch_versions(tree),
    )
    donor = F.struct(
        F.col("kver").alias("donor_kver"), F.col("branch").alias("donor_branch"), "path"
    )
    donors = (
        settled_commits.filter(F.col("path").isNotNull())
        .join(versions, "branch")
        .groupBy("sha")
        .agg(F.count("*").alias("donors"), F.min(donor).alias("best"))
    )
    return (
        pending_fixes(fixes)
        .join(settled_commits, LEDGER_KEY, "left_anti")
        .join(donors, "sha")
        .select(
            "id",
            "branch",
            "sha",
            "donors",
            "best.donor_branch",
            "best.donor_kver",
            "best.path",
        )
    )


def compute_branch_overlap(tree: DataFrame) -> DataFrame:
    """Count shared and disputed commits for every pair of branches that carry any commits.

    Commits are pre-aggregated by the sets of branches that carry and blacklist them, so branches
    are compared once per group rather than once per commit.
    """
    blacklisted = F.col("blacklisted")
    commit_groups = stage(
        extract_evidence_lines(tree)
        .groupBy("sha")
        .agg(
            _collect_branches(~blacklisted).alias("carriers"),
            _collect_branches(blacklisted).alias("refusers"),
        )
        .groupBy("carriers", "refusers")
        .agg(F.count("*").alias("commits"))
    )
    shared = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return (
        _build_comparison_table(commit_groups)
        .join(_count_agreements(commit_groups), ["branch_a", "branch_b"], "left")
        .fillna(0, ["shared", "disputed"])
        .select(
            "branch_a",
            "branch_b",
            "shared",
            (size_a - shared).alias("only_a"),
            (size_b - shared).alias("only_b"),
            (shared / (size_a + size_b - shared)).alias("jaccard"),
            "disputed",
        )
    )


def _collect_branches(condition: Column) -> Column:
    return F.sort_array(F.collect_set(F.when(condition, F.col("branch"))))


def _build_comparison_table(commit_groups: DataFrame) -> DataFrame:
    """Return one row per branch pair, with the number of commits that each branch carries."""
    return (
        commit_groups.select(F.explode("carriers").alias("branch"), "commits")
        .groupBy("branch")
        .agg(F.sum("commits").alias("size"))
        .agg(F.collect_list(F.struct("branch", "size")).alias("branches"))
        .select("branches", F.inline("branches").alias("branch_a", "size_a"))
        .select("branch_a", "size_a", F.inline("branches").alias("branch_b", "size_b"))
        .filter(F.col("branch_a") < F.col("branch_b"))
    )


def _count_agreements(commit_groups: DataFrame) -> DataFrame:
    carrier, other = F.col("carrier"), F.col("other")
    is_shared = F.array_contains("carriers", other)
    is_disputed = F.array_contains("refusers", other) | (
        is_shared & F.array_contains("refusers", carrier)
    )
    return (
        commit_groups.withColumn("involved", F.array_union("carriers", "refusers"))
        .withColumn("carrier", F.explode("carriers"))
        .withColumn("other", F.explode("involved"))
        .filter(~is_shared | (carrier < other))
        .groupBy(
            F.least(carrier, other).alias("branch_a"),
            F.greatest(carrier, other).alias("branch_b"),
        )
        .agg(
            F.sum(F.when(is_shared, F.col("commits"))).alias("shared"),
            F.sum(F.when(is_disputed, F.col("commits"))).alias("disputed"),
        )
    )
