"""Extract versions and carried or blacklisted commits from the product branches' source trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.text import any_of, matches_glob
from graftwork.functions.versions import parse_version

SOURCE = "source"
STABLE = "stable"

# Source tree layout.
PATCH_FOLDER_PREFIX = "patches."
MAIN_PATCH_FOLDER = "patches.distro/"
BLACKLIST_FILE = "blacklist.conf"
SERIES_FILE = "series.conf"
VERSION_FILE = "rpm/config.sh"


def filter_repo_lines(tree: DataFrame, repo: str = SOURCE) -> DataFrame:
    """Return the lines of one repository."""
    return tree.filter(F.col("repo") == repo).drop("repo")


def filter_patch_lines(tree: DataFrame) -> DataFrame:
    """Return the lines of every patch in the source trees."""
    return filter_repo_lines(tree).filter(F.col("path").startswith(PATCH_FOLDER_PREFIX))


def search_tree(
    tree: DataFrame,
    pattern: str,
    globs: Sequence[str] = ("*",),
    repo: str = SOURCE,
    branches: Sequence[str] | None = None,
    files_only: bool = False,
) -> DataFrame:
    """Return the lines that match a regular expression, in paths that match any of the globs."""
    in_scope = any_of(matches_glob(F.col("path"), glob) for glob in globs)
    if branches is not None:
        in_scope &= F.col("branch").isin(list(branches))
    # (?d) makes "." and "$" treat a carriage return as an ordinary character, as grep does.
    matches = filter_repo_lines(tree, repo).filter(
        in_scope & F.col("line").rlike(f"(?d){pattern}")
    )
    return matches.select("branch", "path").distinct() if files_only else matches


def extract_branch_versions(tree: DataFrame) -> DataFrame:
    """Return ``(branch, kver)`` from each branch's first version line, ignoring any later ones."""
    return extract_branch_patch_levels(tree).drop("patch_level")


def extract_branch_patch_levels(tree: DataFrame) -> DataFrame:
    """Return each branch's version and ``patch_level``: 2 for 5.10.2, or 0 if unspecified."""
    patch_level = F.zeroifnull(
        F.regexp_extract("line", patterns.SOURCE_VERSION, 3).try_cast("double")
    )
    return (
        filter_repo_lines(tree)
        .filter(
            (F.col("path") == VERSION_FILE) & F.col("line").startswith("SRCVERSION=")
        )
        .groupBy("branch")
        .agg(
            F.min_by(parse_version("line", patterns.SOURCE_VERSION), "line_no").alias(
                "kver"
            ),
            F.min_by(patch_level, "line_no").alias("patch_level"),
        )
        .filter(F.col("kver").isNotNull())
    )


def patch_commit_tags(tree: DataFrame) -> DataFrame:
    """Extract the upstream commit hash from every ``Git-commit`` tag in the patches."""
    sha = F.regexp_extract("line", patterns.COMMIT_TAG, 1).alias("sha")
    return (
        filter_repo_lines(tree)
        .filter(_is_commit_tag())
        .select("branch", "path", "line_no", sha)
    )


def find_untagged_patches(tree: DataFrame) -> DataFrame:
    """Return ``(path, branch)`` for every patch without a valid commit tag."""
    patches = filter_patch_lines(tree).groupBy("path", "branch")
    return (
        patches.agg(F.count_if(_is_commit_tag()).alias("tags"))
        .filter("tags = 0")
        .drop("tags")
    )


def blacklist_entries(tree: DataFrame) -> DataFrame:
    """Extract the upstream commit hash from every entry in each branch's blacklist."""
    sha = F.regexp_extract("line", patterns.LEADING_HASH, 1).alias("sha")
    return (
        filter_repo_lines(tree)
        .filter(_is_blacklist_entry())
        .select("branch", "line_no", "path", sha)
    )


def extract_evidence_lines(tree: DataFrame) -> DataFrame:
    """Read commit tags and blacklist entries in one scan: ``(branch, sha, path, blacklisted)``."""
    blacklisted = F.col("path") == BLACKLIST_FILE
    sha = F.when(
        blacklisted, F.regexp_extract("line", patterns.LEADING_HASH, 1)
    ).otherwise(F.regexp_extract("line", patterns.COMMIT_TAG, 1))
    return (
        filter_repo_lines(tree)
        .filter(is_evidence())
        .select("branch", sha.alias("sha"), "path", blacklisted.alias("blacklisted"))
    )


def find_settled_commits(tree: DataFrame) -> DataFrame:
    """Return one row per commit that a branch has ``carried`` or ``blacklisted``, or both.

    ``path`` is the file to show as evidence: the blacklist if it applies, else the last patch.
    """
    blacklisted = F.bool_or("blacklisted")
    return (
        extract_evidence_lines(tree)
        .groupBy("sha", "branch")
        .agg(
            F.bool_or(~F.col("blacklisted")).alias("carried"),
            blacklisted.alias("blacklisted"),
            F.when(blacklisted, BLACKLIST_FILE).otherwise(F.max("path")).alias("path"),
        )
    )


def tree_conflicts(tree: DataFrame) -> DataFrame:
    """Find commits that a branch both carries and blacklists, or carries in several patch files."""
    patch_path = F.when(~F.col("blacklisted"), F.col("path"))
    return (
        extract_evidence_lines(tree)
        .groupBy("branch", "sha")
        .agg(
            F.sort_array(F.collect_set(patch_path)).alias("paths"),
            F.bool_or("blacklisted").alias("blacklisted"),
        )
        .filter(F.size("paths") + F.col("blacklisted").cast("int") > 1)
    )


def is_evidence() -> Column:
    """Return a predicate matching source tree lines that are commit tags or blacklist entries."""
    return _is_commit_tag() | _is_blacklist_entry()


def _is_commit_tag() -> Column:
    # The prefix filter is pushed down to the Parquet scan, so most lines skip the regex.
    return (
        F.col("line").startswith("Git-commit:")
        & F.col("path").startswith(PATCH_FOLDER_PREFIX)
        & F.col("line").rlike(patterns.COMMIT_TAG)
    )


def _is_blacklist_entry() -> Column:
    return (F.col("path") == BLACKLIST_FILE) & F.col("line").rlike(
        patterns.LEADING_HASH
    )
