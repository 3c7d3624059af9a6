"""Identify fixes that a stable series includes only as prerequisites for another commit.

A stable patch mentions its upstream hash. A ``Stable-dep-of:`` line in it names the *dependency*:
the commit for which the patch is a prerequisite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.hashes import FULL_LENGTH, HashSearch, explode_hex_substrings
from graftwork.functions.joins import (
    collect_filter_values,
    flag_matches,
    join_aggregate,
    prefilter_by_keys,
)
from graftwork.functions.staging import stage
from graftwork.functions.text import any_of, capture
from graftwork.graphs.paths import find_chain_ends
from graftwork.operators.history import resolve_commits
from graftwork.operators.trees import (
    BLACKLIST_FILE,
    MAIN_PATCH_FOLDER,
    STABLE,
    filter_repo_lines,
)

DEPENDENCY_MARKER = "Stable-dep-of"

_SERIES_COMMIT_KEY = ["full_sha", "version"]


def filter_series_lines(tree: DataFrame, fixes: DataFrame) -> DataFrame:
    """Prefilter the stable tree to the series through which the given fixes were proposed."""
    versions = collect_filter_values(_with_series_version(fixes), "version")
    if versions is None:
        return tree
    prefixes = (
        template.format(version)
        for version in versions
        for template in ("queue-{}/", "releases/{}.")
    )
    return tree.filter(any_of(F.col("path").startswith(prefix) for prefix in prefixes))


def find_stable_patches(resolved_fixes: DataFrame, tree: DataFrame) -> DataFrame:
    """Join each fix proposed through a stable series to that series' files mentioning its hash."""
    series_fixes = _select_series_fixes(resolved_fixes)
    return series_fixes.join(
        prefilter_by_keys(
            _extract_hash_mentions(tree), series_fixes.select(_SERIES_COMMIT_KEY)
        ).distinct(),
        _SERIES_COMMIT_KEY,
    )


def find_stable_dependencies(resolved_fixes: DataFrame, tree: DataFrame) -> DataFrame:
    """Collect the dependency lines in each fix's stable patches and extract the first line's hash.

    Fixes without dependency lines are omitted.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("path", "line_no", "line")))[
        "line"
    ]
    return (
        find_stable_patches(resolved_fixes, tree)
        .join(_filter_dependency_lines(tree), "path")
        .groupBy("id", "branch", "full_sha")
        .agg(sorted_lines.alias("dep_lines"))
        .withColumn("dep", capture(F.col("dep_lines")[0], patterns.STABLE_DEPENDENCY))
    )


def extract_series_dependencies(tree: DataFrame) -> DataFrame:
    """Return ``(full_sha, version, dep)`` for every commit with a dependency in a stable series.

    Only the first dependency line, ordered by path and line number, is used. If it contains no
    hash, the commit has no dependency.
    """
    first_lines = _filter_dependency_lines(tree).groupBy("path")
    first_lines = first_lines.agg(F.min_by("line", "line_no").alias("line"))
    return (
        join_aggregate(_extract_hash_mentions(tree), first_lines, ["path"], "inner")
        .groupBy(*_SERIES_COMMIT_KEY)
        .agg(capture(F.min_by("line", "path"), patterns.STABLE_DEPENDENCY).alias("dep"))
        .filter(F.col("dep").isNotNull())
    )


def find_prerequisite_fixes(
    resolved_fixes: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return the fixes with a ``dep`` in their own series (see ``extract_series_dependencies``)."""
    return _select_series_fixes(resolved_fixes).join(dependencies, _SERIES_COMMIT_KEY)


def get_prerequisite_status(
    resolved_fixes: DataFrame,
    fixes: DataFrame,
    tree: DataFrame,
    patch_folder: str = MAIN_PATCH_FOLDER,
) -> DataFrame:
    """Apply ``with_dependency_status`` to the resolved fixes that are prerequisites."""
    prerequisites = find_prerequisite_fixes(
        resolved_fixes, extract_series_dependencies(tree)
    )
    return with_dependency_status(prerequisites, fixes, tree, patch_folder)


def with_dependency_status(
    prerequisites: DataFrame,
    fixes: DataFrame,
    tree: DataFrame,
    patch_folder: str = MAIN_PATCH_FOLDER,
) -> DataFrame:
    """Flag each ``dep`` as ``tracked`` if the branch has it in the ledger, done or not, and as
    ``in_tree`` if the branch mentions it anywhere in ``patch_folder`` or in the blacklist.
    """
    prerequisites = stage(prerequisites.select("id", "branch", "full_sha", "dep"))
    search = HashSearch(prerequisites, "dep", scope=["branch"])
    tracked = search.in_prefixes(fixes, "sha").select("branch", "dep")
    path = F.col("path")
    candidate_lines = filter_repo_lines(tree).filter(
        path.startswith(patch_folder) | (path == BLACKLIST_FILE)
    )
    mentioned = search.in_lines(candidate_lines)
    return flag_matches(
        flag_matches(prerequisites, tracked, "tracked"), mentioned, "in_tree"
    )


def suggest_blacklist_entries(status: DataFrame) -> DataFrame:
    """Build blacklist entries for fixes whose dependency the branch neither tracks nor mentions."""
    entry = F.concat(
        "full_sha", F.lit(f" # {DEPENDENCY_MARKER}: "), "dep", F.lit(" not included")
    )
    return status.filter(~F.col("tracked") & ~F.col("in_tree")).select(
        "id", "branch", "full_sha", "dep", entry.alias("entry")
    )


def resolve_dependency_chains(
    resolved_fixes: DataFrame, commits: DataFrame, tree: DataFrame
) -> DataFrame:
    """Follow each prerequisite's dependency chain, within its series, to the final commit."""

    def build_node_id(sha_column: str) -> Column:
        return F.concat(sha_column, F.lit("@"), "version")

    dependencies = stage(extract_series_dependencies(tree))
    edges = stage(
        resolve_commits(dependencies, "dep", commits, into="dep_sha").withColumns(
            {"node": build_node_id("full_sha"), "next": build_node_id("dep_sha")}
        )
    )
    last_edges = edges.select("node", "dep", "dep_sha").toDF(
        "last", "last_dep", "last_sha"
    )
    outcome = (
        F.when(F.col("cyclic"), "cycle")
        .when(F.col("last_sha").isNull(), "unresolved")
        .otherwise("end")
    )
    return (
        _select_series_fixes(resolved_fixes)
        .select("id", build_node_id("full_sha").alias("node"))
        .join(find_chain_ends(edges.select("node", "next")), "node")
        .join(last_edges, "last")
        .select(
            "id",
            F.col("hops").cast("int"),
            "last_dep",
            "last_sha",
            outcome.alias("outcome"),
        )
    )


def _select_series_fixes(resolved_fixes: DataFrame) -> DataFrame:
    return _with_series_version(resolved_fixes).select(
        "id", "branch", "full_sha", "version"
    )


def _with_series_version(fixes: DataFrame) -> DataFrame:
    stable_fixes = fixes.filter(F.col("via").rlike(patterns.STABLE_VIA))
    return stable_fixes.withColumn(
        "version", F.regexp_extract("via", patterns.STABLE_VIA, 1)
    )


def _extract_hash_mentions(tree: DataFrame) -> DataFrame:
    """Return ``(path, full_sha, version)`` per full hash in a stable file, including duplicates.

    ``queue-6.1/`` belongs to version 6.1, and ``releases/6.1.9/`` to both 6 and 6.1.
    """
    parts = F.split(capture("path", patterns.STABLE_RELEASE_PATH), r"\.")
    release_versions = F.transform(
        parts, lambda _, index: F.array_join(F.slice(parts, 1, index + 1), ".")
    )
    versions = F.coalesce(
        release_versions, F.array(capture("path", patterns.STABLE_QUEUE_PATH))
    )
    lines = filter_repo_lines(tree, STABLE).select("path", "line")
    mentions = explode_hex_substrings(lines, "full_sha", FULL_LENGTH, FULL_LENGTH)
    return mentions.withColumn("version", F.explode(versions)).filter(
        F.col("version").isNotNull()
    )


def _filter_dependency_lines(tree: DataFrame) -> DataFrame:
    lines = filter_repo_lines(tree, STABLE).filter(
        F.col("line").contains(DEPENDENCY_MARKER)
    )
    return lines.select("path", "line_no", "line")
