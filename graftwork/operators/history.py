"""Resolve abbreviated hashes to upstream commits and parse commit messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.hashes import HashSearch, lower_hex, short_hash
from graftwork.functions.joins import join_aggregate, prefilter_by_keys
from graftwork.functions.staging import stage
from graftwork.functions.text import split_lines


def resolve_commits(
    df: DataFrame, prefix_col: str, commits: DataFrame, into: str = "full_sha"
) -> DataFrame:
    """Add a ``matches`` count and ``into``, the full hash uniquely matching ``prefix_col``, or null.

    Prefixes may have any length. ``df`` is read several times, so stage it if it is expensive.
    """
    lookup = _lookup_commits_by_prefix(df, prefix_col, commits).withColumnRenamed(
        "full_sha", into
    )
    return join_aggregate(df, lookup, [prefix_col]).fillna(0, ["matches"])


def resolve_hashes(hashes: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each distinct ``sha`` with its ``matches`` count, ``status`` and ``full_sha``."""
    resolved = hashes.distinct().join(
        _lookup_commits_by_prefix(hashes, "sha", commits), "sha", "left"
    )
    status = resolution_status().alias("status")
    return resolved.fillna(0, ["matches"]).select("sha", "matches", status, "full_sha")


def get_referenced_commits(fixes: DataFrame, commits: DataFrame) -> DataFrame:
    """Add a 12-digit ``sha`` to commits, keeping only referenced ones if ``fixes`` is small."""
    return prefilter_by_keys(
        commits.withColumn("sha", short_hash("full_sha")), fixes.select("sha")
    )


def resolve_fixes(fixes: DataFrame, commits: DataFrame, *detail_cols: str) -> DataFrame:
    """Add ``matches``, ``full_sha`` and commit ``detail_cols`` to rows with a 12-digit ``sha``."""
    return resolve_fixes_against(
        fixes, get_referenced_commits(fixes, commits), *detail_cols
    )


def resolve_fixes_against(
    fixes: DataFrame, commits: DataFrame, *detail_cols: str
) -> DataFrame:
    """Like ``resolve_fixes``, but with ``commits`` precomputed by ``get_referenced_commits``."""
    return fixes.join(
        _aggregate_by_prefix(commits, "sha", *detail_cols), "sha", "left"
    ).fillna(0, ["matches"])


def get_resolved_fixes(
    fixes: DataFrame, commits: DataFrame, *detail_cols: str
) -> DataFrame:
    """Return the rows of ``resolve_fixes`` whose hash matches exactly one commit."""
    resolved = resolve_fixes(fixes, commits, *detail_cols)
    return resolved.filter(F.col("full_sha").isNotNull()).drop("matches")


def resolution_status() -> Column:
    """Map the ``matches`` count to ``ok``, ``unknown`` or ``ambiguous``."""
    matches = F.col("matches")
    return (
        F.when(matches == 1, "ok").when(matches == 0, "unknown").otherwise("ambiguous")
    )


def extract_fixes_trailers(commits: DataFrame) -> DataFrame:
    """Extract message lines that reference the commit being fixed, with its hash as ``target``."""
    line = F.col("line")
    lines = F.posexplode(split_lines(F.col("body"))).alias("line_no", "line")
    target = lower_hex(F.regexp_extract(line, patterns.FIXES_TRAILER, 1))
    return (
        commits.filter(_may_contain_trailer(F.col("body")))
        .select("full_sha", lines)
        .filter(_may_contain_trailer(line) & line.rlike(patterns.FIXES_TRAILER))
        .select(
            "full_sha", F.col("line_no").cast("bigint"), "line", target.alias("target")
        )
    )


def resolve_trailers(trailers: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``target_sha`` to trailers; it is null if their ``target`` does not resolve."""
    return resolve_commits(stage(trailers), "target", commits, into="target_sha")


def build_fix_links(commits: DataFrame) -> DataFrame:
    """Return distinct pairs of fixing commit (``full_sha``) and fixed commit (``target_sha``)."""
    links = resolve_trailers(
        extract_fixes_trailers(commits).select("full_sha", "target"), commits
    )
    return (
        links.select("full_sha", "target_sha")
        .filter(F.col("target_sha").isNotNull())
        .distinct()
    )


def explode_changed_files(changes: DataFrame) -> DataFrame:
    """Explode ``files`` into one row per path: ``file_no``, ``dir`` (``.`` for root), ``file``."""
    other_cols = [name for name in changes.columns if name != "files"]
    path = F.col("path")
    filename = F.substring_index("path", "/", -1)
    directory = F.when(
        path.contains("/"), F.left(path, F.length(path) - F.length(filename) - 1)
    )
    return changes.select(
        *other_cols, F.posexplode("files").alias("file_no", "path")
    ).select(
        *other_cols,
        "file_no",
        directory.otherwise(".").alias("dir"),
        filename.alias("file"),
    )


def _lookup_commits_by_prefix(
    df: DataFrame, prefix_col: str, commits: DataFrame
) -> DataFrame:
    prefixes = HashSearch(df, prefix_col).in_prefixes(
        commits.select("full_sha"), "full_sha"
    )
    return _aggregate_by_prefix(prefixes, prefix_col)


def _aggregate_by_prefix(
    commits: DataFrame, prefix_col: str, *detail_cols: str
) -> DataFrame:
    """Count ``matches`` per prefix; ``full_sha`` and ``detail_cols`` are null if it is ambiguous."""
    is_unique = F.count("*") == 1
    return commits.groupBy(prefix_col).agg(
        F.count("*").alias("matches"),
        *(
            F.when(is_unique, F.any_value(name)).alias(name)
            for name in ("full_sha", *detail_cols)
        ),
    )


def _may_contain_trailer(text: Column) -> Column:
    return text.contains("ixes:") | text.contains("stable")
