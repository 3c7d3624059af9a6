"""Build the worklists and details that maintainers use to review pending fixes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.hashes import short_hash
from graftwork.functions.joins import (
    collect_filter_values,
    join_aggregate,
    prefilter_by_keys,
)
from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.staging import run_concurrently, stage
from graftwork.operators import history, releases, stable
from graftwork.operators.configs import BuildConfig, config_labels
from graftwork.operators.fix_ledger import BACKLOG_KEY
from graftwork.operators.trees import MAIN_PATCH_FOLDER


def build_oneline_worklist(pending: DataFrame, commits: DataFrame) -> DataFrame:
    """List pending fixes with their commit subject, numbered in work order within each backlog."""
    worklist = history.resolve_fixes(pending, commits, "subject")
    worklist = worklist.withColumn("status", history.resolution_status())
    # A backlog can be too large for one task, so number rows globally and subtract its offset.
    numbered = add_row_numbers(
        worklist.drop("matches", "full_sha"), [*BACKLOG_KEY, "id"], "place"
    )
    offsets = numbered.groupBy(*BACKLOG_KEY).agg(F.min("place").alias("first"))
    row_no = (F.col("place") - F.col("first") + 1).alias("row_no")
    return join_aggregate(numbered, offsets, BACKLOG_KEY).select(
        "id", *BACKLOG_KEY, row_no, "sha", "via", "status", "subject"
    )


def build_review_details(
    pending: DataFrame,
    fixes: DataFrame,
    commits: DataFrame,
    get_first_releases: Callable[[], DataFrame],
    tree: DataFrame,
    config: BuildConfig,
    patch_folder: str = MAIN_PATCH_FOLDER,
) -> DataFrame:
    """Return one row per pending fix, with one of three verdicts.

    ``blacklist`` rows include only a ready-to-use entry. ``review`` rows include the commit, its
    release, build options, the bugs it fixes and its stable dependency lines. ``unresolved`` means
    that the hash is unknown or ambiguous. ``fixes`` is the full ledger.

    ``get_first_releases`` returns every commit's release and runs concurrently with the other
    lookups. Other tables are filtered at scan time to the pending fixes' commits, series and branches.
    """
    referenced_commits = history.get_referenced_commits(pending, commits)
    first_releases, (findings, trailers) = run_concurrently(
        pending.sparkSession,
        get_first_releases,
        lambda: _build_branch_findings(
            pending, referenced_commits, fixes, commits, tree, config, patch_folder
        ),
    )
    required_hashes = (
        pending.select("sha").union(trailers.select(short_hash("target_sha"))).dropna()
    )
    first_releases = prefilter_by_keys(
        first_releases.withColumn("sha", short_hash("full_sha")), required_hashes
    ).drop("sha")
    # Avoid skew on null join keys: unresolved fixes join on their short hash, which never matches.
    findings = findings.withColumn("full_sha", F.coalesce("full_sha", "sha"))
    verdict = (
        F.when(F.col("full_sha").isNull(), "unresolved")
        .when(F.col("entry").isNotNull(), "blacklist")
        .otherwise("review")
    )

    def null_unless_review(name: str) -> Column:
        return F.when(F.col("verdict") == "review", F.col(name))

    text_columns = ("subject", "body", "diff", "release", "via")
    array_columns = ("configs", "trailers", "dep_lines")
    # Each input is reduced to one row per fix or commit before joining; diffs are joined last.
    return (
        releases.with_release(findings, first_releases)
        .join(_aggregate_trailers(trailers, first_releases), "full_sha", "left")
        .join(
            referenced_commits.select("full_sha", "subject", "body", "diff"),
            "full_sha",
            "left",
        )
        .withColumn("full_sha", F.nullif("full_sha", "sha"))
        .withColumn("verdict", verdict)
        .select(
            "id",
            *BACKLOG_KEY,
            "sha",
            "full_sha",
            "verdict",
            F.coalesce("entry", F.concat("full_sha", F.lit(" # "))).alias("entry"),
            *(null_unless_review(name).alias(name) for name in text_columns),
            *(
                F.coalesce(null_unless_review(name), F.array()).alias(name)
                for name in array_columns
            ),
        )
    )


def _build_branch_findings(
    pending: DataFrame,
    referenced_commits: DataFrame,
    fixes: DataFrame,
    commits: DataFrame,
    tree: DataFrame,
    config: BuildConfig,
    patch_folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the pending fixes enriched with branch-specific details, and their commits' trailers."""
    spark = pending.sparkSession
    pending_with_commits, series, branches = run_concurrently(
        spark,
        lambda: stage(
            history.resolve_fixes_against(pending, referenced_commits, "files")
        ),
        lambda: stable.filter_series_lines(tree, pending),
        lambda: collect_filter_values(pending, "branch"),
    )
    resolved = pending_with_commits.filter(F.col("full_sha").isNotNull())
    trailers, notes, labels = run_concurrently(
        spark,
        lambda: stage(
            history.resolve_trailers(
                history.extract_fixes_trailers(referenced_commits), commits
            )
        ),
        lambda: _build_stable_notes(resolved, series, fixes, tree, patch_folder),
        lambda: stage(config_labels(resolved, config.of_branches(branches))),
    )
    return (
        pending_with_commits.drop("files")
        .join(notes, "id", "left")
        .join(labels, "id", "left"),
        trailers,
    )


def _build_stable_notes(
    resolved: DataFrame,
    series: DataFrame,
    fixes: DataFrame,
    tree: DataFrame,
    patch_folder: str,
) -> DataFrame:
    dependencies = stage(stable.find_stable_dependencies(resolved, series))
    prerequisites = dependencies.filter(F.col("dep").isNotNull())
    status = stable.with_dependency_status(prerequisites, fixes, tree, patch_folder)
    blacklist_entries = stable.suggest_blacklist_entries(status).select("id", "entry")
    return stage(
        dependencies.select("id", "dep_lines").join(blacklist_entries, "id", "left")
    )


def _aggregate_trailers(trailers: DataFrame, first_releases: DataFrame) -> DataFrame:
    trailer = F.struct("line", "target", "release").alias("trailer")
    sorted_trailers = F.sort_array(F.collect_list(F.struct("line_no", trailer)))[
        "trailer"
    ]
    trailers_with_release = releases.with_trailer_release(trailers, first_releases)
    return trailers_with_release.groupBy("full_sha").agg(
        sorted_trailers.alias("trailers")
    )
