"""Integrity checks of the ledgers against registered names, commit history and source trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.hashes import HashSearch
from graftwork.functions.joins import flag_matches, union_all
from graftwork.functions.staging import stage, stage_concurrently
from graftwork.functions.text import capture
from graftwork.operators.cve_ledger import open_items
from graftwork.operators.history import resolve_hashes
from graftwork.operators.merging import CVE, FIX, LEDGER_KEY
from graftwork.operators.names import NAME_KEY, extract_ledger_names
from graftwork.operators.trees import (
    PATCH_FOLDER_PREFIX,
    SERIES_FILE,
    extract_branch_versions,
    extract_evidence_lines,
    filter_repo_lines,
)


def done_without_evidence(fixes: DataFrame, tree: DataFrame) -> DataFrame:
    """Return fixes marked done that are neither backported nor blacklisted on their branch.

    ``mentioned`` flags a case-insensitive match of the hash anywhere in the branch's tree,
    which suggests a malformed tag or entry.
    """
    evidence_keys = extract_evidence_lines(tree).select(*LEDGER_KEY).distinct()
    columns = "id", "subsys", "branch", "sha", "updated"
    unmatched = stage(
        fixes.filter("done")
        .join(evidence_keys, LEDGER_KEY, "left_anti")
        .select(*columns)
    )
    mentions = HashSearch(unmatched, "sha", scope=["branch"]).in_lines(
        filter_repo_lines(tree), any_case=True
    )
    return flag_matches(unmatched, mentions, "mentioned").select(*columns, "mentioned")


def series_mismatches(tree: DataFrame) -> DataFrame:
    """Find mismatches between each branch's series file (applied patches) and patch folders.

    Pruning relies on the folders, so it drops fixes whose patch is ``not_applied`` and misses
    patches applied from ``outside_patch_folders``. Also reports ``no_file`` and ``listed_twice``.
    """
    path = F.col("path")
    entry_count = F.col("listings")
    is_series = path == SERIES_FILE
    patch = F.when(is_series, capture("line", patterns.SERIES_ENTRY)).otherwise(path)
    problem = (
        F.when(entry_count == 0, "not_applied")
        .when(~F.col("patch").startswith(PATCH_FOLDER_PREFIX), "outside_patch_folders")
        .when(~F.col("has_file"), "no_file")
        .when(entry_count > 1, "listed_twice")
    )
    return (
        filter_repo_lines(tree)
        .filter(is_series | path.startswith(PATCH_FOLDER_PREFIX))
        .groupBy(patch.alias("patch"), "branch")
        .agg(
            F.count_if(is_series).alias("listings"),
            F.bool_or(~is_series).alias("has_file"),
        )
        .select("branch", F.col("patch").alias("path"), problem.alias("problem"))
        .dropna()
    )


def find_version_drift(
    items: DataFrame, branches: DataFrame, tree: DataFrame
) -> DataFrame:
    """Return branches whose tree version differs from the recorded one, with open item counts.

    The recorded version is never updated, but it determines worklist order and which fix to reuse.
    """
    open_counts = (
        open_items(items).groupBy("branch").agg(F.count("*").alias("open_items"))
    )
    return (
        branches.toDF("branch", "recorded_kver")
        .join(
            extract_branch_versions(tree).toDF("branch", "tree_kver"), "branch", "left"
        )
        .filter(~F.col("recorded_kver").eqNullSafe(F.col("tree_kver")))
        .join(open_counts, "branch", "left")
        .fillna(0, ["open_items"])
    )


def find_ledger_problems(
    fixes: DataFrame,
    items: DataFrame,
    registry: DataFrame,
    commits: DataFrame,
    tree: DataFrame,
) -> DataFrame:
    """Find rows in either ledger with an unregistered name, no unique commit, or no source tree."""
    ledgers = ((FIX, fixes), (CVE, items))
    names = union_all(
        _with_table_name(extract_ledger_names(kind, df), kind.table)
        for kind, df in ledgers
    )
    ledger_rows = union_all(_with_table_name(df, kind.table) for kind, df in ledgers)

    # Validate each distinct value once. Few are invalid, so joining back needs no ledger shuffle.
    unregistered, unresolved, missing_trees = stage_concurrently(
        names.select(*NAME_KEY).distinct().join(registry, NAME_KEY, "left_anti"),
        resolve_hashes(ledger_rows.select("sha"), commits).filter(
            F.col("status") != "ok"
        ),
        ledger_rows.select("branch")
        .distinct()
        .subtract(filter_repo_lines(tree).select("branch").distinct()),
    )
    return union_all(
        [
            _select_findings(
                names.join(unregistered, NAME_KEY), "seq", "unregistered_name"
            ).distinct(),
            _select_findings(
                ledger_rows.join(unresolved, "sha"),
                "id",
                F.concat("status", F.lit("_commit")),
            ),
            _select_findings(
                ledger_rows.join(missing_trees, "branch"), "id", "no_tree"
            ),
        ]
    )


def find_orphaned_edits(
    edits: DataFrame, table: str, foreign_key: str, ledger: DataFrame
) -> DataFrame:
    """Return distinct findings for ``table`` edits whose ``foreign_key`` matches no ledger row."""
    orphaned = edits.join(
        ledger.select(F.col("id").alias(foreign_key)), foreign_key, "left_anti"
    )
    return _select_findings(
        _with_table_name(orphaned, table), "seq", "unknown_id"
    ).distinct()


def _with_table_name(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn("table_name", F.lit(table))


def _select_findings(df: DataFrame, id_column: str, problem: Column | str) -> DataFrame:
    return df.select(
        "table_name", F.col(id_column).alias("row_id"), F.lit(problem).alias("problem")
    )
