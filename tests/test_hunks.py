"""Tests for patch hunk extraction and comparison. All patches and commits are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graftwork.operators import hunks
from tests.support import (
    A,
    commit,
    make_df,
    pad_sha,
    get_physical_plan,
    rows,
    make_tree_file_rows,
)

DIFF_HEADER = ["--- a/x", "+++ b/x", "@@ -1 +1 @@"]
RESOLVED_SCHEMA = "id bigint, branch string, full_sha string"


def make_diff_headers(*paths):
    return [
        line
        for path in paths
        for line in (f"--- a/{path}", f"+++ b/{path}", "@@ -1 +1 @@")
    ]


@pytest.fixture
def odd_tree(table):
    """Return patches with line number gaps, nulls and duplicate rows, in reverse row order."""
    tag = f"Git-commit: {A}"

    def make_patch(branch, inserted_lines):
        lines = [
            tag,
            *DIFF_HEADER,
            "--- a/y",
            *inserted_lines,
            "+++ b/y",
            "@@ -5 +5 @@",
        ]
        return make_tree_file_rows(branch, "patches.x/1", *lines)

    tree = (
        make_patch("apart", [" context"])
        + make_patch("null", [None])
        + make_patch("changed", ["+a"])
    )
    tree += [(*row[:3], 10 * row[3], row[4]) for row in make_patch("gaps", [])]
    tree += 2 * make_patch("twice", []) + make_tree_file_rows(
        "empty", "patches.x/1", tag
    )
    tree += [("source", None, *row[2:]) for row in make_patch("none", [])]
    tree += [("source", "gaps", "patches.x/1", None, "+unnumbered")]
    return table("tree_lines", tree[::-1])


@pytest.mark.parametrize("patches_per_core", [40, 160])
def test_partition_size_stays_bounded_as_tree_grows(
    spark, table, monkeypatch, patches_per_core
):
    monkeypatch.setattr(hunks, "ROWS_PER_TASK", 40, raising=False)
    patch_ids = range(patches_per_core * spark.sparkContext.defaultParallelism)
    tree = [
        row
        for n in patch_ids
        for row in make_tree_file_rows("REL-1", f"patches.x/{n}", *DIFF_HEADER, "+a")
    ]
    hunks_df = hunks.extract_patch_hunks(table("tree_lines", tree))
    partition_sizes = [
        count for _, count in hunks_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(patch_ids)
    assert max(partition_sizes) <= 30


def test_hunk_extraction_aggregates_only_after_shuffle(odd_tree):
    after_shuffle, _, scan_stage = get_physical_plan(
        hunks.extract_patch_hunks(odd_tree)
    ).partition("Exchange")
    assert "collect_list" in after_shuffle
    assert "Aggregate" not in scan_stage and "Exchange" not in scan_stage


def test_omitting_changes_preserves_hunk_ranges(table, odd_tree):
    lines = ["--- a/x", "-a line with the same number", "+++ b/x", "@@ -1 +1 @@"]
    tied_rows = [
        ("source", "tied", "patches.x/1", *row) for row in zip((0, 0, 1, 2), lines)
    ]
    tree = odd_tree.union(table("tree_lines", tied_rows))
    ranges = hunks.extract_patch_hunks(tree, with_changes=False)
    assert rows(ranges) == rows(hunks.extract_patch_hunks(tree).drop("changes"))


def test_fidelity_handles_edge_case_patches(table, odd_tree):
    commits = table(
        "commits", [commit(pad_sha(A), diff="\n".join([*DIFF_HEADER, "+a", "+a"]))]
    )
    assert rows(hunks.backport_fidelity(odd_tree, commits)) == [
        (None, A, 1, 1, 0, "partial"),
        ("apart", A, 1, 1, 2, "altered"),
        ("changed", A, 1, 0, 2, "extended"),
        ("empty", A, 1, 1, 0, "partial"),
        ("gaps", A, 1, 1, 0, "partial"),
        ("null", A, 1, 1, 2, "altered"),
        ("twice", A, 1, 1, 1, "altered"),
    ]


def test_fidelity_compares_files_without_exploding_lines(table, written_plans):
    tag = f"Git-commit: {A}"
    second_hunk = "@@ -9 +9 @@"
    tree = make_tree_file_rows(
        "REL-1", "patches.x/1", tag, *DIFF_HEADER, "+a", "+b", second_hunk, "+a", "+d"
    )
    tree += make_tree_file_rows(
        "REL-1", "patches.x/2", tag, *DIFF_HEADER, "+b", *make_diff_headers("y"), "+c"
    )
    diff = "\n".join(
        [
            *DIFF_HEADER,
            "+a",
            "+c",
            second_hunk,
            "+c",
            *make_diff_headers("z"),
            "+a",
            *DIFF_HEADER,
            "+b",
        ]
    )
    commits = table("commits", [commit(pad_sha(A), diff=diff)])
    fidelity = hunks.backport_fidelity(table("tree_lines", tree), commits)
    assert rows(fidelity) == [("REL-1", A, 2, 2, 2, "altered")]
    assert not any(
        "Generate explode(" in plan
        for plan in [get_physical_plan(fidelity), *written_plans]
    )


def test_collisions_expand_only_hunks_in_files_changed_by_both_sides(
    spark, table, monkeypatch
):
    input_counts, original_runs = [], hunks._runs

    def runs_spy(ranges, *args, **kwargs):
        input_counts.append(ranges.count())
        return original_runs(ranges, *args, **kwargs)

    monkeypatch.setattr(hunks, "_runs", runs_spy)
    tree = make_tree_file_rows(
        "REL-1", "patches.x/2", *make_diff_headers("both", "ours")
    )
    tree += make_tree_file_rows(
        "REL-2", "patches.x/1", *make_diff_headers("both", "theirs")
    )
    commits = table(
        "commits",
        [commit(pad_sha(A), diff="\n".join(make_diff_headers("both", "theirs")))],
    )
    fixes = make_df(spark, RESOLVED_SCHEMA, [(1, "REL-1", pad_sha(A))])
    collisions = hunks.backport_collisions(fixes, commits, table("tree_lines", tree))
    assert rows(collisions) == [(1, "REL-1", 2, 1, "patches.x/2")]
    assert input_counts == [1, 1]


def test_collisions_handle_edge_case_patches_and_duplicate_fixes(
    spark, table, odd_tree
):
    diff = "\n".join([*DIFF_HEADER, "--- a/y", "+++ b/y", "@@ -5 +5 @@"])
    branches = [None, "apart", "changed", "empty", "gaps", "null", "twice"]
    fixes = [
        *enumerate(branches),
        (4, "gaps"),
        (None, "gaps"),
        (7, "empty"),
        (7, "gaps"),
    ]
    fixes = make_df(spark, RESOLVED_SCHEMA, [(*fix, pad_sha(A)) for fix in fixes])
    commits = table("commits", [commit(pad_sha(A), diff=diff)])
    assert rows(hunks.backport_collisions(fixes, commits, odd_tree)) == [
        (None, "gaps", 0, 0, None),
        (0, None, 2, 0, None),
        (1, "apart", 2, 1, "patches.x/1"),
        (2, "changed", 2, 1, "patches.x/1"),
        (3, "empty", 2, 0, None),
        *[(4, "gaps", 4, 2, "patches.x/1")] * 2,
        (5, "null", 2, 1, "patches.x/1"),
        (6, "twice", 2, 2, "patches.x/1"),
        (7, "empty", 4, 2, "patches.x/1"),
        (7, "gaps", 4, 2, "patches.x/1"),
    ]
