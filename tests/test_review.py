"""Handwritten synthetic cases for releases, stable dependencies, reviews and patch matching."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from graftwork.operators import history, patch_matching, stable
from graftwork.operators.descriptions import describe_commits
from graftwork.operators.patch_matching import match_untagged_patches
from graftwork.plans import exports, fix_jobs, listings, upkeep
from graftwork.sources.repositories import read_checkout
from tests.support import (
    PAST_TIMESTAMP,
    A,
    B,
    C,
    D,
    E,
    commit,
    digest,
    fix,
    pad_sha,
    get_physical_plan,
    rows,
    make_tree_file_rows,
    write_tables,
)

CHANGED_PATHS = ["Makefile", "net/a.c", "net/b.c"]

# B and C fork from A, D merges them, and E follows D.
HISTORY = [
    commit(pad_sha(A)),
    commit(pad_sha(B), [pad_sha(A)]),
    commit(pad_sha(C), [pad_sha(A)], f"Fixes: {A}\nFixes: 123456", CHANGED_PATHS, "+x"),
    commit(pad_sha(D), [pad_sha(B), pad_sha(C)]),
    commit(pad_sha(E), [pad_sha(D)]),
]
TAGS = [
    ("v1", pad_sha(B), PAST_TIMESTAMP),
    ("v2", pad_sha(D), PAST_TIMESTAMP + timedelta(microseconds=1)),
]


def test_descriptions_give_ancestry_path_from_oldest_containing_tag(table):
    descriptions = describe_commits(
        table("commits", HISTORY), table("release_tags", TAGS)
    )
    assert rows(descriptions, "full_sha", "release", "description") == [
        (pad_sha(A), "v1", "v1~1"),
        (pad_sha(B), "v1^0", "v1^0"),
        (pad_sha(C), "v2^2", "v2^2"),
        (pad_sha(D), "v2^0", "v2^0"),
        (pad_sha(E), "no tag yet", None),
    ]


def test_descriptions_stay_compact_for_long_history(table):
    commits = [
        commit(digest(i), [digest(i + 1)], time=PAST_TIMESTAMP - timedelta(i))
        for i in range(300)
    ]
    commits[100] = commit(digest(100), [digest("absent"), digest(299), digest(101)])
    tags = table("release_tags", [("v1", digest(0), PAST_TIMESTAMP)])
    descriptions = describe_commits(table("commits", commits), tags)
    description_by_sha = dict(rows(descriptions, "full_sha", "description"))
    assert description_by_sha[digest(298)] == "v1~100^3~197"
    assert description_by_sha[digest(299)] == "v1~100^2"


def test_suggests_blacklisting_prerequisite_only_if_dependency_is_missing_from_branch(
    table,
):
    defaults = {
        "via": "Stable-6.1",
        "folder": "queue-6.1",
        "quoted": 40,
        "lines": [f"{E} (x)"],
    }
    suggested = {
        "plain": {},
        "released": {"folder": "releases/6.1.9"},
        "tracked under a shorter hash": {"lines": [E + "e"], "tracked": True},
        "mentioned in a side folder": {"mention": "patches.extra/x"},
    }
    not_suggested = {
        "tracked": {"tracked": True},
        "mentioned inside a longer hash": {"mention": "patches.distro/x"},
        "mentioned in the blacklist": {"mention": "blacklist.conf"},
        "another series": {"folder": "releases/6.10.1"},
        "quoted in short": {"quoted": 12},
        "first line unusable": {"lines": ["none", E]},
        "text after the version": {"via": "Stable-6.1 x"},
    }
    fixes, commits, tree = [], [], []
    for fix_id, (branch, overrides) in enumerate(
        (suggested | not_suggested).items(), 1
    ):
        case, sha = defaults | overrides, digest(branch)
        commits.append(commit(sha))
        fixes.append(fix(fix_id, sha[:12], branch, via=case["via"]))
        lines = [f"Stable-dep-of: {line}" for line in case["lines"]]
        tree += make_tree_file_rows(
            "", f"{case['folder']}/{fix_id}", sha[: case["quoted"]], *lines
        )
        if "tracked" in case:
            fixes.append(fix(-fix_id, E, branch, done=True))
        if "mention" in case:
            tree += make_tree_file_rows(branch, case["mention"], f"# see 00{E}00")

    fixes = table("fixes", fixes)
    tree = table("tree_lines", tree)
    resolved = history.get_resolved_fixes(fixes, table("commits", commits))
    prerequisites = stable.find_prerequisite_fixes(
        resolved, stable.extract_series_dependencies(tree)
    )
    suggestions = stable.suggest_blacklist_entries(
        stable.with_dependency_status(prerequisites, fixes, tree)
    )
    assert rows(suggestions, "branch") == sorted(zip(suggested))


def test_review_details_populate_fields_by_verdict(store):
    snapshot = store(
        fixes=[
            fix(1, C, via="x"),
            fix(2, B, via="Stable-6.1"),
            fix(3, "f" * 12),
            fix(4, A, "X"),
        ],
        commits=HISTORY,
        release_tags=TAGS,
        tree_lines=make_tree_file_rows(
            "", "queue-6.1/b", f"commit {pad_sha(B)}", f"Stable-dep-of: {E}"
        ),
        conf_file_map=[("REL-1", "net", name, "NET") for name in ("a.c", "b.c")]
        + [("REL-1", ".", "Makefile", "UNSET")],
        conf_branch_map=[
            ("REL-1", "NET", "x86", "default", "y"),
            ("X", "NET", "arm", "rt", "m"),
        ],
    )
    review, blacklisted, unresolved = listings.work(snapshot, "net", "REL-1").collect()

    assert (review.verdict, review.entry) == ("review", f"{pad_sha(C)} # ")
    assert (review.release, review.via, review.diff) == ("v2", "x", "+x")
    assert review.configs == ["x86/default:NET=y"] * 2
    assert [trailer.release for trailer in review.trailers] == [
        "v1",
        "SHA 123456 not known",
    ]

    empty_details = (None,) * 5 + ([],) * 3
    assert blacklisted[5:] == (
        "blacklist",
        f"{pad_sha(B)} # Stable-dep-of: {E} not included",
        *empty_details,
    )
    assert unresolved[4:] == (None, "unresolved", None, *empty_details)
    assert listings.work(snapshot, "net", "absent", oneline=True).isEmpty()


@pytest.fixture
def backlog(store):
    """Fix 2 prepares for a commit that only the folder ``patches.own/`` mentions."""
    return store(
        fixes=[
            fix(3, A),
            fix(2, B, via="Stable-6.1"),
            fix(1, C),
            fix(4, D),
            fix(5, C, "../X"),
        ]
        + [fix(6, B, "OTHER", via="Stable-5.4")],
        commits=[commit(pad_sha(A), diff="+a"), *HISTORY[1:]],
        release_tags=TAGS,
        tree_lines=make_tree_file_rows(
            "", "queue-6.1/b", f"commit {pad_sha(B)}", f"Stable-dep-of: {E}"
        )
        + make_tree_file_rows("REL-1", "patches.own/e", f"see {E}"),
        conf_file_map=[],
        conf_branch_map=[],
    )


def test_review_details_use_predicate_pushdown_and_broadcast_joins(
    backlog, configure, written_plans
):
    indexed = upkeep.index_releases(backlog)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written_plans.clear()
    review_details = listings.get_review_details(
        indexed, "net", "REL-1", patch_folder="patches.own/"
    )
    plans = [*written_plans, get_physical_plan(review_details)]
    assert rows(review_details, "verdict") == [("review",)] * 4
    assert not any("InArrow" in plan for plan in plans)

    plan_nodes = "\n".join(plans).splitlines()
    for scan in (
        node for node in plan_nodes if "/tree_lines.parquet" in node or "/conf_" in node
    ):
        assert (
            "EqualTo(branch,REL-1)" in scan
            or "StringStartsWith(path,queue-6.1/)" in scan
        )
        assert "5.4" not in scan
    for i, node in enumerate(plan_nodes):
        if "/commits.parquet" in node or "/commit_releases/" in node:
            preceding_nodes = (
                line
                for line in reversed(plan_nodes[:i])
                if "Join" in line or "Exchange" in line
            )
            assert "BroadcastHashJoin" in next(preceding_nodes)


def test_release_index_is_reused_until_source_tables_change(backlog):
    indexed = upkeep.index_releases(backlog)
    assert upkeep.index_releases(indexed).version == indexed.version
    write_tables(
        Path(urlparse(backlog.location).path),
        {"release_tags": [("new", pad_sha(A), PAST_TIMESTAMP)]},
    )
    assert rows(listings.get_first_releases(backlog.refreshed())) == [
        (pad_sha(A), "new")
    ]


def test_prune_deletes_exported_fixes_applied_to_branch(spark, backlog, tmp_path):
    queue = exports.export_queue(backlog, tmp_path / "queue", "patches.main/")
    actions = ["patch", "blacklist", "patch", "no_diff", "patch", "no_diff"]
    assert rows(queue, "id", "action") == list(enumerate(actions, 1))
    assert [path.name for path in tmp_path.iterdir()] == ["queue"]
    assert (tmp_path / "queue" / "branch=..%2FX" / "series.conf").exists()

    branch_dir = tmp_path / "queue" / "branch=REL-1"
    series = (branch_dir / "series.conf").read_text().split()
    assert series == [f"patches.main/{pad_sha(sha)}.patch" for sha in (C, A)]
    assert (branch_dir / series[1]).read_text() == (
        f"From: author\nSubject: subject\nGit-commit: {pad_sha(A)}\nUpstream-status: v1\n\n\n---\n+a"
    )
    updated = upkeep.replace_tree(
        backlog, "source", "REL-1", read_checkout(spark, branch_dir)
    )
    pruned = fix_jobs.prune(updated, updated.read("tree_lines"))
    assert rows(pruned.read("fixes"), "id") == [(4,), (5,), (6,)]


def test_frequent_lines_generate_few_candidate_pairs(table, monkeypatch):
    rng = random.Random(6)
    compare_spy = Mock(wraps=patch_matching._compare)
    monkeypatch.setattr(patch_matching, "_compare", compare_spy)
    diffs, patches = (
        [rng.sample(range(200), 8) for _ in range(2000)] for _ in range(2)
    )
    for i in range(100):
        patches[i] = [*diffs[i][:6], -1, -2]
    tree = [
        row
        for i, lines in enumerate(patches)
        for row in make_tree_file_rows("X", f"patches.x/{i}", *map("+{}".format, lines))
    ]
    commits = [
        commit(digest(n), diff="\n".join(map("+{}".format, d)))
        for n, d in enumerate(diffs)
    ]
    matches = rows(
        match_untagged_patches(table("tree_lines", tree), table("commits", commits))
    )
    expected = {("X", f"patches.x/{i}", digest(i), 0.6) for i in range(100)}
    assert len(expected.intersection(matches)) >= 99
    assert compare_spy.call_args.args[0].count() < 10_000


def test_line_shared_by_all_short_diffs_adds_no_candidate_pairs(table, monkeypatch):
    compare_spy = Mock(wraps=patch_matching._compare)
    monkeypatch.setattr(patch_matching, "_compare", compare_spy)
    diffs = {n: ["+}", f"-old {n}", f"+new {n}"] for n in range(1000)}
    tree = [
        row
        for n, lines in diffs.items()
        for row in make_tree_file_rows("X", f"patches.x/{n}", *lines)
    ]
    commits = [commit(digest(n), diff="\n".join(lines)) for n, lines in diffs.items()]
    matches = rows(
        match_untagged_patches(table("tree_lines", tree), table("commits", commits))
    )
    assert matches == sorted(("X", f"patches.x/{n}", digest(n), 1.0) for n in diffs)
    assert compare_spy.call_args.args[0].count() == len(diffs)


def test_diffs_differing_only_in_unmatched_lines_are_compared_once(table, monkeypatch):
    compare_spy = Mock(wraps=patch_matching._compare)
    monkeypatch.setattr(patch_matching, "_compare", compare_spy)
    shared_lines = ["+", "+}", "+return 0;"]
    paths = [f"patches.x/{n}" for n in range(5)]
    shas = [digest(n) for n in range(1200)]
    tree = [
        row
        for path in paths
        for row in make_tree_file_rows("X", path, *shared_lines, f"+{path}")
    ]
    commits = [commit(sha, diff="\n".join([*shared_lines, f"-{sha}"])) for sha in shas]
    matches = rows(
        match_untagged_patches(table("tree_lines", tree), table("commits", commits))
    )
    assert matches == sorted(("X", path, sha, 0.6) for path in paths for sha in shas)
    assert compare_spy.call_args.args[0].count() == 1


def test_near_zero_threshold_matches_diffs_sharing_one_line(table):
    tree = table("tree_lines", make_tree_file_rows("X", "patches.x/0", "+a", "+b"))
    commits = [commit(digest(0), diff="+b\n+c\n+d"), commit(digest(1), diff="+e")]
    matches = match_untagged_patches(tree, table("commits", commits), 1e-12)
    assert rows(matches) == [("X", "patches.x/0", digest(0), 0.25)]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_patch_matching_agrees_with_brute_force_jaccard(table, threshold):
    rng = random.Random(5)

    def generate_diff_lines():
        return {
            f"+{int(rng.expovariate(1 / 25))}"
            for _ in range(rng.choice([1, 3, 5, 20, 60]))
        }

    diffs = {digest(i): generate_diff_lines() for i in range(80)}
    patches = {
        f"patches.x/{i}": {line for line in lines if rng.random() < 0.85} | extra
        for i, (lines, extra) in enumerate(
            (lines, extra)
            for lines in diffs.values()
            for extra in (set(), set(), generate_diff_lines())
        )
    }
    expected = sorted(
        (path, sha, similarity)
        for path, patch in patches.items()
        for sha, diff in diffs.items()
        if (similarity := len(patch & diff) / len(patch | diff)) >= threshold
    )
    tree = [
        row
        for path, lines in patches.items()
        for row in make_tree_file_rows("REL-1", path, *lines)
    ]
    commits = [commit(sha, diff="\n".join(lines)) for sha, lines in diffs.items()]
    matches = match_untagged_patches(
        table("tree_lines", tree), table("commits", commits), threshold
    )
    assert rows(matches, "path", "full_sha", "similarity") == expected
