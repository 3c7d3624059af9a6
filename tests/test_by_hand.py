"""Test queries against hand-computed results on synthetic tables with ties, nulls and edge cases."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from graftwork.queries.catalog import discover_queries
from graftwork.sources.schemas import INPUT_SCHEMAS, LEDGER_SCHEMAS
from tests.support import (
    NOW,
    PAST_TIMESTAMP,
    A,
    B,
    C,
    D,
    E,
    commit,
    digest,
    make_doc_row,
    fix,
    pad_sha,
    item,
    report,
    rows,
    make_tree_file_rows,
    make_version_rows,
    write_tables,
)

UNKNOWN_SHA = "f" * 12


@pytest.fixture
def ask(spark, tmp_path):
    """Run a named query and return its sorted rows. Tables not provided default to empty."""

    def run_query(name, **tables):
        data_dir = write_tables(
            tmp_path, dict.fromkeys(INPUT_SCHEMAS | LEDGER_SCHEMAS, []) | tables
        )
        return rows(discover_queries()[name](spark, data_dir))

    return run_query


def make_patch_rows(branch, name, *hashes):
    return make_tree_file_rows(
        branch, f"patches.x/{name}", *(f"Git-commit: {sha}" for sha in hashes)
    )


def make_blacklist_rows(branch, *hashes):
    return make_tree_file_rows(branch, "blacklist.conf", *hashes)


def make_fix_commit(sha, *targets, **kwargs):
    return commit(
        pad_sha(sha), body="\n".join(f"Fixes: {target}" for target in targets), **kwargs
    )


def make_stable_dep_rows(sha, dep, folder="queue-6.1"):
    return make_tree_file_rows(
        "", f"{folder}/{sha}", f"commit {pad_sha(sha)}", f"Stable-dep-of: {dep}"
    )


def with_timestamps(row, created, updated=PAST_TIMESTAMP):
    return *row[:-2], created, updated


def make_diff_lines(path, *lines):
    return [f"--- a/{path}", f"+++ b/{path}", *lines]


def test_backlog_history(ask):
    january = datetime(2024, 1, 31, 23, 59, 59)
    march = datetime(2024, 3, 1)
    fixes = [
        with_timestamps(fix(1, A, "X", done=True), january, march),
        with_timestamps(fix(2, B, "X"), january, NOW),
        with_timestamps(fix(3, A, "Y", done=True), march, january),
    ]
    items = [with_timestamps(item(1, A, "X", fixed_by=""), january, january)]
    assert ask("backlog_history", fixes=fixes, cve_fixes=items) == [
        ("cve", "X", date(2024, 1, 1), 1, 1, 0),
        ("fix", "X", date(2024, 1, 1), 2, 0, 2),
        ("fix", "X", date(2024, 2, 1), 0, 0, 2),
        ("fix", "X", date(2024, 3, 1), 0, 1, 1),
        ("fix", "Y", date(2024, 3, 1), 1, 1, 0),
    ]


def test_backlog_aging(ask):
    ages = {
        1: (179, "fs"),
        2: (180, "fs"),
        3: (364, "net"),
        5: (365, "net"),
        4: (365, "net"),
    }
    fixes = [
        with_timestamps(
            fix(fix_id, digest(fix_id)[:12], "X", subsys),
            NOW - timedelta(days, hours=-23),
        )
        for fix_id, (days, subsys) in ages.items()
    ]
    assert ask("backlog_aging", fixes=[*fixes, fix(9, A, "Y", done=True)]) == [
        ("all", None, None, 5, 1, 2, 2, 4, 365),
        ("branch", "X", None, 5, 1, 2, 2, 4, 365),
        ("subsys", "X", "fs", 2, 1, 1, 0, 2, 180),
        ("subsys", "X", "net", 3, 0, 1, 2, 4, 365),
    ]


def test_build_exposure(ask):
    files_by_sha = {A: ["net/a.c", "top.c"], B: ["top.c"], C: ["unmapped.c"]}
    config_values = [
        ("NET", "x86", "y"),
        ("TOP", "x86", "m"),
        ("NET", "arm", "Y"),
        ("TOP", "arm", None),
    ]
    assert ask(
        "build_exposure",
        fixes=[
            fix(1, A),
            fix(2, B),
            fix(3, C),
            fix(4, UNKNOWN_SHA),
            fix(5, A, "unconfigured"),
        ],
        commits=[
            commit(pad_sha(sha), files=files) for sha, files in files_by_sha.items()
        ],
        conf_file_map=[
            ("REL-1", "net", "a.c", "NET"),
            *[("REL-1", ".", "top.c", "TOP")] * 2,
        ],
        conf_branch_map=[
            ("REL-1", name, arch, "std", value) for name, arch, value in config_values
        ]
        + [("REL-1", "NET", None, "std", "y")],
    ) == [("REL-1", "arm", "std", 0, 0, 2), ("REL-1", "x86", "std", 1, 1, 0)]


def test_file_hotspots(ask):
    commits = [
        commit(pad_sha(A), files=[*"abcdefghijz", "Z"]),
        commit(pad_sha(B), files=["z", "z"]),
    ]
    fixes = [fix(7, A), fix(3, B), fix(1, A, "Y", done=True)]
    single_fix_rows = [
        ("REL-1", path, rank, 1, 7) for rank, path in enumerate("Zabcdefgh", 2)
    ]
    assert ask("file_hotspots", fixes=fixes, commits=commits) == [
        *single_fix_rows,
        ("REL-1", "z", 1, 2, 3),
    ]


def test_fix_applicability(ask):
    sha_branch_pairs = [
        (UNKNOWN_SHA, "OLD"),
        (B, "NONE"),
        (B, "NEW"),
        (C, "OLD"),
        (B, "SAME"),
        (B, "OLD"),
    ]
    assert ask(
        "fix_applicability",
        fixes=[
            fix(fix_id, *pair)
            for fix_id, pair in enumerate([*sha_branch_pairs, (B, "PATCHED")], 1)
        ],
        commits=[
            commit(pad_sha(A)),
            make_fix_commit(B, A, parents=[pad_sha(A)]),
            make_fix_commit(C, UNKNOWN_SHA),
        ],
        release_tags=[
            ("v5.9-rc1", pad_sha(A), NOW),
            ("v5.10", pad_sha(B), PAST_TIMESTAMP),
            ("x", pad_sha(C), PAST_TIMESTAMP),
        ],
        tree_lines=make_version_rows(OLD="5.8", SAME="5.9", NEW="5.10", PATCHED="5.8")
        + make_patch_rows("PATCHED", "a", A),
    ) == [
        (1, "OLD", 508, None, "unresolved"),
        (2, "NONE", None, 510, "no_version"),
        (3, "NEW", 510, 510, "in_base"),
        (4, "OLD", 508, None, "no_target"),
        (5, "SAME", 509, 510, "affected"),
        (6, "OLD", 508, 510, "not_affected"),
        (7, "PATCHED", 508, 510, "affected"),
    ]


def test_release_defect_stats(ask):
    commits = [
        commit(pad_sha(A)),
        commit(pad_sha(B), [pad_sha(A)], time=PAST_TIMESTAMP + timedelta(30)),
        make_fix_commit(C, A, A, B, time=PAST_TIMESTAMP + timedelta(3)),
        make_fix_commit(D, A, D, time=PAST_TIMESTAMP + timedelta(9)),
    ]
    assert ask(
        "release_defect_stats", commits=commits, release_tags=[("v1", pad_sha(B), NOW)]
    ) == [
        ("no tag yet", 2, 0, 0, None),
        ("v1", 2, 2, 2, 1.5),
    ]


def test_report_changes(ask):
    docs = [
        make_doc_row(1, "report", report("net", (A, "X"), (B, "X"), (B, "X")), NOW),
        make_doc_row(2, "report", report("net", (A, "X"), (A, "Y")), PAST_TIMESTAMP),
        make_doc_row(3, "report", report("net"), NOW),
        make_doc_row(4, "report", report("fs", (C, "X"))),
        make_doc_row(
            5, "report", "Subject: [x] Pending Fixes (n) for fs\nno separator"
        ),
    ]
    assert ask("report_changes", landed_docs=docs) == [
        (1, A, "Y", "net", 2, "withdrawn"),
        (1, B, "X", "net", 2, "added"),
        (3, A, "X", "net", 1, "withdrawn"),
        (3, B, "X", "net", 1, "withdrawn"),
    ]


def test_report_summary(ask):
    docs = [
        make_doc_row(
            1,
            "report",
            report("net", (A, "REL-1"), (B, "X"), (B, "X")) + f"{C} no proposals",
        ),
        make_doc_row(2, "report", report("", (B, "X"))),
        make_doc_row(3, "report", None),
        make_doc_row(4, "report", f"==========\n{D} title\n  Considered for X"),
        make_doc_row(5, "cve_log", report("net", (E, "X"))),
    ]
    assert ask("report_summary", landed_docs=docs, fixes=[fix(1, A)]) == [
        (1, "net", 1, 4, 3, 1),
        (2, "", 1, 1, 1, 0),
        (3, None, None, 0, 0, 0),
        (4, None, 0, 0, 0, 0),
    ]


def test_branch_patch_overlap(ask):
    tree = (
        make_patch_rows("X", "1", A, A, B)
        + make_patch_rows("a", "1", B, C, D)
        + make_patch_rows("Y", "1", E)
    )
    tree += (
        make_blacklist_rows("X", B, C)
        + make_blacklist_rows("a", B)
        + make_blacklist_rows("only refuses", A)
    )
    assert ask("branch_patch_overlap", tree_lines=tree) == [
        ("X", "Y", 0, 2, 1, 0.0, 0),
        ("X", "a", 1, 1, 2, 0.25, 2),
        ("Y", "a", 0, 1, 3, 0.0, 0),
    ]


def test_reusable_backports(ask):
    tree = (
        make_version_rows(P="5.9", Q="5.9", N="5.10")
        + make_blacklist_rows("REL-1", B)
        + make_patch_rows("NONE", "0", A, C)
    )
    tree += (
        make_patch_rows("P", "2", A)
        + make_patch_rows("P", "10", A)
        + make_patch_rows("Q", "0", A, B)
    )
    tree += make_patch_rows("N", "0", A)
    fixes = [fix(1, A), fix(2, B), fix(3, C), fix(4, A, "Q"), fix(5, A, "Z", done=True)]
    expected = [(1, "REL-1", A, 3, "P", 509, "patches.x/10")]
    assert ask("reusable_backports", fixes=fixes, tree_lines=tree) == expected


def test_tree_conflicts(ask):
    tree = (
        make_patch_rows("X", "b", A, B, C, C)
        + make_patch_rows("X", "a", A)
        + make_blacklist_rows("X", B, D, D)
    )
    assert ask("tree_conflicts", tree_lines=tree + make_blacklist_rows("Y", C)) == [
        ("X", A, ["patches.x/a", "patches.x/b"], False),
        ("X", B, ["patches.x/b"], True),
    ]


def test_series_mismatches(ask):
    series = [
        "\tpatches.x/a # why",
        "# patches.x/b",
        "patches.x/gone",
        "",
        *["patches.x/c"] * 2,
    ]
    tree = (
        make_patch_rows("X", "a", A)
        + make_patch_rows("X", "b", B)
        + make_patch_rows("X", "c", C)
        + make_patch_rows("Y", "a", A)
    )
    assert ask(
        "series_mismatches",
        tree_lines=tree + make_tree_file_rows("X", "series.conf", *series),
    ) == [
        ("X", "patches.x/b", "not_applied"),
        ("X", "patches.x/c", "listed_twice"),
        ("X", "patches.x/gone", "no_file"),
        ("Y", "patches.x/a", "not_applied"),
    ]


def test_branch_version_drift(ask):
    assert ask(
        "branch_version_drift",
        cve_branches=[("SAME", 510), ("MOVED", 509), ("GONE", 404)],
        cve_fixes=[
            item(1, A, "MOVED"),
            item(2, B, "MOVED", fixed_by=""),
            item(3, A, "SAME"),
        ],
        tree_lines=make_version_rows(SAME="5.10.7", MOVED="5.10", UNRECORDED="6.1"),
    ) == [("GONE", 404, None, 0), ("MOVED", 509, 510, 1)]


def test_untracked_security_exposure(ask):
    tree = [
        row
        for branch in ("EXPOSED", "LISTED", "REFUSED")
        for row in make_patch_rows(branch, "a", A)
    ]
    assert ask(
        "untracked_security_exposure",
        commits=[commit(pad_sha(A)), make_fix_commit(B, A), make_fix_commit(C, A)],
        cve_fixes=[
            item(2, B[:7], "LISTED", "CVE-2"),
            item(1, pad_sha(B), "OTHER", "CVE-1"),
        ],
        tree_lines=tree
        + make_blacklist_rows("REFUSED", B)
        + make_patch_rows("FIXED", "a", A, B),
    ) == [("EXPOSED", pad_sha(B), pad_sha(A), "CVE-1")]


def test_security_relevant_fixes(ask):
    items = [
        item(1, "a"),
        item(2, pad_sha(A), potential=True, fixed_by=""),
        item(3, A, "rel-1"),
    ]
    items += [item(4, B), item(5, "aab")]
    fixes = [fix(8, A), fix(9, B, done=True)]
    assert ask("security_relevant_fixes", fixes=fixes, cve_fixes=items) == [
        (8, 1, "REL-1", A, "net", "CVE-1", False, True),
        (8, 2, "REL-1", A, "net", "CVE-1", True, False),
    ]


def test_cve_reference_status(ask):
    items = [item(1, A, "a"), item(2, B, "a", potential=True), item(3, A, "Z")]
    items += [item(4, C, ref="CVE-2", fixed_by=""), item(5, D, ref="cve-1")]
    format_log = "Security fix for CVE-1 with CVSS {}\nSecurity fix for CVE-2 with CVSS {}".format
    docs = [
        make_doc_row(2, "cve_log", format_log(7.5, "?")),
        make_doc_row(1, "cve_log", format_log(9, 9)),
    ]
    assert ask("cve_reference_status", cve_fixes=items, landed_docs=docs) == [
        ("CVE-1", 3, 0, 2, 1, ["Z", "a"], 7.5),
        ("CVE-2", 1, 1, 0, 0, [], None),
        ("cve-1", 1, 0, 1, 0, ["REL-1"], None),
    ]


def test_returning_fixes(ask):
    docs = [
        make_doc_row(
            9, "report", report("net", (A, "X"), (B, "X"), (C, "X"), (D, "X"))
        ),
        make_doc_row(4, "report", report("fs", (A, "X"), (A, "X"), (A, "Y"))),
    ]
    tree = (
        make_patch_rows("X", "10", A, B, C)
        + make_patch_rows("X", "2", A)
        + make_blacklist_rows("X", B)
    )
    assert ask(
        "returning_fixes", landed_docs=docs, fixes=[fix(1, C, "X")], tree_lines=tree
    ) == [
        (A, "X", "fs", 4, 2, "patches.x/2"),
        (B, "X", "net", 9, 1, "blacklist.conf"),
    ]


def test_done_without_evidence(ask):
    fixes = [fix(fix_id, sha, done=True) for fix_id, sha in enumerate((A, B, C, D), 1)]
    fixes += [fix(5, E), fix(6, C, "no tree", done=True)]
    tree = make_patch_rows("REL-1", "a", A) + make_blacklist_rows("REL-1", B)
    tree += make_tree_file_rows("REL-1", "README", f"see 0x00{C.upper()}00", D[:11])
    assert ask("done_without_evidence", fixes=fixes, tree_lines=tree) == [
        (3, "net", "REL-1", C, PAST_TIMESTAMP, True),
        (4, "net", "REL-1", D, PAST_TIMESTAMP, False),
        (6, "net", "no tree", C, PAST_TIMESTAMP, False),
    ]


def test_missing_followup_fixes(ask):
    tree = [
        row
        for branch in ("NEEDS", "TRACKS", "REFUSES")
        for row in make_patch_rows(branch, "a", A, A)
    ]
    assert ask(
        "missing_followup_fixes",
        commits=[
            commit(pad_sha(A)),
            make_fix_commit(B, A, A[:7], subject="mend"),
            make_fix_commit(C, B),
        ],
        tree_lines=tree
        + make_blacklist_rows("REFUSES", B)
        + make_patch_rows("HAS", "a", A, B, C),
        fixes=[fix(1, B, "TRACKS", done=True)],
    ) == [("NEEDS", pad_sha(B), pad_sha(A), "mend")]


def test_ledger_reference_audit(ask):
    keys = [
        ("sha", A),
        ("sha", B),
        ("branch", "REL-1"),
        ("subsys", "net"),
        ("ref", "CVE-1"),
    ]
    assert ask(
        "ledger_reference_audit",
        fixes=[fix(1, A), fix(2, B, via="net")],
        cve_fixes=[item(1, UNKNOWN_SHA, "")],
        known_keys=[(key_id, *key) for key_id, key in enumerate(keys)],
        commits=[commit(pad_sha(A)), commit(pad_sha(B)), commit(B + "0" * 28)],
        tree_lines=make_version_rows(REL_1="6.1") + make_stable_dep_rows(A, B),
        review_answers=[(1, 2, "y", NOW), (2, 3, None, NOW), (2, 3, None, NOW)],
        cve_resolutions=[(5, 2, A, NOW), (6, 1, A, NOW)],
    ) == [
        ("cve_fixes", 1, "no_tree"),
        ("cve_fixes", 1, "unknown_commit"),
        ("cve_fixes", 1, "unregistered_name"),
        ("cve_resolutions", 5, "unknown_id"),
        ("fixes", 2, "ambiguous_commit"),
        ("fixes", 2, "unregistered_name"),
        ("review_answers", 2, "unknown_id"),
    ]


def test_cve_items_settled_in_tree(ask):
    items = [item(1, pad_sha(A)), item(2, B), item(3, A[:11])]
    items += [item(4, A, fixed_by=""), item(5, A, "Y")]
    tree = (
        make_patch_rows("REL-1", "Z", A, B)
        + make_patch_rows("REL-1", "a", A)
        + make_blacklist_rows("REL-1", B, B)
    )
    assert ask("cve_items_settled_in_tree", cve_fixes=items, tree_lines=tree) == [
        (1, "REL-1", "CVE-1", pad_sha(A), "carried", "patches.x/a"),
        (2, "REL-1", "CVE-1", B, "blacklisted", "blacklist.conf"),
    ]


def test_backport_waves_order_by_trailers_and_prerequisites_per_branch(ask):
    stable_kwargs = {"via": "Stable-6.1"}
    fixes = [
        fix(1, A),
        fix(2, B),
        fix(3, C),
        fix(4, D, **stable_kwargs),
        fix(5, UNKNOWN_SHA),
    ]
    fixes += [
        fix(11, A, "GAP"),
        fix(12, B, "GAP", done=True),
        fix(13, C, "GAP"),
        fix(14, D, "GAP"),
    ]
    fixes += [
        fix(21, A, "LOOP"),
        fix(22, B, "LOOP", **stable_kwargs),
        fix(23, C, "LOOP"),
    ]
    commits = [
        commit(pad_sha(A)),
        make_fix_commit(B, A, A),
        make_fix_commit(C, B, C),
        commit(pad_sha(D)),
    ]
    tree = make_stable_dep_rows(D, A) + make_stable_dep_rows(B, A)
    waves = ask("backport_waves", fixes=fixes, commits=commits, tree_lines=tree)
    expected = {
        4: 0,
        1: 1,
        2: 2,
        3: 3,
        11: 0,
        13: 0,
        14: 0,
        21: None,
        22: None,
        23: None,
    }
    assert {row[0]: row[-1] for row in waves} == expected


def test_backport_batches_group_fixes_by_shared_files(ask):
    files_by_sha = {A: ["x"], B: ["x", "y"], C: ["y"], D: ["X"], E: []}
    fixes = [fix(fix_id, sha) for fix_id, sha in zip((5, 4, 3, 2, 1), files_by_sha)]
    fixes += [
        fix(6, UNKNOWN_SHA),
        fix(11, A, "Y"),
        fix(12, B, "Y", done=True),
        fix(13, C, "Y"),
    ]
    commits = [commit(pad_sha(sha), files=files) for sha, files in files_by_sha.items()]
    batches = {
        row[0]: row[2:] for row in ask("backport_batches", fixes=fixes, commits=commits)
    }
    singleton_batches = {fix_id: (fix_id, 1) for fix_id in (1, 2, 11, 13)}
    assert batches == singleton_batches | dict.fromkeys((3, 4, 5), (3, 3))


def test_followup_closure_uses_shortest_path_through_any_commit(ask):
    commits = [
        make_fix_commit(A, D),
        make_fix_commit(B, A),
        make_fix_commit(C, B, A[:6]),
        make_fix_commit(D, C),
        commit(pad_sha(E)),
    ]
    fixes = [fix(1, A), fix(2, A, "Y"), fix(3, B, done=True), fix(4, E)]
    assert ask("followup_closure", fixes=fixes, commits=commits) == [
        (pad_sha(A), pad_sha(B), 1),
        (pad_sha(A), pad_sha(C), 1),
        (pad_sha(A), pad_sha(D), 2),
    ]


def test_stable_dependency_chains_stay_within_fix_series(ask):
    tree = (
        make_stable_dep_rows(A, B[:8])
        + make_stable_dep_rows(B, C, "releases/6.1.9")
        + make_stable_dep_rows(C, D, "queue-6.2")
    )
    tree += make_stable_dep_rows(D, C, "queue-6.2") + make_stable_dep_rows(
        E, UNKNOWN_SHA
    )
    fixes = [
        fix(1, A, via="Stable-6.1"),
        fix(2, C, via="Stable-6.2"),
        fix(3, E, via="Stable-6.1"),
    ]
    commits = [commit(pad_sha(sha)) for sha in (A, B, C, D, E)]
    assert ask(
        "stable_dependency_chains", fixes=fixes, commits=commits, tree_lines=tree
    ) == [
        (1, 2, C, pad_sha(C), "end"),
        (2, 2, C, pad_sha(C), "cycle"),
        (3, 1, UNKNOWN_SHA, None, "unresolved"),
    ]


def test_import_commit_diffs(ask):
    lines = [
        "@@ -1 +1 @@",
        "+stray",
        *make_diff_lines("x", "@@ -5,2 +6 @@ f()", "--- rule", " ", "+++ b"),
    ]
    lines += [
        "@@ -1234567890 +1 @@",
        "--- a/gone",
        "+++ /dev/null",
        "@@ -1,1 +0,0 @@",
        "-old",
    ]
    other_diff = "\n".join(make_diff_lines("y", "@@ -1 +1 @@"))
    log_records = [
        (A, "\n".join(lines)),
        (A, other_diff),
        (B, other_diff),
        (C,),
        (C, other_diff),
        (D, other_diff),
    ]
    log = "\x1e".join(
        "\x1f".join([pad_sha(sha), "", "", "1", "", "", "", *diff])
        for sha, *diff in log_records
    )
    commits = [commit(pad_sha(A)), commit(pad_sha(B), diff="")]
    assert ask(
        "import_commit_diffs",
        commits=commits,
        landed_docs=[make_doc_row(1, "commit_log", log)],
    ) == [
        (pad_sha(A), 0, True, "x", 5, 2, 6, 1, 1, 1),
        (pad_sha(A), 1, True, "gone", 1, 1, 0, 0, 0, 1),
        (pad_sha(C), 0, True, "y", 1, 1, 1, 1, 0, 0),
        (pad_sha(D), 0, False, "y", 1, 1, 1, 1, 0, 0),
    ]


def test_backport_fidelity(ask):
    def make_backport_rows(branch, name, *changes, path="x"):
        lines = make_diff_lines(path, "@@ -9 +9 @@", *changes)
        return make_tree_file_rows(
            branch, f"patches.x/{name}", f"Git-commit: {A}", "- a remark", *lines
        )

    tree = (
        make_backport_rows("split", 1, "-a")
        + make_backport_rows("split", 2, "+b", "+b")
        + make_backport_rows("less", 1, "-a")
    )
    tree += make_backport_rows("more", 1, "-a", "+b", "+b ") + make_backport_rows(
        "moved", 1, "-a", "+b", path="y"
    )
    commits = [
        commit(
            pad_sha(A),
            diff="\n".join(make_diff_lines("x", "@@ -1 +1 @@", "-a", " c", "+b")),
        )
    ]
    tree += make_patch_rows("z", 1, B, UNKNOWN_SHA)
    assert ask(
        "backport_fidelity", tree_lines=tree, commits=[*commits, commit(pad_sha(B))]
    ) == [
        ("less", A, 1, 1, 0, "partial"),
        ("more", A, 1, 0, 1, "extended"),
        ("moved", A, 1, 2, 2, "altered"),
        ("split", A, 2, 0, 0, "identical"),
        ("z", B, 1, None, None, "no_diff"),
        ("z", UNKNOWN_SHA, 1, None, None, "unresolved"),
    ]


def test_backport_collisions_match_pairwise_hunk_comparison(ask):
    rng = random.Random(4)

    def generate_hunks(count):
        return [
            (rng.randrange(900), rng.choice([0, 1, 2, 3, 8, 37])) for _ in range(count)
        ]

    def overlaps(left, right):
        return all(
            a[0] < b[0] + max(b[1], 1) for a, b in ((left, right), (right, left))
        )

    def find_colliding_patches(hunk):
        return [
            path
            for path, hunks in patch_hunks.items()
            if any(overlaps(hunk, other) for other in hunks)
        ]

    patch_hunks = {f"patches.x/{n}": generate_hunks(2) for n in range(25)} | {
        "patches.y/z": [(850, 999999999)]
    }
    upstream_hunks = {digest(n): generate_hunks(n % 4) for n in range(200)}
    tree = make_blacklist_rows("Y", digest(1))
    commits = [commit(pad_sha(A))]
    expected = []
    for path, hunks in patch_hunks.items():
        tree += make_tree_file_rows(
            "REL-1",
            path,
            *make_diff_lines(
                "x", *(f"@@ -1 +{start},{length} @@" for start, length in hunks)
            ),
        )
    for fix_id, (sha, hunks) in enumerate(upstream_hunks.items()):
        lines = make_diff_lines(
            "x", *(f"@@ -{start},{length} +1 @@" for start, length in hunks)
        )
        commits.append(commit(sha, diff="\n".join(lines)))
        collisions = [
            min(paths) for paths in map(find_colliding_patches, hunks) if paths
        ]
        expected.append(
            (
                fix_id,
                "REL-1",
                len(hunks),
                len(collisions),
                min(collisions, default=None),
            )
        )
    fixes = [fix(fix_id, sha[:12]) for fix_id, sha in enumerate(upstream_hunks)]
    fixes += [fix(-1, A), fix(-2, digest(1)[:12], "Y")]
    assert (
        ask("backport_collisions", fixes=fixes, commits=commits, tree_lines=tree)
        == expected
    )


def test_rebase_impact(ask):
    tags = {
        "v5.9": A,
        "v5.10-rc1": B,
        "v5.10": B,
        "v6.1": C,
        "v7.0": UNKNOWN_SHA,
        "next": D,
    }
    tree = make_version_rows(OLD="5.9", BARE="6.0", NEW="6.1") + make_tree_file_rows(
        "OLD", "patches.x/untagged", ""
    )
    tree += (
        make_patch_rows("OLD", "base", A)
        + make_patch_rows("OLD", "two", B, C)
        + make_patch_rows("OLD", "never", B, D)
    )
    assert ask(
        "rebase_impact",
        commits=[commit(pad_sha(sha)) for sha in (A, B, C, D)],
        release_tags=[(tag, pad_sha(sha), PAST_TIMESTAMP) for tag, sha in tags.items()],
        tree_lines=tree,
        fixes=[
            fix(1, B, "OLD"),
            fix(2, C, "OLD"),
            fix(3, A, "OLD", done=True),
            fix(4, D, "OLD"),
        ],
        cve_fixes=[
            item(1, "c", "OLD"),
            item(2, pad_sha(C), "OLD"),
            item(3, B, "OLD", fixed_by=""),
        ],
    ) == [
        ("BARE", 601, 600, 0, 0, 0, 0),
        ("OLD", 510, 509, 1, 0, 1, 3),
        ("OLD", 601, 509, 2, 2, 2, 2),
    ]


def test_stable_series_gaps(ask):
    files = {
        "queue-5.10/a": [f"[ Upstream commit {pad_sha(A)} ]"],
        "releases/5.10.10/a": [f"commit {A} upstream."],
        "releases/5.10.3/a": [f"upstream id {A}"],
        "releases/5.10.2/b": [f"commit {B}"],
        "queue-5.10/c": [f"see commit {E}", f"commit {C}"],
        "queue-5.10/d": [f"commit {D}"],
        "queue-5.10/e": [f"commit {UNKNOWN_SHA}", f"commit {E}"],
        "queue-5.1/e": [f"commit {E}"],
    }
    tree = [
        row
        for path, lines in files.items()
        for row in make_tree_file_rows("", path, *lines)
    ]
    assert ask(
        "stable_series_gaps",
        commits=[commit(pad_sha(sha), subject=sha[0]) for sha in (A, B, C, D, E)],
        tree_lines=tree
        + make_version_rows(X="5.10.2", Y="5.10")
        + make_patch_rows("Y", 1, A)
        + make_blacklist_rows("Y", C, D),
        fixes=[fix(1, D, "X", done=True)],
    ) == [
        ("X", pad_sha(A), "5.10", 3, "queue-5.10/a", "a"),
        ("X", pad_sha(C), "5.10", None, "queue-5.10/c", "c"),
        ("Y", pad_sha(B), "5.10", 2, "releases/5.10.2/b", "b"),
    ]
