"""Parser tests with hand-computed results. Input is synthetic and some is malformed on purpose."""

from __future__ import annotations

import time
from datetime import datetime

import pytest

from graftwork.operators import (
    commit_logs,
    documents,
    history,
    reports,
    security_logs,
    trees,
)
from tests.support import (
    A,
    B,
    C,
    D,
    commit,
    make_doc_row,
    pad_sha,
    report,
    rows,
    make_tree_file_rows,
)

REPORT = f"""\
Subject: [weekly] Pending Fixes (2 new) for old-name
Subject: [weekly] Pending Fixes Update (4 new) for net
==========
  Considered for REL-0
{A} net: first fix
  Considered for REL-1 via Stable-6.1
  Considered for REL-2 as fix for 111111111111
{B} inside an open block, so not a head
  Considered for REL-3

{pad_sha(C)} long hash
  Considered for REL-1
  Considered for REL-1 via Stable-6.6
Considered for REL-2
  Considered for REL-3 because

{D} no candidates
"""

LOG = [
    "REL-9: MANUAL: backport 999999 (no header yet)",
    "Security fix for CVE-1 bug 17 with CVSS 7.8",
    f"REL-1: MANUAL: backport {A}aaaa (Fixes 111111)",
    f"REL-2: MANUAL: might need backport of {A}aaaa ()",
    "REL-3: NOPE: nothing to do",
    f"REL-1: MANUAL: backport {B}",
    "Security fix for CVE-2 with CVSS 5.5",
    f"REL-1: MANUAL: backport {A} ()",
]
EXPECTED_ACTIONS = [
    (None, "REL-9", "999999", False),
    ("CVE-1 bug 17", "REL-1", A + "aaaa", False),
    ("CVE-1 bug 17", "REL-2", A + "aaaa", True),
    ("CVE-2", "REL-1", A, False),
]


@pytest.fixture
def parse(table):
    return lambda text: reports.parse_reports(
        table("landed_docs", [make_doc_row(1, "report", text)])
    )


def test_reports_split_on_any_line_boundary_and_logs_only_on_line_feeds(table):
    text = "a\r\nb\x1cc\n\n"
    doc_rows = [
        make_doc_row(1, "report", text),
        make_doc_row(2, "cve_log", text),
        make_doc_row(3, "report", ""),
    ]
    docs = table("landed_docs", doc_rows)
    assert rows(documents.explode_lines(docs), "doc_seq", "line_no", "line") == [
        (1, 0, "a"),
        (1, 1, "b"),
        (1, 2, "c"),
        (1, 3, ""),
        (2, 0, "a\r"),
        (2, 1, "b\x1cc"),
        (2, 2, ""),
    ]


def test_candidates_use_first_hash_in_block_and_last_subject(parse):
    assert rows(reports.extract_candidates(parse(REPORT))) == [
        (1, 5, "net", A, "REL-1", "Stable-6.1"),
        (1, 6, "net", A, "REL-2", "111111111111"),
        (1, 8, "net", A, "REL-3", None),
        (1, 11, "net", C, "REL-1", None),
        (1, 12, "net", C, "REL-1", "Stable-6.6"),
    ]


def test_whitespace_only_line_does_not_end_block(parse):
    candidates = reports.extract_candidates(parse(REPORT.replace("\n\n", "\n \n")))
    assert rows(candidates, "sha") == [(A,)] * 5


@pytest.mark.parametrize(
    ("text", "rejects"),
    [
        (REPORT.replace("=" * 10, "=" * 9), []),
        (REPORT.replace("Subject", "Topic"), [("no_subsystem",)]),
        ("", [("no_subsystem",)]),
        (None, [("unreadable",)]),
    ],
    ids=["no separator", "no subject", "empty", "failed fetch"],
)
def test_invalid_reports_yield_no_candidates(parse, text, rejects):
    assert rows(reports.extract_candidates(parse(text))) == []
    assert rows(reports.find_rejected_reports(parse(text)), "reason") == rejects


def test_large_report_parses_in_linear_time_without_shuffle(parse):
    proposals = [(f"{i:012x}", "REL-1") for i in range(100_000)]
    candidates = reports.extract_candidates(parse(report("net", *proposals)))
    start_time = time.monotonic()
    assert candidates.filter("subsys = 'net' AND sha IS NOT NULL").count() == len(
        proposals
    )
    assert time.monotonic() - start_time < 60
    assert "Exchange" not in candidates._jdf.queryExecution().simpleString()


@pytest.mark.parametrize("lines_per_file", [1, 3, len(LOG)])
def test_log_header_is_forward_filled_across_files(table, configure, lines_per_file):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    offsets = range(0, len(LOG), lines_per_file)
    log_docs = [
        make_doc_row(2 * i, "cve_log", "\n".join(LOG[i : i + lines_per_file]))
        for i in offsets
    ]
    unreadable_docs = [make_doc_row(2 * i + 1, "cve_log", None) for i in offsets]
    entries = security_logs.parse_logs(
        table("landed_docs", log_docs[::-1] + unreadable_docs)
    )
    assert (
        rows(
            security_logs.extract_cve_actions(entries),
            "ref",
            "branch",
            "sha",
            "potential",
        )
        == EXPECTED_ACTIONS
    )


def test_branch_version_uses_only_first_version_line(table):
    values_by_branch = {
        "plain": ["5.14.21", "6.1"],
        "quoted": ['"6.1"', "6.2"],
        "huge": ["21474836.48"],
        "greedy": ["1.2 OTHER=3.4"],
    }
    tree = [
        row
        for branch, values in values_by_branch.items()
        for row in make_tree_file_rows(
            branch, "rpm/config.sh", *(f"SRCVERSION={value}" for value in values)
        )
    ]
    versions = trees.extract_branch_versions(table("tree_lines", tree))
    assert rows(versions) == [("greedy", 304), ("plain", 514)]


def test_trailers_require_whitespace_and_at_least_six_hex_digits(table):
    body = [
        'Fixes: ABCDEF12 ("x") Fixes: 222222',
        "Cc: <stable@example.org> # 1234567: y",
        "Fixes: abc12",
        "Fixes:abcdef12",
        "FIXES: abcdef12",
        "Cc: stable@example.org # 5.10",
        "Fixes:",
        "abcdef12",
    ]
    trailers = history.extract_fixes_trailers(
        table("commits", [commit(pad_sha(A), body="\n".join(body))])
    )
    assert rows(trailers, "line_no", "target") == [(0, "abcdef12"), (1, "1234567")]


def test_commit_deduplication_keeps_first_valid_record(table):
    def make_record(epoch_seconds, subject, *diff):
        return "\x1f".join(
            [
                pad_sha(A),
                f"{B}  {C}",
                "me",
                epoch_seconds,
                subject,
                "x\n\n",
                "\nf\n",
                *diff,
            ]
        )

    raw_records = [
        make_record("soon", "bad"),
        make_record("1710037800", "good"),
        make_record("1", "late", ""),
        "",
    ]
    docs = table(
        "landed_docs", [make_doc_row(1, "commit_log", "\x1e\n".join(raw_records))]
    )
    records = commit_logs.split_commit_records(docs)
    assert rows(
        commit_logs.deduplicate_imported_commits(records, table("commits", []))
    ) == [
        (
            pad_sha(A),
            [B, C],
            "me",
            datetime(2024, 3, 10, 2, 30),
            "good",
            "x",
            None,
            ["f"],
            True,
        )
    ]
    assert rows(commit_logs.invalid_records(records), "record") == [
        (make_record("soon", "bad"),)
    ]


def test_tree_search_filters_by_globs_and_branches(table):
    paths = ["patches.a/deep/x", "patches_a/x", "100%", "1000"]
    tree_rows = [
        row
        for path in paths
        for row in make_tree_file_rows("REL-1", path, "leak", "a\rleak", "Leak")
    ]
    tree = table(
        "tree_lines", tree_rows + make_tree_file_rows("", "patches.a/x", "leak")
    )

    def search_paths(pattern="leak", **options):
        return rows(trees.search_tree(tree, pattern, **options), "path")

    assert search_paths(globs=["patches.*", "*/deep/?"]) == [("patches.a/deep/x",)] * 2
    assert search_paths(globs=["100%"], files_only=True) == [("100%",)]
    assert search_paths("a.leak", globs=["1000"]) == [("1000",)]
    assert search_paths(repo="stable") == [("patches.a/x",)]
    assert search_paths(branches=["absent"]) == search_paths(branches=[]) == []
