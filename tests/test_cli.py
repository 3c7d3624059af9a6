"""End-to-end CLI tests of common maintainer workflows, using synthetic input."""

from __future__ import annotations

import pytest

from graftwork import Snapshot, cli
from graftwork.queries.fixes import sorted_fix_ledger
from tests.support import (
    NOW,
    A,
    B,
    C,
    commit,
    make_doc_row,
    fix,
    pad_sha,
    report,
    rows,
    make_tree_file_rows,
    make_version_rows,
    write_table,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    tree = make_version_rows(REL_1="6.4") + make_tree_file_rows(
        "REL-1", "blacklist.conf", f"{B} # refused"
    )
    tables = {
        "tree_lines": tree,
        "commits": [commit(pad_sha(C), subject="net: fix a leak")],
    }
    location = write_tables(tmp_path / "ledger", tables)

    def run_cli(*args):
        cli.main([location, *map(str, args)])
        return capsys.readouterr().out

    return run_cli


def test_load_answer_prune_and_list_fixes(spark, run, tmp_path):
    (tmp_path / "net").write_text(
        report("net", (A, "REL-1"), (B, "REL-1"), (C, "REL-1"))
    )
    write_table(tmp_path / "answers", "review_answers", [(1, 1, "y", NOW)])

    skipped_output = run("load-reports", tmp_path / "net", tmp_path / "failed-download")
    assert skipped_output.endswith(f"unreadable\tfile:{tmp_path}/failed-download\n")
    assert run("load-reports", tmp_path / "net").count("\tstored\t") == 3
    run("answer", tmp_path / "answers")
    assert f"{B}\tFalse\tblacklist.conf" in run("prune")
    run("compact")
    journal_output = run("journal", "--event", "done")
    assert journal_output.endswith(f"detail\nfix\tdone\t1\t{A}\tREL-1\t-\t-\t-\n")
    assert run("--show", 1, "table", "skipped_fixes").endswith(
        "only the first 1 rows are shown\n"
    )
    assert "net: fix a leak" in run("work", "net", "REL-1", "--oneline")
    assert "blacklist.conf" in run(
        "search", "refused", "--globs", "*.conf", "--files-only"
    )

    run("--output", tmp_path / "overview", "work")
    assert rows(spark.read.parquet(str(tmp_path / "overview"))) == [
        ("net", "REL-1", 1, 1)
    ]
    run("done", 3)
    assert "REL-1" not in run("work")


def test_worklist_is_not_truncated_and_aging_uses_now_option(run, tmp_path):
    fixes = [fix(fix_id, f"{fix_id:012x}") for fix_id in range(70)]
    write_table(tmp_path / "ledger" / "fixes.parquet", "fixes", fixes)
    assert run("query", "pending_fixes").count("REL-1") == 70
    assert run("--now", "2024-03-13", "query", "backlog_aging").endswith("\t3\n")


def test_cycle_load_commits_and_export_queue(run, tmp_path):
    (tmp_path / "net").write_text(report("net", (B, "REL-1"), (C, "REL-1")))
    record = "\x1f".join([pad_sha(C), "", "", "1", "", "", "", "+x"])
    (tmp_path / "history").write_text(f"{record}\x1ebroken")
    write_table(tmp_path / "answers", "review_answers", [])
    write_table(tmp_path / "fixed", "cve_resolutions", [])
    write_table(tmp_path / "ledger" / "release_tags.parquet", "release_tags", [])

    edit_paths = tmp_path / "answers", tmp_path / "fixed"
    cycle_args = "cycle", *edit_paths, "monday", "--reports", tmp_path / "net"
    assert "blacklist.conf" in run(*cycle_args)
    assert run(*cycle_args) == ""
    assert "broken" in run("load-commits", tmp_path / "history")
    run(
        "--patch-folder",
        "patches.own",
        "export-queue",
        tmp_path / "queue",
        "--branch",
        "REL-1",
    )
    assert (
        (tmp_path / f"queue/branch=REL-1/patches.own/{pad_sha(C)}.patch")
        .read_text()
        .endswith("+x")
    )


def test_missing_ledger_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="no table 'fixes'"):
        run("work")


def test_load_record_and_list_security_items(run, tmp_path):
    actions = "".join(f"REL-1: MANUAL: backport {sha} ()\n" for sha in (A, B))
    (tmp_path / "log").write_text(f"Security fix for CVE-1 with CVSS 5\n{actions}")
    write_table(tmp_path / "fixed", "cve_resolutions", [(1, 1, C, NOW)])

    run("load-logs", tmp_path / "log", "--strict")
    listing = run("open-items", "--record", tmp_path / "fixed")
    assert B in listing and A not in listing
    assert f"{C} (REL-1)" in run("query", "cve_candidate_fixes")
    assert B not in run("fixed", 2, C)


def test_refresh_export_retire_and_reimport(run, tmp_path):
    (tmp_path / "net").write_text(report("net", (A, "REL-1"), (B, "REL-1")))
    (tmp_path / "log").write_text(
        f"Security fix for X with CVSS\nREL-1: MANUAL: backport {C} ()"
    )
    write_table(tmp_path / "answers", "review_answers", [])
    write_table(tmp_path / "fixed", "cve_resolutions", [])
    write_table(tmp_path / "retired", "retired_names", [("subsys", "net")])

    assert "REL-1" in run("refresh-fixes", tmp_path / "answers", tmp_path / "net")
    assert C in run("refresh-items", tmp_path / "fixed", tmp_path / "log")
    run("export-star", "fixes", tmp_path / "star")
    run("retire", tmp_path / "retired")
    assert "REL-1" not in run("work")
    run("import-star", "fixes", tmp_path / "star")
    assert "REL-1" in run("work")


def test_load_trees_and_tags(spark, run, tmp_path):
    (tmp_path / "checkout").mkdir()
    (tmp_path / "checkout" / "series.conf").write_text("new\n")
    (tmp_path / "tags").write_text(f"v6.1 {pad_sha(C)} 1767225600\n")

    run("load-tree", tmp_path / "checkout", "")
    run("load-tree", tmp_path / "checkout", "REL-1")
    run("load-tags", tmp_path / "tags")
    snapshot = Snapshot.latest(spark, tmp_path / "ledger")
    assert rows(snapshot.read("release_tags")) == [("v6.1", pad_sha(C), NOW)]
    assert rows(snapshot.read("tree_lines"), "repo", "branch", "line") == [
        ("source", "REL-1", "new"),
        ("stable", "", "new"),
    ]


def test_health_stream_reads_landing_directory(spark, run, tmp_path):
    write_table(
        tmp_path / "landing" / "0.parquet",
        "landed_docs",
        [make_doc_row(1, "report", "µ")],
    )
    run("stream", "health", tmp_path / "landing", tmp_path / "progress")
    health_df = Snapshot.latest(spark, tmp_path / "ledger").read("feed_health")
    assert rows(health_df, "kind", "n_files", "n_bytes") == [("report", 1, 2)]


def test_all_streams_terminate_on_empty_landing_directory(run, tmp_path):
    write_table(tmp_path / "ledger" / "fixes.parquet", "fixes", [fix(1, A)])
    (tmp_path / "landing").mkdir()
    for name in cli.STREAMS:
        run("stream", name, tmp_path / "landing", tmp_path / f"progress-{name}")
    assert A in run("query", "pending_fixes")


def test_sorted_fix_ledger_registers_sql_view(spark, store):
    sorted_fix_ledger(
        spark, store(fixes=[fix(1, A, subsys="z"), fix(2, B, subsys="Z")]).location
    )
    assert [
        row.id for row in spark.sql("SELECT id FROM sorted_fix_ledger").collect()
    ] == [2, 1]
