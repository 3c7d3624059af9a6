"""Tests for jobs that update the ledgers, using synthetic input and hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from graftwork.operators.configs import config_map
from graftwork.operators.star import (
    CVE_LAYOUT,
    denormalize_cve_fixes,
    count_constraint_violations,
)
from graftwork.plans import cve_jobs, cycles, exchange, fix_jobs, listings, upkeep
from graftwork.plans.quarantine import RejectedInputError
from graftwork.sources.schemas import (
    CONFIG_STAR_SCHEMAS,
    CVE_STAR_SCHEMAS,
    FIX_STAR_SCHEMAS,
)
from graftwork.sources.snapshots import MissingTableError, Replace, Snapshot
from tests.support import (
    NOW,
    PAST_TIMESTAMP,
    A,
    B,
    C,
    D,
    commit,
    make_doc_row,
    fix,
    pad_sha,
    item,
    report,
    rows,
    make_tree_file_rows,
    make_version_rows,
)


def collect_snapshot_tables(snapshot, *tables):
    return {table: rows(snapshot.read(table)) for table in tables}


def read_snapshot_star(snapshot, tables):
    return exchange.read_star(snapshot.spark, snapshot.location, tables)


def test_load_reports_creates_ledger_and_is_idempotent(store, table):
    docs = table(
        "landed_docs",
        [
            make_doc_row(5, "report", report("fs", (A, "REL-1"), (C, "REL-2"))),
            make_doc_row(
                2,
                "report",
                report("net", (B, "REL-1"), (A, "REL-1")) + f"{D} no proposals",
            ),
            make_doc_row(3, "report", None),
        ],
    )
    loaded = fix_jobs.load_reports(store(), docs, NOW)
    assert rows(loaded.read("fixes")) == [
        (1, B, "REL-1", "net", None, False, NOW, NOW),
        (2, A, "REL-1", "net", None, False, NOW, NOW),
        (3, C, "REL-2", "fs", None, False, NOW, NOW),
    ]
    names = ["net", B, "REL-1", A, D, "fs", C, "REL-2"]
    assert rows(loaded.read("known_keys"), "key_id", "name") == list(
        enumerate(names, 1)
    )
    assert rows(loaded.read("rejects")) == [(3, "file-3", "report", None, "unreadable")]
    assert rows(loaded.read("skipped_fixes")) == [
        (5, 3, "fix", A, "REL-1", 2, "batch", True)
    ]

    tables = "fixes", "known_keys", "rejects"
    assert collect_snapshot_tables(
        fix_jobs.load_reports(loaded, docs), *tables
    ) == collect_snapshot_tables(loaded, *tables)


def test_strict_loaders_publish_nothing_on_invalid_input(store, table):
    empty_snapshot = store()
    text_by_kind = {
        "report": "?",
        "cve_log": f"REL-1: MANUAL: backport {A} ()",
        "commit_log": "?",
    }
    docs = table(
        "landed_docs",
        [
            make_doc_row(doc_seq, *pair)
            for doc_seq, pair in enumerate(text_by_kind.items())
        ],
    )
    with pytest.raises(RejectedInputError, match="no_subsystem"):
        fix_jobs.load_reports(empty_snapshot, docs, strict=True)
    with pytest.raises(RejectedInputError, match="no_version"):
        cve_jobs.load_logs(empty_snapshot, table("tree_lines", []), docs, strict=True)
    with pytest.raises(RejectedInputError):
        upkeep.import_commit_logs(empty_snapshot, docs, strict=True)
    assert empty_snapshot.refreshed().files == {}


def test_update_jobs_raise_when_ledger_is_missing(store, table):
    with pytest.raises(MissingTableError):
        fix_jobs.apply_answers(store(), table("review_answers", []))
    with pytest.raises(MissingTableError):
        fix_jobs.prune(store(), table("tree_lines", []))
    with pytest.raises(MissingTableError):
        cve_jobs.record_resolutions(store(), table("cve_resolutions", []))
    with pytest.raises(MissingTableError):
        upkeep.retire_names(store(), table("retired_names", []))


def test_first_accepting_answer_closes_fix_permanently(store, table):
    next_day = NOW + timedelta(days=1)
    answer_rows = [
        (2, 1, "y", NOW),
        (1, 1, " Y ", next_day),
        (3, 1, "n", NOW),
        (4, 2, "yes", NOW),
    ]
    answers = table(
        "review_answers", [*answer_rows, (5, 3, "y", NOW), (6, 99, "y", NOW)]
    )
    ledger = store(fixes=[fix(1, A), fix(2, B), fix(3, C, done=True)])
    for _ in range(2):
        ledger = fix_jobs.apply_answers(ledger, answers)
        assert rows(ledger.read("fixes"), "id", "done", "updated") == [
            (1, True, next_day),
            (2, False, PAST_TIMESTAMP),
            (3, True, PAST_TIMESTAMP),
        ]


def test_prune_deletes_matched_fixes_and_orphaned_keys_and_reload_reinserts_fixes(
    store, table
):
    keys = [
        ("sha", A),
        ("sha", D),
        ("via", "old"),
        ("branch", "REL-3"),
        ("subsys", "unused"),
    ]
    ledger = store(
        fixes=[
            fix(1, A, via="old"),
            fix(2, A, "REL-2"),
            fix(3, C),
            fix(4, A, "REL-3", done=True),
        ],
        known_keys=[(key_id, *key) for key_id, key in enumerate(keys, 1)],
    )
    tree = [
        *make_tree_file_rows("REL-1", "patches.distro/a", f"Git-commit: {pad_sha(A)}"),
        *make_tree_file_rows(
            "REL-1", "blacklist.conf", f"{pad_sha(A)} # not needed", f"# {pad_sha(C)}"
        ),
        *make_tree_file_rows(
            "REL-2", "patches.distro/b", f"See Git-commit: {pad_sha(A)}"
        ),
        *make_tree_file_rows("REL-3", "patches.extra/c:d", f"Git-commit: {A}"),
    ]
    pruned = fix_jobs.prune(ledger, table("tree_lines", tree))
    assert rows(pruned.read("fixes"), "id") == [(2,), (3,)]
    assert rows(pruned.read("dropped_fixes"), "id", "path") == [
        (1, "blacklist.conf"),
        (4, "patches.extra/c:d"),
    ]
    assert rows(pruned.read("known_keys")) == [(1, "sha", A), (5, "subsys", "unused")]
    assert rows(pruned.read("prune_summary")) == [
        ("branch", 1),
        ("fix", 2),
        ("sha", 1),
        ("via", 1),
    ]

    docs = table(
        "landed_docs", [make_doc_row(1, "report", report("net", (A, "REL-1")))]
    )
    assert rows(fix_jobs.load_reports(pruned, docs).read("fixes"), "id", "sha")[-1] == (
        4,
        A,
    )


def test_noop_prune_does_not_rewrite_ledger_files(store, table):
    ledger = store(fixes=[fix(1, A)], known_keys=[(1, "sha", A)])
    pruned = fix_jobs.prune(
        ledger, table("tree_lines", make_tree_file_rows("REL-1", "blacklist.conf", B))
    )
    assert all(
        pruned.files[name] == ledger.files[name] for name in ("fixes", "known_keys")
    )


def test_journal_retains_all_runs_without_duplicate_events(store, table):
    log = f"Security fix for CVE-1 with CVSS 1\nREL-1: MANUAL: backport {D} ()"
    report_text = report("fs", (A, "REL-1"), (B, "REL-1"))
    doc_rows = [
        make_doc_row(1, "report", report_text),
        make_doc_row(2, "cve_log", log),
        make_doc_row(3, "cve_log", None),
    ]
    docs = table("landed_docs", doc_rows)
    answers = table("review_answers", [(1, 7, "y", NOW), (2, 7, "y", NOW)])
    resolutions = table("cve_resolutions", [(1, 1, "first", NOW), (2, 1, "last", NOW)])
    tree = table(
        "tree_lines",
        make_version_rows(REL_1="6.4")
        + make_tree_file_rows("REL-1", "blacklist.conf", B),
    )
    ledger = store(fixes=[fix(7, A)])

    failing_resolutions = resolutions.withColumn(
        "fixed_by", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        cycles.run_cycles(ledger, "monday", docs, answers, failing_resolutions, tree)
    for _ in range(2):
        retried = cycles.run_cycles(
            ledger.refreshed(), "monday", docs, answers, resolutions, tree
        )
        assert rows(listings.journal(retried)) == [
            ("cve", "added", 1, D, "REL-1", 2, 1, "CVE-1"),
            ("cve", "fixed", 1, D, "REL-1", None, None, "last"),
            ("cve", "rejected", None, None, None, 3, None, "unreadable"),
            ("fix", "added", 8, B, "REL-1", 1, 6, "fs"),
            ("fix", "done", 7, A, "REL-1", None, None, None),
            ("fix", "dropped", 8, B, "REL-1", None, None, "blacklist.conf"),
            ("fix", "skipped", 7, A, "REL-1", 1, 3, "stored"),
        ]
    reloaded = fix_jobs.load_reports(
        retried, table("landed_docs", [make_doc_row(4, "report", report_text)])
    )
    assert rows(listings.journal(reloaded, "fix", "skipped", "REL-1"), "doc_seq") == [
        (1,),
        (4,),
    ]


def test_fix_refresh_matches_sequential_jobs(spark, data_root):
    source = Snapshot.latest(spark, data_root / "sf0.001")
    answers, docs, tree = map(
        source.read, ("review_answers", "landed_docs", "tree_lines")
    )
    answered = fix_jobs.apply_answers(source.fork(), answers)
    sequential = fix_jobs.prune(fix_jobs.load_reports(answered, docs, NOW), tree)
    combined = fix_jobs.refresh(source.fork(), answers, docs, tree, NOW)

    tables = "fixes", "known_keys", "rejects", "dropped_fixes"
    assert combined.version == 1
    assert collect_snapshot_tables(combined, *tables) == collect_snapshot_tables(
        sequential, *tables
    )


def test_cve_refresh_matches_sequential_jobs_and_is_idempotent(spark, data_root):
    source = Snapshot.latest(spark, data_root / "sf0.001")
    tree, docs, resolutions = map(
        source.read, ("tree_lines", "landed_docs", "cve_resolutions")
    )
    loaded = cve_jobs.load_logs(source.fork(), tree, docs, NOW)
    sequential = cve_jobs.record_resolutions(loaded, resolutions)
    combined = cve_jobs.refresh(source.fork(), tree, docs, resolutions, NOW)
    rerun = cve_jobs.refresh(combined, tree, docs, resolutions)

    tables = "cve_fixes", "cve_branches", "known_keys", "rejects"
    assert (
        collect_snapshot_tables(combined, *tables)
        == collect_snapshot_tables(sequential, *tables)
        == collect_snapshot_tables(rerun, *tables)
    )


def test_cve_worklist_suggests_fix_from_oldest_kernel(store, table):
    backports = [
        ("REL-1", pad_sha(A)),
        ("REL-2", pad_sha(A)),
        ("REL-3", pad_sha(A)),
        ("REL-1", A),
    ]
    log = "Security fix for CVE-1 with CVSS 7.8\n" + "".join(
        f"{branch}: MANUAL: backport {sha} ()\n" for branch, sha in backports
    )
    ledger = cve_jobs.refresh(
        store(cve_branches=[("REL-1", 602)]),
        table(
            "tree_lines", make_version_rows(REL_1="6.4", REL_2="5.14.21", REL_3="5.3")
        ),
        table("landed_docs", [make_doc_row(1, "cve_log", log)]),
        table(
            "cve_resolutions",
            [(1, 2, pad_sha(B), NOW), (2, 3, pad_sha(C), NOW), (3, 99, D, NOW)],
        ),
    )
    assert rows(
        listings.cve_worklist(ledger), "row_no", "id", "version", "cand_fix"
    ) == [
        (1, 1, "6.2", f"{C} (REL-3)"),
        (2, 4, "6.2", None),
    ]
    assert ("local_sha", D) in rows(ledger.read("known_keys"), "kind", "name")


def test_retire_names_deletes_only_rows_of_matching_kind(store, table):
    ledger = store(
        fixes=[fix(1, A), fix(2, B, via="gone"), fix(3, C, via="kept")],
        cve_fixes=[item(1, A), item(2, A, "REL-2", fixed_by="gone")],
        cve_branches=[("REL-1", 604), ("REL-2", 514)],
        known_keys=[(1, "branch", "REL-1"), (2, "cve_branch", "REL-1")],
    )
    retired_names = table("retired_names", [("cve_branch", "REL-1"), ("via", "gone")])
    updated = upkeep.retire_names(ledger, retired_names)
    assert rows(listings.union_ledgers(updated), "ledger", "id") == [
        ("cve", 2),
        ("fix", 1),
        ("fix", 3),
    ]
    assert rows(updated.read("cve_branches")) == [("REL-2", 514)]
    assert rows(updated.read("known_keys")) == [(1, "branch", "REL-1")]


def test_commit_import_inserts_only_new_commits_and_is_idempotent(store, table):
    records = [
        "\x1f".join([pad_sha(sha), "", "me", "1", "logged", "", ""]) for sha in (A, B)
    ]
    docs = table(
        "landed_docs",
        [make_doc_row(1, "commit_log", "\x1e".join([*records, "broken"]))],
    )
    snapshot = store(commits=[commit(pad_sha(A), subject="stored")])
    for _ in range(2):
        snapshot, _ = upkeep.import_commit_logs(snapshot, docs)
        assert rows(snapshot.read("commits"), "full_sha", "subject") == [
            (pad_sha(A), "stored"),
            (pad_sha(B), "logged"),
        ]
        assert rows(snapshot.read("invalid_commit_records"), "record") == [("broken",)]


def test_ledgers_round_trip_through_star_schemas(store):
    keys = [
        ("sha", A),
        ("branch", "REL-1"),
        ("subsys", "net"),
        ("via", "v"),
        ("sha", B),
    ]
    keys += [("upstream_sha", pad_sha(A)), ("local_sha", pad_sha(A))]
    keys += [("cve_branch", "REL-1"), ("ref", "")]
    ledger = store(
        fixes=[fix(4, A, via="v"), fix(9, B, done=True)],
        cve_fixes=[item(7, pad_sha(A), ref="", potential=True, fixed_by=pad_sha(A))],
        cve_branches=[("REL-1", 604)],
        known_keys=[(key_id, *key) for key_id, key in enumerate(keys, 1)],
    )
    exported = exchange.export_cve_fixes(ledger, exchange.export_fixes(ledger, store()))
    assert rows(exported.read("cve_facts"), "sha_id", "fixed_by_id") == [(6, 7)]

    imported = exchange.import_fixes(
        read_snapshot_star(exported, FIX_STAR_SCHEMAS), store()
    )
    imported = exchange.import_cve_fixes(
        read_snapshot_star(exported, CVE_STAR_SCHEMAS), imported
    )
    tables = "fixes", "cve_fixes", "cve_branches"
    assert collect_snapshot_tables(imported, *tables) == collect_snapshot_tables(
        ledger, *tables
    )
    assert rows(imported.read("known_keys"), "kind", "name") == sorted(keys)

    dangling_facts = exported.read("fix_facts").withColumn("via_id", F.lit(0))
    invalid_snapshot = exported.publish(fix_facts=Replace(dangling_facts))
    with pytest.raises(RejectedInputError, match="fix_facts: 2 dangling"):
        exchange.import_fixes(
            read_snapshot_star(invalid_snapshot, FIX_STAR_SCHEMAS), store()
        )


def test_counts_all_star_schema_constraint_violations(store):
    # Synthetic data: every row except the first violates a constraint.
    facts = [(1, 1, 5, 0, 2, 7), (1, 1, 5, 2, None, 7), (3, 2, None, 1, 1, 7)]
    snapshot = store(
        cve_facts=[(*fact, PAST_TIMESTAMP, PAST_TIMESTAMP) for fact in facts],
        cve_sha_names=[(1, pad_sha(A), 1), (2, pad_sha(A), 0), (3, B, 2)],
        cve_ref_names=[(5, "CVE-1"), (6, "CVE-1"), (6, None)],
        cve_branch_names=[(7, "REL-1", 604)],
    )
    star = read_snapshot_star(snapshot, CVE_STAR_SCHEMAS)
    assert rows(
        count_constraint_violations(CVE_LAYOUT, star)
        .filter("violations > 0")
        .drop("ledger")
    ) == [
        ("cve_facts", "bad_flag", 1),
        ("cve_facts", "dangling", 1),
        ("cve_facts", "duplicate_id", 1),
        ("cve_facts", "duplicate_pair", 1),
        ("cve_facts", "null_required", 1),
        ("cve_ref_names", "duplicate_id", 1),
        ("cve_ref_names", "duplicate_name", 1),
        ("cve_ref_names", "null_required", 1),
        ("cve_sha_names", "bad_flag", 1),
    ]
    hashes = rows(denormalize_cve_fixes(star), "id", "sha", "fixed_by")
    assert hashes == [(1, A, None), (1, A, A), (3, None, None)]


def test_imports_build_config_from_star_schema(store):
    star = store(
        conf_file_facts=[(1, 4, 5), (2, 4, 5), (1, 4, None)],
        conf_value_facts=[(1, 5, 6, 7, "y")],
        conf_branch_names=[(1, "REL-1"), (2, "REL-2")],
        conf_dir_names=[(3, "net")],
        conf_file_names=[(4, "a.c", 3)],
        conf_config_names=[(5, "CONFIG_NET")],
        conf_arch_names=[(6, "x86")],
        conf_flavor_names=[(7, "default")],
    )
    imported = exchange.import_configs(
        read_snapshot_star(star, CONFIG_STAR_SCHEMAS), store()
    )
    assert rows(config_map(listings.read_build_config(imported))) == [
        ("REL-1", "net", "a.c", None, None, None, None),
        ("REL-1", "net", "a.c", "CONFIG_NET", "x86", "default", "y"),
        ("REL-2", "net", "a.c", "CONFIG_NET", None, None, None),
    ]
