"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from graftwork import Snapshot
from graftwork.plans import fix_jobs, listings, upkeep
from graftwork.queries.fixes import prune_matches
from graftwork.queries.statements import load_statements
from graftwork.queries.streams import stream_prune_ledger
from graftwork.sources.snapshots import Append
from graftwork.streaming import ledgers, monitors
from graftwork.streaming.feeds import Feed, publish_batches
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOW,
    A,
    B,
    to_multiset,
    make_doc_row,
    fix,
    report,
    rows,
    run_duckdb_query,
    make_tree_file_rows,
    make_version_rows,
    write_table,
    write_tables,
)

STATEMENTS = load_statements()
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(2)
    )


@pytest.fixture
def ledger(spark, folder, tmp_path):
    return Snapshot.latest(spark, folder).fork(tmp_path / "ledger").publish()


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return Feed(
        str(tmp_path / "landing"), str(tmp_path / "progress"), files_per_batch=1
    )


@pytest.fixture
def stated(folder):
    return lambda name: to_multiset(run_duckdb_query(folder, STATEMENTS[name])[1])


@pytest.fixture
def deliver(folder, feed, ledger):
    """Return a helper that streams a table in micro-batches. It replays the second batch to
    simulate a crash after that batch is published but before its checkpoint commit."""

    def run_with_replay(table_name, start_stream, in_order=False):
        source = pq.read_table(f"{folder}/{table_name}.parquet")
        shuffled = source.take(random.Random(1).sample(range(len(source)), len(source)))
        source, batch_size = source.sort_by("doc_seq") if in_order else shuffled, len(
            source
        ) // NUM_BATCHES + 1
        for batch_id in range(NUM_BATCHES):
            path = Path(feed.landing, f"{batch_id}.parquet")
            pq.write_table(source.slice(batch_id * batch_size, batch_size), path)
            os.utime(path, (1_700_000_000 + batch_id,) * 2)
            if batch_id == 1:
                start_stream().awaitTermination()
                for commit_file in ("1", ".1.crc"):
                    Path(feed.checkpoint, "commits", commit_file).unlink()
        start_stream().awaitTermination()
        return ledger.refreshed()

    return run_with_replay


def collect_added_names(before, after):
    added_df = after.read("known_keys").subtract(before.read("known_keys"))
    return added_df.select("kind", "name", "key_id").collect()


def test_streamed_reports_match_batch_load(spark, feed, ledger, deliver, stated):
    final = deliver(
        "landed_docs",
        lambda: ledgers.stream_reports(spark, feed, ledger.location, NOW),
        True,
    )
    assert final.version == ledger.version + NUM_BATCHES
    assert to_multiset(final.read("fixes").collect()) == stated("load_fix_reports")
    assert to_multiset(collect_added_names(ledger, final)) == stated(
        "register_fix_names"
    )
    expected_rejects = to_multiset(
        row for row in stated("ingest_rejects") if row[1] == "report"
    )
    assert to_multiset(final.read("rejects").drop("name").collect()) == expected_rejects
    expected_skipped = sorted(
        row[:2] for row in stated("skipped_duplicates") if row[2] == "fix"
    )
    assert rows(final.read("skipped_fixes"), "doc_seq", "line_no") == expected_skipped


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_duplicate_doc_seq_fails_stream(spark, feed, store, files_per_batch):
    initial = store()
    for sha in (A, B):
        docs = [make_doc_row(1, "report", report("net", (sha, "REL-1")))]
        write_table(Path(feed.landing, f"{sha}.parquet"), "landed_docs", docs)
    config = replace(feed, files_per_batch=files_per_batch)
    with pytest.raises(Exception, match="repeats or goes back"):
        ledgers.stream_reports(spark, config, initial.location).awaitTermination()
    assert initial.refreshed().read_or_empty("fixes").count() == (files_per_batch or 0)


@pytest.mark.parametrize(("files_per_batch", "stops"), [(None, [5]), (2, [0, 2, 5, 5])])
def test_raw_file_ingestion_is_independent_of_batching(
    spark, feed, store, table, files_per_batch, stops
):
    # Synthetic test data: the fourth file is deliberately not valid UTF-8.
    contents = {
        "cve_log/z": b"Security fix for CVE-1 with CVSS 1",
        "report/_net": report("net", (A, "REL-1"), (A, "REL-1")).encode(),
        "cve_log/empty": b"",
        "cve_log/broken": b"\xff",
        "cve_log/.a": f"REL-1: MANUAL: backport {B} ()\nSecurity fix for CVE-2 with CVSS".encode(),
        "report/fs": report("fs", (A, "REL-1"), (B, "REL-1")).encode(),
    }
    initial = store()
    tree_df = table("tree_lines", make_version_rows(REL_1="6.4"))
    config = replace(feed, files_per_batch=files_per_batch)
    for index, (name, content) in enumerate(contents.items()):
        path = Path(feed.landing, name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (1_700_000_000 + index,) * 2)
        for _ in range(stops.count(index)):
            ledgers.stream_raw_files(
                spark, config, initial.location, tree_df
            ).awaitTermination()

    final = initial.refreshed()
    assert rows(final.read("receipts").drop("path", "modified", "size")) == [
        (1, "cve_log", 0, None, 0, 0, "CVE-1"),
        (2, "report", 1, 1, 1, 0, None),
        (3, "cve_log", 0, None, 0, 0, "CVE-1"),
        (4, "cve_log", 0, None, 0, 1, "CVE-1"),
        (5, "cve_log", 1, 1, 0, 0, "CVE-2"),
        (6, "report", 1, 2, 1, 0, None),
    ]
    assert rows(final.read("fixes"), "id", "sha", "subsys") == [
        (1, A, "net"),
        (2, B, "fs"),
    ]
    assert rows(final.read("cve_fixes"), "id", "sha", "ref") == [(1, B, "CVE-1")]
    assert rows(final.read("skipped_fixes"), "doc_seq") == [(2,), (6,)]
    expected_names = ["CVE-1", "net", A, "REL-1", "REL-1", B, "CVE-2", "fs", B]
    assert rows(final.read("known_keys"), "key_id", "name") == list(
        enumerate(expected_names, 1)
    )


def test_raw_files_are_loaded_exactly_once_after_crash(
    spark, feed, store, table, monkeypatch
):
    initial = store()
    tree_df = table("tree_lines", [])
    Path(feed.landing, "report").mkdir()
    Path(feed.landing, "report", "net").write_text(report("net", (A, "REL-1")))
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="division by zero"
    ):
        patcher.setattr(Snapshot, "written", lambda *_, **__: 1 / 0)
        ledgers.stream_raw_files(
            spark, feed, initial.location, tree_df
        ).awaitTermination()
    ledgers.stream_raw_files(spark, feed, initial.location, tree_df).awaitTermination()
    assert rows(initial.refreshed().read("receipts"), "arrival_no", "added") == [(1, 1)]


@pytest.mark.parametrize("plain", [True, False])
def test_batch_and_streaming_prune_use_latest_tree(spark, store, table, plain):
    old_lines = make_tree_file_rows("REL-1", "blacklist.conf", A) + make_tree_file_rows(
        "REL-2", "blacklist.conf", A
    )
    fixes = [fix(1, A), fix(2, B), fix(3, A, "REL-2")]
    if plain:
        ledger = store(fixes=fixes, tree_lines=old_lines)
    else:
        ledger = store(fixes=fixes).publish(
            tree_lines=Append(table("tree_lines", old_lines))
        )
    new_tree_df = table("tree_lines", make_tree_file_rows("REL-1", "blacklist.conf", B))
    upkeep.replace_tree(ledger, "source", "REL-1", new_tree_df)
    for query in (prune_matches, stream_prune_ledger):
        assert rows(query(spark, ledger.location), "id") == [(2,), (3,)]


def test_streamed_logs_match_batch_load(spark, feed, ledger, deliver, stated):
    tree_df = ledger.read("tree_lines")
    final = deliver(
        "landed_docs",
        lambda: ledgers.stream_logs(spark, feed, ledger.location, tree_df, NOW),
        True,
    )
    assert to_multiset(listings.read_cve_items(final).collect()) == stated(
        "load_cve_logs"
    )


def test_log_header_persists_across_batches_and_restarts(spark, feed, store, table):
    initial = store()
    tree_df = table("tree_lines", make_version_rows(REL_1="6.4"))
    texts = [
        "Security fix for  with CVSS 1",
        "nothing here",
        f"REL-1: MANUAL: backport {A} ()",
    ]
    for doc_seq, text in enumerate(texts):
        docs = [make_doc_row(doc_seq, "cve_log", text)]
        write_table(Path(feed.landing, f"{doc_seq}.parquet"), "landed_docs", docs)
        ledgers.stream_logs(spark, feed, initial.location, tree_df).awaitTermination()
    assert rows(initial.refreshed().read("cve_fixes"), "id", "sha", "ref") == [
        (1, A, "")
    ]


def test_review_answers_applied_between_runs_are_preserved(spark, feed, store, table):
    initial = store()

    def ingest_report(doc_seq, *proposals):
        docs = [make_doc_row(doc_seq, "report", report("net", *proposals))]
        write_table(Path(feed.landing, f"{doc_seq}.parquet"), "landed_docs", docs)
        ledgers.stream_reports(spark, feed, initial.location).awaitTermination()
        return initial.refreshed()

    fix_jobs.apply_answers(
        ingest_report(1, (A, "REL-1")), table("review_answers", [(1, 1, "y", NOW)])
    )
    final = ingest_report(2, (A, "REL-1"), (B, "REL-1"))
    assert rows(final.read("fixes"), "id", "sha", "done") == [
        (1, A, True),
        (2, B, False),
    ]


def test_batch_is_retried_on_write_conflict(spark, feed, store, table):
    initial = store()
    write_table(Path(feed.landing, "0.parquet"), "known_keys", [(2, "sha", B)])

    def append_with_conflict(snapshot, batch_df):
        if snapshot.version == 0:
            initial.publish(known_keys=Append(table("known_keys", [(1, "sha", A)])))
        return snapshot.publish(known_keys=Append(batch_df))

    writer = feed.writer(feed.rows(spark, "known_keys"))
    publish_batches(writer, initial.location, append_with_conflict).awaitTermination()
    assert rows(initial.refreshed().read("known_keys"), "name") == [(A,), (B,)]


def test_out_of_order_resolutions_keep_latest_command(
    spark, feed, ledger, deliver, stated
):
    final = deliver(
        "cve_resolutions",
        lambda: ledgers.stream_resolutions(spark, feed, ledger.location),
    )
    assert to_multiset(final.read("cve_fixes").collect()) == stated("record_cve_fixes")
    expected = [
        name for kind, name, _ in stated("register_cve_names") if kind == "local_sha"
    ]
    assert sorted(row.name for row in collect_added_names(ledger, final)) == sorted(
        expected
    )


def test_out_of_order_tree_lines_prune_each_fix_once(
    spark, feed, ledger, deliver, stated
):
    final = deliver(
        "tree_lines", lambda: ledgers.stream_prunes(spark, feed, ledger.location)
    )
    assert to_multiset(final.read("fixes").collect()) == stated("prune_fix_ledger")
    expected_dropped = sorted(row[:1] for row in stated("prune_matches"))
    assert rows(final.read("dropped_fixes"), "id") == expected_dropped


def test_progress_counts_each_accepted_fix_once(spark, feed, ledger, deliver, stated):
    fixes_df = ledger.read("fixes")
    final = deliver(
        "review_answers",
        lambda: monitors.stream_todo_progress(spark, feed, ledger.location, fixes_df),
    )
    assert to_multiset(final.read("todo_progress").collect()) == stated(
        "stream_todo_overview"
    )


def test_late_arriving_files_are_counted_by_issue_date(
    spark, feed, ledger, deliver, stated
):
    final = deliver(
        "landed_docs", lambda: monitors.stream_feed_health(spark, feed, ledger.location)
    )
    assert to_multiset(final.read("feed_health").collect()) == stated(
        "stream_feed_health"
    )


def test_each_alert_is_appended_once(spark, feed, ledger, deliver, stated):
    commits_df = ledger.read("commits")
    tree_df = ledger.read("tree_lines")
    final = deliver(
        "landed_docs",
        lambda: monitors.stream_followup_alerts(
            spark, feed, ledger.location, commits_df, tree_df
        ),
    )
    assert stated("stream_followup_alerts")
    assert to_multiset(final.read("followup_alerts").collect()) == stated(
        "stream_followup_alerts"
    )
