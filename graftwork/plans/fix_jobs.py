"""Jobs that update the fix ledger. Each takes a snapshot and publishes a new one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import flag_matches
from graftwork.functions.staging import run_concurrently, stage
from graftwork.operators import fix_ledger, journal, names, pruning, reports
from graftwork.operators.merging import FIX, skipped_duplicates
from graftwork.plans.quarantine import build_quarantine_append
from graftwork.sources.snapshots import Append, Change, Edit, Replace, Snapshot, delete


def load_reports(
    ledger: Snapshot, docs: DataFrame, now: datetime | None = None, strict: bool = False
) -> Snapshot:
    """Append new candidate fixes from the reports to the ledger, creating it if needed.

    New names are registered, invalid reports go to ``rejects``, and duplicates to
    ``skipped_fixes``. With ``strict``, an invalid report fails the job instead.
    """
    return ledger.publish(**_build_load_changes(ledger, docs, now, strict))


def admitting(
    ledger: Snapshot,
    entries: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> dict[str, Change]:
    """Build the ``load_reports`` changes from parsed, staged reports, without registering names."""
    rejects = build_quarantine_append(
        ledger, reports.find_rejected_reports(entries), strict
    )
    candidates = reports.extract_candidates(entries)
    fixes = ledger.read_or_empty("fixes")
    new_fixes = fix_ledger.build_new_fixes(candidates, fixes, now)
    return {
        "fixes": Append(new_fixes),
        "rejects": rejects,
        "skipped_fixes": Append(skipped_duplicates(FIX, candidates, fixes, new_fixes)),
        "ledger_events": Append(journal.build_added_events(FIX, new_fixes)),
    }


def register_names(ledger: Snapshot, docs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Register new names from the reports without loading their candidate fixes.

    Returns the published snapshot and the new names.
    """
    report_names = names.extract_report_names(reports.parse_reports(docs))
    new_names = names.build_new_names(ledger.read_or_empty("known_keys"), report_names)
    return ledger.publish(known_keys=Append(new_names)), new_names


def apply_answers(ledger: Snapshot, answers: DataFrame) -> Snapshot:
    """Mark pending fixes as done if a review answer accepts them."""
    ledger.require("fixes")
    return ledger.publish(**_build_answer_changes(ledger, answers))


def prune(ledger: Snapshot, tree: DataFrame) -> Snapshot:
    """Delete fixes already applied or blacklisted on their branch, and any orphaned names.

    Deleted rows are logged in ``dropped_fixes`` and ``dropped_names`` and counted in
    ``prune_summary``. Only files containing deleted rows are rewritten.
    """
    return ledger.publish(**_build_prune_changes(ledger, tree))


def refresh(
    ledger: Snapshot,
    answers: DataFrame,
    docs: DataFrame,
    tree: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> Snapshot:
    """Apply answers, load reports and prune in one snapshot, summarized in ``backlog_changes``."""
    return refreshed_draft(ledger, answers, docs, tree, now, strict).publish()


def refreshed_draft(
    ledger: Snapshot,
    answers: DataFrame,
    docs: DataFrame,
    tree: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> Snapshot:
    """Write the result of ``refresh`` to a draft snapshot without publishing it."""
    after_answers = ledger.written(**_build_answer_changes(ledger, answers))
    after_load = after_answers.written(
        **_build_load_changes(after_answers, docs, now, strict)
    )
    prune_changes = _build_prune_changes(after_load, tree)
    previous_status = ledger.read_or_empty("fixes").select(
        "id", (~F.col("done")).alias("was_pending")
    )
    flagged_fixes = after_load.read("fixes").join(previous_status, "id", "left")
    flagged_fixes = flag_matches(
        flagged_fixes, prune_changes["dropped_fixes"].rows.select("id"), "is_dropped"
    )
    backlog_changes = fix_ledger.backlog_changes(
        flagged_fixes.withColumn("is_new", F.isnull("was_pending"))
    )
    return after_load.written(**prune_changes, backlog_changes=Replace(backlog_changes))


def _build_answer_changes(ledger: Snapshot, answers: DataFrame) -> dict[str, Change]:
    accepted_ids = fix_ledger.filter_accepting_answers(answers).select("id")
    pending = fix_ledger.pending_fixes(ledger.read_or_empty("fixes"))
    closed_fixes = pending.join(accepted_ids, "id", "left_semi")
    match_keys = accepted_ids.withColumn("done", F.lit(False))
    return {
        "fixes": Edit(match_keys, lambda df: fix_ledger.mark_done(df, answers)),
        "ledger_events": Append(
            journal.build_events(closed_fixes, FIX.label, "done", None)
        ),
    }


def _build_load_changes(
    ledger: Snapshot, docs: DataFrame, now: datetime | None, strict: bool
) -> dict[str, Change]:
    entries = stage(reports.parse_reports(docs))
    known_keys = ledger.read_or_empty("known_keys")
    changes, new_names = run_concurrently(
        ledger.spark,
        lambda: admitting(ledger, entries, now, strict),
        lambda: names.build_new_names(known_keys, names.extract_report_names(entries)),
    )
    return changes | {"known_keys": Append(new_names)}


def _build_prune_changes(ledger: Snapshot, tree: DataFrame) -> dict[str, Change]:
    fixes = ledger.read("fixes")
    known_keys = ledger.read_or_empty("known_keys")
    dropped_fixes = stage(pruning.dropped_fixes(pruning.with_evidence(fixes, tree)))
    remaining_fixes = fixes.join(dropped_fixes, "id", "left_anti")
    orphans = stage(names.flag_orphans(known_keys, remaining_fixes).filter("is_orphan"))
    return {
        "fixes": delete(dropped_fixes.select("id")),
        "known_keys": delete(orphans.select(*names.NAME_KEY)),
        "dropped_fixes": Append(dropped_fixes),
        "dropped_names": Append(orphans),
        "prune_summary": Replace(pruning.prune_summary(dropped_fixes, orphans)),
    }
