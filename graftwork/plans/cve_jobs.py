"""Jobs that update the security ledger. Each takes a snapshot and publishes a new one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from graftwork.functions.staging import run_concurrently, stage
from graftwork.operators import cve_ledger, journal, names, security_logs
from graftwork.operators.merging import CVE, skipped_duplicates
from graftwork.plans.quarantine import build_quarantine_append
from graftwork.sources.snapshots import Append, Change, Edit, Snapshot


def load_logs(
    snapshot: Snapshot,
    tree: DataFrame,
    docs: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> Snapshot:
    """Add the logs' new backport requests to the ledger, creating it if needed.

    New branches and names are registered, invalid input goes to ``rejects``, and duplicates to
    ``skipped_items``. With ``strict``, invalid input fails the job instead.
    """
    return load_entries(
        snapshot, stage(security_logs.validate_logs(docs, tree)), now, strict
    )


def load_entries(
    snapshot: Snapshot,
    validated: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> Snapshot:
    """Load log entries that are already parsed, validated and staged. See ``load_logs``."""
    return snapshot.publish(**_build_load_changes(snapshot, validated, now, strict))


def build_entry_changes(
    snapshot: Snapshot,
    validated: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> dict[str, Change]:
    """Build the table changes for ``load_entries``, excluding name registration."""
    rejects = build_quarantine_append(
        snapshot, security_logs.filter_rejected_entries(validated), strict
    )
    actions = security_logs.filter_valid_actions(validated)
    items = snapshot.read_or_empty("cve_fixes")
    new_items = cve_ledger.build_new_items(actions, items, now)
    new_branches = cve_ledger.find_new_branches(
        actions, snapshot.read_or_empty("cve_branches")
    )
    return {
        "cve_fixes": Append(new_items),
        "cve_branches": Append(new_branches),
        "rejects": rejects,
        "skipped_items": Append(skipped_duplicates(CVE, actions, items, new_items)),
        "ledger_events": Append(journal.build_added_events(CVE, new_items)),
    }


def register_names(
    snapshot: Snapshot, tree: DataFrame, docs: DataFrame, resolutions: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Register new names from logs, then from resolutions, without changing any other table.

    Returns the published snapshot and the new names.
    """
    validated = security_logs.validate_logs(docs, tree)
    candidate_names = names.extract_log_names(
        validated
    ), names.extract_resolution_names(resolutions)
    new_names = names.build_new_names(
        snapshot.read_or_empty("known_keys"), *candidate_names
    )
    return snapshot.publish(known_keys=Append(new_names)), new_names


def record_resolutions(snapshot: Snapshot, resolutions: DataFrame) -> Snapshot:
    """Record which branch commit closed each item, and register every referenced commit."""
    return snapshot.publish(
        **build_resolution_changes(snapshot, resolutions, resolutions)
    )


def build_resolution_changes(
    snapshot: Snapshot, resolutions: DataFrame, effective: DataFrame
) -> dict[str, Change]:
    """Build the changes that apply ``effective`` and register names from all ``resolutions``."""
    latest_resolutions = cve_ledger.get_latest_resolutions(effective).withColumnRenamed(
        "item_id", "id"
    )
    fixed_items = (
        snapshot.read("cve_fixes").drop("fixed_by").join(latest_resolutions, "id")
    )
    candidate_names = names.extract_resolution_names(resolutions)
    return {
        "cve_fixes": Edit(
            effective.select("item_id").toDF("id"),
            lambda df: cve_ledger.apply_resolutions(df, effective),
        ),
        "known_keys": Append(
            names.build_new_names(snapshot.read_or_empty("known_keys"), candidate_names)
        ),
        "ledger_events": Append(
            journal.build_events(fixed_items, CVE.label, "fixed", "fixed_by")
        ),
    }


def refresh(
    snapshot: Snapshot,
    tree: DataFrame,
    docs: DataFrame,
    resolutions: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> Snapshot:
    """Load logs and then record resolutions, which may close new items too, as one snapshot."""
    return stage_refresh(snapshot, tree, docs, resolutions, now, strict).publish()


def stage_refresh(
    snapshot: Snapshot,
    tree: DataFrame,
    docs: DataFrame,
    resolutions: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> Snapshot:
    """Write the changes for ``refresh`` and return the unpublished snapshot."""
    validated = stage(security_logs.validate_logs(docs, tree))
    draft = snapshot.written(**_build_load_changes(snapshot, validated, now, strict))
    return draft.written(**build_resolution_changes(draft, resolutions, resolutions))


def _build_load_changes(
    snapshot: Snapshot, validated: DataFrame, now: datetime | None, strict: bool
) -> dict[str, Change]:
    changes, new_names = run_concurrently(
        snapshot.spark,
        lambda: build_entry_changes(snapshot, validated, now, strict),
        lambda: names.build_new_names(
            snapshot.read_or_empty("known_keys"), names.extract_log_names(validated)
        ),
    )
    return changes | {"known_keys": Append(new_names)}
