"""Run the complete refresh cycle of both ledgers as a single job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from graftwork.plans import cve_jobs, fix_jobs
from graftwork.sources.snapshots import Snapshot

_LAST_RUN_KEY = "last_cycle"


def run_cycles(
    store: Snapshot,
    run_id: str,
    docs: DataFrame,
    answers: DataFrame,
    resolutions: DataFrame,
    tree: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> Snapshot:
    """Refresh both ledgers and publish them, their names and their journal as one snapshot.

    An interrupted run publishes nothing. ``run_id`` (the run date, for example) makes retries
    idempotent: repeating the last published run is a no-op.
    """
    if store.state.get(_LAST_RUN_KEY) == run_id:
        return store
    draft = fix_jobs.refreshed_draft(store, answers, docs, tree, now, strict)
    draft = cve_jobs.stage_refresh(draft, tree, docs, resolutions, now, strict)
    return draft.with_state({_LAST_RUN_KEY: run_id}).publish()
