"""Helpers for dry-running jobs without modifying the input folder."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from graftwork.sources.schemas import INDEX_SCHEMAS, JOURNAL_SCHEMAS
from graftwork.sources.snapshots import Snapshot

# Fixed default for the current time, so that query results are deterministic.
AS_OF = datetime(2026, 1, 1)


def create_dry_run_fork(spark: SparkSession, location: str) -> Snapshot:
    """Fork the latest snapshot into the shared scratch folder.

    Journals and counters are reset so that they reflect only this run.
    """
    fork = Snapshot.latest(spark, location).fork()
    files = {
        table: entries
        for table, entries in fork.files.items()
        if table not in JOURNAL_SCHEMAS
    }
    state = {key: value for key, value in fork.state.items() if key in INDEX_SCHEMAS}
    return replace(fork, files=files, state=state)
