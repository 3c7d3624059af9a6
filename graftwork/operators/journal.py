"""Build a single event log for both ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import union_all
from graftwork.operators.documents import REPORT
from graftwork.operators.merging import CVE, FIX, LedgerKind
from graftwork.sources.schemas import get_column_names

EVENT_TYPES = ("added", "skipped", "rejected", "done", "fixed", "dropped")


def build_events(
    df: DataFrame, ledger: Column | str, event: str, detail_col: str | None
) -> DataFrame:
    """Build one event per row, with its detail from ``detail_col``. Missing columns are null."""
    detail = F.col(detail_col) if detail_col else F.lit(None).cast("string")
    events = df.withColumns(
        {"ledger": F.lit(ledger), "event": F.lit(event), "detail": detail}
    )
    event_cols = get_column_names("ledger_events")
    missing_cols = {
        name: F.lit(None) for name in event_cols if name not in events.columns
    }
    return events.withColumns(missing_cols).select(*event_cols)


def build_added_events(kind: LedgerKind, added: DataFrame) -> DataFrame:
    """Build ``added`` events for newly loaded rows, with the subsystem or reference as detail."""
    return build_events(added, kind.label, "added", kind.details[0])


def build_full_journal(
    recorded: DataFrame, skipped: DataFrame, rejects: DataFrame, dropped: DataFrame
) -> DataFrame:
    """Union the recorded events with those derived from the skipped, rejected and dropped rows."""
    reject_ledger = F.when(F.col("kind") == REPORT, FIX.label).otherwise(CVE.label)
    return union_all(
        [
            recorded,
            build_events(
                skipped.withColumnRenamed("kept_id", "id"),
                F.col("ledger"),
                "skipped",
                "cause",
            ),
            build_events(rejects, reject_ledger, "rejected", "reason"),
            build_events(dropped, FIX.label, "dropped", "path"),
        ]
    )


def receipts(files: DataFrame, journal: DataFrame) -> DataFrame:
    """Add each file's ``added``, ``skipped`` and ``rejected`` counts and the ``first_id`` added."""
    is_added = F.col("event") == "added"
    load_stats = journal.groupBy("doc_seq").agg(
        F.count_if(is_added).alias("added"),
        F.min(F.when(is_added, F.col("id"))).alias("first_id"),
        *(
            F.count_if(F.col("event") == event).alias(event)
            for event in ("skipped", "rejected")
        ),
    )
    return files.join(load_stats, "doc_seq", "left").fillna(
        0, ["added", "skipped", "rejected"]
    )
