"""Quarantine invalid input so that valid records can still be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from graftwork.operators import reports, security_logs
from graftwork.sources.schemas import get_column_names
from graftwork.sources.snapshots import Append, Snapshot


class RejectedInputError(ValueError):
    """Raised when a strict job encounters invalid input. Nothing is published."""


def build_quarantine_append(
    ledger: Snapshot, rejects: DataFrame, strict: bool = False, table: str = "rejects"
) -> Append:
    """Build an append of the rejected records that are not already in the quarantine table."""
    if strict and (example := rejects.first()):
        raise RejectedInputError(f"unusable input, for example {example.asDict()}")
    if table not in ledger.files:
        return Append(rejects)
    return Append(rejects.select(*get_column_names(table)).subtract(ledger.read(table)))


def quarantine_invalid_documents(
    ledger: Snapshot, docs: DataFrame, tree: DataFrame, strict: bool = False
) -> Snapshot:
    """Quarantine input that the report and log loaders would reject, without loading anything."""
    report_rejects = reports.find_rejected_reports(reports.parse_report_headers(docs))
    log_rejects = security_logs.filter_rejected_entries(
        security_logs.validate_logs(docs, tree)
    )
    rejects = report_rejects.unionByName(log_rejects)
    return ledger.publish(rejects=build_quarantine_append(ledger, rejects, strict))
