"""Ingest raw files into the ledgers, numbering them with a counter stored in the snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.staging import run_concurrently, stage
from graftwork.operators import journal, names, reports, security_logs
from graftwork.operators.documents import REPORT, SECURITY_LOG, filter_by_kind
from graftwork.plans import cve_jobs, fix_jobs, listings
from graftwork.sources.files import list_files
from graftwork.sources.landing import as_documents, read_documents
from graftwork.sources.snapshots import Append, Snapshot

FILES_PER_BATCH = 100_000

_DOCUMENT_KINDS = (REPORT, SECURITY_LOG)
_FILE_COUNTER_KEY = "files_numbered"
_ACTIVE_REFERENCE_KEY = "reference_in_force"
_FILE_VERSION_COLUMNS = ["path", "kind", "modified", "size"]


def read_sequenced_documents(
    store: Snapshot, paths: Sequence[str], kind: str
) -> tuple[Snapshot, DataFrame]:
    """Read documents with unused sequence numbers, returning them with the updated snapshot."""
    last_seq = store.state.get(_FILE_COUNTER_KEY, 0)
    docs = stage(read_documents(store.spark, paths, kind, first_seq=last_seq + 1))
    return store.with_state({_FILE_COUNTER_KEY: last_seq + docs.count()}), docs


def ingest_new_files(
    store: Snapshot,
    landing_path: str,
    versions: DataFrame,
    max_files: int = FILES_PER_BATCH,
    by_name: bool = False,
    now: datetime | None = None,
) -> int:
    """Load the next batch of landing files into both ledgers and return the number still pending.

    Reports go under ``report/`` and security logs under ``cve_log/``. Each file must be written
    atomically, e.g. by a rename. A file is new unless it has a receipt with the same modification
    time and size. Files are ordered by modification time and then path, or by path alone with
    ``by_name``. Ledgers, names and ``receipts`` are published together, and the result does not
    depend on batch boundaries.
    """
    kind = F.get(F.lit(list(_DOCUMENT_KINDS)), F.col("source"))
    listing = list_files(
        store.spark, [f"{landing_path}/{folder}" for folder in _DOCUMENT_KINDS]
    )
    existing_files = listing.filter(F.col("size").isNotNull()).withColumn("kind", kind)
    new_files = stage(
        existing_files.join(
            store.read_or_empty("receipts"), _FILE_VERSION_COLUMNS, "left_anti"
        )
    )
    if not (pending_count := new_files.count()):
        return 0

    first_seq = store.state.get(_FILE_COUNTER_KEY, 0) + 1
    last_seq = first_seq + min(pending_count, max_files) - 1
    sort_columns = ["path", "kind"] if by_name else ["modified", "path", "kind"]
    files = add_row_numbers(new_files, sort_columns, "doc_seq", first_seq).filter(
        F.col("doc_seq") <= last_seq
    )
    _ingest_batch(store.with_state({_FILE_COUNTER_KEY: last_seq}), files, versions, now)
    return max(pending_count - max_files, 0)


def _ingest_batch(
    store: Snapshot, files: DataFrame, versions: DataFrame, now: datetime | None
) -> Snapshot:
    docs = stage(as_documents(files, F.col("kind")))
    ref_before = store.state.get(_ACTIVE_REFERENCE_KEY)

    def parse_and_validate_logs() -> DataFrame:
        entries = security_logs.parse_logs(docs, ref_before)
        return stage(security_logs.validate_entries(entries, versions))

    proposals, validated = run_concurrently(
        store.spark, lambda: stage(reports.parse_reports(docs)), parse_and_validate_logs
    )
    # Both ledgers share one id space, so their names are registered together in arrival order.
    candidate_names = names.extract_report_names(proposals).unionByName(
        names.extract_log_names(validated)
    )
    fix_changes, cve_changes, new_names, last_refs = run_concurrently(
        store.spark,
        lambda: fix_jobs.admitting(store, proposals, now),
        lambda: cve_jobs.build_entry_changes(store, validated, now),
        lambda: names.build_new_names(
            store.read_or_empty("known_keys"), candidate_names
        ),
        lambda: security_logs.get_last_reference_per_file(
            filter_by_kind(files, SECURITY_LOG), validated
        ),
    )
    draft = store.written(**fix_changes, known_keys=Append(new_names)).written(
        **cve_changes
    )
    if (ref := security_logs.get_last_reference(validated)) is not None:
        draft = draft.with_state({_ACTIVE_REFERENCE_KEY: ref})

    references = last_refs.withColumn("ref", F.coalesce("ref", F.lit(ref_before)))
    receipts = journal.receipts(files, listings.journal(draft.since(store)))
    receipts = receipts.join(references, "doc_seq", "left")
    return draft.publish(
        receipts=Append(receipts.withColumnRenamed("doc_seq", "arrival_no"))
    )
