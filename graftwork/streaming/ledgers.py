"""Streaming jobs that update the ledgers.

State is stored in the ledger itself. Keys must be retained until they are pruned, so there is no
watermark and late data is processed in a later batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graftwork.functions.joins import prefilter_by_keys
from graftwork.functions.staging import stage, staging_scope
from graftwork.operators import cve_ledger, pruning, security_logs, trees
from graftwork.operators.documents import REPORT, SECURITY_LOG, filter_by_kind
from graftwork.plans import arrivals, cve_jobs, fix_jobs
from graftwork.plans.quarantine import RejectedInputError
from graftwork.sources.snapshots import Append, Snapshot, delete, upsert
from graftwork.streaming.feeds import (
    Feed,
    retry_on_conflict,
    publish_batches,
    stream_state_key,
)


def stream_raw_files(
    spark: SparkSession,
    config: Feed,
    location: str,
    tree: DataFrame,
    now: datetime | None = None,
    by_name: bool = False,
) -> StreamingQuery:
    """Ingest new raw reports and logs into both ledgers; see ``arrivals.ingest_new_files``.

    Spark's file source skips hidden and empty files, so each trigger lists the directory in Spark
    tasks instead. New files are identified using the ingestion receipts published with the ledgers.
    Branch versions are read from ``tree`` once, when the stream starts.
    """
    versions = stage(trees.extract_branch_versions(tree))
    max_files = config.files_per_batch or arrivals.FILES_PER_BATCH

    def ingest_batch() -> int:
        with staging_scope():
            snapshot = Snapshot.latest(spark, location)
            return arrivals.ingest_new_files(
                snapshot, config.landing, versions, max_files, by_name, now
            )

    def ingest_pending_files(*_) -> None:
        while retry_on_conflict(ingest_batch):
            continue

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return config.writer(trigger_stream).foreachBatch(ingest_pending_files).start()


def stream_reports(
    spark: SparkSession, config: Feed, location: str, now: datetime | None = None
) -> StreamingQuery:
    """Merge incoming reports into the fix ledger."""
    reports = filter_by_kind(config.rows(spark, "landed_docs"), REPORT)
    return publish_batches(
        config.writer(reports),
        location,
        lambda ledger, docs: fix_jobs.load_reports(
            _validate_arrival_order(ledger, docs), docs, now
        ),
    )


def stream_logs(
    spark: SparkSession,
    config: Feed,
    location: str,
    tree: DataFrame,
    now: datetime | None = None,
) -> StreamingQuery:
    """Merge incoming security logs into the CVE ledger, carrying the last header across batches.

    Branch versions are read from ``tree`` once, when the stream starts.
    """
    versions = stage(trees.extract_branch_versions(tree))

    def merge_logs(ledger: Snapshot, docs: DataFrame) -> Snapshot:
        ledger = _validate_arrival_order(ledger, docs)
        state_key = stream_state_key(spark, "ref")
        entries = security_logs.parse_logs(docs, ref_before=ledger.state.get(state_key))
        validated_entries = stage(security_logs.validate_entries(entries, versions))
        if (ref := security_logs.get_last_reference(validated_entries)) is not None:
            ledger = ledger.with_state({state_key: ref})
        return cve_jobs.load_entries(ledger, validated_entries, now)

    logs = filter_by_kind(config.rows(spark, "landed_docs"), SECURITY_LOG)
    return publish_batches(config.writer(logs), location, merge_logs)


def stream_resolutions(
    spark: SparkSession, config: Feed, location: str
) -> StreamingQuery:
    """Apply the CVE resolution with the highest ``seq`` per item, regardless of arrival order."""

    def apply_resolutions(ledger: Snapshot, resolutions: DataFrame) -> Snapshot:
        applied = ledger.read_or_empty("applied_resolutions").withColumnRenamed(
            "seq", "applied"
        )
        applied = prefilter_by_keys(applied, resolutions.select("item_id"))
        newer_resolutions = stage(
            cve_ledger.get_latest_resolutions(resolutions)
            .join(applied, "item_id", "left")
            .filter(F.col("applied").isNull() | (F.col("seq") > F.col("applied")))
        )
        return ledger.publish(
            **cve_jobs.build_resolution_changes(
                ledger, resolutions, effective=newer_resolutions
            ),
            applied_resolutions=upsert(
                newer_resolutions.select("item_id", "seq"), "item_id"
            ),
        )

    return publish_batches(
        config.writer(config.rows(spark, "cve_resolutions")),
        location,
        apply_resolutions,
    )


def stream_prunes(spark: SparkSession, config: Feed, location: str) -> StreamingQuery:
    """Delete fixes resolved by incoming patch or blacklist lines, and log the evidence."""

    def prune_fixes(ledger: Snapshot, lines: DataFrame) -> Snapshot:
        dropped = stage(
            pruning.dropped_fixes(pruning.with_evidence(ledger.read("fixes"), lines))
        )
        return ledger.publish(
            fixes=delete(dropped.select("id")), dropped_fixes=Append(dropped)
        )

    lines = config.rows(spark, "tree_lines").filter(trees.is_evidence())
    return publish_batches(config.writer(lines), location, prune_fixes)


def _validate_arrival_order(ledger: Snapshot, docs: DataFrame) -> Snapshot:
    """Require each ``doc_seq`` to be unique and above those of earlier batches, since files sharing
    one would have their lines interleaved. Return the snapshot with the updated high-water mark.
    """
    state_key = stream_state_key(ledger.spark, "doc_seq")
    duplicate_count_expr = F.count("*") - F.count_distinct("doc_seq")
    min_seq, max_seq, duplicate_count = docs.agg(
        F.min("doc_seq"), F.max("doc_seq"), duplicate_count_expr
    ).first()
    if duplicate_count or (
        min_seq is not None and min_seq <= ledger.state.get(state_key, min_seq - 1)
    ):
        raise RejectedInputError(
            f"a doc_seq from {min_seq} to {max_seq} repeats or goes back"
        )
    return ledger if max_seq is None else ledger.with_state({state_key: max_seq})
