"""Streaming jobs that monitor the feeds and the backlog without modifying a ledger.

Results must not depend on how late a row arrives, so these jobs use no watermarks. State that must
be retained indefinitely is stored in tables; only daily counts are kept in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graftwork.functions.staging import stage
from graftwork.operators import commit_logs, documents, fix_ledger
from graftwork.operators.followups import followup_alerts
from graftwork.operators.trees import find_settled_commits
from graftwork.sources.snapshots import Append, Replace, Snapshot, upsert
from graftwork.streaming.feeds import Feed, publish_batches


def stream_feed_health(
    spark: SparkSession, config: Feed, location: str
) -> StreamingQuery:
    """Upsert daily counts into ``feed_health``. The state holds one row per kind and day."""

    def upsert_counts(snapshot: Snapshot, updated_counts: DataFrame) -> Snapshot:
        return snapshot.publish(
            feed_health=upsert(stage(updated_counts), "kind", "issue_date")
        )

    counts = documents.feed_health(config.rows(spark, "landed_docs"))
    return publish_batches(
        config.writer(counts).outputMode("update"), location, upsert_counts
    )


def stream_todo_progress(
    spark: SparkSession, config: Feed, location: str, fixes: DataFrame
) -> StreamingQuery:
    """Update ``todo_progress`` with the number of pending ``fixes`` closed by review answers.

    ``accepted_fixes`` stores the IDs already counted, so duplicate answers have no effect.
    """
    initial_snapshot = Snapshot.latest(spark, location)
    if "todo_progress" not in initial_snapshot.files:
        initial_progress = fix_ledger.count_pending_fixes(fixes).withColumn(
            "closed", F.lit(0)
        )
        initial_snapshot.publish(todo_progress=Replace(initial_progress))

    def update_progress(snapshot: Snapshot, answers: DataFrame) -> Snapshot:
        accepted_ids = (
            fix_ledger.filter_accepting_answers(answers).select("id").distinct()
        )
        new_ids = accepted_ids.join(
            snapshot.read_or_empty("accepted_fixes"), "id", "left_anti"
        )
        newly_accepted = stage(
            fix_ledger.pending_fixes(fixes).join(new_ids, "id", "left_semi")
        )
        progress = fix_ledger.update_progress(
            snapshot.read("todo_progress"), newly_accepted
        )
        return snapshot.publish(
            todo_progress=Replace(progress), accepted_fixes=Append(newly_accepted)
        )

    return publish_batches(
        config.writer(config.rows(spark, "review_answers")), location, update_progress
    )


def stream_followup_alerts(
    spark: SparkSession,
    config: Feed,
    location: str,
    commits: DataFrame,
    tree: DataFrame,
) -> StreamingQuery:
    """Append to ``followup_alerts`` when an incoming commit fixes one that a branch carries.

    Each alert is emitted only once. The trees are indexed once, when the stream starts.
    """
    settled_commits = stage(
        find_settled_commits(tree).select("branch", "sha", "carried")
    )

    def append_alerts(snapshot: Snapshot, docs: DataFrame) -> Snapshot:
        new_commits = commit_logs.parse_commits(commit_logs.split_commit_records(docs))
        existing = snapshot.read_or_empty("followup_alerts")
        new_alerts = followup_alerts(new_commits, commits, settled_commits).join(
            existing, existing.columns, "left_anti"
        )
        return snapshot.publish(followup_alerts=Append(new_alerts))

    logs = documents.filter_by_kind(
        config.rows(spark, "landed_docs"), documents.COMMIT_LOG
    )
    return publish_batches(config.writer(logs), location, append_alerts)
