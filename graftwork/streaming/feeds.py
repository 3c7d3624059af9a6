"""Streaming reads from landing directories and exactly-once micro-batch publishing."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from graftwork.functions.staging import staging_scope
from graftwork.sources.landing import stream_rows
from graftwork.sources.snapshots import Snapshot, StaleSnapshotError

# Maximum attempts per batch on write conflicts with other jobs publishing to the same location.
MAX_ATTEMPTS = 5

Result = TypeVar("Result")


@dataclass(frozen=True)
class Feed:
    """Source, checkpoint location and trigger settings for a stream.

    If ``landing`` is a snapshot rather than a directory, the stream replays that snapshot's table.
    Without an ``interval``, such as ``"1 minute"``, it processes the available data and stops.
    """

    landing: str | Snapshot
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the source as a streaming DataFrame with the declared schema of ``table``."""
        if isinstance(self.landing, Snapshot):
            return self.landing.stream(table)
        return stream_rows(spark, self.landing, table, self.files_per_batch)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the configured checkpoint location and trigger."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", str(self.checkpoint)
        ).trigger(**trigger_options)


def publish_batches(
    writer: DataStreamWriter,
    location: str,
    job: Callable[[Snapshot, DataFrame], Snapshot],
) -> StreamingQuery:
    """Start a stream that runs ``job`` on each micro-batch and the location's latest snapshot.

    The batch ID is committed in the same manifest as the job's tables, making writes idempotent.
    If the stream stops between publishing and checkpointing, the replayed batch is skipped.
    Reloading the latest snapshot for each batch preserves changes published by other jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(batch_df.sparkSession, location)
        state_key = stream_state_key(snapshot.spark, "batch")
        if batch_id > snapshot.state.get(state_key, -1):
            with staging_scope():
                job(snapshot.with_state({state_key: batch_id}), batch_df)
        else:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    return writer.foreachBatch(
        lambda *args: retry_on_conflict(partial(process_batch, *args))
    ).start()


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run ``operation``, retrying on write conflicts. It must load the latest snapshot each time."""
    for _ in range(MAX_ATTEMPTS - 1):
        with suppress(StaleSnapshotError):
            return operation()
    return operation()


def stream_state_key(spark: SparkSession, name: str) -> str:
    """Return a snapshot state key scoped to the running query and stable across restarts."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{name}"
