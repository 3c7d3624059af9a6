"""Wall-clock timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def local_now() -> datetime:
    """Return the current local time truncated to seconds, the precision used by the ledgers."""
    return datetime.now().replace(microsecond=0)


def timestamp_ntz_literal(timestamp: datetime | None = None) -> Column:
    """Return a TIMESTAMP_NTZ literal, defaulting to the current local time."""
    return F.lit((timestamp or local_now()).isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.make_dt_interval(secs=seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(19,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to Unix epoch microseconds."""
    return (seconds_between(timestamp_ntz_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(timestamp.cast("date"), "month")
