"""Parse exported commit logs.

Records are terminated by U+001E. The fields, delimited by U+001F, are: hash, space-separated
parents, author, epoch seconds, subject, body, changed paths (one per line), and an optional diff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.times import from_epoch_seconds
from graftwork.operators.documents import COMMIT_LOG, filter_by_kind
from graftwork.sources.schemas import get_column_names

RECORD_SEPARATOR = "\x1e"
FIELD_SEPARATOR = "\x1f"


def split_commit_records(docs: DataFrame) -> DataFrame:
    """Split logs into one row per non-empty record, with its ``fields`` and a ``valid`` flag."""
    fields = F.col("fields")
    is_valid = (
        F.size(fields).isin(7, 8)
        & F.get(fields, 0).rlike(patterns.FULL_HASH)
        & F.get(fields, 3).rlike(patterns.EPOCH_SECONDS)
    )
    records = F.posexplode(F.split("text", RECORD_SEPARATOR)).alias(
        "record_no", "record"
    )
    return (
        filter_by_kind(docs, COMMIT_LOG)
        .select("doc_seq", "name", records)
        .withColumn("record", F.ltrim("record", F.lit("\n")))
        .filter(F.col("record") != "")
        .select(
            "doc_seq",
            "name",
            "record_no",
            F.split("record", FIELD_SEPARATOR).alias("fields"),
        )
        .withColumn("valid", is_valid)
    )


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw text."""
    text = F.array_join("fields", FIELD_SEPARATOR).alias("record")
    return records.filter(~F.col("valid")).select("doc_seq", "name", "record_no", text)


def parse_commits(records: DataFrame) -> DataFrame:
    """Parse valid records into commit rows with their log positions, keeping duplicates."""
    fields = F.col("fields")
    return records.filter("valid").select(
        "doc_seq",
        "record_no",
        fields[0].alias("full_sha"),
        _items(fields[1], " ").alias("parents"),
        fields[2].alias("author"),
        from_epoch_seconds(fields[3].cast("bigint")).alias("commit_time"),
        fields[4].alias("subject"),
        F.rtrim(fields[5], F.lit("\n")).alias("body"),
        F.get(fields, 7).alias("diff"),
        _items(fields[6], "\n").alias("files"),
    )


def deduplicate_imported_commits(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep the first valid record per hash, setting ``is_new`` if it is not in ``commits``."""
    existing = commits.select("full_sha", F.lit(False).alias("is_new"))
    details = F.struct(*get_column_names("commits")[1:])
    return (
        parse_commits(records)
        .groupBy("full_sha")
        .agg(F.min_by(details, F.struct("doc_seq", "record_no")).alias("first"))
        .join(existing, "full_sha", "left")
        .select(
            "full_sha", "first.*", F.coalesce("is_new", F.lit(True)).alias("is_new")
        )
    )


def get_first_diffs(records: DataFrame) -> DataFrame:
    """Return ``(full_sha, diff)`` with the first non-null diff among each hash's valid records."""
    with_diff = (
        parse_commits(records).filter(F.col("diff").isNotNull()).groupBy("full_sha")
    )
    return with_diff.agg(
        F.min_by("diff", F.struct("doc_seq", "record_no")).alias("diff")
    )


def fill_missing_diffs(commits: DataFrame, diffs: DataFrame) -> DataFrame:
    """Backfill missing commit diffs from ``diffs`` and flag the updated rows as ``filled``."""
    is_filled = F.col("diff").isNull() & F.col("found").isNotNull()
    return (
        commits.join(diffs.withColumnRenamed("diff", "found"), "full_sha", "left")
        .withColumns({"diff": F.coalesce("diff", "found"), "filled": is_filled})
        .drop("found")
    )


def _items(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")
