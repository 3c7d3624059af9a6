"""Split ingested files into ordered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.text import split_lines

REPORT = "report"
SECURITY_LOG = "cve_log"
COMMIT_LOG = "commit_log"

# Line arrival order. Determines which duplicate is kept and how row ids are assigned.
ARRIVAL_ORDER = ("doc_seq", "line_no")


def filter_by_kind(docs: DataFrame, *kinds: str) -> DataFrame:
    """Return the ingested files of the given kinds."""
    return docs.filter(F.col("kind").isin(*kinds))


def explode_lines(docs: DataFrame) -> DataFrame:
    """Explode reports and security logs into one row per line, numbered from 0.

    Empty lines are kept, but a trailing line break does not produce an extra row.
    """
    lines = F.when(F.col("kind") == REPORT, split_lines(F.col("text"))).otherwise(
        F.split("text", patterns.LINE_FEED)
    )
    return (
        filter_by_kind(docs, REPORT, SECURITY_LOG)
        .select("doc_seq", "kind", lines.alias("pieces"))
        .withColumn("last", F.size("pieces") - 1)
        .select(
            "doc_seq",
            "kind",
            "last",
            F.posexplode_outer("pieces").alias("line_no", "line"),
        )
        .filter((F.col("line_no") < F.col("last")) | (F.col("line") != ""))
        .select("doc_seq", F.col("line_no").cast("bigint"), "kind", "line")
    )


def feed_health(docs: DataFrame) -> DataFrame:
    """Count total, failed and empty files and sum their bytes, per kind and issue date."""
    return docs.groupBy("kind", F.col("issued").cast("date").alias("issue_date")).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("text").isNull()).alias("n_failed"),
        F.count_if(F.col("text") == "").alias("n_empty"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes"),
    )
