"""Readers for version control exports: checkouts and tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwork.functions.patterns import LINE_FEED
from graftwork.functions.times import from_epoch_seconds
from graftwork.sources.files import list_files, with_content
from graftwork.sources.storage import StoragePath, escape_glob, strict_reader


def read_checkout(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder as ``(path, line_no, line)`` rows with 1-based line numbers.

    Invalid UTF-8 bytes are replaced, since a patch in another encoding still identifies its
    commit. Empty files produce no rows.
    """
    root = StoragePath(spark, str(folder))
    if root.is_file() or not root.exists():
        raise FileNotFoundError(f"no checkout at {folder}")
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"\n\z", ""
    )
    return (
        with_content(list_files(spark, [folder]).filter(F.col("size") > 0))
        .select("path", F.posexplode(F.split(text, LINE_FEED)).alias("at", "line"))
        .select("path", (F.col("at") + 1).cast("bigint").alias("line_no"), "line")
    )


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read ``release_tags`` from lines of tag name, commit hash and epoch seconds."""
    reader = strict_reader(spark).schema("tag string, full_sha string, seconds bigint")
    raw_tags = reader.csv(escape_glob(str(path)), sep=" ", quote="", mode="FAILFAST")
    return raw_tags.select(
        "tag", "full_sha", from_epoch_seconds(F.col("seconds")).alias("tag_time")
    )
