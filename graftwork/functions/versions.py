"""Kernel versions encoded as sortable integers: ``major * 100 + minor``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_version(text: Column | str, pattern: str) -> Column:
    """Parse a version from major and minor capture groups; null on no match or 32-bit overflow."""
    major, minor = (
        F.regexp_extract(text, pattern, group).try_cast("int") for group in (1, 2)
    )
    return (major.cast("bigint") * 100 + minor).try_cast("int")


def format_version(kver: Column) -> Column:
    """Format a version as ``major.minor`` without padding, e.g. 502 becomes ``5.2``."""
    return F.concat(
        F.floor(kver / 100).cast("string"), F.lit("."), (kver % 100).cast("string")
    )
