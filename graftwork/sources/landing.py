"""Landing zone readers for raw text files and for batch or streaming Parquet input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.times import timestamp_ntz_literal
from graftwork.sources.files import list_files, with_content
from graftwork.sources.schemas import SCHEMAS
from graftwork.sources.storage import StoragePath, escape_glob, strict_reader

# Default maximum micro-batch size, used unless a file count limit is set.
BYTES_PER_BATCH = 64 << 30


def read_documents(
    spark: SparkSession, paths: str | Sequence[str], kind: str, first_seq: int = 1
) -> DataFrame:
    """Read text files as ``landed_docs`` rows, numbered from ``first_seq`` in the given order.

    Folders are read recursively in sorted path order. A file that is missing or is not valid
    UTF-8 has null text, which the loaders quarantine as unreadable.
    """
    listing = list_files(spark, [paths] if isinstance(paths, str) else paths)
    return as_documents(
        add_row_numbers(listing, ["source", "path"], "doc_seq", first_seq), F.lit(kind)
    )


def as_documents(listing: DataFrame, kind: Column) -> DataFrame:
    """Convert a file listing with a ``doc_seq`` column to ``landed_docs`` rows."""
    issued = F.coalesce(
        F.timestamp_micros("modified").cast("timestamp_ntz"), timestamp_ntz_literal()
    )
    return with_content(listing).select(
        "doc_seq",
        kind.alias("kind"),
        file_name().alias("name"),
        issued.alias("issued"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("text"),
    )


def file_name() -> Column:
    """Return a column expression for the full path of a listed file."""
    return F.concat_ws("/", "root", F.nullif("path", F.lit("")))


def read_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of ``table``."""
    return strict_reader(spark).schema(SCHEMAS[table]).parquet(escape_glob(str(path)))


def stream_rows(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing folder, oldest first, with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    source = StoragePath(spark, str(path))
    if not source.is_file():
        return reader.parquet(source.qualified())
    # A streaming source cannot be a single file, so use a glob that matches only that file.
    folder, _, name = escape_glob(source.qualified()).rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")
