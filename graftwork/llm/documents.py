"""Column expressions shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return the document text as valid UTF-8, with null replaced by an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even if their ids are null or duplicated.

    The key sorts by ``doc_id``, nulls last. Only rows with the same id and text share a key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting any with the same names."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_edited_text(docs: DataFrame, edited_col: str) -> DataFrame:
    """Update ``text`` (and ``n_chars``, if present) from non-null ``edited_col``, then drop it."""
    updates = {"text": F.coalesce(edited_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(edited_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(updates).drop(edited_col)
