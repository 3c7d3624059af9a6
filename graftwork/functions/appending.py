"""Append to a table with a unique key and consecutive ids, keeping the first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import MAX_BROADCAST_ROWS, prefilter_by_keys
from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.staging import stage


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key by ``order_cols``, partially aggregating before the shuffle."""
    first_row = F.min(F.struct(*order_cols, *value_cols)).alias("first")
    return df.groupBy(*key_cols).agg(first_row).select(*key_cols, "first.*")


def assign_ids_to_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Return the rows with new keys, assigning consecutive ids after the current maximum."""
    max_id, row_count = existing_df.agg(F.max(id_col), F.count("*")).first()
    if row_count > MAX_BROADCAST_ROWS:
        # Batches are usually small, so prefilter the large table to avoid shuffling all of it.
        batch_df = stage(batch_df)
        existing_df = prefilter_by_keys(existing_df, batch_df.select(*key_cols))
    new_df = batch_df.join(existing_df, list(key_cols), "left_anti")
    return add_row_numbers(
        new_df, order_cols, id_col, start=max_id + 1 if row_count else 1
    )
