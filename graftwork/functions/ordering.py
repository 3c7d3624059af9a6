"""Compute columns that depend on a global ordering, without a single-partition window.

Rows are range-partitioned into sorted partitions of similar size. Each partition is processed
independently, and one summary value (its row count or last value) is carried to the next. A skewed
leading sort key simply spans several partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from graftwork.functions.staging import checkpoint_rows

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "row_no", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers by ``order_cols``, which must have no ties. Nulls sort first.

    The result is sorted in the same order.
    """
    sorted_df = _range_partition_and_sort(df, order_cols)
    row_counts = [
        summary[0] if summary else 0
        for summary in _collect_partition_summaries(sorted_df, F.count("*"))
    ]
    offsets = accumulate(row_counts, initial=start)
    row_number = _lookup_by_partition(list(offsets)) + F.col("_position")
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_position")


def with_previous_values(
    df: DataFrame, order_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous_<column>``, the last non-null value in preceding rows by ``order_cols``."""
    sorted_df = _range_partition_and_sort(df, order_cols)
    last_value_aggs = [
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_position"))).alias(
            column
        )
        for column in columns
    ]
    summaries = _collect_partition_summaries(sorted_df, *last_value_aggs)
    window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_previous_value(column: str) -> Column:
        fill_values = [None]
        for summary in summaries:
            fill_values.append(
                summary[column]
                if summary and summary[column] is not None
                else fill_values[-1]
            )
        return F.coalesce(
            F.last(column, ignorenulls=True).over(window),
            _lookup_by_partition(fill_values),
        )

    previous_cols = {
        f"previous_{column}": get_previous_value(column) for column in columns
    }
    return sorted_df.withColumns(previous_cols).drop("_range", "_position")


def _range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable before counting rows.
    return checkpoint_rows(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )


def _collect_partition_summaries(
    sorted_df: DataFrame, *aggs: Column
) -> list[Row | None]:
    """Collect aggregates for every partition except the last, with None for empty partitions."""
    last_partition_id = sorted_df.rdd.getNumPartitions() - 1
    if last_partition_id < 1:
        return []
    summaries = dict(sorted_df.groupBy("_range").agg(F.struct(*aggs)).collect())
    return [summaries.get(partition_id) for partition_id in range(last_partition_id)]


def _lookup_by_partition(values: list) -> Column:
    return F.get(F.lit(values), F.col("_range"))
