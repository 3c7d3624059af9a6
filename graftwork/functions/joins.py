"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwork.functions.staging import stage

# Limits for explicit broadcasts, checked against measured sizes.
BROADCAST_BYTES = 48 << 20
MAX_BROADCAST_ROWS = 500_000

# Maximum number of values (e.g. branches) in an IN filter. Above this, rely on the join alone.
MAX_FILTER_VALUES = 100

_ROW_OVERHEAD_BYTES = 64
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization, even if it adds a shuffle, unless already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the same keys.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. A freshly computed aggregate does not, as Spark reuses its partitioning.
    Wrapping its keys in an identity expression forces a shuffle of the aggregate, the smaller side.
    """
    rekeyed_df = agg_df.withColumns({key: F.greatest(key, key) for key in join_keys})
    return df.join(rekeyed_df, list(join_keys), how)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    part_size: int = 1000,
) -> DataFrame:
    """Run a salted inner or left join for keys that may be skewed on both sides.

    Such keys produce a huge output from a modest input, so AQE does not detect the skew. Their
    right-side rows are split into salt buckets, and the matching left-side rows are replicated to
    every bucket to spread the work across tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    num_buckets = F.ceil(F.count("*") / part_size).alias("_parts")
    hot_keys_df = (
        right_df.groupBy(join_keys).agg(num_buckets).filter(F.col("_parts") > 1)
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, join_keys, how)

    def repartition_by_salt(df: DataFrame) -> DataFrame:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.fillna(0, ["_part"]).repartition(num_partitions, *join_keys, "_part")

    # Salt by row id to spread identical rows too, and stage the result so salts are assigned once.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_parts")
    salted_df = stage(
        right_df.join(stage(hot_keys_df), join_keys, "left")
        .withColumn("_part", salt)
        .drop("_parts")
    )
    buckets_df = stage(salted_df.select(*join_keys, "_part").dropna().distinct())
    replicated_df = repartition_by_salt(left_df.join(buckets_df, join_keys, "left"))
    return replicated_df.join(
        repartition_by_salt(salted_df), [*join_keys, "_part"], how
    ).drop("_part")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null flag marking the rows that match ``keys_df`` on all of its columns."""
    flagged_df = join_aggregate(
        df, keys_df.distinct().withColumn(flag_col, F.lit(True)), keys_df.columns
    )
    return flagged_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def estimate_broadcast_size(columns: Sequence[str]) -> Column:
    """Return an aggregate expression estimating the broadcast size of ``columns`` in bytes."""
    return F.coalesce(
        F.sum(sum(map(F.octet_length, columns), F.lit(_ROW_OVERHEAD_BYTES))), F.lit(0)
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Check whether a size from ``estimate_broadcast_size`` is within the broadcast limit."""
    return size_bytes <= BROADCAST_BYTES


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a join input with a broadcast semi-join, if ``keys_df`` is small enough."""
    if not fits_broadcast(
        keys_df.agg(estimate_broadcast_size(keys_df.columns)).first()[0]
    ):
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def collect_filter_values(df: DataFrame, column: str) -> list | None:
    """Return a column's distinct values, or None if there are too many for a scan filter."""
    values = [
        value for (value,) in df.select(column).distinct().take(MAX_FILTER_VALUES + 1)
    ]
    return sorted(values) if len(values) <= MAX_FILTER_VALUES else None


def guard_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a stored table has too many rows to broadcast.

    Spark decides by file size, but low-cardinality data can compress to under a byte per row.
    """
    return table if table.count() <= MAX_BROADCAST_ROWS else table.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
