"""Similarity search helpers: split buckets into bounded tiles and find connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import MAX_BROADCAST_ROWS, join_aggregate
from graftwork.functions.staging import stage
from graftwork.graphs.blocks import merge_block
from graftwork.graphs.components import connected_components

PART_SIZE = 1000


def assign_tiles(
    df: DataFrame,
    bucket_sizes: DataFrame,
    bucket_cols: Sequence[str],
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Assign each bucket's nodes to tiles, then repartition and sort by bucket and ``tile``.

    A bucket whose ``size`` exceeds ``part_size`` is split into parts, with one tile per pair of
    parts. This covers every pair of nodes without any task holding an entire skewed bucket.
    ``side`` is 0 in a single-part tile, and -1 or 1 otherwise. Bucket sizes may be estimates,
    since they only affect how the work is distributed.
    """
    oversized = _find_oversized_buckets(
        bucket_sizes, bucket_cols, part_size, parts="size"
    )
    n_parts = F.coalesce("parts", F.lit(1))
    node_part = F.pmod(F.xxhash64("node"), n_parts)
    other_part = F.col("other")
    tile_cols = {
        "tile": F.least(node_part, other_part) * n_parts
        + F.greatest(node_part, other_part),
        "side": F.signum(node_part - other_part).cast("tinyint"),
    }
    return (
        df.join(oversized, list(bucket_cols), "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .withColumns(tile_cols)
        .drop("parts", "other")
        .repartition(*bucket_cols, "tile")
        .sortWithinPartitions(*bucket_cols, "tile")
    )


def assign_grid_tiles(
    df: DataFrame,
    bucket_sizes: DataFrame,
    bucket_cols: Sequence[str],
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Like ``assign_tiles``, but cover only pairs involving one of the few ``is_home`` nodes.

    Home nodes (counted in ``hosts``) are hashed to grid rows, and all nodes to grid columns. Home
    nodes are replicated across their row, and every node along its column with ``is_home`` false.
    Regardless of bucket size, non-home nodes are replicated only if ``hosts`` exceeds ``part_size``.
    """
    oversized = _find_oversized_buckets(
        bucket_sizes, bucket_cols, part_size, rows="hosts", columns="size"
    )
    n_rows, n_columns = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    # Offsets from a node's own tile: negative steps move along its column, positive along its row.
    steps = F.sequence(1 - n_rows, F.when(F.col("is_home"), n_columns - 1).otherwise(0))
    node_hash, step = F.hash("node"), F.col("step")
    row = F.pmod(node_hash + F.least(step, F.lit(0)), n_rows)
    column = F.pmod(node_hash + F.greatest(step, F.lit(0)), n_columns)
    return (
        df.join(oversized, list(bucket_cols), "left")
        .withColumn("step", F.explode(steps))
        .withColumns(
            {
                "tile": row * n_columns + column,
                "is_home": F.col("is_home") & (step >= 0),
            }
        )
        .drop("rows", "columns", "step")
        .repartition(*bucket_cols, "tile")
        .sortWithinPartitions(*bucket_cols, "tile")
    )


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of edges ``(a, b)`` and the minimum node in each one's component.

    The result preserves connectivity with one row per node instead of one per edge.
    """
    (merged,) = merge_block([pa.record_batch({"a": a, "b": b})])
    return merged["node"].to_numpy(), merged["root"].to_numpy()


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in each node's component under the ``(a, b)`` edges."""
    roots = connected_components(edges.filter(F.col("a") != F.col("b")).distinct())
    linked_nodes = stage(roots.join(nodes.select("node", "first"), "node"))
    root_leaders = linked_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    leaders = join_aggregate(linked_nodes, root_leaders, ["root"]).select(
        "node", "leader"
    )
    return nodes.join(leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _find_oversized_buckets(
    bucket_sizes: DataFrame,
    bucket_cols: Sequence[str],
    part_size: int,
    **count_cols: str,
) -> DataFrame:
    """Return buckets larger than ``part_size``, with the number of parts for each count column."""
    n_parts = (
        F.ceil(F.col(col) / part_size).alias(name) for name, col in count_cols.items()
    )
    oversized = stage(
        bucket_sizes.filter(F.col("size") > part_size).select(*bucket_cols, *n_parts)
    )
    return oversized.hint(
        "broadcast" if oversized.count() <= MAX_BROADCAST_ROWS else "merge"
    )
