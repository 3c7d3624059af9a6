"""Connected components of an undirected graph with integer node ids."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import join_aggregate
from graftwork.functions.staging import stage
from graftwork.graphs.blocks import EDGES_PER_BLOCK, merge_block


def connected_components(
    edges: DataFrame, near: Sequence[str] = (), block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, root)``, mapping each ``(a, b)`` endpoint to the smallest node in its component.

    Components are first computed within size-bounded blocks. Nodes shared by several blocks then
    connect the local roots, and that smaller graph is solved recursively. Edges with equal ``near``
    columns are initially co-located, which speeds up convergence without affecting the result.
    """
    edges = stage(edges)
    return _merge_components(
        edges, near, max(ceil(edges.count() / block_size), 2), block_size, level=0
    )


def _merge_components(
    edges: DataFrame,
    near: Sequence[Column | str],
    num_blocks: int,
    block_size: int,
    level: int,
) -> DataFrame:
    partitioned = (
        edges.coalesce(1)
        if num_blocks == 1
        else edges.repartitionByRange(num_blocks, *near, "a", "b")
    )
    local_roots = partitioned.select("a", "b").mapInArrow(
        merge_block, "node bigint, root bigint"
    )
    if num_blocks == 1:
        return local_roots

    local_roots = stage(local_roots)
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("a"))
    root_edges = stage(
        local_roots.join(min_roots, "node")
        .select("a", F.col("root").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    num_edges = root_edges.count()
    if not num_edges:
        return min_roots.withColumnRenamed("a", "root")

    # Partition each edge by a pseudorandom endpoint so every level contracts a fraction of the edges.
    partition_key = F.least(
        F.xxhash64("a", F.lit(level)), F.xxhash64("b", F.lit(level))
    )
    merged = _merge_components(
        root_edges, [partition_key], ceil(num_edges / block_size), block_size, level + 1
    )
    return join_aggregate(
        min_roots, merged.withColumnRenamed("node", "a"), ["a"]
    ).select("node", F.coalesce("root", "a").alias("root"))
