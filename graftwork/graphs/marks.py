"""Propagate marks through a deep graph, such as release tags through a commit history.

Propagating one link at a time would take as many shuffles as the graph is deep. Instead, links
are partitioned into size-bounded blocks. A boundary node shared by several blocks is a *port*.
Each block resolves what it can locally and contracts the rest to direct links between its ports.
These form a much smaller graph, which is solved the same way. The final marks of the ports then
resolve every block in one pass.

A link has these columns:

``source``, ``target``
    Marks propagate from source to target. A null source makes the link a *seed* on its target.
``place``
    The range-partitioning key. It affects only how fast the graph shrinks, not the result.
``rank``, ``cost``, ``label``
    The mark, compared in this order; the smallest is best. Seeds set rank and label, and other
    links add their cost. A node on or downstream of a cycle gets the rank ``ON_CYCLE``.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from graftwork.functions.staging import stage
from graftwork.graphs.blocks import (
    LINKS_PER_BLOCK,
    ON_CYCLE,
    make_block_reducer,
    settle_block,
)

_MARK = ("rank", "cost", "label")
_MARK_SCHEMA = "rank bigint, cost bigint, label string"
_LINK_SCHEMA = f"source string, target string, place bigint, {_MARK_SCHEMA}"
_NODE_SCHEMA = f"node string, {_MARK_SCHEMA}"
_TIE_BITS = 24

# Per level, the maximum number of origins a node may have and still be contracted away.
# Higher limits cost more per link, which is acceptable at the upper levels, where links are few.
_ORIGIN_LIMITS = (8, 32, 128)


def position_from_time(seconds: Column, node: Column | str) -> Column:
    """Derive ``place`` from a timestamp, breaking ties by hash so that tied nodes still contract."""
    return F.shiftleft(seconds, _TIE_BITS) + F.pmod(
        F.xxhash64(node), F.lit(1 << _TIE_BITS)
    )


def propagate_best_marks(
    links: DataFrame, size: int, block_size: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return ``(node, rank, cost, label)`` for every node reachable from a seed or a cycle.

    ``size`` is the approximate number of links. The result is exact for any graph.
    """
    levels = []
    num_blocks = max(ceil(size / block_size), 2)
    while num_blocks > 1:
        max_origins = _ORIGIN_LIMITS[min(len(levels), len(_ORIGIN_LIMITS) - 1)]
        levels.append(_PartitionedGraph(links, num_blocks))
        links = stage(levels[-1].reduce(max_origins))
        previous_size, size = size, links.count()
        if size >= previous_size > 0 and _all_sources_have_predecessors(links):
            links = _mark_cycles(links)
        num_blocks = ceil(size / block_size)

    # A single block has no ports, so no further reduction is needed.
    top_block = links.withColumns({"block": F.lit(0), "borrowed": F.lit(False)})
    marks = top_block.groupBy("block").applyInArrow(settle_block, _NODE_SCHEMA)
    for level in reversed(levels[1:]):
        marks = stage(level.settle(marks))
    return levels[0].settle(marks)


def _all_sources_have_predecessors(links: DataFrame) -> bool:
    edges = links.filter(F.col("source").isNotNull())
    return (
        edges.select("source")
        .distinct()
        .subtract(edges.select("target").distinct())
        .isEmpty()
    )


def _mark_cycles(links: DataFrame) -> DataFrame:
    """Convert every non-seed link to an ``ON_CYCLE`` seed.

    Valid only if every source has a predecessor, which puts each link on or downstream of a cycle.
    """
    rank = F.when(F.col("source").isNull(), F.col("rank")).otherwise(ON_CYCLE)
    return links.withColumns({"rank": rank, "source": F.lit(None).cast("string")})


class _PartitionedGraph:
    """A graph partitioned into blocks, with one row in ``ports`` per (port, block) pair."""

    def __init__(self, links: DataFrame, num_blocks: int):
        self.blocks = num_blocks
        partitioned = links.repartitionByRange(num_blocks, "place", "source", "target")
        self.links = stage(partitioned.withColumn("block", F.spark_partition_id()))
        is_seed = F.col("source").isNull()
        is_incoming = ~is_seed & (F.col("node") == F.col("target"))
        # A port takes the maximum ``place`` of its links, co-locating neighbours at the next level.
        self.ports = stage(
            self.links.withColumn("node", F.explode(F.array("source", "target")))
            .filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(
                F.collect_set("block").alias("blocks"),
                F.collect_set(F.when(is_incoming, F.col("block"))).alias("feeders"),
                F.min(F.when(is_seed, F.struct(*_MARK))).alias("seed"),
                F.max("place").alias("place"),
            )
            .filter(F.size("blocks") > 1)
            .select("*", "seed.*", F.posexplode("blocks").alias("copy", "block"))
            .withColumn(
                "fed_elsewhere", F.size(F.array_remove("feeders", F.col("block"))) > 0
            )
            .drop("blocks", "feeders", "seed")
        )

    def reduce(self, max_origins: int) -> DataFrame:
        """Contract the graph to a smaller one that links the ports directly."""
        cogrouped = self._by_block(self.links).cogroup(self._by_block(self.ports))
        return cogrouped.applyInArrow(make_block_reducer(max_origins), _LINK_SCHEMA)

    def settle(self, port_marks: DataFrame) -> DataFrame:
        """Resolve the mark of every node from the final marks of the ports."""
        seeds = self.ports.drop(*_MARK).join(port_marks, "node")
        seeds = seeds.select(
            "block",
            F.col("node").alias("target"),
            *_MARK,
            (F.col("copy") > 0).alias("borrowed"),
        )
        seeded_links = self.links.drop("place").unionByName(
            seeds, allowMissingColumns=True
        )
        return self._by_block(seeded_links).applyInArrow(settle_block, _NODE_SCHEMA)

    def _by_block(self, df: DataFrame) -> GroupedData:
        """Group by block, one per task; hash partitioning would put several blocks in one task."""
        return df.repartitionById(self.blocks, "block").groupBy("block")
