"""Path lengths in directed graphs that may contain long chains and cycles.

Pointer jumping at least doubles the distance covered along a chain on each pass, so a million
links take about twenty passes. There is no depth limit: iteration stops at a fixed point.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import flag_matches, join_aggregate, union_all
from graftwork.functions.staging import run_concurrently, stage
from graftwork.graphs.blocks import LINKS_PER_BLOCK, ON_CYCLE
from graftwork.graphs.marks import propagate_best_marks

# Jumps are joined at a node only if that yields at most this many rows per incident jump.
_MAX_GROWTH_FACTOR = 2

# Three jumps quadruple the length of a walk while materializing only one table.
_JUMPS_PER_PASS = 3

_DEPTH_BITS = 32


def shortest_depths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(start, node, depth)``: the shortest path length over ``(source, target)`` edges
    from each ``start`` to every other reachable node.

    Each pass expands only the paths found or shortened by the previous pass, using all jumps so far.
    These include the original edges, so depths are exact regardless of which longer jumps exist.
    """
    longest_jumps = edges.filter(F.col("source") != F.col("target")).select(
        "source", "target"
    )
    jumps = longest_jumps = stage(
        longest_jumps.distinct().withColumn("length", F.lit(1))
    )
    reached = jumps.toDF("start", "node", "depth").join(
        start_nodes, "start", "left_semi"
    )
    reached = reached.withColumn("fresh", F.lit(True))
    while True:
        reached, longest_jumps = run_concurrently(
            edges.sparkSession,
            partial(_expand_frontier, reached, jumps),
            partial(_double_jumps, longest_jumps),
        )
        if reached.filter("fresh").isEmpty():
            return reached.drop("fresh")
        if longest_jumps is not None:
            jumps = jumps.unionByName(longest_jumps)


def _expand_frontier(reached: DataFrame, jumps: DataFrame) -> DataFrame:
    min_depth = F.min("depth")
    return stage(
        reached.filter("fresh")
        .join(jumps.toDF("node", "target", "length"), "node")
        .select("start", "target", F.col("depth") + F.col("length"), F.lit(None))
        .filter(F.col("start") != F.col("target"))
        .union(reached.select("start", "node", "depth", "depth"))
        .toDF("start", "node", "depth", "known")
        .groupBy("start", "node")
        .agg(
            min_depth.alias("depth"),
            (~min_depth.eqNullSafe(F.min("known"))).alias("fresh"),
        )
    )


def _double_jumps(jumps: DataFrame | None) -> DataFrame | None:
    """Self-join the jumps to double their length, returning None if the result is empty.

    Nodes with both high in-degree and high out-degree are skipped to avoid a join explosion.
    A search takes one extra pass to cross such a node.
    """
    if jumps is None:
        return None
    endpoints = jumps.select(
        F.posexplode(F.array("source", "target")).alias("is_way_in", "middle")
    )
    num_pairs = F.sum("is_way_in").cast("double") * F.sum(1 - F.col("is_way_in"))
    within_growth_limit = num_pairs.between(1, _MAX_GROWTH_FACTOR * F.count("*")).alias(
        "is_modest"
    )
    join_nodes = (
        endpoints.groupBy("middle").agg(within_growth_limit).filter("is_modest")
    )
    doubled = stage(
        join_aggregate(
            jumps.toDF("source", "middle", "half"), join_nodes, ["middle"], "left_semi"
        )
        .join(jumps.drop("length").toDF("middle", "target"), "middle")
        .filter(F.col("source") != F.col("target"))
        .select("source", "target", (2 * F.col("half")).alias("length"))
        .distinct()
    )
    return None if doubled.isEmpty() else doubled


def longest_depths(edges: DataFrame, block_size: int = LINKS_PER_BLOCK) -> DataFrame:
    """Return ``(node, depth)`` for every target of a ``(source, target)`` edge between integer ids.

    The depth is the length of the longest path to the node, or null if it is reachable from a cycle.
    It is computed by propagating marks with a cost of -1 per edge. To co-locate neighbours
    regardless of their ids, nodes are partitioned by their depth in a random spanning forest.
    """

    def build_position(root: str, depth: Column | int) -> Column:
        return F.shiftleft(F.xxhash64(root), _DEPTH_BITS) + depth

    edges = stage(edges.select("source", "target").distinct())
    random_parent = F.min_by("source", F.xxhash64("source", "target")).alias("next")
    forest, _ = _traverse_chains(
        stage(edges.groupBy(F.col("target").alias("node")).agg(random_parent))
    )
    position = F.when(F.col("open"), F.xxhash64("node")).otherwise(
        build_position("at", F.col("hops"))
    )
    positions = forest.select(F.col("node").alias("target"), position.alias("place"))
    roots = edges.select(F.col("source").alias("target")).distinct()
    roots = roots.join(positions, "target", "left_anti").withColumn(
        "place", build_position("target", 0)
    )
    links = union_all([edges.join(positions, "target"), roots]).select(
        F.col("source").cast("string"),
        F.col("target").cast("string"),
        "place",
        F.lit(0).cast("bigint").alias("rank"),
        (-F.isnotnull("source").cast("bigint")).alias("cost"),
        F.lit("").alias("label"),
    )
    depth = F.when(F.col("rank") != ON_CYCLE, -F.col("cost")).cast("int")
    marks = propagate_best_marks(links, edges.count(), block_size).filter(
        ~depth.eqNullSafe(0)
    )
    return marks.select(F.col("node").cast("bigint"), depth.alias("depth"))


def find_chain_ends(successors: DataFrame) -> DataFrame:
    """Follow ``(node, next)`` pointers, one per node, until the chain ends or revisits a node.

    Returns ``(node, hops, last, cyclic)``: the number of hops from each node, the source node of
    the final hop, and whether that hop closed a cycle.
    """
    walks, has_cycles = _traverse_chains(successors)
    acyclic_ends = walks.filter(~F.col("open")).select(
        "node", "hops", "last", F.lit(False).alias("cyclic")
    )
    if not has_cycles:
        return acyclic_ends

    open_walks = walks.filter("open").select("node", "at", "lowest")
    cycle_nodes = open_walks.select(F.col("at").alias("node"))
    open_walks = stage(
        flag_matches(open_walks.join(successors, "node"), cycle_nodes, "on_cycle")
    )
    cycles = open_walks.filter("on_cycle")
    tails, _ = _traverse_chains(open_walks.filter(~F.col("on_cycle")))

    # A cyclic walk consists of the tail up to the cycle's entry node, plus one full cycle.
    cycle_lengths = cycles.groupBy("lowest").agg(F.count("*").alias("length"))
    closing_edges = join_aggregate(cycles, cycle_lengths, ["lowest"]).select(
        F.col("next").alias("at"), F.col("node").alias("last"), "length"
    )
    cycle_entries = tails.select("node", "at", "hops").unionByName(
        cycles.select("node", F.col("node").alias("at"), F.lit(0).alias("hops"))
    )
    cyclic_ends = cycle_entries.join(closing_edges, "at").select(
        "node",
        (F.col("hops") + F.col("length")).alias("hops"),
        "last",
        F.lit(True).alias("cyclic"),
    )
    return acyclic_ends.unionByName(cyclic_ends)


def _traverse_chains(successors: DataFrame) -> tuple[DataFrame, bool]:
    """Extend every walk until it terminates or is ``at`` a cycle whose ``lowest`` node it has
    visited. Return the walks and whether any is still ``open``."""
    walks = successors.select(
        "node",
        F.col("next").alias("at"),
        F.lit(1).cast("bigint").alias("hops"),
        F.col("node").alias("last"),
        F.col("node").alias("lowest"),
        F.col("next").isNotNull().alias("open"),
    )
    previous_counts = None
    while True:
        extended = walks.withColumn("learned", F.lit(False))
        for _ in range(_JUMPS_PER_PASS):
            extended = _extend_walks(extended, walks)
        extended = stage(extended)
        walks = extended.drop("learned")
        metrics = F.count("*"), F.count_distinct("at"), F.count_if("learned")
        num_open, num_endpoints, num_updated = (
            extended.filter("open").agg(*metrics).first()
        )
        if not num_open or (
            previous_counts == (num_open, num_endpoints) and not num_updated
        ):
            return walks, num_open > 0
        previous_counts = num_open, num_endpoints


def _extend_walks(prefixes: DataFrame, walks: DataFrame) -> DataFrame:
    """Extend each open walk in ``prefixes`` by the full walk that starts at its endpoint."""
    suffixes = walks.select(F.col("node").alias("at"), F.struct("*").alias("onward"))
    # A terminated walk ends at a node with no successor row, so only open walks match in the join.
    return prefixes.join(suffixes, "at", "left").select(
        "node",
        F.when(F.col("onward").isNull(), F.col("at"))
        .otherwise(F.col("onward.at"))
        .alias("at"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.last", "last").alias("last"),
        F.least("lowest", "onward.lowest").alias("lowest"),
        F.coalesce("onward.open", F.lit(False)).alias("open"),
        (F.col("learned") | (F.col("onward.lowest") < F.col("lowest"))).alias(
            "learned"
        ),
    )
