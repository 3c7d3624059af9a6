"""Describe commits by their path from a tag, as ``git describe --contains`` does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from graftwork.functions.joins import join_aggregate, union_all
from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.staging import stage
from graftwork.functions.times import epoch_micros
from graftwork.graphs.blocks import LINKS_PER_BLOCK
from graftwork.graphs.routes import OUTCOME, name_block
from graftwork.operators.releases import UNRELEASED, compute_tag_depths

_NODE_KEY = ["full_sha", "rank"]


def describe_commits(
    commits: DataFrame, tags: DataFrame, block_size: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return ``(full_sha, release, tag, description)`` for every commit, matching git 2.39.

    ``v6.1~3^2~1`` follows three first parents from the tag, then that merge's second parent, then
    one more first parent. ``release`` is the description before its first ``~``, so it may include
    a suffix such as ``^2``.

    The oldest containing tag takes precedence, so releases are processed independently in parallel.
    A release with more than ``block_size`` commits takes one iteration per block, from the tag down.
    """
    nodes = _with_topological_position(commits, tags, block_size)
    candidates = tags.select(
        "full_sha",
        epoch_micros(F.col("tag_time")).alias("rank"),
        "tag",
        F.array().cast("array<bigint>").alias("made_at"),
        F.lit([0]).cast("array<bigint>").alias("route"),
        F.lit(0).cast("bigint").alias("distance"),
    )
    results = []
    for iteration in range((nodes.agg(F.max("turn")).first()[0] or 0) + 1):
        if results:
            propagated = (
                results[-1].where(F.col("description").isNull()).drop("description")
            )
            remaining = nodes.where(F.col("turn") >= iteration)
            candidates = stage(
                candidates.unionByName(propagated).join(
                    remaining, _NODE_KEY, "left_semi"
                )
            )
        blocks = nodes.where(F.col("turn") == iteration)
        block_candidates = candidates.join(blocks, _NODE_KEY, "left_semi")
        cogrouped = blocks.groupBy("rank").cogroup(block_candidates.groupBy("rank"))
        results.append(
            stage(cogrouped.applyInArrow(name_block, from_arrow_schema(OUTCOME)))
        )

    descriptions = union_all(results).where(F.col("description").isNotNull())
    release = F.coalesce(F.substring_index("description", "~", 1), F.lit(UNRELEASED))
    return commits.join(descriptions, "full_sha", "left").select(
        "full_sha", release.alias("release"), "tag", "description"
    )


def _with_topological_position(
    commits: DataFrame, tags: DataFrame, block_size: int
) -> DataFrame:
    """Assign each released commit a ``position`` after all its children in the same release."""
    depths = compute_tag_depths(commits, tags)
    released = stage(commits.select("full_sha", "parents").join(depths, "full_sha"))
    numbered = add_row_numbers(released, ["rank", "depth", "full_sha"], "position")
    release_starts = numbered.groupBy("rank").agg(F.min("position").alias("top"))
    block_index = F.floor((F.col("position") - F.col("top")) / block_size)
    return stage(
        join_aggregate(numbered, release_starts, ["rank"]).withColumn(
            "turn", block_index
        )
    )
