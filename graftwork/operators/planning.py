"""Plan backports by batching and ordering each branch's pending fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwork.functions.joins import join_aggregate
from graftwork.functions.staging import run_concurrently, stage
from graftwork.graphs.components import connected_components
from graftwork.graphs.paths import longest_depths
from graftwork.operators.fix_ledger import pending_fixes
from graftwork.operators.history import (
    build_fix_links,
    resolve_commits,
    get_resolved_fixes,
)
from graftwork.operators.stable import (
    find_prerequisite_fixes,
    extract_series_dependencies,
)

_FILE_KEY = ["branch", "path"]


def file_hotspots(fixes: DataFrame, commits: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` files with the most pending fixes for each branch."""
    rank_window = Window.partitionBy("branch").orderBy(F.desc("todo"), "path")
    # Spark also applies the rank limit before the shuffle, so each branch's partition stays small.
    return (
        _explode_changed_paths(
            get_resolved_fixes(pending_fixes(fixes), commits, "files")
        )
        .groupBy(*_FILE_KEY)
        .agg(F.count("*").alias("todo"), F.min("id").alias("first_id"))
        .withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= top)
        .select(*_FILE_KEY, F.col("row_no").cast("bigint"), "todo", "first_id")
    )


def backport_batches(fixes: DataFrame, commits: DataFrame) -> DataFrame:
    """Group each branch's pending fixes into batches that have no file in common."""
    resolved = get_resolved_fixes(pending_fixes(fixes), commits, "files")
    resolved = stage(resolved.select("id", "branch", "files"))
    changed_paths = _explode_changed_paths(resolved)
    # Linking each fix to the first fix on its file yields the same components as linking all pairs.
    first_fix_ids = changed_paths.groupBy(*_FILE_KEY).agg(F.min("id").alias("a"))
    edges = join_aggregate(
        changed_paths.withColumnRenamed("id", "b"), first_fix_ids, _FILE_KEY
    ).filter("a != b")
    components = connected_components(edges, near=_FILE_KEY).withColumnRenamed(
        "node", "id"
    )
    batches = stage(
        resolved.join(components, "id", "left").select(
            "id", "branch", F.coalesce("root", "id").alias("batch_id")
        )
    )
    sizes = batches.groupBy("batch_id").agg(F.count("*").alias("batch_size"))
    return join_aggregate(batches, sizes, ["batch_id"]).select(
        "id", "branch", "batch_id", "batch_size"
    )


def backport_waves(fixes: DataFrame, commits: DataFrame, tree: DataFrame) -> DataFrame:
    """Assign waves in topological order, so a fix follows its prerequisites and the commits it fixes.

    A fix in or downstream of a cycle cannot be ordered and has a null wave.
    """
    resolved, links, dependencies = run_concurrently(
        fixes.sparkSession,
        lambda: stage(get_resolved_fixes(pending_fixes(fixes), commits)),
        lambda: build_fix_links(commits),
        lambda: resolve_commits(
            stage(extract_series_dependencies(tree)), "dep", commits, into="later"
        ),
    )
    nodes = resolved.select("id", "branch", "full_sha")
    fixed_commits = nodes.join(links.toDF("later", "full_sha"), "full_sha")
    prerequisites = find_prerequisite_fixes(resolved, dependencies)
    edges = (
        fixed_commits.select("id", "branch", "later")
        .unionByName(prerequisites.select("id", "branch", "later"))
        .join(nodes.toDF("target", "branch", "later"), ["branch", "later"])
        .select(F.col("id").alias("source"), "target")
        .filter(F.col("source") != F.col("target"))
    )
    wave = F.when(F.col("node").isNull(), 0).otherwise(F.col("depth"))
    return nodes.join(
        longest_depths(edges), F.col("id") == F.col("node"), "left"
    ).select("id", "branch", "full_sha", wave.alias("wave"))


def _explode_changed_paths(resolved: DataFrame) -> DataFrame:
    return resolved.select(
        "id", "branch", F.explode(F.array_distinct("files")).alias("path")
    )
