"""Find the first release containing each commit. A tag contains its commit and all its ancestors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.joins import join_aggregate
from graftwork.functions.staging import stage
from graftwork.functions.times import epoch_micros, seconds_between
from graftwork.functions.versions import parse_version
from graftwork.graphs.blocks import ON_CYCLE
from graftwork.graphs.marks import propagate_best_marks, position_from_time

UNRELEASED = "no tag yet"

_SECONDS_PER_DAY = 86400


def find_first_releases(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(full_sha, release)`` with the earliest tag containing each released commit.

    Ties on tag time are broken by the lowest tag name, regardless of distance from the commit.
    """
    marks = _propagate_tags(commits, tags, epoch_micros(F.col("tag_time")))
    return marks.select(
        F.col("node").alias("full_sha"), F.col("label").alias("release")
    )


def with_release(df: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the ``release`` of each row's ``full_sha`` from the output of ``find_first_releases``."""
    return df.join(releases, "full_sha", "left").fillna(UNRELEASED, ["release"])


def find_first_versions(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(full_sha, first_kver)`` with the lowest tagged version containing each commit."""
    version = parse_version("tag", patterns.RELEASE_TAG)
    marks = _propagate_tags(commits, tags.filter(version.isNotNull()), version)
    return marks.select("node", F.col("rank").cast("int")).toDF(
        "full_sha", "first_kver"
    )


def compute_tag_depths(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(full_sha, rank, depth)``: each commit's first tag time and longest path from that tag."""
    marks = _propagate_tags(
        commits, tags, epoch_micros(F.col("tag_time")), step_cost=-1
    )
    return marks.select("node", "rank", -F.col("cost")).toDF(
        "full_sha", "rank", "depth"
    )


def with_trailer_release(trailers: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the ``release`` that introduced the referenced bug to each row from ``resolve_trailers``."""
    unknown_label = F.concat(F.lit("SHA "), "target", F.lit(" not known"))
    release = F.when(F.col("target_sha").isNull(), unknown_label).otherwise(
        F.coalesce("release", F.lit(UNRELEASED))
    )
    return join_aggregate(
        trailers, releases.toDF("target_sha", "release"), ["target_sha"]
    ).select(
        "full_sha", "line_no", "line", "target", "target_sha", release.alias("release")
    )


def release_defect_stats(
    commits: DataFrame, releases: DataFrame, links: DataFrame
) -> DataFrame:
    """Count commits, fixed commits and their fixes per release, with the mean days to first fix."""
    fix_times = commits.select("full_sha", F.col("commit_time").alias("fixed_at"))
    fix_events = stage(
        links.filter(F.col("full_sha") != F.col("target_sha"))
        .join(fix_times, "full_sha")
        .withColumnsRenamed({"full_sha": "fixer"})
        .withColumnsRenamed({"target_sha": "full_sha"})
    )
    first_fix_times = fix_events.groupBy("full_sha").agg(
        F.min("fixed_at").alias("fixed_at")
    )
    seconds_to_fix = F.greatest(
        seconds_between(F.col("commit_time"), F.col("fixed_at")), F.lit(0)
    )
    mean_seconds = F.try_divide(
        F.sum(seconds_to_fix).cast("double"), F.count("fixed_at")
    )
    release_stats = (
        with_release(commits.select("full_sha", "commit_time"), releases)
        .join(first_fix_times, "full_sha", "left")
        .groupBy("release")
        .agg(
            F.count("*").alias("n_commits"),
            F.count("fixed_at").alias("n_fixed"),
            (mean_seconds / _SECONDS_PER_DAY).alias("mean_days"),
        )
    )
    fix_counts = (
        join_aggregate(fix_events, releases, ["full_sha"])
        .groupBy(F.coalesce("release", F.lit(UNRELEASED)).alias("release"))
        .agg(F.count_distinct("fixer").alias("n_fixes"))
    )
    return (
        release_stats.join(fix_counts, "release", "left")
        .fillna(0, ["n_fixes"])
        .select("release", "n_commits", "n_fixed", "n_fixes", "mean_days")
    )


def _propagate_tags(
    commits: DataFrame, tags: DataFrame, rank: Column, step_cost: int = 0
) -> DataFrame:
    """Propagate tags to their ancestors, keeping the tag with the lowest ``rank`` for each commit."""

    def compute_position(time_column: str) -> Column:
        return position_from_time(
            F.floor(epoch_micros(F.col(time_column)) / 1_000_000), "full_sha"
        ).alias("place")

    parent_edges = commits.select(
        F.col("full_sha").alias("source"),
        F.explode("parents").alias("target"),
        compute_position("commit_time"),
        F.lit(0).cast("bigint").alias("rank"),
        F.lit(step_cost).cast("bigint").alias("cost"),
        F.lit("").alias("label"),
    )
    seeds = tags.select(
        F.lit(None), "full_sha", compute_position("tag_time"), rank, F.lit(0), "tag"
    )
    cycle_error = F.raise_error(
        F.concat(F.lit("the parent links form a cycle at or above "), "node")
    )
    node = F.when(F.col("rank") != ON_CYCLE, F.col("node")).otherwise(cycle_error)
    return propagate_best_marks(
        parent_edges.union(seeds), size=commits.count()
    ).withColumn("node", node)
