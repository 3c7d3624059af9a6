"""Parse unified diffs into hunks and compare branch patches with upstream commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.joins import guard_broadcast, join_aggregate
from graftwork.functions.staging import stage, stage_concurrently
from graftwork.functions.text import capture, split_sections
from graftwork.operators.history import resolve_fixes
from graftwork.operators.merging import LEDGER_KEY
from graftwork.operators.trees import patch_commit_tags, filter_patch_lines

RANGE_COLUMNS = ("old_start", "old_count", "new_start", "new_count")

# Target row count per sort task, which amounts to a few tens of megabytes.
ROWS_PER_TASK = 250_000

_PATCH_KEY = ["patch", "branch"]
_FILE_KEY = ["path", "branch"]
_COMMIT_FILE_KEY = ["sha", "path"]
_NO_FILE = "/dev/null"
_HEADER_PREFIXES = ("--- ", "+++ ", "@@ -")


def commit_hunks(commits: DataFrame, *keys: str) -> DataFrame:
    """Parse ``diff`` into hunks: ``keys``, ``hunk_no``, ``path``, ``RANGE_COLUMNS``, ``changes``."""
    return _parse_hunks(
        commits.select(*keys, F.split("diff", patterns.LINE_FEED).alias("lines"))
    )


def extract_patch_hunks(tree: DataFrame, with_changes: bool = True) -> DataFrame:
    """Extract the hunks of each ``patch`` file on each ``branch``, as in ``commit_hunks``.

    Grouping lines by file requires a sort, and a scan task decompresses far more lines than fit in
    memory, so lines are first shuffled into a number of partitions based on the row count. If
    ``with_changes`` is false, the text of changed lines is dropped before the shuffle.
    """
    line = F.col("line")
    prefix = F.left(line, F.lit(4))
    text = (
        line
        if with_changes
        else F.when(prefix.isin(*_HEADER_PREFIXES), line).otherwise(prefix)
    )
    # Blank out other lines; they only matter as separators between header and change lines.
    diff_line = (
        F.when(F.left(line, F.lit(1)).isin("+", "-", "@"), text)
        .otherwise("")
        .alias("line")
    )
    lines = filter_patch_lines(tree).select(
        F.col("path").alias("patch"), "branch", "line_no", diff_line
    )
    patches = lines.repartition(_estimate_num_partitions(tree), *_PATCH_KEY).groupBy(
        _PATCH_KEY
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    hunks = _parse_hunks(patches.agg(sorted_lines.alias("lines")))
    return hunks if with_changes else hunks.drop("changes")


def build_hunk_index(commits: DataFrame) -> DataFrame:
    """Index each commit's hunks by file and line range, with added and removed line counts."""

    def count_lines(sign: str) -> Column:
        return F.size(F.filter("changes", lambda line: line.startswith(sign))).cast(
            "bigint"
        )

    counts = {"added": count_lines("+"), "removed": count_lines("-")}
    return commit_hunks(commits, "full_sha").withColumns(counts).drop("changes")


def backport_collisions(
    fixes: DataFrame, commits: DataFrame, tree: DataFrame
) -> DataFrame:
    """For each resolved fix with a diff, count the hunks that overlap its branch's patches.

    Hunks are never compared pairwise. Two ranges overlap if and only if one contains the other's
    first line, which is an equi-join on dyadic intervals. Each interval is reduced to its minimum
    patch path before the join, so a file changed by every patch costs no more per hunk than others.
    """
    with_diff = commits.filter(F.col("diff").isNotNull())
    fixes = stage(
        fixes.select("id", "branch", "full_sha").join(
            with_diff, "full_sha", "left_semi"
        )
    )
    fix_hunks = commit_hunks(with_diff, "full_sha").join(fixes, "full_sha")
    patch_hunks = extract_patch_hunks(tree, with_changes=False)
    fix_ranges, patch_ranges = stage_concurrently(
        fix_hunks.select("id", "hunk_no", "branch", "path", *_line_range("old")),
        patch_hunks.select("patch", "branch", "path", *_line_range("new")),
    )
    fix_levels, patch_levels = map(_interval_levels, (fix_ranges, patch_ranges))
    fix_side, patch_side = _filter_to_shared_files(fix_ranges, patch_ranges)
    # Finding the minimum patch sorts the intervals; each hunk has about one per level and side.
    num_partitions = _estimate_num_partitions(
        patch_ranges, copies=len(fix_levels) + len(patch_levels)
    )
    patch_side = patch_side.repartition(num_partitions, "patch", "file_id")
    join_keys = ["file_id", "run", "level", "fix_holds"]
    min_patches = _runs(patch_side, patch_levels, fix_levels, is_fix=False).groupBy(
        join_keys
    )
    min_patches = min_patches.agg(F.min("patch").alias("patch"))
    overlaps = join_aggregate(
        _runs(fix_side, fix_levels, patch_levels, is_fix=True),
        min_patches,
        join_keys,
        "inner",
    )
    collisions = overlaps.groupBy("id").agg(
        F.count_distinct("hunk_no").alias("colliding"),
        F.min("patch").alias("patch_path"),
    )
    return (
        fixes.join(
            fix_ranges.groupBy("id").agg(F.count("*").alias("hunks")), "id", "left"
        )
        .join(collisions, "id", "left")
        .fillna(0, ["hunks", "colliding"])
        .select("id", "branch", "hunks", "colliding", "patch_path")
    )


def backport_fidelity(tree: DataFrame, commits: DataFrame) -> DataFrame:
    """Count missing and extra changed lines versus upstream, per branch and backported commit.

    All patches tagged with a commit are combined, so a split backport is compared as a whole.
    Changes are compared per file to avoid repeating the hash, branch and path on every line.
    """
    tagged = patch_commit_tags(tree).withColumnRenamed("path", "patch")
    tagged = stage(tagged.select("sha", *_PATCH_KEY).distinct())
    upstream = stage(resolve_fixes(tagged.select("sha").distinct(), commits, "diff"))
    changes = F.array_distinct(F.flatten(F.collect_set("changes")))
    upstream_changes = (
        commit_hunks(upstream, "sha")
        .groupBy(_COMMIT_FILE_KEY)
        .agg(changes.alias("theirs"))
    )
    upstream_changes = stage(upstream_changes)
    backport_counts = (
        extract_patch_hunks(tree)
        .join(tagged, _PATCH_KEY)
        .groupBy(*_COMMIT_FILE_KEY, "branch")
        .agg(changes.alias("ours"))
        .join(upstream_changes, _COMMIT_FILE_KEY, "left")
        .withColumn("shared", F.array_intersect("ours", "theirs"))
        .groupBy(LEDGER_KEY)
        .agg(_sum_array_sizes("ours"), _sum_array_sizes("shared"))
    )
    upstream_counts = upstream_changes.groupBy("sha").agg(_sum_array_sizes("theirs"))
    commit_status = upstream.select(
        "sha", "full_sha", F.col("diff").isNotNull().alias("has_diff")
    )
    missing, extra = (
        F.when(F.col("has_diff"), F.zeroifnull(side) - F.zeroifnull("shared"))
        for side in ("theirs", "ours")
    )
    verdict = (
        F.when(F.col("full_sha").isNull(), "unresolved")
        .when(~F.col("has_diff"), "no_diff")
        .when(missing + extra == 0, "identical")
        .when(missing == 0, "extended")
        .when(extra == 0, "partial")
        .otherwise("altered")
    )
    return (
        tagged.groupBy(LEDGER_KEY)
        .agg(F.count("*").alias("patches"))
        .join(backport_counts, LEDGER_KEY, "left")
        .join(commit_status.join(upstream_counts, "sha", "left"), "sha")
        .withColumns({"missing": missing, "extra": extra, "verdict": verdict})
        .select("branch", "sha", "patches", "missing", "extra", "verdict")
    )


def _estimate_num_partitions(table: DataFrame, copies: int = 1) -> int:
    """Estimate partitions for ``copies`` times the table's footer row count, at least one per core."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, copies * table.count() // ROWS_PER_TASK + 1)


def _parse_hunks(diffs: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per hunk. Each ends at the next, ignoring its header counts."""
    keys = diffs.drop("lines").columns
    lines = F.col("lines")

    def is_file_header(line: Column, index: Column) -> Column:
        return line.startswith("--- ") & F.get(lines, index + 1).startswith("+++ ")

    def is_hunk_header(line: Column, _: Column) -> Column:
        return line.startswith("@@ -") & line.rlike(patterns.HUNK_HEADER)

    def parse_file_hunks(file_lines: Column) -> Column:
        old_path = F.regexp_replace(file_lines[0], r"\A--- (a/)?", "")
        new_path = F.regexp_replace(file_lines[1], r"\A\+\+\+ (b/)?", "")
        path = F.when(new_path == _NO_FILE, old_path).otherwise(new_path).alias("path")
        hunks = split_sections(file_lines, is_hunk_header)
        return F.transform(hunks, lambda hunk: F.struct(path, hunk.alias("lines")))

    range_values = (
        F.coalesce(
            capture(F.col("hunk.lines")[0], patterns.HUNK_HEADER, group), F.lit("1")
        )
        for group in (1, 2, 3, 4)
    )
    changes = F.filter(
        "hunk.lines", lambda line: line.startswith("+") | line.startswith("-")
    )
    all_hunks = F.flatten(
        F.transform(split_sections(lines, is_file_header), parse_file_hunks)
    )
    return diffs.select(*keys, F.posexplode(all_hunks).alias("hunk_no", "hunk")).select(
        *keys,
        "hunk_no",
        "hunk.path",
        *(
            value.cast("int").alias(name)
            for value, name in zip(range_values, RANGE_COLUMNS)
        ),
        changes.alias("changes"),
    )


def _sum_array_sizes(array_col: str) -> Column:
    return F.sum(F.array_size(array_col)).alias(array_col)


def _line_range(side: str) -> tuple[Column, Column]:
    """Return a hunk's ``start`` and exclusive ``stop``. An empty range covers its start line."""
    start = F.col(f"{side}_start").cast("bigint")
    return start.alias("start"), (start + F.greatest(f"{side}_count", F.lit(1))).alias(
        "stop"
    )


def _filter_to_shared_files(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Keep hunks in files changed by both sides, replacing path and branch with a ``file_id``."""
    sides = left.select(*_FILE_KEY, F.lit(1).alias("side")).union(
        right.select(*_FILE_KEY, F.lit(2))
    )
    files = sides.groupBy(_FILE_KEY).agg(
        (F.min("side") < F.max("side")).alias("shared")
    )
    files = files.filter("shared").select(
        *_FILE_KEY, F.monotonically_increasing_id().alias("file_id")
    )
    # Materialize the nondeterministic ids so that both sides see the same values.
    files = guard_broadcast(stage(files))
    return [side.join(files, _FILE_KEY).drop(*_FILE_KEY) for side in (left, right)]


def _interval_levels(ranges: DataFrame) -> range:
    """Return the levels whose intervals (2**level lines) fit within the longest range."""
    return range(
        (ranges.agg(F.max(F.col("stop") - F.col("start"))).first()[0] or 1).bit_length()
    )


def _runs(
    ranges: DataFrame, own_levels: range, other_levels: range, is_fix: bool
) -> DataFrame:
    """Explode each range into its dyadic intervals, plus those that contain its first line."""

    def build_interval(index: Column, level: int, fix_contains: bool) -> Column:
        fields = F.lit(level).alias("level"), F.lit(fix_contains).alias("fix_holds")
        return F.struct(index.alias("run"), *fields)

    intervals = [
        build_interval(F.shiftright("start", level), level, not is_fix)
        for level in other_levels
    ]
    for level in own_levels:
        first = F.shiftright(F.col("start") - 1, level) + 1
        last = F.shiftright("stop", level) - 1
        # Every other interval within the range is covered by its parent at the next level.
        intervals.append(
            build_interval(
                F.when((first <= last) & (first % 2 == 1), first), level, is_fix
            )
        )
        intervals.append(
            build_interval(
                F.when((first <= last) & (last % 2 == 0), last), level, is_fix
            )
        )
    return ranges.select("*", F.inline(F.array(*intervals))).filter(
        F.col("run").isNotNull()
    )
