"""Match patches without a usable commit tag to upstream commits by their changed lines.

This is a set similarity join with prefix filtering. Lines found only in patches or only in commits
contribute only to the size of a change. Shared lines are encoded as *tokens*, numbered rarest
first, and changes with the same size and tokens are deduplicated before comparison. Similar changes
must share a prefix token, so those tokens are the join key; a frequent line is in the prefix only
if the change consists mostly of frequent lines. Pairs that cannot reach the threshold are filtered
out within the join, so they are never shuffled. The filters produce no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import join_aggregate, salted_join
from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.staging import stage, stage_concurrently
from graftwork.operators.trees import filter_patch_lines, find_untagged_patches

_PATCH_KEY = ["branch", "path"]
_TOKEN_SET_COLUMNS = ["size", "tokens"]

# The 64-bit words of a token set's bitmap sketch, in which each token toggles one bit.
_SKETCH_COLUMNS = ["sketch0", "sketch1", "sketch2", "sketch3"]

# The filters relax the threshold by this fraction so that floating-point error never drops a match.
_EPSILON = 1e-9


def match_untagged_patches(
    tree: DataFrame, commits: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Pair untagged patches with commits whose changed lines have Jaccard similarity >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    relaxed_threshold = threshold * (1 - _EPSILON)
    sides = find_untagged_patches(tree), _extract_commit_changes(commits)
    untagged, upstream = stage_concurrently(
        *(side.withColumn("change", F.monotonically_increasing_id()) for side in sides)
    )
    max_commit_size = upstream.agg(F.max("size")).first()[0] or 0
    patch_lines = stage(_extract_untagged_lines(tree, untagged))
    commit_lines = upstream.select("change", "size", F.explode("lines").alias("line"))
    vocabulary = stage(_build_vocabulary(patch_lines, commit_lines))
    lines = _with_size(patch_lines, max_commit_size / relaxed_threshold), commit_lines
    changes = stage_concurrently(
        *(_tokenize(side, vocabulary, relaxed_threshold) for side in lines)
    )
    token_sets = stage_concurrently(*map(_deduplicate_token_sets, changes))

    candidates = _generate_candidate_pairs(*token_sets, relaxed_threshold)
    similar_pairs = _compare(candidates, *token_sets).filter(
        F.col("similarity") >= threshold
    )
    keyed_patches, keyed_commits = stage_concurrently(
        _with_set_key(untagged, changes[0], token_sets[0]).select(
            F.col("key").alias("patch"), *_PATCH_KEY
        ),
        _with_set_key(upstream, changes[1], token_sets[1]).select(
            F.col("key").alias("commit"), "full_sha"
        ),
    )
    matches = salted_join(
        salted_join(similar_pairs, keyed_patches, "patch"), keyed_commits, "commit"
    )
    return matches.select(*_PATCH_KEY, "full_sha", "similarity")


def _is_changed_line(line: Column) -> Column:
    is_added = line.startswith("+") & ~line.startswith("+++")
    return is_added | (line.startswith("-") & ~line.startswith("---"))


def _extract_commit_changes(commits: DataFrame) -> DataFrame:
    lines = F.array_distinct(F.filter(F.split("diff", "\n"), _is_changed_line))
    with_diff = commits.filter(F.col("diff").isNotNull())
    return with_diff.select("full_sha", lines.alias("lines")).withColumn(
        "size", F.size("lines")
    )


def _extract_untagged_lines(tree: DataFrame, untagged: DataFrame) -> DataFrame:
    lines = filter_patch_lines(tree).filter(_is_changed_line(F.col("line")))
    return lines.join(untagged, _PATCH_KEY).select("change", "line").distinct()


def _with_size(changed_lines: DataFrame, max_size: float) -> DataFrame:
    """Add ``size`` and drop patches too large to match any diff. Filtering before lines are
    collected into arrays bounds each array by the size of a single commit row."""
    sizes = changed_lines.groupBy("change").agg(F.count("*").alias("size"))
    return join_aggregate(
        changed_lines, sizes.filter(F.col("size") <= max_size), ["change"], "inner"
    )


def _build_vocabulary(patch_lines: DataFrame, commit_lines: DataFrame) -> DataFrame:
    """Assign a ``token`` to each ``line`` found on both sides, ordered by ascending pair count."""
    patch_counts = patch_lines.groupBy("line").agg(F.count("*").alias("patches"))
    commit_counts = commit_lines.groupBy("line").agg(F.count("*").alias("commits"))
    pair_count = (F.col("patches").cast("double") * F.col("commits")).alias("pairs")
    shared_lines = stage(
        patch_counts.join(commit_counts, "line").select("line", pair_count)
    )
    return add_row_numbers(shared_lines, ["pairs", "line"], "token").select(
        "line", "token"
    )


def _tokenize(lines: DataFrame, vocabulary: DataFrame, threshold: float) -> DataFrame:
    """Collect each change's sorted ``tokens``, dropping changes with too few to reach the threshold."""
    tokens = F.sort_array(F.collect_list("token")).alias("tokens")
    tokenized = lines.join(vocabulary, "line").groupBy("change", "size").agg(tokens)
    return tokenized.filter(F.size("tokens") >= threshold * F.col("size"))


def _deduplicate_token_sets(changes: DataFrame) -> DataFrame:
    return changes.groupBy(_TOKEN_SET_COLUMNS).agg(F.min("change").alias("key"))


def _with_set_key(
    df: DataFrame, changes: DataFrame, token_sets: DataFrame
) -> DataFrame:
    """Add the ``key`` of each change's deduplicated token set."""
    return df.join(
        changes.join(token_sets, _TOKEN_SET_COLUMNS).select("change", "key"), "change"
    )


def _generate_candidate_pairs(
    patch_sets: DataFrame, commit_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``(patch, commit)`` keys of all similar sets, plus a few false positives.

    A pair only needs to pass the filters at its first shared token. At that position the previous
    tokens differ, and the overlap is bounded by the smaller number of remaining tokens. The Hamming
    distance between the sketches is also a lower bound on the number of differing tokens.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"patch_{name}"), F.col(f"commit_{name}")

    patch_prefixes, commit_prefixes = stage_concurrently(
        _prefixes(patch_sets, "patch", threshold),
        _prefixes(commit_sets, "commit", threshold),
    )
    shares_previous_token = F.coalesce(
        F.col("patch_previous") == F.col("commit_previous"), F.lit(False)
    )
    hamming_distance = sum(
        F.bit_count(left.bitwiseXOR(right))
        for left, right in map(get_column_pair, _SKETCH_COLUMNS)
    )
    max_overlap = F.least(
        *get_column_pair("left"), (sum(get_column_pair("count")) - hamming_distance) / 2
    )
    is_candidate = ~shares_previous_token & (
        max_overlap >= sum(get_column_pair("size")) * (threshold / (1 + threshold))
    )
    return (
        salted_join(patch_prefixes, commit_prefixes, "token")
        .filter(is_candidate)
        .select("patch", "commit")
        .distinct()
    )


def _prefixes(token_sets: DataFrame, side: str, threshold: float) -> DataFrame:
    """Explode each set's prefix: every ``token`` that could be the first shared with a similar set."""

    def build_sketch_word(word_index: int) -> Column:
        def toggle_bit(acc: Column, token: Column) -> Column:
            bit_index = (F.floor(token / len(_SKETCH_COLUMNS)) % 64).cast("int")
            return acc.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            )

        word_tokens = F.filter(
            "tokens", lambda token: token % len(_SKETCH_COLUMNS) == word_index
        )
        return F.aggregate(word_tokens, F.lit(0).cast("bigint"), toggle_bit)

    token_count = F.size("tokens")
    prefix = F.slice(
        "tokens", 1, (token_count - F.ceil(threshold * F.col("size")) + 1).cast("int")
    )
    filter_columns = {
        "count": token_count,
        "left": token_count - F.col("at"),
        "previous": F.get("tokens", F.col("at") - 1),
        **{name: F.col(name) for name in ("size", *_SKETCH_COLUMNS)},
    }
    aliased_columns = (
        column.alias(f"{side}_{name}") for name, column in filter_columns.items()
    )
    return (
        token_sets.withColumns(
            {
                name: build_sketch_word(index)
                for index, name in enumerate(_SKETCH_COLUMNS)
            }
        )
        .select("*", F.posexplode(prefix).alias("at", "token"))
        .select("token", F.col("key").alias(side), *aliased_columns)
    )


def _compare(
    candidates: DataFrame, patch_sets: DataFrame, commit_sets: DataFrame
) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair."""
    pairs = candidates
    for side, token_sets in (("commit", commit_sets), ("patch", patch_sets)):
        aliased_sets = token_sets.select("key", *_TOKEN_SET_COLUMNS).toDF(
            side, f"{side}_size", f"{side}_tokens"
        )
        pairs = pairs.join(aliased_sets, side)
    overlap = F.size(F.array_intersect("patch_tokens", "commit_tokens"))
    similarity = overlap / (F.col("patch_size") + F.col("commit_size") - overlap)
    return pairs.select("patch", "commit", similarity.alias("similarity"))
