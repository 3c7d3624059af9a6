"""Prefix and substring lookups of hexadecimal hashes, implemented as equi-joins.

Joining on ``startswith`` or ``contains`` requires a nested loop join. Hashes have only a few
distinct lengths, so substrings of those lengths are extracted and joined on equality instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import (
    MAX_FILTER_VALUES,
    estimate_broadcast_size,
    fits_broadcast,
    join_aggregate,
    union_all,
)

SHORT_LENGTH = 12
FULL_LENGTH = 40

# Hashes up to this length match very often, but have low cardinality.
_TINY_LENGTH = 4

# Listed explicitly because Java regexes match a character list faster than two ranges.
HEX_DIGITS = "0123456789abcdef"


def short_hash(sha: Column | str) -> Column:
    """Return the abbreviated commit hash used in reports, trees and the fix ledger."""
    return F.substring(sha, 1, SHORT_LENGTH)


def lower_hex(digits: Column | str) -> Column:
    """Lowercase hex digits without loading the Unicode case tables that ``lower`` needs."""
    return F.translate(digits, "ABCDEF", "abcdef")


def explode_hex_substrings(
    lines_df: DataFrame,
    output_col: str,
    min_length: int,
    max_length: int,
    any_case: bool = False,
) -> DataFrame:
    """Explode ``line`` into one row per offset that starts at least ``min_length`` hex digits.

    ``output_col`` replaces ``line`` and holds up to ``max_length`` digits. Substrings overlap, so
    hashes inside longer tokens are found too. With ``any_case``, uppercase digits also match and
    are lowercased.
    """
    other_cols = [column for column in lines_df.columns if column != "line"]
    digit_pattern = f"[{HEX_DIGITS}{HEX_DIGITS.upper() if any_case else ''}]"
    hex_tokens = F.regexp_extract_all(
        "line", F.lit(f"{digit_pattern}{{{min_length},}}"), 0
    )
    # Binary allows direct indexing; a string would be rescanned from the start for each substring.
    digits = (lower_hex("word") if any_case else F.col("word")).cast("binary")
    start_positions = F.sequence(F.lit(1), F.length("digits") - min_length + 1)
    return (
        lines_df.filter(F.octet_length("line") >= min_length)
        .select(*other_cols, F.explode(hex_tokens).alias("word"))
        .select(*other_cols, digits.alias("digits"))
        .withColumn("start", F.explode(start_positions))
        .select(
            *other_cols,
            F.substr("digits", "start", F.lit(max_length))
            .cast("string")
            .alias(output_col),
        )
    )


class HashSearch:
    """Search for the hashes in ``targets_df``, using a broadcast join if small, else a shuffle.

    ``scope`` lists additional join keys, such as a branch, on which a hash and a text must match.
    Low-cardinality scope columns are also used to filter the scan.
    """

    def __init__(self, targets_df: DataFrame, column: str, scope: Sequence[str] = ()):
        self.column = column
        self.scope = list(scope)
        self.keys = [column, *scope]
        self.wanted = targets_df.select(*self.keys)
        scope_aggs = (
            F.slice(F.collect_set(name), 1, MAX_FILTER_VALUES + 1).alias(name)
            for name in scope
        )
        by_length = self.wanted.groupBy(F.length(column).alias("_length"))
        stats = by_length.agg(
            estimate_broadcast_size(self.keys).alias("_size"), *scope_aggs
        ).collect()
        self._by_length = {row["_length"]: row for row in stats}
        self.lengths = sorted(self._by_length) or [SHORT_LENGTH]
        self.is_small = fits_broadcast(sum(row["_size"] for row in stats))

    def in_prefixes(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per prefix of ``text_col`` that may match a target hash.

        There are no false negatives, so joining the result to the target hashes is exact.
        """
        prefixes_df = self._prefixes(
            self._in_scope(df, self.lengths), text_col, self.lengths
        )
        if self.is_small:
            return prefixes_df.join(F.broadcast(self.wanted), self.keys, "left_semi")
        return prefixes_df

    def in_lines(self, lines_df: DataFrame, any_case: bool = False) -> DataFrame:
        """Return substrings of ``line`` that may match a target hash, with no false negatives.

        Very short hashes are searched separately, within their own scope, to avoid slowing down
        the search for longer ones.
        """
        tiny_lengths = [length for length in self.lengths if length <= _TINY_LENGTH]
        length_groups = filter(None, (tiny_lengths, self.lengths[len(tiny_lengths) :]))
        return union_all(
            self._in_lines(lines_df, lengths, any_case) for lengths in length_groups
        )

    def _in_lines(
        self, lines_df: DataFrame, lengths: list[int], any_case: bool
    ) -> DataFrame:
        min_length, max_length = lengths[0], lengths[-1]
        lines_df = self._in_scope(lines_df, lengths).select(*self.scope, "line")
        substrings_df = explode_hex_substrings(
            lines_df, "stretch", min_length, max_length, any_case
        )
        if max_length <= _TINY_LENGTH:
            substrings_df = substrings_df.distinct()
        # Prefilter on the shortest prefix to rule out an offset for all lengths at once.
        substrings_df = substrings_df.withColumn(
            "stem", F.substring("stretch", 1, min_length)
        )
        targets_df = self.wanted.filter(
            F.length(self.column).between(min_length, max_length)
        )
        prefixes_df = targets_df.select(
            *self.scope, F.substring(self.column, 1, min_length).alias("stem")
        )
        if self.is_small:
            candidates_df = substrings_df.join(
                F.broadcast(prefixes_df), prefixes_df.columns, "left_semi"
            )
        else:
            candidates_df = join_aggregate(
                substrings_df, prefixes_df.distinct(), prefixes_df.columns, "left_semi"
            )
        return self._prefixes(candidates_df, "stretch", lengths).select(*self.keys)

    def _in_scope(self, df: DataFrame, lengths: list[int]) -> DataFrame:
        stats = [row for length, row in self._by_length.items() if length in lengths]
        for name in self.scope:
            values = sorted({value for row in stats for value in row[name]})
            if len(values) <= MAX_FILTER_VALUES:
                df = df.filter(F.col(name).isin(values))
        return df

    def _prefixes(self, df: DataFrame, text_col: str, lengths: list[int]) -> DataFrame:
        return (
            df.withColumn("_length", F.explode(F.lit(lengths)))
            .filter(F.col("_length") <= F.octet_length(text_col))
            .withColumn(self.column, F.substr(text_col, F.lit(1), "_length"))
            .drop("_length")
        )
