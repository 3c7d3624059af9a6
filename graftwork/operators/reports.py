"""Parse pending-fix reports: a header naming the subsystem, then one block per upstream commit.

::

    Subject: [digest] Pending Fixes (1 listed) for networking
    ==========
    4fdbe2c44dcd net: fix a leak
        Considered for RELEASE-1 via Stable-6.1

Each report is a single row and is parsed within that row, so parsing requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.hashes import short_hash
from graftwork.functions.ordering import with_previous_values
from graftwork.functions.staging import stage
from graftwork.functions.text import (
    capture,
    label_lines,
    find_line_numbers,
    spans,
    split_lines,
)
from graftwork.operators.documents import REPORT, filter_by_kind

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_report_headers(docs: DataFrame) -> DataFrame:
    """Parse each report's subsystem and header separator line number; either may be null."""
    # Wrapping the header in a generator stops filter pushdown from parsing it a second time.
    header = F.inline(F.array(F.struct("subsys", "separator_line")))
    return _with_header(docs).select("doc_seq", "name", "readable", header)


def parse_report_blocks(docs: DataFrame) -> DataFrame:
    """Return every line inside a commit block, with the hash from the block's first line."""
    lines = _extract_block_lines(docs).filter(F.col("line_no").isNotNull())
    return lines.select("doc_seq", "line_no", "line", "sha", "is_head")


def parse_reports(docs: DataFrame) -> DataFrame:
    """Parse reports into entries in a single pass over their text.

    Returns one *entry* per block head (null ``branch``) and per proposal. A report without blocks
    gets one entry with a null ``line_no``, so that every report appears in the output.
    """
    return (
        _extract_block_lines(docs)
        .withColumns(
            {
                "branch": capture("line", patterns.REPORT_CANDIDATE, 1),
                "via": capture("line", patterns.REPORT_CANDIDATE, 2),
            }
        )
        .filter(
            F.coalesce("is_head", F.lit(True))
            | F.col("line").rlike(patterns.REPORT_CANDIDATE)
        )
        .drop("line")
    )


def extract_candidates(entries: DataFrame) -> DataFrame:
    """Extract every proposal of a commit for a branch, including duplicates."""
    return _filter_proposals(entries).select(
        "doc_seq", "line_no", "subsys", "sha", "branch", "via"
    )


def find_rejected_reports(entries: DataFrame) -> DataFrame:
    """Find reports with no text or no subsystem. Accepts either parsed entries or headers."""
    reason = F.when(F.col("readable"), "no_subsystem").otherwise("unreadable")
    return entries.filter(F.col("subsys").isNull()).select(
        "doc_seq",
        "name",
        F.lit(REPORT).alias("kind"),
        F.lit(None).cast("bigint").alias("line_no"),
        reason.alias("reason"),
    )


def report_summary(entries: DataFrame, added: DataFrame) -> DataFrame:
    """Summarize each report with its header and counts of blocks, proposals and ``added`` rows."""
    entry_counts = entries.groupBy("doc_seq", "subsys", "separator_line").agg(
        F.count_if("is_head").alias("blocks"),
        F.count_if(~F.col("is_head")).alias("candidates"),
    )
    added_counts = added.groupBy("doc_seq").agg(F.count("*").alias("added"))
    return entry_counts.join(added_counts, "doc_seq", "left").fillna(0, ["added"])


def report_changes(entries: DataFrame) -> DataFrame:
    """Return the proposals each report adds or withdraws relative to its subsystem's previous report."""
    is_usable = F.col("subsys").isNotNull() & F.col("separator_line").isNotNull()
    entries = stage(
        entries.select(
            "doc_seq", "issued", "subsys", "sha", "branch", is_usable.alias("usable")
        )
    ).filter("usable")
    order_columns = ["subsys", "issued", "doc_seq"]
    report_pairs = with_previous_values(
        entries.select(*order_columns).distinct(), order_columns, "subsys", "doc_seq"
    )
    sides = report_pairs.filter(F.col("subsys") == F.col("previous_subsys")).select(
        "doc_seq",
        "previous_doc_seq",
        F.explode(F.array("doc_seq", "previous_doc_seq")).alias("side"),
    )
    proposals = entries.filter(F.col("branch").isNotNull()).withColumnRenamed(
        "doc_seq", "side"
    )
    is_current = F.col("side") == F.col("doc_seq")
    change = F.when(F.bool_and(is_current), "added").when(
        F.bool_and(~is_current), "withdrawn"
    )
    return (
        proposals.join(sides, "side")
        .groupBy("doc_seq", "sha", "branch", "subsys", "previous_doc_seq")
        .agg(change.alias("change"))
        .filter(F.col("change").isNotNull())
    )


def approx_reported_commits(entries: DataFrame) -> DataFrame:
    """Count proposals and approximate distinct commits per branch, by month and overall (``'all'``)."""
    month = F.date_format(F.col("issued").cast("date"), "yyyy-MM")
    return (
        _filter_proposals(entries)
        .groupBy("branch", month.alias("month"))
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_agg("sha", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("branch", "period")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_commits"),
        )
    )


def _filter_proposals(entries: DataFrame) -> DataFrame:
    return entries.filter(~F.col("is_head"))


def _with_header(docs: DataFrame) -> DataFrame:
    lines = F.col("lines")
    separator = F.col("separator_line")
    separator_flags = F.transform(
        lines, lambda line: line.startswith(patterns.REPORT_SEPARATOR)
    )
    header = F.slice(lines, 1, F.coalesce(separator.cast("int"), F.size(lines)))
    subjects = F.filter(header, lambda line: line.rlike(patterns.REPORT_SUBJECT))
    last_subject = F.try_element_at(subjects, F.lit(-1))
    return (
        filter_by_kind(docs, REPORT)
        .select(
            "doc_seq",
            "name",
            "issued",
            F.col("text").isNotNull().alias("readable"),
            split_lines(F.col("text")).alias("lines"),
        )
        .withColumn(
            "separator_line", F.nullifzero(F.array_position(separator_flags, True)) - 1
        )
        .withColumn(
            "subsys", F.regexp_extract(last_subject, patterns.REPORT_SUBJECT, 1)
        )
    )


def _extract_block_lines(docs: DataFrame) -> DataFrame:
    """Explode reports into their commit block lines, each labeled with the block's hash.

    A hash line opens a block unless one is already open, and only an empty line closes it. So a
    delimiter (hash line or empty line) only takes effect if its type differs from the previous
    delimiter's, and these transitions alternately open and close blocks.
    """
    lines = F.col("lines")
    delimiters = F.col("marks")
    transitions = F.col("turns")

    def is_delimiter(line: Column, line_no: Column) -> Column:
        return (line_no > F.col("separator_line")) & (
            (line == "") | line.rlike(patterns.LEADING_HASH)
        )

    def is_transition(line_no: Column, index: Column) -> Column:
        was_closed = F.when(index == 0, True).otherwise(
            lines[delimiters[index - 1]] == ""
        )
        return (lines[line_no] == "") != was_closed

    line_spans = spans(
        transitions, F.size(lines), lambda start: short_hash(lines[start])
    )
    blocks = F.filter(line_spans, lambda _, index: index % 2 == 0)
    return (
        _with_header(docs)
        .withColumn(
            "marks",
            F.when(F.col("subsys").isNotNull(), find_line_numbers(lines, is_delimiter)),
        )
        .withColumn("turns", F.filter(delimiters, is_transition))
        .select(
            "doc_seq",
            "name",
            "issued",
            "readable",
            "subsys",
            "separator_line",
            F.inline_outer(label_lines(lines, blocks)),
        )
        .withColumnRenamed("label", "sha")
    )
