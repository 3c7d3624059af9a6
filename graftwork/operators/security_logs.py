"""Security-check logs: headers naming a vulnerability, each followed by backport requests.

::

    Security fix for CVE-2024-0001 with CVSS 7.8
    RELEASE-1: MANUAL: might need backport of 4fdbe2c44dcd (Fixes 0d5cf8815908)

Logs are cut into files at any line, so a header stays in force across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.ordering import with_previous_values
from graftwork.functions.staging import run_concurrently, stage
from graftwork.functions.text import capture, label_lines, find_line_numbers, spans
from graftwork.operators.documents import ARRIVAL_ORDER, SECURITY_LOG, filter_by_kind
from graftwork.operators.trees import extract_branch_versions


def parse_logs(docs: DataFrame, ref_before: str | None = None) -> DataFrame:
    """Everything that the logs say: one *entry* per header and per action.

    ``ref`` is the reference in force; ``ref_before`` is the one that earlier loads left in force.
    An unreadable log has one entry with a null ``line_no``.
    """
    lines, line = F.col("lines"), F.col("line")
    starts = find_line_numbers(lines, lambda text, at: (at == 0) | _is_header(text))
    sections = spans(
        F.col("starts"), F.size(lines), lambda start: _extract_header_ref(lines[start])
    )
    logs = filter_by_kind(docs, SECURITY_LOG).withColumn(
        "lines", F.split("text", patterns.LINE_FEED)
    )
    is_action = ~_is_header(line)

    def action_part(group: int) -> Column:
        return F.when(is_action, F.regexp_extract(line, patterns.LOG_ACTION, group))

    entries = stage(
        logs.withColumn("starts", starts)
        .select("doc_seq", "name", F.inline_outer(label_lines(lines, sections)))
        .filter(line.isNull() | line.rlike(patterns.LOG_ACTION) | _is_header(line))
        .select(
            "doc_seq",
            "name",
            "line_no",
            "label",
            is_action.alias("is_action"),
            action_part(1).alias("branch"),
            action_part(3).alias("sha"),
            (action_part(2) != "").alias("potential"),
        )
    )
    at_file_start = with_previous_values(
        _get_last_headers(entries, "label"), ["doc_seq"], "ref"
    ).drop("ref")
    return (
        entries.join(at_file_start, "doc_seq")
        .withColumn("ref", F.coalesce("label", "previous_ref", F.lit(ref_before)))
        .drop("label", "previous_ref")
    )


def extract_cve_actions(entries: DataFrame) -> DataFrame:
    """Every backport request with the reference in force, repeats included."""
    return entries.filter("is_action").select(
        *ARRIVAL_ORDER, "ref", "branch", "sha", "potential"
    )


def validate_logs(docs: DataFrame, tree: DataFrame) -> DataFrame:
    """Parse logs and screen their entries against the versions that the source trees state."""
    # Once staged, the versions are known to be few, and the entries are not shuffled to meet them.
    entries, versions = run_concurrently(
        docs.sparkSession,
        lambda: parse_logs(docs),
        lambda: stage(extract_branch_versions(tree)),
    )
    return validate_entries(entries, versions)


def validate_entries(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the branch's ``kver`` and the ``reason``, if any, why an entry cannot be loaded."""
    reason = (
        F.when(F.col("line_no").isNull(), "unreadable")
        .when(F.col("is_action") & F.col("kver").isNull(), "no_version")
        .when(F.col("ref").isNull(), "no_reference")
    )
    return entries.join(versions, "branch", "left").withColumn("reason", reason)


def filter_valid_actions(screened: DataFrame) -> DataFrame:
    """The actions that have both a reference and a branch with a known version."""
    usable = screened.filter(F.col("is_action") & F.col("reason").isNull())
    return usable.select(*ARRIVAL_ORDER, "ref", "branch", "sha", "potential", "kver")


def filter_rejected_entries(screened: DataFrame) -> DataFrame:
    """The unreadable logs and unusable actions."""
    return screened.filter(F.col("reason").isNotNull()).select(
        "doc_seq", "name", F.lit(SECURITY_LOG).alias("kind"), "line_no", "reason"
    )


def get_last_reference(entries: DataFrame) -> str | None:
    """The reference of the last header, or None if the logs have no header."""
    headers = entries.filter(~F.col("is_action"))
    return headers.agg(F.max_by("ref", F.struct(*ARRIVAL_ORDER))).first()[0]


def get_last_reference_per_file(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """``(doc_seq, ref)``: the last header in each log or, if it has none, in an earlier one."""
    own = logs.select("doc_seq").join(
        _get_last_headers(entries, "ref"), "doc_seq", "left"
    )
    ref = F.coalesce("ref", "previous_ref").alias("ref")
    return with_previous_values(own, ["doc_seq"], "ref").select("doc_seq", ref)


def extract_severity_scores(docs: DataFrame) -> DataFrame:
    """``(ref, cvss)``: the score in each reference's last header, null if that has none."""
    score = capture("line", patterns.LOG_HEADER, 2).cast("double")
    lines = F.posexplode(F.split("text", patterns.LINE_FEED)).alias("line_no", "line")
    return (
        filter_by_kind(docs, SECURITY_LOG)
        .select("doc_seq", lines)
        .filter(_is_header(F.col("line")))
        .groupBy(F.regexp_extract("line", patterns.LOG_HEADER, 1).alias("ref"))
        .agg(F.max_by(score, F.struct(*ARRIVAL_ORDER)).alias("cvss"))
    )


def _get_last_headers(entries: DataFrame, column: str) -> DataFrame:
    """Only each file's last header matters to later files, so one row per file is put in order."""
    header_line = F.when(~F.col("is_action"), F.col("line_no"))
    return entries.groupBy("doc_seq").agg(F.max_by(column, header_line).alias("ref"))


def _is_header(line: Column) -> Column:
    return line.rlike(patterns.LOG_HEADER)


def _extract_header_ref(line: Column) -> Column:
    return F.when(_is_header(line), F.regexp_extract(line, patterns.LOG_HEADER, 1))
