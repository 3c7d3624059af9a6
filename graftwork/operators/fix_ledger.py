"""Fix ledger of upstream commits proposed for product branches, in processing order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions import patterns
from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.times import timestamp_ntz_literal
from graftwork.operators.merging import FIX, build_new_rows

BACKLOG_KEY = ["subsys", "branch"]


def build_new_fixes(
    candidates: DataFrame, fixes: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build new ledger rows from report candidates, keeping each row's source line position."""
    timestamp = timestamp_ntz_literal(now)
    return build_new_rows(FIX, candidates, fixes).withColumns(
        {"done": F.lit(False), "created": timestamp, "updated": timestamp}
    )


def pending_fixes(
    fixes: DataFrame, subsys: str | None = None, branch: str | None = None
) -> DataFrame:
    """Return fixes that are not yet done, optionally filtered by subsystem and branch."""
    pending = fixes.filter(~F.col("done"))
    for column, value in (("subsys", subsys), ("branch", branch)):
        if value is not None:
            pending = pending.filter(F.col(column) == value)
    return pending.select("id", "subsys", "branch", "sha", "via")


def filter_accepting_answers(answers: DataFrame) -> DataFrame:
    """Return ``(id, seq, answered)`` for answers that are a single ``y`` or ``Y``."""
    accepting = answers.filter(F.col("answer").rlike(patterns.ACCEPTING_ANSWER))
    return accepting.select(F.col("fix_id").alias("id"), "seq", "answered")


def mark_done(fixes: DataFrame, answers: DataFrame) -> DataFrame:
    """Mark pending fixes as done at the time of their first accepting answer."""
    accepted = filter_accepting_answers(answers).groupBy("id")
    accepted = accepted.agg(F.min_by("answered", "seq").alias("accepted"))
    should_close = ~F.col("done") & F.col("accepted").isNotNull()
    return (
        fixes.join(accepted, "id", "left")
        .withColumns(
            {
                "done": F.col("done") | should_close,
                "updated": F.when(should_close, F.col("accepted")).otherwise(
                    F.col("updated")
                ),
            }
        )
        .drop("accepted")
    )


def count_pending_fixes(fixes: DataFrame) -> DataFrame:
    """Count pending fixes per subsystem and branch. Completed groups are omitted."""
    return pending_fixes(fixes).groupBy(*BACKLOG_KEY).agg(F.count("*").alias("todo"))


def update_progress(progress: DataFrame, newly_closed: DataFrame) -> DataFrame:
    """Move newly closed fixes from the ``todo`` count to ``closed``. Completed groups are kept."""
    counts = newly_closed.groupBy(*BACKLOG_KEY).count()
    delta = F.coalesce("count", F.lit(0))
    return progress.join(counts, BACKLOG_KEY, "left").select(
        *BACKLOG_KEY,
        (F.col("closed") + delta).alias("closed"),
        (F.col("todo") - delta).alias("todo"),
    )


def todo_overview(fixes: DataFrame) -> DataFrame:
    """Return pending fix counts with row numbers, sorted by subsystem and branch."""
    return add_row_numbers(count_pending_fixes(fixes), BACKLOG_KEY)


def sort_fixes(fixes: DataFrame) -> DataFrame:
    """Return the full ledger with row numbers, sorted by subsystem, branch and id."""
    return add_row_numbers(fixes, [*BACKLOG_KEY, "id"]).select(
        "id", "row_no", "done", "subsys", "branch", "sha", "via", "created", "updated"
    )


def backlog_changes(flagged_fixes: DataFrame) -> DataFrame:
    """Reconcile backlog counts per subsystem and branch over one answer, load and prune cycle.

    ``flagged_fixes`` is the loaded ledger with ``was_pending``, ``is_new`` and ``is_dropped`` flags.
    """
    was_pending = F.col("was_pending")
    is_pending = ~F.col("done")
    is_dropped = F.col("is_dropped")
    return (
        flagged_fixes.filter(was_pending | F.col("is_new"))
        .groupBy(*BACKLOG_KEY)
        .agg(
            F.count_if(was_pending).alias("todo_before"),
            F.count_if(was_pending & ~is_pending).alias("closed"),
            F.count_if("is_new").alias("added"),
            F.count_if(is_pending & is_dropped).alias("pruned"),
            F.count_if(is_pending & ~is_dropped).alias("todo_after"),
        )
    )
