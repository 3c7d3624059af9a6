"""Backlog aging, monthly history and time-to-close metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwork.functions.times import month_start, seconds_between
from graftwork.operators.merging import CVE, FIX

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def backlog_aging(fixes: DataFrame, today: date) -> DataFrame:
    """Summarize the age of pending fixes per branch and subsystem, per branch, and overall."""
    age = F.datediff(F.lit(today), F.col("created").cast("date"))
    counts = {
        "todo": F.count("*"),
        "under_180": F.count_if(age < 180),
        "under_365": F.count_if(age.between(180, 364)),
        "older": F.count_if(age > 364),
    }
    oldest = F.struct(
        "created", F.col("id").alias("oldest_id"), age.alias("oldest_days")
    )
    level = F.when(F.grouping_id() == 0, "subsys").when(F.grouping_id() == 1, "branch")
    # Pre-aggregate at the finest grain so that the rollup does not triple the ledger rows.
    return (
        fixes.filter(~F.col("done"))
        .groupBy("branch", "subsys")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(oldest).alias("oldest"),
        )
        .rollup("branch", "subsys")
        .agg(
            level.otherwise("all").alias("level"),
            *(F.sum(name).alias(name) for name in counts),
            F.min("oldest").alias("oldest"),
        )
        .select(
            "level",
            "branch",
            "subsys",
            *counts,
            "oldest.oldest_id",
            "oldest.oldest_days",
        )
    )


def lifetimes(fixes: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(ledger, branch, created, closed)`` for every row in both ledgers.

    ``closed`` is null for open rows and is never earlier than ``created``.
    """

    def select_lifetimes(df: DataFrame, label: str, is_closed: Column) -> DataFrame:
        closed = F.when(is_closed, F.greatest("created", "updated")).alias("closed")
        return df.select(F.lit(label).alias("ledger"), "branch", "created", closed)

    return select_lifetimes(fixes, FIX.label, F.col("done")).unionByName(
        select_lifetimes(items, CVE.label, F.col("fixed_by").isNotNull())
    )


def backlog_history(lifetimes_df: DataFrame) -> DataFrame:
    """Compute monthly opened, closed and backlog counts per branch from ``lifetimes`` output."""
    events = F.posexplode(F.array("created", "closed")).alias("is_closing", "time")
    monthly = (
        lifetimes_df.select("ledger", "branch", events)
        .filter(F.col("time").isNotNull())
        .groupBy("ledger", "branch", month_start(F.col("time")).alias("month"))
        .agg(
            F.count_if(F.col("is_closing") == 0).alias("opened"),
            F.count_if(F.col("is_closing") == 1).alias("closed"),
        )
    )
    # The windows process one row per branch and month, regardless of ledger size.
    branch_window = Window.partitionBy("ledger", "branch").orderBy("month")
    gap_fill_end = F.coalesce(
        F.add_months(F.lead("month").over(branch_window), -1),
        F.max("month").over(Window.partitionBy("ledger")),
    )
    has_events = F.col("month_start") == F.col("month")
    return (
        monthly.withColumns(
            {
                "quiet_until": gap_fill_end,
                "open_at_end": F.sum(F.col("opened") - F.col("closed")).over(
                    branch_window
                ),
            }
        )
        .withColumn(
            "month_start",
            F.explode(F.sequence("month", "quiet_until", F.expr("INTERVAL 1 MONTH"))),
        )
        .select(
            "ledger",
            "branch",
            "month_start",
            F.when(has_events, F.col("opened")).otherwise(0).alias("opened"),
            F.when(has_events, F.col("closed")).otherwise(0).alias("closed"),
            "open_at_end",
        )
    )


def approx_time_to_close(lifetimes_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 seconds to close per branch from ``lifetimes`` output."""
    seconds = F.floor(seconds_between(F.col("created"), F.col("closed"))).cast("bigint")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        seconds, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        lifetimes_df.filter(F.col("closed").isNotNull())
        .groupBy("ledger", "branch")
        .agg(F.count("*").alias("closed"), estimates.alias("estimates"))
        .select(
            "ledger",
            "branch",
            "closed",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
