"""Find and prune settled ledger rows: those whose branch already carries or blacklists the commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.hashes import short_hash
from graftwork.operators.cve_ledger import open_items
from graftwork.operators.documents import ARRIVAL_ORDER
from graftwork.operators.merging import LEDGER_KEY
from graftwork.operators.trees import find_settled_commits


def with_evidence(fixes: DataFrame, tree: DataFrame) -> DataFrame:
    """Add ``path``: the file on the branch that carries or blacklists the fix, or null."""
    return fixes.join(find_settled_commits(tree), LEDGER_KEY, "left").select(
        *fixes.columns, "path"
    )


def dropped_fixes(fixes_with_evidence: DataFrame) -> DataFrame:
    """Return the ``with_evidence`` rows that pruning drops, regardless of their ``done`` flag."""
    return fixes_with_evidence.filter(F.col("path").isNotNull()).select(
        "id", "branch", "sha", "done", "path"
    )


def filter_remaining_fixes(fixes_with_evidence: DataFrame) -> DataFrame:
    """Return the ``with_evidence`` rows that remain in the ledger after pruning."""
    return fixes_with_evidence.filter(F.col("path").isNull()).drop("path")


def prune_summary(dropped: DataFrame, orphans: DataFrame) -> DataFrame:
    """Count the pruned fixes and the pruned names of each kind. Zero counts are omitted."""
    kinds = dropped.select(F.lit("fix").alias("kind")).unionByName(
        orphans.select("kind")
    )
    return kinds.groupBy("kind").agg(F.count("*").alias("dropped"))


def returning_fixes(
    candidates: DataFrame, fixes: DataFrame, tree: DataFrame
) -> DataFrame:
    """Find proposals that every load reinserts and every prune drops, as pruning leaves no tombstone."""
    return (
        candidates.groupBy(*LEDGER_KEY)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "subsys")).alias("first"),
            F.count_distinct("doc_seq").alias("reports"),
        )
        .join(fixes, LEDGER_KEY, "left_anti")
        .join(find_settled_commits(tree), LEDGER_KEY)
        .select(
            *LEDGER_KEY,
            "first.subsys",
            F.col("first.doc_seq").alias("first_doc_seq"),
            "reports",
            "path",
        )
    )


def find_settled_items(items: DataFrame, tree: DataFrame) -> DataFrame:
    """Find open security items whose branch already carries or blacklists the upstream commit."""
    evidence = F.when(F.col("blacklisted"), "blacklisted").otherwise("carried")
    return (
        open_items(items)
        .withColumn("short", short_hash("sha"))
        .join(
            find_settled_commits(tree).withColumnRenamed("sha", "short"),
            ["short", "branch"],
        )
        .select("id", "branch", "ref", "sha", evidence.alias("evidence"), "path")
    )
