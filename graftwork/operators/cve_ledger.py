"""CVE ledger of upstream security fixes that product branches need or might need."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.hashes import HashSearch, short_hash
from graftwork.functions.ordering import add_row_numbers
from graftwork.functions.times import timestamp_ntz_literal
from graftwork.functions.versions import format_version
from graftwork.operators.fix_ledger import pending_fixes
from graftwork.operators.merging import CVE, build_new_rows

LISTED_COLUMNS = (
    "potential",
    "branch",
    "kver",
    "sha",
    "fixed_by",
    "ref",
    "created",
    "updated",
)

_KERNEL_VERSION_ORDER = ("kver", "branch", "id")


def build_new_items(
    actions: DataFrame, items: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build new ledger rows from valid actions, keeping each row's source line position."""
    timestamp = timestamp_ntz_literal(now)
    return build_new_rows(CVE, actions, items).withColumns(
        {
            "fixed_by": F.lit(None).cast("string"),
            "created": timestamp,
            "updated": timestamp,
        }
    )


def find_new_branches(actions: DataFrame, branches: DataFrame) -> DataFrame:
    """Return branches in valid actions that are not yet stored. Stored versions never change."""
    return (
        actions.select("branch", "kver")
        .distinct()
        .join(branches, "branch", "left_anti")
    )


def with_kernel_versions(items: DataFrame, branches: DataFrame) -> DataFrame:
    """Add each branch's kernel version to the ledger, or null if the branch is unknown."""
    return items.join(branches, "branch", "left").select(
        "id",
        "sha",
        "branch",
        "kver",
        "ref",
        "potential",
        "fixed_by",
        "created",
        "updated",
    )


def open_items(items: DataFrame) -> DataFrame:
    """Return items with no fixing commit. An empty ``fixed_by`` string counts as fixed."""
    return items.filter(F.col("fixed_by").isNull())


def get_latest_resolutions(resolutions: DataFrame) -> DataFrame:
    """Return each item's latest resolution by ``seq``, ignoring timestamps and input order."""
    return (
        resolutions.groupBy("item_id")
        .agg(F.max(F.struct("seq", "fixed_by", "recorded")).alias("latest"))
        .select("item_id", "latest.*")
    )


def apply_resolutions(items: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Apply each item's latest resolution to the ledger as is. Unknown ids are ignored."""
    latest = get_latest_resolutions(resolutions).select(
        F.col("item_id").alias("id"), F.col("fixed_by").alias("resolution"), "recorded"
    )
    return (
        items.join(latest, "id", "left")
        .withColumns(
            {
                "fixed_by": F.coalesce("resolution", "fixed_by"),
                "updated": F.coalesce("recorded", "updated"),
            }
        )
        .drop("resolution", "recorded")
    )


def select_candidate_fixes(items: DataFrame, branches: DataFrame) -> DataFrame:
    """Select the fix on the oldest kernel as the backport candidate for each upstream hash."""
    label = F.concat(short_hash("fixed_by"), F.lit(" ("), "branch", F.lit(")"))
    return (
        with_kernel_versions(items.filter(F.col("fixed_by").isNotNull()), branches)
        .groupBy("sha")
        .agg(F.min(F.struct("kver", "id", label.alias("cand_fix"))).alias("oldest"))
        .select("sha", F.col("oldest.id").alias("source_id"), "oldest.cand_fix")
    )


def cve_worklist(items: DataFrame, branches: DataFrame) -> DataFrame:
    """List open items, oldest kernel first, with any candidate fix from another branch."""
    worklist = with_kernel_versions(open_items(items), branches)
    worklist = worklist.join(
        select_candidate_fixes(items, branches), "sha", "left"
    ).select(
        "id",
        "potential",
        "branch",
        "kver",
        "ref",
        short_hash("sha").alias("sha"),
        "cand_fix",
    )
    version = format_version(F.col("kver")).alias("version")
    return add_row_numbers(worklist, _KERNEL_VERSION_ORDER).select(
        "id", "row_no", "potential", "branch", "kver", version, "ref", "sha", "cand_fix"
    )


def sort_items(items: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the full ledger with short hashes and row numbers, sorted oldest kernel first."""
    listing = with_short_hashes(with_kernel_versions(items, branches))
    return add_row_numbers(listing, _KERNEL_VERSION_ORDER).select(
        "id", "row_no", *LISTED_COLUMNS
    )


def with_short_hashes(items: DataFrame) -> DataFrame:
    """Abbreviate ``sha`` and ``fixed_by`` for display."""
    return items.withColumns(
        {"sha": short_hash("sha"), "fixed_by": short_hash("fixed_by")}
    )


def summarize_references(items: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarize item counts, exposed branches and the score for each security reference."""
    is_open = F.col("fixed_by").isNull()
    is_potential = F.col("potential")
    return (
        items.groupBy("ref")
        .agg(
            F.count("*").alias("n_items"),
            F.count("fixed_by").alias("n_fixed"),
            F.count_if(is_open & ~is_potential).alias("open_certain"),
            F.count_if(is_open & is_potential).alias("open_potential"),
            F.sort_array(F.collect_set(F.when(is_open, F.col("branch")))).alias(
                "open_branches"
            ),
        )
        .join(scores, "ref", "left")
    )


def security_relevant_fixes(fixes: DataFrame, items: DataFrame) -> DataFrame:
    """Join pending fixes to security items on branch and commit, allowing any hash length."""
    keyed_items = items.select(
        F.col("id").alias("item_id"),
        "branch",
        short_hash("sha").alias("prefix"),
        "ref",
        "potential",
        F.col("fixed_by").isNull().alias("item_open"),
    )
    pending = pending_fixes(fixes).withColumnRenamed("id", "fix_id")
    return (
        HashSearch(keyed_items, "prefix", scope=["branch"])
        .in_prefixes(pending, "sha")
        .join(keyed_items, ["branch", "prefix"])
        .select(
            "fix_id",
            "item_id",
            "branch",
            "sha",
            "subsys",
            "ref",
            "potential",
            "item_open",
        )
    )
