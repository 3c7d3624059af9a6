"""The name registry, which assigns a stable id to each hash, branch, subsystem, reason and reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.appending import first_per_key, assign_ids_to_new_rows
from graftwork.functions.joins import union_all
from graftwork.operators.documents import ARRIVAL_ORDER
from graftwork.operators.merging import FIX, LedgerKind

NAME_KEY = ["name", "kind"]

# Pruning deletes names of these kinds once no fix references them. Subsystems are never pruned.
PRUNABLE_KINDS = ("sha", "via", "branch")


def extract_report_names(entries: DataFrame) -> DataFrame:
    """Extract all name occurrences from report entries, even those that produce no ledger row."""
    is_head = F.col("is_head")
    columns_by_kind = {
        "subsys": F.when(F.coalesce(is_head, F.lit(True)), F.col("subsys")),
        "sha": F.when(is_head, F.col("sha")),
        "branch": F.col("branch"),
        "via": F.col("via"),
    }
    return _extract_name_occurrences(entries, columns_by_kind, *ARRIVAL_ORDER)


def extract_log_names(log_entries: DataFrame) -> DataFrame:
    """Extract all name occurrences from the headers and valid actions of security logs."""
    columns_by_kind = {
        "ref": F.when(~F.col("is_action"), F.col("ref")),
        "cve_branch": F.col("branch"),
        "upstream_sha": F.col("sha"),
    }
    accepted = log_entries.filter(F.col("reason").isNull())
    return _extract_name_occurrences(accepted, columns_by_kind, *ARRIVAL_ORDER)


def extract_resolution_names(resolutions: DataFrame) -> DataFrame:
    """Extract all branch commit occurrences from resolutions, including those for unknown items."""
    return _extract_name_occurrences(
        resolutions, {"local_sha": F.col("fixed_by")}, "seq"
    )


def extract_ledger_names(kind: LedgerKind, ledger: DataFrame) -> DataFrame:
    """Extract all name occurrences from ledger rows, using the row id as ``seq``."""
    columns_by_kind = {
        name_kind: F.col(column) for column, name_kind in kind.name_kinds.items()
    }
    return _extract_name_occurrences(ledger, columns_by_kind, "id")


def build_new_names(existing_names: DataFrame, *occurrence_dfs: DataFrame) -> DataFrame:
    """Return unregistered names, assigning the next available ids in first-seen order.

    All rows of one occurrence DataFrame are ordered before those of the next.
    """
    order_columns = ["source", "seq", "line_no", "slot"]
    occurrences = union_all(
        df.withColumn("source", F.lit(index)) for index, df in enumerate(occurrence_dfs)
    )
    new_names = assign_ids_to_new_rows(
        first_per_key(occurrences, NAME_KEY, order_columns),
        existing_names,
        NAME_KEY,
        order_columns,
        "key_id",
    )
    return new_names.select("kind", "name", "key_id")


def flag_orphans(existing_names: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add ``is_orphan``: whether the name is of a prunable kind and no fix references it."""
    used_names = (
        extract_ledger_names(FIX, fixes)
        .select(*NAME_KEY, F.lit(True).alias("used"))
        .distinct()
    )
    is_orphan = F.col("kind").isin(*PRUNABLE_KINDS) & F.col("used").isNull()
    return existing_names.join(used_names, NAME_KEY, "left").select(
        "key_id", "kind", "name", is_orphan.alias("is_orphan")
    )


def exclude_retired(
    df: DataFrame, name_kinds: dict[str, str], retired: DataFrame
) -> DataFrame:
    """Drop rows that reference a retired ``(kind, name)`` in any column of ``name_kinds``."""
    remaining = df
    for column, name_kind in name_kinds.items():
        names = retired.filter(F.col("kind") == name_kind).select(
            F.col("name").alias(column)
        )
        remaining = remaining.join(names, column, "left_anti")
    return remaining.select(*df.columns)


def _extract_name_occurrences(
    df: DataFrame,
    columns_by_kind: dict[str, Column],
    seq_column: str,
    line_no_column: str | None = None,
) -> DataFrame:
    """Return ``(seq, line_no, slot, kind, name)`` per non-null name; ``slot`` is its order in the row."""
    name_structs = [
        F.struct(F.lit(kind).alias("kind"), name.alias("name"))
        for kind, name in columns_by_kind.items()
    ]
    line_no = F.col(line_no_column) if line_no_column else F.lit(None).cast("bigint")
    return (
        df.select(
            F.col(seq_column).alias("seq"),
            line_no.alias("line_no"),
            F.posexplode(F.array(*name_structs)),
        )
        .select("seq", "line_no", F.col("pos").alias("slot"), "col.*")
        .filter(F.col("name").isNotNull())
    )
