"""Insert-only merge for both ledgers, keeping the first row per commit and branch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.appending import first_per_key, assign_ids_to_new_rows
from graftwork.functions.joins import union_all
from graftwork.operators.documents import ARRIVAL_ORDER

# The hash comes first because sorts are fastest with a high-cardinality leading column.
LEDGER_KEY = ["sha", "branch"]


@dataclass(frozen=True)
class LedgerKind:
    """Configuration specific to the fix or CVE ledger."""

    label: str
    table: str
    # Non-key columns supplied by an incoming line.
    details: tuple[str, ...]
    # Maps each name column to the kind its values are registered under.
    name_kinds: dict[str, str]


FIX = LedgerKind(
    label="fix",
    table="fixes",
    details=("subsys", "via"),
    name_kinds={"sha": "sha", "branch": "branch", "subsys": "subsys", "via": "via"},
)
CVE = LedgerKind(
    label="cve",
    table="cve_fixes",
    details=("ref", "potential"),
    name_kinds={
        "sha": "upstream_sha",
        "branch": "cve_branch",
        "ref": "ref",
        "fixed_by": "local_sha",
    },
)


def deduplicate_incoming(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first incoming line per commit and branch, excluding keys already in the ledger."""
    deduplicated = first_per_key(incoming, LEDGER_KEY, ARRIVAL_ORDER)
    return deduplicated.join(ledger, LEDGER_KEY, "left_anti")


def build_new_rows(
    kind: LedgerKind, incoming: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build deduplicated new rows with their details, assigning the next ids in arrival order."""
    deduplicated = first_per_key(incoming, LEDGER_KEY, ARRIVAL_ORDER, kind.details)
    return assign_ids_to_new_rows(deduplicated, ledger, LEDGER_KEY, ARRIVAL_ORDER, "id")


def skipped_duplicates(
    kind: LedgerKind, incoming: DataFrame, ledger: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Return incoming lines skipped as duplicates, flagging those that differ from the kept row."""
    position = F.struct(*ARRIVAL_ORDER)
    details = F.struct(*kind.details)
    common_cols = *LEDGER_KEY, F.col("id").alias("kept_id"), details.alias("kept")
    retained = union_all(
        [
            ledger.select(*common_cols),
            inserted.select(*common_cols, position.alias("kept_at")),
        ]
    )
    return (
        incoming.join(retained, LEDGER_KEY)
        .filter(~position.eqNullSafe(F.col("kept_at")))
        .select(
            *ARRIVAL_ORDER,
            F.lit(kind.label).alias("ledger"),
            *LEDGER_KEY,
            "kept_id",
            F.when(F.col("kept_at").isNull(), "stored")
            .otherwise("batch")
            .alias("cause"),
            (details != F.col("kept")).alias("differs"),
        )
    )
