"""Import and export ledgers, and import build configuration, as star schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwork.functions.staging import stage
from graftwork.operators import configs, names, star
from graftwork.operators.star import CVE_LAYOUT, FIX_LAYOUT, StarTables, StarLayout
from graftwork.plans.quarantine import RejectedInputError
from graftwork.sources.snapshots import Append, Replace, Snapshot
from graftwork.sources.sqlite_files import read_sqlite
from graftwork.sources.storage import StoragePath


def read_star(spark: SparkSession, source: str, tables: Iterable[str]) -> StarTables:
    """Read star schema tables from a snapshot or SQLite file using their declared schemas."""
    if StoragePath(spark, str(source)).is_file():
        return {table: read_sqlite(spark, source, table) for table in tables}
    snapshot = Snapshot.latest(spark, source)
    return {table: snapshot.read(table) for table in tables}


def write_star(target: Snapshot, tables: StarTables) -> Snapshot:
    """Publish a fact table together with its dimension tables."""
    return target.publish(**{table: Replace(df) for table, df in tables.items()})


def export_fixes(ledger: Snapshot, target: Snapshot) -> Snapshot:
    """Export the fix ledger as a star schema."""
    dimensions = star.build_fix_dimensions(ledger.read("known_keys"))
    return write_star(
        target, star.normalize_ledger(FIX_LAYOUT, ledger.read("fixes"), dimensions)
    )


def export_cve_fixes(ledger: Snapshot, target: Snapshot) -> Snapshot:
    """Export the security ledger as a star schema."""
    dimensions = star.build_cve_dimensions(
        ledger.read("known_keys"), ledger.read("cve_branches")
    )
    cve_fixes = ledger.read("cve_fixes")
    return write_star(target, star.normalize_ledger(CVE_LAYOUT, cve_fixes, dimensions))


def import_fixes(tables: StarTables, ledger: Snapshot) -> Snapshot:
    """Overwrite the fix ledger from a validated star schema.

    Preserves fix IDs and registers unknown names.
    """
    fixes = stage(star.denormalize_fixes(_validate_star(FIX_LAYOUT, tables)))
    return ledger.publish(
        fixes=Replace(fixes), known_keys=_build_names_append(FIX_LAYOUT, fixes, ledger)
    )


def import_cve_fixes(tables: StarTables, ledger: Snapshot) -> Snapshot:
    """Overwrite the security ledger and its branch versions from a validated star schema.

    Commit hashes are not abbreviated.
    """
    cve_fixes = stage(
        star.denormalize_cve_fixes(_validate_star(CVE_LAYOUT, tables), abbreviate=False)
    )
    return ledger.publish(
        cve_fixes=Replace(cve_fixes),
        cve_branches=Replace(CVE_LAYOUT.names(tables, "branch")),
        known_keys=_build_names_append(CVE_LAYOUT, cve_fixes, ledger),
    )


def import_configs(tables: StarTables, store: Snapshot) -> Snapshot:
    """Overwrite the build configuration from its eight-table star schema."""
    file_map, branch_map = configs.expand_config_star(tables)
    return store.publish(
        conf_file_map=Replace(file_map), conf_branch_map=Replace(branch_map)
    )


def _validate_star(layout: StarLayout, tables: StarTables) -> StarTables:
    violations = (
        star.count_constraint_violations(layout, tables)
        .filter(F.col("violations") > 0)
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{row.table_name}: {row.violations} {row.rule}" for row in violations
        )
        raise RejectedInputError(f"the star breaks its constraints ({details})")
    return tables


def _build_names_append(layout: StarLayout, df: DataFrame, ledger: Snapshot) -> Append:
    incoming_names = names.extract_ledger_names(layout.ledger, df)
    return Append(
        names.build_new_names(ledger.read_or_empty("known_keys"), incoming_names)
    )
