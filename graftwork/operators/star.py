"""Star schemas for the ledgers: a fact table of ids, and a dimension table for each kind of id.

A star maps the table names in ``schemas.FIX_STAR_SCHEMAS`` or ``schemas.CVE_STAR_SCHEMAS`` to
DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import flag_matches, union_all
from graftwork.functions.text import any_of
from graftwork.operators.cve_ledger import LISTED_COLUMNS, with_short_hashes
from graftwork.operators.merging import CVE, FIX, LedgerKind
from graftwork.sources.schemas import get_column_names

StarTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StarLayout:
    """Mapping from a ledger's columns to its fact and dimension tables."""

    ledger: LedgerKind
    facts: str
    flag: str
    # The only nullable dimension column.
    optional: str
    # Maps each dimension column to its dimension table.
    name_tables: dict[str, str]

    def names(self, star: StarTables, column: str) -> DataFrame:
        """Return the dimension rows that ``<column>_id`` may reference.

        Hashes are filtered to the column's role, upstream or local.
        """
        dimension = star[self.name_tables[column]]
        if "upstream" in dimension.columns:
            dimension = dimension.filter(
                F.col("upstream") == int(column == "sha")
            ).drop("upstream")
        return dimension.withColumnsRenamed({"id": f"{column}_id", "name": column})


FIX_LAYOUT = StarLayout(
    ledger=FIX,
    facts="fix_facts",
    flag="done",
    optional="via",
    name_tables={
        "sha": "fix_sha_names",
        "via": "fix_via_names",
        "subsys": "fix_subsys_names",
        "branch": "fix_branch_names",
    },
)
CVE_LAYOUT = StarLayout(
    ledger=CVE,
    facts="cve_facts",
    flag="potential",
    optional="fixed_by",
    name_tables={
        "sha": "cve_sha_names",
        "fixed_by": "cve_sha_names",
        "ref": "cve_ref_names",
        "branch": "cve_branch_names",
    },
)


def build_fix_dimensions(known_keys: DataFrame) -> dict[str, DataFrame]:
    """Build the fix ledger's four dimension tables."""
    return {
        table: _build_dimension(known_keys, FIX.name_kinds[column])
        for column, table in FIX_LAYOUT.name_tables.items()
    }


def build_cve_dimensions(
    known_keys: DataFrame, branches: DataFrame
) -> dict[str, DataFrame]:
    """Build the security ledger's three dimension tables. Upstream and local hashes share one."""
    hashes = known_keys.filter(F.col("kind").isin("upstream_sha", "local_sha"))
    upstream = (F.col("kind") == "upstream_sha").cast("int").alias("upstream")
    versions = branches.withColumnRenamed("branch", "name")
    return {
        "cve_sha_names": hashes.select(F.col("key_id").alias("id"), "name", upstream),
        "cve_ref_names": _build_dimension(known_keys, "ref"),
        "cve_branch_names": _build_dimension(known_keys, "cve_branch").join(
            versions, "name", "left"
        ),
    }


def normalize_ledger(
    layout: StarLayout, ledger: DataFrame, dimensions: StarTables
) -> StarTables:
    """Convert a ledger to a star schema, dropping rows with no match in a required dimension."""
    facts = ledger.withColumn(layout.flag, F.col(layout.flag).cast("int"))
    for column in layout.name_tables:
        join_type = "left" if column == layout.optional else "inner"
        facts = facts.join(layout.names(dimensions, column), column, join_type)
    return {layout.facts: facts.select(*get_column_names(layout.facts)), **dimensions}


def denormalize_fixes(star: StarTables) -> DataFrame:
    """Rebuild the fix ledger from its star schema. Rows with unmatched ids are kept, with nulls."""
    return _denormalize(FIX_LAYOUT, star).select(
        "id", "done", "subsys", "branch", "sha", "via", "created", "updated"
    )


def denormalize_cve_fixes(star: StarTables, abbreviate: bool = True) -> DataFrame:
    """Rebuild the security ledger from its star schema.

    Set ``abbreviate=False`` to import it with full hashes.
    """
    items = _denormalize(CVE_LAYOUT, star).select("id", *LISTED_COLUMNS)
    return with_short_hashes(items) if abbreviate else items


def count_constraint_violations(layout: StarLayout, star: StarTables) -> DataFrame:
    """Return ``(ledger, table_name, rule, violations)`` per constraint, including zero counts."""
    counts = {layout.facts: _count_fact_violations(layout, star)}
    counts |= {
        table: _count_dimension_violations(star[table])
        for table in layout.name_tables.values()
    }
    ledger = F.lit(layout.ledger.label).alias("ledger")
    return union_all(
        rule_counts.select(
            ledger, F.lit(table).alias("table_name"), "rule", "violations"
        )
        for table, rule_counts in counts.items()
    )


def _build_dimension(known_keys: DataFrame, kind: str) -> DataFrame:
    return known_keys.filter(F.col("kind") == kind).select(
        F.col("key_id").alias("id"), "name"
    )


def _denormalize(layout: StarLayout, star: StarTables) -> DataFrame:
    df = star[layout.facts].withColumn(layout.flag, F.col(layout.flag) == 1)
    for column in layout.name_tables:
        df = df.join(layout.names(star, column), f"{column}_id", "left")
    return df


def _count_fact_violations(layout: StarLayout, star: StarTables) -> DataFrame:
    facts = flagged_facts = star[layout.facts]
    dangling_conditions = []
    for column in layout.name_tables:
        foreign_key = f"{column}_id"
        flagged_facts = flag_matches(
            flagged_facts,
            layout.names(star, column).select(foreign_key),
            f"{foreign_key}_found",
        )
        dangling_conditions.append(
            F.col(foreign_key).isNotNull() & ~F.col(f"{foreign_key}_found")
        )
    required_columns = [
        name for name in facts.columns if name != f"{layout.optional}_id"
    ]
    row_rules = {
        "null_required": any_of(map(F.isnull, required_columns)),
        "bad_flag": ~F.col(layout.flag).isin(0, 1),
        "dangling": any_of(dangling_conditions),
    }
    return union_all(
        [
            _count_duplicates(facts, "duplicate_id", "id"),
            _count_duplicates(facts, "duplicate_pair", "sha_id", "branch_id"),
            _count_rule_violations(flagged_facts, row_rules),
        ]
    )


def _count_dimension_violations(dimension: DataFrame) -> DataFrame:
    natural_key = [name for name in ("name", "upstream") if name in dimension.columns]
    row_rules = {"null_required": any_of(map(F.isnull, dimension.columns))}
    if "upstream" in dimension.columns:
        row_rules["bad_flag"] = ~F.col("upstream").isin(0, 1)
    return union_all(
        [
            _count_duplicates(dimension, "duplicate_id", "id"),
            _count_duplicates(dimension, "duplicate_name", *natural_key),
            _count_rule_violations(dimension, row_rules),
        ]
    )


def _count_duplicates(df: DataFrame, rule: str, *key_columns: str) -> DataFrame:
    """Count the rows beyond the first for each key. As in SQL, null keys are never duplicates."""
    duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    key_counts = df.dropna(subset=list(key_columns)).groupBy(*key_columns).count()
    return key_counts.agg(
        F.lit(rule).alias("rule"), duplicate_count.alias("violations")
    )


def _count_rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    counts = df.agg(
        *(F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items())
    )
    return counts.unpivot([], list(rules), "rule", "violations")
