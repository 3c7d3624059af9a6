"""Helpers for building small synthetic tables and comparing query results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from graftwork.sources.schemas import SCHEMAS

PAST_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
NOW = datetime(2026, 1, 1)

A, B, C, D, E = (digit * 12 for digit in "abcde")

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def write_tables(folder: Path, tables: dict) -> str:
    for table, rows in tables.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def pad_sha(prefix: str) -> str:
    """Repeat a prefix to form a full 40-character SHA."""
    return (prefix * 40)[:40]


def digest(seed) -> str:
    return sha1(str(seed).encode()).hexdigest()


def fix(fix_id, sha, branch="REL-1", subsys="net", via=None, done=False):
    return fix_id, sha, branch, subsys, via, done, PAST_TIMESTAMP, PAST_TIMESTAMP


def item(item_id, sha, branch="REL-1", ref="CVE-1", potential=False, fixed_by=None):
    return (
        item_id,
        sha,
        branch,
        ref,
        potential,
        fixed_by,
        PAST_TIMESTAMP,
        PAST_TIMESTAMP,
    )


def commit(
    full_sha,
    parents=(),
    body="",
    files=(),
    diff=None,
    subject="subject",
    time=PAST_TIMESTAMP,
):
    return full_sha, list(parents), "author", time, subject, body, diff, list(files)


def make_doc_row(doc_seq, kind, text, issued_at=PAST_TIMESTAMP):
    return doc_seq, kind, f"file-{doc_seq}", issued_at, text


def make_tree_file_rows(branch, path, *lines):
    repo = "source" if branch else "stable"
    return [(repo, branch, path, line_no, line) for line_no, line in enumerate(lines)]


def make_version_rows(**versions_by_branch):
    return [
        row
        for branch, version in versions_by_branch.items()
        for row in make_tree_file_rows(
            branch.replace("_", "-"), "rpm/config.sh", f"SRCVERSION={version}"
        )
    ]


def report(subsys, *proposals):
    """Build report text with one block per ``(sha, branch)`` proposal."""
    blocks = "".join(
        f"{sha} title\n  Considered for {branch}\n\n" for sha, branch in proposals
    )
    return f"Subject: [x] Pending Fixes (n) for {subsys}\n==========\n{blocks}"


def rows(df, *columns) -> list[tuple]:
    """Collect DataFrame rows as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def to_multiset(records) -> Counter:
    """Normalize Spark or DuckDB rows into a multiset for order-independent comparison."""

    def normalize(value):
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return round(value, 8) if isinstance(value, float) else value

    return Counter(map(normalize, records))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().simpleString()


def record_plans(monkeypatch) -> list[str]:
    """Patch ``DataFrameWriter.parquet`` to record the physical plan of each subsequent write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def run_duckdb_query(folder, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()
