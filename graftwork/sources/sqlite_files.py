"""Read star schema tables from the SQLite databases used by single-machine tools."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graftwork.sources.schemas import SCHEMAS

# Maps each star schema table to its SQLite table and columns, listed in our schema's order.
SQLITE_TABLES = {
    "fix_facts": ("fixes", "id, sha, done, subsys, branch, via, created, updated"),
    "fix_sha_names": ("shas", "id, sha"),
    "fix_subsys_names": ("subsys", "id, subsys"),
    "fix_branch_names": ("branch", "id, branch"),
    "fix_via_names": ("via", "id, via"),
    "cve_facts": (
        "fixes",
        "id, sha, ref, potential, fixed_by, branch, created, updated",
    ),
    "cve_sha_names": ("shas", "id, sha, upstream"),
    "cve_ref_names": ("refs", "id, ref"),
    "cve_branch_names": ("branch", "id, branch, kver"),
    "conf_file_facts": ("conf_file_map", "branch, file, config"),
    "conf_value_facts": ("conf_branch_map", "branch, config, arch, flavor, value"),
    "conf_branch_names": ("branch", "id, branch"),
    "conf_dir_names": ("dir", "id, dir"),
    "conf_file_names": ("file", "id, file, dir"),
    "conf_config_names": ("config", "id, config"),
    "conf_arch_names": ("arch", "id, arch"),
    "conf_flavor_names": ("flavor", "id, flavor"),
}

_BATCH_ROWS = 10_000


def read_sqlite(
    spark: SparkSession, path: str, table: str, rows_per_task: int = 500_000
) -> DataFrame:
    """Read one star schema table in parallel, partitioned by rowid range.

    The database is opened read-only and must be accessible at ``path`` on every executor,
    for example through a shared mount.
    """
    db_uri = f"{Path(path).absolute().as_uri()}?mode=ro"
    source_table, columns = SQLITE_TABLES[table]
    with closing(sqlite3.connect(db_uri, uri=True)) as conn:
        bounds_query = f"SELECT coalesce(min(rowid), 0), coalesce(max(rowid), 0), count(*) FROM {source_table}"
        min_rowid, max_rowid, row_count = conn.execute(bounds_query).fetchone()
    num_partitions = row_count // rows_per_task + 1
    stride = (max_rowid - min_rowid) // num_partitions + 1
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    range_query = f"SELECT {columns} FROM {source_table} WHERE rowid BETWEEN ? AND ?"

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as conn:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = conn.execute(
                    range_query, (start, min(start + stride - 1, max_rowid))
                )
                while rows := cursor.fetchmany(_BATCH_ROWS):
                    arrays = [pa.array(column) for column in zip(*rows)]
                    yield pa.record_batch(arrays, names=schema.names).cast(schema)

    return spark.range(min_rowid, max_rowid + 1, stride, num_partitions).mapInArrow(
        read_ranges, SCHEMAS[table]
    )
