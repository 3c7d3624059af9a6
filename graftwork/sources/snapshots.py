"""Snapshot storage for Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and a ledger must stay consistent with its name lookup table.
A job therefore writes new data files first, then commits a small manifest that lists each table's
*entries* (data paths) and the few files within them that edits have superseded::

    location/
        tree_lines.parquet          a plain table, used until a manifest lists that name
        data/fixes/<unique>/        immutable data files written by a job
        snapshots/0000000007.json   the manifest with the highest version is current

A job that fails before committing leaves only unreferenced files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graftwork.functions.joins import enable_skew_join_optimization, union_all
from graftwork.functions.staging import new_scratch_dir, run_concurrently
from graftwork.sources.landing import stream_rows
from graftwork.sources.schemas import SCHEMAS, get_column_names
from graftwork.sources.storage import StoragePath, escape_glob, strict_reader

_MANIFEST_FOLDER = "snapshots"
_PLAIN_SUFFIX = ".parquet"
_TREE_TABLE = "tree_lines"

# An entry with more superseded files than this is fully rewritten.
_MAX_SUPERSEDED = 1000


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist in the snapshot."""


class StaleSnapshotError(RuntimeError):
    """Raised when a concurrent job published first. Nothing was committed, so a retry is safe."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table without rewriting existing files."""

    rows: DataFrame


@dataclass(frozen=True)
class Edit:
    """Copy-on-write update: apply ``change`` to files with a ``touched`` row and append ``rows``.

    ``touched`` is a DataFrame of keys or a predicate. Rows in other files are unchanged.
    """

    touched: DataFrame | Column
    change: Callable[[DataFrame], DataFrame]
    rows: DataFrame | None = None


Change = Replace | Append | Edit


def delete(keys: DataFrame) -> Edit:
    """Build an edit that deletes the rows matching ``keys``."""
    return Edit(keys, lambda existing: existing.join(keys, keys.columns, "left_anti"))


def upsert(df: DataFrame, *key_columns: str) -> Edit:
    """Build an edit that inserts the rows of ``df``, replacing existing rows with the same key."""
    return replace(delete(df.select(*key_columns)), rows=df)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a location's tables, plus a small amount of job ``state``."""

    spark: SparkSession
    location: str
    version: int = 0
    files: Mapping[str, list[str]] = field(default_factory=dict)
    state: Mapping[str, Any] = field(default_factory=dict)
    superseded: Mapping[str, list[str]] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Snapshot:
        """Load the latest committed snapshot, or an empty one if the location does not exist."""
        enable_skew_join_optimization(spark)
        folder = StoragePath(spark, str(location))
        location = folder.qualified()
        names = folder.names(f"*{_PLAIN_SUFFIX}")
        plain_tables = {name.removesuffix(_PLAIN_SUFFIX): [name] for name in names}
        manifest_name = next(
            StoragePath(spark, f"{location}/{_MANIFEST_FOLDER}").names("*.json"), None
        )
        if manifest_name is None:
            return cls(spark, location, files=plain_tables)
        manifest = json.loads(
            StoragePath(
                spark, f"{location}/{_MANIFEST_FOLDER}/{manifest_name}"
            ).read_text()
        )
        return cls(
            spark, location, **manifest | {"files": plain_tables | manifest["files"]}
        )

    def refreshed(self) -> Snapshot:
        """Load the latest published snapshot of this location."""
        return Snapshot.latest(self.spark, self.location)

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, raising if it is missing. Used by queries."""
        self.require(table)
        return self.read_or_empty(table)

    def read_or_empty(self, table: str) -> DataFrame:
        """Read a table with its declared schema, as empty if it is missing. Used by loaders."""
        return union_all(
            scan.select(*get_column_names(table)) for scan, _ in self._scans(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream. Its files are unordered, so they form a single micro-batch."""
        self.require(table)
        read_stream = partial(
            stream_rows, self.spark, table=table, bytes_per_batch=None
        )
        return union_all(
            self._current(read_stream(self._resolve(entry)), entry).select(
                *get_column_names(table)
            )
            for entry in self.files[table]
        )

    def require(self, table: str) -> None:
        """Raise ``MissingTableError`` if the table does not exist."""
        if table not in self.files:
            raise MissingTableError(f"no table '{table}' at {self.location}")

    def since(self, previous: Snapshot) -> Snapshot:
        """Return a view of the entries written after ``previous``, such as new journal rows."""
        old_entries = {
            entry for entries in previous.files.values() for entry in entries
        }
        new_entries = {
            table: [e for e in entries if e not in old_entries]
            for table, entries in self.files.items()
        }
        return replace(self, files=new_entries)

    def stamp(self, *tables: str) -> str:
        """Return a fingerprint that changes when any of the tables does, including plain tables."""
        entries = [entry for table in tables for entry in self.files.get(table, [])]
        plain_paths = [
            self._resolve(entry) for entry in entries if entry.endswith(_PLAIN_SUFFIX)
        ]
        hash_inputs = [
            (name, self.superseded.get(name)) for name in map(_entry_basename, entries)
        ]
        hash_inputs += [StoragePath(self.spark, path).summary() for path in plain_paths]
        return sha256(json.dumps(hash_inputs).encode()).hexdigest()

    def fork(self, location: str | None = None) -> Snapshot:
        """Create a shallow clone that shares the data files and writes to a new location."""
        target = StoragePath(
            self.spark, str(location or new_scratch_dir(self.spark, "ledger"))
        )
        files = {
            table: list(map(self._resolve, entries))
            for table, entries in self.files.items()
        }
        return replace(self, location=target.qualified(), version=0, files=files)

    def with_state(self, state: Mapping[str, Any]) -> Snapshot:
        """Return a copy with JSON values merged into ``state``, saved by the next ``publish``."""
        return replace(self, state={**self.state, **state})

    def written(self, **changes: Change) -> Snapshot:
        """Write the changes and return an uncommitted snapshot, invisible until published."""
        tasks = [
            partial(self._apply, table, change) for table, change in changes.items()
        ]
        files, superseded = dict(self.files), dict(self.superseded)
        for table, (entries, stale_files) in zip(
            changes, run_concurrently(self.spark, *tasks)
        ):
            files[table] = entries
            superseded |= stale_files
        live_entries = {
            _entry_basename(entry) for entries in files.values() for entry in entries
        }
        superseded = {
            name: stale_files
            for name, stale_files in superseded.items()
            if name in live_entries
        }
        return replace(self, files=files, superseded=superseded)

    def publish(self, **changes: Change) -> Snapshot:
        """Write the changes and commit them atomically as a new snapshot."""
        snapshot = replace(self.written(**changes), version=self.version + 1)
        manifest = {
            name: getattr(snapshot, name)
            for name in ("version", "files", "state", "superseded")
        }
        manifest_path = StoragePath(
            self.spark,
            f"{self.location}/{_MANIFEST_FOLDER}/{snapshot.version:010d}.json",
        )
        if not manifest_path.create_text(json.dumps(manifest)):
            raise StaleSnapshotError(
                f"snapshot {snapshot.version} already exists at {self.location}"
            )
        return snapshot

    def _apply(
        self, table: str, change: Change
    ) -> tuple[list[str], dict[str, list[str]]]:
        """Write a change and return the table's updated entries and superseded files."""
        entries = [] if isinstance(change, Replace) else list(self.files.get(table, []))
        superseded, dfs_to_rewrite = {}, []
        for entry, files in self._files_touched(table, change).items():
            scan = self._scan(table, entry)
            df = self._current(scan, entry)
            stale_files = sorted(
                [*self.superseded.get(_entry_basename(entry), []), *files]
            )
            if len(stale_files) > min(len(scan.inputFiles()) - 1, _MAX_SUPERSEDED):
                entries.remove(entry)
            else:
                superseded[_entry_basename(entry)] = stale_files
                df = df.filter(
                    _relative_file_path(F.lit(_entry_basename(entry))).isin(files)
                )
            dfs_to_rewrite.append(df.select(*get_column_names(table)))

        output_dfs = (
            [change.change(union_all(dfs_to_rewrite))] if dfs_to_rewrite else []
        )
        output_dfs += [] if change.rows is None else [change.rows]
        if output_dfs:
            entries.append(f"data/{table}/{uuid.uuid4().hex}")
            _write_table(table, union_all(output_dfs), self._resolve(entries[-1]))
        return entries, superseded

    def _files_touched(self, table: str, change: Change) -> dict[str, list[str]]:
        """Return the files affected by an edit, up to ``_MAX_SUPERSEDED + 1`` for each entry."""
        if not isinstance(change, Edit) or not self.files.get(table):
            return {}
        existing = union_all(
            scan.select(
                "*", name.alias("_entry"), _relative_file_path(name).alias("_file")
            )
            for scan, name in self._scans(table)
        )
        if isinstance(change.touched, DataFrame):
            matched = existing.join(change.touched, change.touched.columns, "left_semi")
        else:
            matched = existing.filter(change.touched)
        files = F.slice(F.collect_set("_file"), 1, _MAX_SUPERSEDED + 1)
        files_by_entry = dict(matched.groupBy("_entry").agg(files).collect())
        return {
            entry: files_by_entry[_entry_basename(entry)]
            for entry in self.files[table]
            if _entry_basename(entry) in files_by_entry
        }

    def _scans(self, table: str) -> list[tuple[DataFrame, Column]]:
        """Return the scans that make up a table, each paired with an entry name expression.

        Spark must read partitioned folders separately, and a plain table may be partitioned.
        """
        scans, unpartitioned_entries = [], []
        for entry in self.files.get(table, []):
            if (
                table == _TREE_TABLE
                or entry.endswith(_PLAIN_SUFFIX)
                or _entry_basename(entry) in self.superseded
            ):
                scans.append(
                    (
                        self._current(self._scan(table, entry), entry),
                        F.lit(_entry_basename(entry)),
                    )
                )
            else:
                unpartitioned_entries.append(entry)
        if unpartitioned_entries or not scans:
            entry_name = F.substring_index(
                F.substring_index("_metadata.file_path", "/", -2), "/", 1
            )
            scans.append((self._scan(table, *unpartitioned_entries), entry_name))
        return scans

    def _scan(self, table: str, *entries: str) -> DataFrame:
        paths = [escape_glob(self._resolve(entry)) for entry in entries]
        return strict_reader(self.spark).schema(SCHEMAS[table]).parquet(*paths)

    def _current(self, scan: DataFrame, entry: str) -> DataFrame:
        stale_files = self.superseded.get(_entry_basename(entry))
        return (
            scan.filter(
                ~_relative_file_path(F.lit(_entry_basename(entry))).isin(stale_files)
            )
            if stale_files
            else scan
        )

    def _resolve(self, entry: str) -> str:
        return entry if ":/" in entry else f"{self.location}/{entry}"


def read_tables(spark: SparkSession, location: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the location's latest snapshot."""
    return list(map(Snapshot.latest(spark, location).read, tables))


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table from the location's latest snapshot."""
    return Snapshot.latest(spark, location).read(table)


def _entry_basename(entry: str) -> str:
    return entry.rpartition("/")[2]


def _relative_file_path(entry_name: Column) -> Column:
    """Return a row's file path relative to its entry, which is stable if the location moves."""
    return F.call_function(
        "substring_index", "_metadata.file_path", entry_name, F.lit(-1)
    )


def _write_table(table: str, df: DataFrame, path: str) -> None:
    df = df.select(*get_column_names(table)).to(StructType.fromDDL(SCHEMAS[table]))
    if table != _TREE_TABLE:
        return df.write.parquet(path)
    # Partition by branch and sort by path. Hash the branch, as not all names are safe in paths.
    hashed_df = df.withColumn("tree", F.xxhash64("branch"))
    sorted_df = hashed_df.sortWithinPartitions("repo", "tree", "path", "line_no")
    return sorted_df.write.partitionBy("repo", "tree").parquet(path)
