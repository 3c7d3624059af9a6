"""Distributed listing, reading and writing of raw files using Arrow filesystems.

Spark's file sources keep the full listing on the driver, and skip empty files and names that
start with ``_`` or ``.``. Reports and patches can be empty or have such names.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import cache, partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from graftwork.functions.joins import union_all
from graftwork.functions.staging import stage
from graftwork.sources.storage import StoragePath

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Metadata and temporary files created by version control and Hadoop writers.
METADATA_PATTERNS = (
    ".git",
    "_SUCCESS",
    "_temporary",
    "_spark_metadata",
    ".*.crc",
    "*._COPYING_",
)

Batches = Iterable[pa.RecordBatch]

_LISTING_SCHEMA = pa.schema(
    {
        "source": pa.int32(),
        "root": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "unlisted": pa.bool_(),
    }
)

# After listing this many entries, a task defers its remaining directories to the next pass.
_NAMES_PER_TASK = 10_000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_BUFFER_SIZE = 64 << 10


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the files at ``paths`` as ``(source, root, path, size, modified)`` rows.

    ``source`` is the index of ``root`` in ``paths``. ``path`` is relative to ``root``, and empty if
    the root is a file. A missing root yields a row with a null size. Only directory entries that
    match ``METADATA_PATTERNS`` are excluded. ``modified`` is in epoch microseconds.
    """
    roots = [StoragePath(spark, str(path)).qualified() for path in paths]
    root_rows = [
        {"source": index, "root": root, "path": ""} for index, root in enumerate(roots)
    ]
    pending = spark.createDataFrame(pa.Table.from_pylist(root_rows, _LISTING_SCHEMA))
    num_pending = len(roots)
    levels = []
    walk = partial(_walk, most_names=_NAMES_PER_TASK)
    while num_pending or not levels:
        partitioned = pending.repartition(
            max(min(num_pending, 4 * spark.sparkContext.defaultParallelism), 1)
        )
        levels.append(
            stage(partitioned.mapInArrow(walk, from_arrow_schema(_LISTING_SCHEMA)))
        )
        pending = levels[-1].where("unlisted")
        num_pending = pending.count()
    return union_all(levels).where(~F.col("unlisted")).drop("unlisted")


def with_content(listing: DataFrame) -> DataFrame:
    """Add a binary ``content`` column with each file's bytes, or null if the file is missing."""
    estimated_bytes = (
        listing.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 1
    )
    partitioned = listing.repartitionByRange(
        ceil(estimated_bytes / _BYTES_PER_TASK), "source", "path"
    )
    return partitioned.mapInArrow(_read, f"{listing.schema.toDDL()}, content binary")


def write_files(chunks: DataFrame, folder: str) -> None:
    """Write ``(path, position, content)`` rows to a new folder, concatenated in order per path.

    Files are staged, renamed into place once all are complete, and then marked with ``_SUCCESS``.
    ``chunks`` is evaluated twice, first to size the partitions, so stage it if it is expensive.
    """
    spark = chunks.sparkSession
    target = StoragePath(spark, str(folder))
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    staging_root = f"{target.qualified()}.draft-{uuid.uuid4().hex}"
    staged_output = StoragePath(spark, f"{staging_root}/files")
    staged_output.create_folder()
    try:
        partitioned = chunks.repartition(_estimate_write_partitions(chunks), "path")
        sorted_chunks = partitioned.sortWithinPartitions("path", "position")
        contents = sorted_chunks.select("path", F.col("content").cast("binary"))
        contents.mapInArrow(
            partial(_write_batches, workplace=staging_root), "path string"
        ).count()
        if not staged_output.rename_to(target):
            raise FileExistsError(f"{folder} exists already")
    finally:
        StoragePath(spark, staging_root).remove()
    StoragePath(spark, f"{target.qualified()}/_SUCCESS").create(b"")


def arrow_path(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI or an absolute local path."""
    return FileSystem.from_uri(
        quote(location, safe=":/@") if ":/" in location else location
    )


def _estimate_write_partitions(chunks: DataFrame) -> int:
    """Estimate the number of write partitions from total bytes plus a per-file open cost.

    Spark sizes partitions by bytes alone, which would assign many small files to only a few tasks.
    """
    content_bytes = F.sum(F.octet_length(F.col("content").cast("binary")))
    estimated_bytes = (
        chunks.agg(
            content_bytes + F.approx_count_distinct("path") * _FILE_OPEN_COST_BYTES
        ).first()[0]
        or 1
    )
    return max(
        ceil(estimated_bytes / _BYTES_PER_TASK),
        chunks.sparkSession.sparkContext.defaultParallelism,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _walk(batches: Batches, most_names: int) -> Batches:
    resolve = cache(arrow_path)
    for row in _iter_rows(batches):
        fs, root = resolve(row["root"])
        entries = [fs.get_file_info(_join_path(root, row["path"]))]
        output_rows = []
        for entry in entries:
            is_dir = entry.type == FileType.Directory
            if is_dir and len(entries) <= most_names:
                children = fs.get_file_info(FileSelector(entry.path))
                entries.extend(
                    child for child in children if not _is_metadata(child.base_name)
                )
                continue
            mtime_micros = entry.mtime_ns and entry.mtime_ns // 1000
            metadata = {
                "size": entry.size,
                "modified": mtime_micros,
                "unlisted": is_dir,
            }
            output_rows.append({**row, "path": entry.path[len(root) + 1 :], **metadata})
        yield pa.RecordBatch.from_pylist(output_rows, _LISTING_SCHEMA)


def _read(batches: Batches) -> Batches:
    resolve = cache(arrow_path)

    def read_content(file: dict) -> bytes | None:
        if file["size"] is None:
            return None
        fs, root = resolve(file["root"])
        with fs.open_input_file(_join_path(root, file["path"])) as handle:
            return handle.read()

    for batch in batches:
        buffer, buffered_bytes = [], 0
        for end, file in enumerate(
            batch.select(["root", "path", "size"]).to_pylist(), 1
        ):
            buffer.append(read_content(file))
            buffered_bytes += file["size"] or 0
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                batch_slice = batch[end - len(buffer) : end]
                yield batch_slice.append_column(
                    "content", pa.array(buffer, pa.binary())
                )
                buffer, buffered_bytes = [], 0


def _write_batches(batches: Batches, workplace: str) -> Batches:
    fs, root = arrow_path(workplace)
    # Use a directory per task attempt so that retries leave no partial files and tasks do not
    # contend for a directory lock. A task that starts after the staging root is removed fails.
    attempt_dir = f"{root}/{uuid.uuid4().hex}"
    create_dir = cache(fs.create_dir)
    for index, (path, chunks) in enumerate(
        groupby(_iter_rows(batches), itemgetter("path"))
    ):
        temp_path = f"{attempt_dir}/{index}"
        final_path = f"{root}/files/{path}"
        create_dir(attempt_dir, recursive=False)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_SIZE
        ) as file:
            for chunk in chunks:
                file.write(chunk["content"])
        create_dir(final_path.rpartition("/")[0])
        fs.move(temp_path, final_path)
    return iter(())


def _join_path(root: str, path: str) -> str:
    return f"{root}/{path}" if path else root


def _is_metadata(name: str) -> bool:
    return any(fnmatchcase(name, pattern) for pattern in METADATA_PATTERNS)
