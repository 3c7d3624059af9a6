"""Python worker utilities for shipping this package to executors and processing Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from graftwork.functions.staging import new_scratch_dir
from graftwork.sources.storage import StoragePath

Batches = Iterable[pa.RecordBatch]

# Bytes of text that a task splits into words or tokenizes at a time.
BLOCK_BYTES = 16 << 20

_PACKAGE = Path(__file__).parents[1]
_ROWS_AS_OBJECTS = 256

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors through the shared directory, once per application.

    Skipped when running from an archive, since it was already submitted with the application.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        archive_path = StoragePath(
            spark, f"{new_scratch_dir(spark, _PACKAGE.name)}.zip"
        )
        archive_path.create(buffer.getvalue())
        archive_path.remove_at_exit()
        sc.addPyFile(archive_path.qualified())
        _shipped_app_ids.add(sc.applicationId)


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of its input columns."""
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_AS_OBJECTS):
            values = (
                column.slice(start, _ROWS_AS_OBJECTS).to_pylist() for column in columns
            )
            chunks.append(pa.array(map(func, *values), arrow_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, spark_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into blocks of at most ``block_bytes`` of ``text`` plus one row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        n_blocks = -(-sizes.sum() // block_bytes)
        block_ids = (np.cumsum(sizes) - sizes) * n_blocks // sizes.sum()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(batch)]
        ):
            yield batch[start:stop]


def group_bounds(batch: pa.RecordBatch, key_columns: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal non-null keys, followed by the batch length."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for name in key_columns:
        key_changed |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Batches, key_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to group boundaries and yield each batch with its group bounds.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters for many small groups.
    """
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = group_bounds(combined, key_columns)[:-1]
        pending_group = combined[bounds[-1] :]
        if bounds[-1]:
            yield combined[: bounds[-1]], bounds
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges, in order, into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + sizes - np.cumsum(sizes))[range_ids],
    )


def find_indices(values: pa.Array | pa.ChunkedArray, targets: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each of the distinct ``targets``, or -1 if absent.

    The hash table is built only from ``targets``, which is usually much smaller.
    """
    target_indices = pc.index_in(values, value_set=targets).fill_null(-1).to_numpy()
    matches = np.flatnonzero(target_indices >= 0)
    indices = np.full(len(targets), -1)
    indices[target_indices[matches]] = matches
    return indices
