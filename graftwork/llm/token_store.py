"""Write a corpus as raw token IDs with a minimal perfect hash index, and fetch documents by key.

See ``token_files`` for the format. Only task attempts that Spark commits are indexed, and the
manifest is written last, so executor loss or an aborted job never exposes a corrupt store.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from functools import partial
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwork.functions.staging import run_concurrently, stage
from graftwork.llm.documents import sanitized_text
from graftwork.llm.token_files import MANIFEST, LOCATION_FIELDS, SHARD_NAME, TokenStore
from graftwork.llm.tokenizing import ID_TYPE, Vocabulary
from graftwork.llm.workers import (
    BLOCK_BYTES,
    Batches,
    group_bounds,
    map_batches,
    split_text_blocks,
)
from graftwork.sources.storage import StoragePath, escape_glob, strict_reader

SHARD_TOKENS = 1 << 27
KEYS_PER_PART = 1 << 18

_KEY = "doc_id bigint, copy bigint"
_LOCATION_SCHEMA = f"{_KEY}, " + ", ".join(f"{name} bigint" for name in LOCATION_FIELDS)
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    shard_tokens: int = SHARD_TOKENS,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each row, append the end token, and store the IDs in ascending ``doc_id`` order.

    ``location`` must not exist. Token IDs use two bytes if the vocabulary allows, otherwise four.
    Shards roll over soon after reaching ``shard_tokens`` tokens, always at a document boundary.

    Null or empty text produces only the end token. Null document IDs sort first. Rows sharing a
    ``doc_id`` are ordered by text and distinguished by a zero-based ``copy`` number.
    """
    spark = docs.sparkSession
    output_dir = StoragePath(spark, str(location))
    if output_dir.exists():
        raise FileExistsError(f"{location} exists already")
    store = TokenStore(
        output_dir.qualified(), 2 if vocabulary.largest_id() < 1 << 16 else 4
    )

    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .withColumn("text", sanitized_text())
        .sortWithinPartitions("doc_id", "text")
    )
    write = partial(
        _write_shards, store=store, vocabulary=vocabulary, shard_tokens=shard_tokens
    )
    written = stage(
        map_batches(sorted_docs, write, _LOCATION_SCHEMA).withColumn(
            "run", F.spark_partition_id()
        )
    )

    # Convert task-local offsets to global offsets with a prefix sum of the per-task token counts.
    task_counts = sorted(
        written.groupBy("run").agg(F.count("*"), F.sum("n_tokens")).collect()
    )
    *base_offsets, n_tokens = accumulate(
        (tokens for _, _, tokens in task_counts), initial=0
    )
    task_offsets = pa.table(
        {"run": [task for task, _, _ in task_counts], "before": base_offsets}
    )
    locations = written.join(
        spark.createDataFrame(task_offsets, "run int, before bigint"), "run"
    )
    locations = locations.withColumn("start", F.col("start") + F.col("before"))

    n_documents = sum(doc_count for _, doc_count, _ in task_counts)
    n_partitions = max(ceil(n_documents / keys_per_part), len(task_counts), 1)
    store = replace(
        store, index_parts=n_partitions, n_documents=n_documents, n_tokens=n_tokens
    )
    partitioned = locations.withColumns(store.key_columns()).repartitionById(
        n_partitions, "part"
    )
    shards = locations.groupBy(F.format_string(SHARD_NAME, "shard").alias("file"))
    shard_order = shards.agg(
        F.min("start").alias("start"), F.sum("n_tokens").alias("n_tokens")
    )
    run_concurrently(
        spark,
        map_batches(partitioned, partial(_write_index, store=store), "part int").count,
        partial(
            written.select("doc_id", "copy").write.parquet, f"{store.location}/keys"
        ),
        partial(shard_order.write.parquet, f"{store.location}/order"),
    )
    if not n_documents:
        store.write_index(0, None)
    manifest = {
        name: value for name, value in asdict(store).items() if name != "location"
    }
    StoragePath(spark, f"{store.location}/{MANIFEST}").create_text(json.dumps(manifest))
    return store


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Read the ``(doc_id, copy)`` key of every document in a store."""
    return (
        strict_reader(spark).schema(_KEY).parquet(escape_glob(f"{store.location}/keys"))
    )


def fetch_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Return ``(doc_id, copy, start, ids)`` for each row of ``keys`` found in the store.

    ``copy`` defaults to 0 if the column is absent. ``ids`` holds little-endian uint32 values.
    Only keys are shuffled: first by index partition, then by position in the shards.
    """
    copy = F.col("copy") if "copy" in keys.columns else F.lit(0)
    lookup_keys = keys.select(
        F.col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy")
    )
    partitioned = lookup_keys.withColumns(store.key_columns()).repartitionById(
        store.index_parts, "part"
    )
    locations = map_batches(
        partitioned, partial(_lookup_locations, store=store), _LOCATION_SCHEMA
    )
    # Payloads are much larger than keys, so assign each task an equal-sized token range.
    range_id = F.floor(F.col("start") / ceil((store.n_tokens + 1) / store.index_parts))
    range_partitioned = locations.repartitionById(
        store.index_parts, range_id.cast("int")
    )
    read = partial(_read_payloads, store=store)
    output_schema = f"{_KEY}, start bigint, ids binary"
    return map_batches(
        range_partitioned.sortWithinPartitions("start"), read, output_schema
    )


def _write_shards(
    batches: Batches, store: TokenStore, vocabulary: Vocabulary, shard_tokens: int
) -> Batches:
    blocks = split_text_blocks(
        _assign_copy_numbers(batches), min(BLOCK_BYTES, shard_tokens)
    )
    block, start = next(blocks, None), 0
    while block is not None:
        (shard_id, file), offset = store.create_shard(), 0
        with file:
            while block is not None and offset < shard_tokens:
                ids, bounds = vocabulary.encode(block["text"])
                file.write(ids.astype(store.id_type).tobytes())
                location = (
                    np.full(len(block), shard_id),
                    offset + bounds[:-1],
                    start + bounds[:-1],
                )
                yield _with_location(block, *location, np.diff(bounds))
                block, offset, start = (
                    next(blocks, None),
                    offset + len(ids),
                    start + len(ids),
                )


def _assign_copy_numbers(batches: Batches) -> Batches:
    previous_id, copy = object(), 0
    for batch in batches:
        copy_numbers = []
        for doc_id in batch["doc_id"].to_pylist():
            previous_id, copy = doc_id, copy + 1 if doc_id == previous_id else 0
            copy_numbers.append(copy)
        yield batch.append_column("copy", pa.array(copy_numbers, pa.int64()))


def _with_location(keys: pa.RecordBatch, *location: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [keys["doc_id"], keys["copy"], *location],
        names=["doc_id", "copy", *LOCATION_FIELDS],
    )


def _write_index(batches: Batches, store: TokenStore) -> Batches:
    partition_id = TaskContext.get().partitionId()
    locations = list(batches)
    store.write_index(partition_id, pa.concat_batches(locations) if locations else None)
    yield pa.record_batch({"part": pa.array([partition_id], pa.int32())})


def _lookup_locations(batches: Batches, store: TokenStore) -> Batches:
    for batch in filter(len, batches):
        for start, stop in pairwise(group_bounds(batch, ["part"])):
            keys = batch[start:stop]
            is_match, slots = store.find(keys["part"][0].as_py(), keys)
            yield _with_location(
                keys.filter(is_match), *(slots[name] for name in LOCATION_FIELDS)
            )


def _read_payloads(batches: Batches, store: TokenStore) -> Batches:
    """Read token IDs, coalescing nearby documents in a shard into bounded range reads."""
    for batch in filter(len, batches):
        range_ids = pa.array(batch["offset"].to_numpy() // _TOKENS_PER_READ)
        bounds = group_bounds(
            batch.append_column("stretch", range_ids), ["shard", "stretch"]
        )
        for start, stop in pairwise(bounds):
            locations = batch[start:stop]
            offsets, lengths = (
                locations["offset"].to_numpy(),
                locations["n_tokens"].to_numpy(),
            )
            relative_offsets = offsets - offsets[0]
            with store.open_shard(locations["shard"][0].as_py()) as shard_file:
                ids = store.read_ids(
                    shard_file, offsets[0], relative_offsets[-1] + lengths[-1]
                ).astype(ID_TYPE)
            payloads = [
                ids[offset : offset + length].tobytes()
                for offset, length in zip(relative_offsets, lengths)
            ]
            metadata = locations.select(["doc_id", "copy", "start"])
            yield metadata.append_column("ids", pa.array(payloads, pa.binary()))
