"""Pre-tokenize blocks of text into dictionary-encoded words for byte-level BPE.

Texts are first split into *segments* before each space or line feed that ends a whitespace run.
Words never span a segment boundary and segments repeat often, so the regular expression only
needs to run on distinct, uncached segments.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.staging import stage
from graftwork.llm.workers import Batches, map_batches, find_indices, split_text_blocks

# Pre-tokenization pattern used to train the common 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit for cached segment text. The token IDs take at most four times as much space.
MEMO_BYTES = 32 << 20
# The cache only affects performance, so a sample of about this many documents is sufficient.
MEMO_DOCUMENTS = 2_000_000

_ENTRY_BYTES = 8
# The leading UTF-8 byte of every whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"))
_EMPTY_MEMO = pa.schema({"key": pa.string(), "ids": pa.list_(pa.int32())}).empty_table()


def find_common_segments(
    texts: DataFrame, block_bytes: int, most_bytes: int = MEMO_BYTES
) -> DataFrame:
    """Return the segments found in the most blocks as ``text``, up to ``most_bytes`` in total."""

    def extract_distinct_segments(batches: Batches) -> Batches:
        for block in split_text_blocks(batches, block_bytes):
            yield pa.record_batch(
                {"text": _split_segments(block["text"]).values.unique()}
            )

    sample = texts.sample(min(MEMO_DOCUMENTS / max(texts.count(), 1), 1.0), seed=0)
    counts = (
        map_batches(sample.select("text"), extract_distinct_segments, "text string")
        .groupBy("text")
        .count()
    )
    frequency_tier = F.floor(F.log2("count")).alias("tier")
    repeated = stage(counts.filter(F.col("count") > 1).select("text", frequency_tier))
    sizes = dict(
        repeated.groupBy("tier")
        .agg(F.sum(F.octet_length("text") + _ENTRY_BYTES))
        .collect()
    )
    selected_tiers = [
        cutoff
        for cutoff in sizes
        if sum(sizes[tier] for tier in sizes if tier >= cutoff) <= most_bytes
    ]
    # Segments with a common prefix share words, which are encoded only once per block.
    n_partitions = texts.sparkSession.sparkContext.defaultParallelism
    common_segments = repeated.filter(F.col("tier").isin(selected_tiers)).select("text")
    return common_segments.repartitionByRange(
        n_partitions, "text"
    ).sortWithinPartitions("text")


def build_word_blocks(
    texts: DataFrame, memo: Broadcast | None, block_bytes: int
) -> DataFrame:
    """Build one dictionary-encoded row per block of ``(key, text)`` rows.

    ``memo`` is a broadcast Arrow table of cached segments (``key``) and their token ``ids``.
    Each output row holds the cached token IDs (``recalled``), the distinct uncached ``words``,
    and ``texts``, whose ``places`` index into ``words`` concatenated with ``recalled``.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        "words array<binary>, recalled array<array<int>>, "
        f"texts array<struct<key {key_type}, places array<int>>>"
    )
    return map_batches(
        texts, partial(_assemble_blocks, memo=memo, block_bytes=block_bytes), schema
    )


def _assemble_blocks(
    batches: Batches, memo: Broadcast | None, block_bytes: int
) -> Batches:
    for block in split_text_blocks(batches, block_bytes):
        segments = _split_segments(block["text"])
        encoded = segments.values.dictionary_encode()
        cache = _EMPTY_MEMO if memo is None else memo.value
        words, cached_ids, indices_per_segment = _resolve(encoded.dictionary, cache)
        expanded = indices_per_segment.take(encoded.indices)
        indices_per_text = _to_list_array(
            expanded.offsets.take(segments.offsets), expanded.values
        )
        texts = pa.StructArray.from_arrays(
            [block["key"], indices_per_text], ["key", "places"]
        )
        row = {"words": words, "recalled": cached_ids, "texts": texts}
        yield pa.record_batch(
            {
                name: _to_list_array([0, len(values)], values)
                for name, values in row.items()
            }
        )


def _resolve(segments: pa.Array, memo: pa.Table) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return uncached words, cached token IDs, and each distinct segment's indices into them."""
    cache_indices = find_indices(memo["key"], segments)
    misses = np.flatnonzero(cache_indices < 0)
    hits = np.flatnonzero(cache_indices >= 0)
    uncached = segments.take(misses).to_numpy(zero_copy_only=False)
    word_lists = pa.array(
        map(regex.compile(SPLIT_PATTERN).findall, uncached), pa.list_(pa.string())
    )
    words = word_lists.values.dictionary_encode()

    # An uncached segment may contain words that are themselves cached segments.
    entries = np.concatenate(
        [find_indices(memo["key"], words.dictionary), cache_indices[hits]]
    )
    uncached_first = np.argsort(entries >= 0, kind="stable")
    output_indices = pa.array(np.argsort(uncached_first), pa.int32())
    miss_lists = _to_list_array(word_lists.offsets, output_indices.take(words.indices))
    hit_lists = _to_list_array(
        np.arange(len(hits) + 1), output_indices[len(words.dictionary) :]
    )
    return (
        words.dictionary.take(np.flatnonzero(entries < 0)).cast(pa.binary()),
        memo["ids"].take(entries[entries >= 0]).combine_chunks(),
        pa.concat_arrays([miss_lists, hit_lists]).take(
            np.argsort(np.concatenate([misses, hits]))
        ),
    )


def _split_segments(texts: pa.Array) -> pa.Array:
    """Split each text into a list of segments without copying the string data."""
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    raw = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    spaces = np.flatnonzero((raw[:-1] == ord(" ")) | (raw[:-1] == ord("\n")))
    starts = bounds[0] + spaces[~_MAY_BE_SPACE[raw[spaces + 1]]]
    split_offsets = np.sort(np.concatenate([bounds, starts]), kind="stable").astype(
        np.int32
    )
    segments = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), content
    )
    return _to_list_array(np.searchsorted(split_offsets, bounds), segments)


def _to_list_array(
    offsets: np.ndarray | pa.Array | list[int], values: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values)
