"""Find near-duplicate documents with SimHash, using anchor points as blocking keys.

Identical fingerprints are deduplicated before any shuffle. Each distinct fingerprint is replicated
to its nearby anchors (about 150 for 3 bits) and compared at each with the fingerprints that have it
as their home anchor. The search is exact: it finds every pair within the given Hamming distance.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graftwork.functions.joins import join_aggregate
from graftwork.functions.staging import stage
from graftwork.llm.covering_code import find_pairing_anchors
from graftwork.llm.documents import document_key, unique_column_name, sanitized_text
from graftwork.llm.linking import (
    PART_SIZE,
    assign_grid_tiles,
    find_local_roots,
    with_component_leaders,
)
from graftwork.llm.workers import (
    Batches,
    expand_ranges,
    map_batches,
    make_row_udf,
    rebatch_by_group,
)

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 10
_PAIR_BATCH_SIZE = 1 << 19

# Expected number of rows sampled per full part when detecting skewed anchors.
_SEEN_PER_PART = 25


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Fingerprints that differ in at most ``max_distance`` bits are linked. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are null. Texts
    with no words have fingerprint zero and form one group. Sharing an id does not link two rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return join_aggregate(
        fingerprints, _group_fingerprints(fingerprints, max_distance), ["node"]
    ).select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Ties are broken by row content, so the result
    does not depend on input order.
    """
    groups = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    leaders = groups.filter(F.col("first") == F.col("leader")).select(
        F.col("first").alias(key_col)
    )
    tiebreaker = F.struct(docs.colRegex("`(?!text$).*`")).cast("string")
    # Cast the key to the staged leaders' exact type so that the window and join share one shuffle.
    return (
        docs.withColumn(key_col, document_key().cast(leaders.schema[key_col].dataType))
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(rank_col) == 1)
        .join(leaders, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.encode().lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_links(
    nodes: DataFrame, max_distance: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return ``(a, b)`` edges between distinct ``node`` fingerprints.

    The edges form the same connected components as linking every pair within ``max_distance``.
    """

    def replicate(df: DataFrame) -> DataFrame:
        replicate_fn = partial(_replicate_to_anchors, distance=max_distance)
        return map_batches(
            df.select("node"), replicate_fn, "anchor int, node bigint, is_home boolean"
        )

    sample_fraction = min(_SEEN_PER_PART / part_size, 1.0)
    sample_by_anchor = replicate(nodes.sample(sample_fraction, _SEED)).groupBy("anchor")
    size = F.count("*") / sample_fraction
    home_count = F.count_if("is_home") / sample_fraction
    estimated_sizes = sample_by_anchor.agg(
        size.alias("size"), home_count.alias("hosts")
    )
    tiles = assign_grid_tiles(replicate(nodes), estimated_sizes, ["anchor"], part_size)
    return map_batches(
        tiles, partial(_compare, distance=max_distance), "a bigint, b bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    return stage(
        docs.select(
            document_key().alias("key"), simhash_udf(sanitized_text()).alias("node")
        )
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = stage(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    return with_component_leaders(nodes, find_near_duplicate_links(nodes, max_distance))


def _replicate_to_anchors(batches: Batches, distance: int) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            nodes = batch["node"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
            node_idx, anchor, is_home = find_pairing_anchors(nodes, distance)
            yield pa.record_batch(
                {
                    "anchor": anchor.astype(np.int32),
                    "node": nodes[node_idx],
                    "is_home": is_home,
                }
            )


def _compare(batches: Batches, distance: int) -> Batches:
    for batch, bounds in rebatch_by_group(batches, ["anchor", "tile"]):
        nodes = batch["node"].to_numpy()
        home_rows = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        tile = np.searchsorted(bounds, home_rows, side="right") - 1
        starts = bounds[tile]
        sizes = np.diff(bounds)[tile]
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIR_BATCH_SIZE)) + 1
        for chunk in np.split(np.arange(len(home_rows)), split_points):
            home_idx, candidate_rows = expand_ranges(starts[chunk], sizes[chunk])
            a = nodes[home_rows[chunk]][home_idx]
            b = nodes[candidate_rows]
            is_match = (a != b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= distance
            )
            if is_match.any():
                yield pa.record_batch(
                    list(find_local_roots(a[is_match], b[is_match])), names=["a", "b"]
                )
