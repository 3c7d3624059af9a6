"""Find near-duplicate vectors using random-hyperplane LSH and exact cosine similarity.

Identical vectors are deduplicated first. In each hash table, the signs of a vector's projections
determine its bucket. Only a compact sketch of additional sign bits is shuffled to every bucket.
The full vector is shuffled for exact comparison only to buckets where its sketch has a candidate
match. Each pair is counted only in the first table where it collides, so pairs are never
shuffled: each tile emits a link count and a local component root per linked node.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from math import acos, ceil, comb, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwork.functions.joins import join_aggregate
from graftwork.functions.staging import stage
from graftwork.llm.linking import (
    PART_SIZE,
    assign_tiles,
    find_local_roots,
    with_component_leaders,
)
from graftwork.llm.workers import Batches, map_batches, ship_package, rebatch_by_group

_BUCKET = ["label", "dimensions", "table", "signature"]
_MIN_BITS = 8
_VECTORS_PER_BUCKET = 256
_SKETCH_BITS = 128


@dataclass(frozen=True)
class Hyperplanes:
    """LSH with ``tables`` sets of ``bits`` random hyperplanes, plus extra ones for a sketch.

    Vectors are treated as dissimilar if their sketches' Hamming distance exceeds ``tolerance``.
    """

    tables: int
    bits: int
    tolerance: int
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int, threshold: float, recall: float) -> Hyperplanes:
        """Choose enough bits to keep buckets small, and enough tables and tolerance to find a pair
        at the threshold with probability ``recall``. More similar pairs have higher recall.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        bits = max(ceil(log2(max(n_vectors, 1) / _VECTORS_PER_BUCKET)), _MIN_BITS)
        p_flip = acos(threshold) / pi
        p_miss = (1 - recall) / 2
        n = _SKETCH_BITS
        distance_pmf = (
            comb(n, k) * p_flip**k * (1 - p_flip) ** (n - k) for k in range(n)
        )
        tolerance = bisect_left(list(accumulate(distance_pmf)), 1 - p_miss)
        return cls(ceil(log(p_miss) / log1p(-((1 - p_flip) ** bits))), bits, tolerance)

    def hashes(self, embeddings: pa.Array) -> pa.Array:
        """Compute each vector's ``signatures`` (one per hash table) and its ``sketch``.

        A separate set of hyperplanes is generated for each vector length.
        """
        lengths = embeddings.value_lengths().to_numpy()
        signs = np.zeros(
            (len(embeddings), _SKETCH_BITS + self.tables * self.bits), bool
        )
        for length in np.unique(lengths):
            planes = np.random.default_rng(self.seed).normal(
                size=(length, signs.shape[1])
            )
            values = embeddings.filter(pa.array(lengths == length)).flatten().to_numpy()
            unit_vectors = _normalize_vectors(values.reshape(-1, length))
            chunks = np.array_split(planes, self.tables, axis=1)
            signs[lengths == length] = np.hstack(
                [unit_vectors @ chunk >= 0 for chunk in chunks]
            )
        table_bits = signs[:, _SKETCH_BITS:].reshape(-1, self.bits)
        buckets = sum(table_bits[:, bit] * (1 << bit) for bit in range(self.bits))
        signatures = pa.ListArray.from_arrays(
            np.arange(len(signs) + 1) * self.tables, buckets
        )
        sketch = pa.array(
            map(bytes, np.packbits(signs[:, :_SKETCH_BITS], axis=1)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [signatures, sketch], ["signatures", "sketch"]
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.9999,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two vectors with the same label and length are linked if their double-precision cosine
    similarity is at least ``threshold`` and LSH selects them as a candidate pair, which happens
    with probability at least ``recall``. ``n_links`` is the row's number of direct links,
    ``component_id`` is the minimum ``vec_id`` in its connected component, and ``kept`` is true
    if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows count as separate vectors linked to each other. Null
    ids are ignored in the minimum, and are kept only if every id in the component is null.
    """
    rows = vectors.select("vec_id", "embedding", "label").withColumn(
        "digest", _digest()
    )
    label_counts = rows.filter(F.col("label").isNotNull()).groupBy("label").count()
    lsh = Hyperplanes.sized_for(
        label_counts.agg(F.max("count")).first()[0] or 0, threshold, recall
    )

    def map_tiles(
        df: DataFrame, compare: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        bucket_sizes = df.groupBy(_BUCKET).agg(F.count("*").alias("size"))
        return map_batches(
            assign_tiles(df, bucket_sizes, _BUCKET, part_size), compare, schema
        )

    unique_vectors = _deduplicate_vectors(rows, lsh)
    exploded_signatures = F.posexplode("signatures").alias("table", "signature")
    sketches = unique_vectors.select(
        "node", "sketch", "label", "dimensions", exploded_signatures
    )
    matches = map_tiles(
        sketches,
        partial(_filter_by_sketch, tolerance=lsh.tolerance),
        "node bigint, table int",
    )
    candidate_tables = stage(
        matches.groupBy("node").agg(F.collect_set("table").alias("tables"))
    )
    candidates = (
        unique_vectors.join(candidate_tables, "node")
        .withColumn("table", F.explode("tables"))
        .withColumn("signature", F.get("signatures", "table"))
        .select("node", "copies", "embedding", "signatures", *_BUCKET)
    )
    verify = partial(_verify_candidates, threshold=threshold)
    verified = stage(
        map_tiles(candidates, verify, "node bigint, root bigint, links bigint")
    )

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    components = (
        with_component_leaders(
            unique_vectors, verified.select("node", "root").toDF("a", "b")
        )
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "leader",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("links"),
        )
    )
    component_id = F.coalesce("leader", "vec_id")
    return join_aggregate(
        rows.select("vec_id", "digest"), components, ["digest"]
    ).select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row is invalid for matching."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    halves = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return F.when(is_valid, F.struct(*halves))


def _deduplicate_vectors(df: DataFrame, lsh: Hyperplanes) -> DataFrame:
    ship_package(df.sparkSession)
    hash_udf = F.arrow_udf(lsh.hashes, "signatures array<bigint>, sketch binary")
    return stage(
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumns(
            {"hashes": hash_udf("embedding"), "dimensions": F.size("embedding")}
        )
        .select("*", "hashes.*", F.monotonically_increasing_id().alias("node"))
        .drop("hashes")
    )


def _filter_by_sketch(batches: Batches, tolerance: int) -> Batches:
    """Keep nodes whose sketch is within Hamming distance ``tolerance`` of another in their tile."""
    for batch, bounds in rebatch_by_group(batches, [*_BUCKET, "tile"]):
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64)
        sketches = sketches.reshape(len(batch), -1)
        sides = batch["side"].to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        for start, stop in pairwise(bounds.tolist()):
            if stop - start > 1:
                are_close = partial(_sketches_are_close, tolerance=tolerance)
                pair_indices = _find_close_pairs(
                    sketches[start:stop], sides[start:stop], are_close
                )
                is_candidate[start + np.concatenate(pair_indices)] = True
        yield batch.select(["node", "table"]).filter(is_candidate)


def _sketches_are_close(
    left: np.ndarray, right: np.ndarray, tolerance: int
) -> np.ndarray:
    return (
        sum(np.bitwise_count(a[:, None] ^ b) for a, b in zip(left.T, right.T))
        <= tolerance
    )


def _verify_candidates(batches: Batches, threshold: float) -> Batches:
    for batch, bounds in rebatch_by_group(batches, [*_BUCKET, "tile"]):
        nodes, copies, tables, sides = (
            batch[name].to_numpy() for name in ("node", "copies", "table", "side")
        )
        signatures = batch["signatures"].flatten().to_numpy().reshape(len(batch), -1)
        values = batch["embedding"].flatten().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(batch["dimensions"].to_numpy())])
        results = []
        for start, stop in pairwise(bounds.tolist()):
            size = stop - start
            if size == 1:
                continue
            vectors = _normalize_vectors(
                values[offsets[start] : offsets[stop]].reshape(size, -1)
            )
            prior_signatures = signatures[start:stop, : tables[start]]
            a, b = _find_new_links(
                vectors, sides[start:stop], prior_signatures, threshold
            )
            if len(a):
                weights = copies[start:stop]
                n_links = np.bincount(a, weights[b], size) + np.bincount(
                    b, weights[a], size
                )
                idx, roots = find_local_roots(a, b)
                result = (
                    nodes[start + idx],
                    nodes[start + roots],
                    n_links[idx].astype(np.int64),
                )
                results.append(np.stack(result))
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), names=["node", "root", "links"]
            )


def _find_new_links(
    unit_vectors: np.ndarray,
    sides: np.ndarray,
    prior_signatures: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar pairs in a tile that did not collide in an earlier hash table."""
    a, b = _find_close_pairs(
        unit_vectors, sides, lambda left, right: left @ right.T >= threshold
    )
    for buckets in prior_signatures.T:
        if not len(a):
            break
        no_collision = buckets[a] != buckets[b]
        a, b = a[no_collision], b[no_collision]
    return a, b


def _find_close_pairs(
    members: np.ndarray, sides: np.ndarray, are_close: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each close pair in a tile once. Two-sided tiles only compare across sides."""
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    rows, columns = np.nonzero(are_close(members[left], members[right]))
    pair_filter = slice(None) if sides[0] else rows < columns
    return left[rows[pair_filter]], right[columns[pair_filter]]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
