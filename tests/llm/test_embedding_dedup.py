from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from graftwork.llm import queries
from graftwork.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tests.llm.corpus import min_id_per_component
from tests.support import to_multiset

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(vectors):
    groups = {}
    for i, (_, values, label) in enumerate(vectors):
        embedding = np.array(values or [], float)
        if label is not None and embedding.any() and np.isfinite(embedding).all():
            embedding /= np.abs(embedding).max()
            groups.setdefault((label, len(embedding)), {})[i] = (
                embedding / np.linalg.norm(embedding)
            )
    edges = []
    for group in groups.values():
        indices, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
            if a != b
        ]
    ids = [vector[0] for vector in vectors]
    degrees = np.bincount([a for a, _ in edges], minlength=len(ids)).tolist()
    component_ids = min_id_per_component(ids, edges)
    return [
        (vec_id, n, component_id, vec_id == component_id)
        for vec_id, n, component_id in zip(ids, degrees, component_ids)
    ]


def test_sample_embeddings_match_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "embeddings.parquet")
    expected = brute_force_dedup([tuple(row.values()) for row in table.to_pylist()])
    assert to_multiset(
        queries.embedding_groups(spark, data_root / "sf0.001").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("part_size", [20, 1000])
def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, part_size):
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=16)
    cluster = [(centroid + 0.1 * rng.normal(size=16)).tolist() for _ in range(150)]
    chain = [[np.cos(0.3 * n).item(), np.sin(0.3 * n).item(), 0.0] for n in range(15)]
    valid_embeddings = [
        *cluster,
        *[cluster[0]] * 30,
        *chain,
        *rng.normal(size=(100, 16)).tolist(),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    vectors = [
        (500 - n, values, 1)
        for n, values in enumerate([*valid_embeddings, *invalid_embeddings])
    ]
    vectors += [
        (1, cluster[0], 2),
        (2, cluster[0], None),
        (3, cluster[0], None),
        (None, cluster[1], 1),
    ]
    vectors += [(4, [1e300, 1e300], 3), (5, [1e-300, 1e-300], 3), (6, [-1.0, -1.0], 3)]
    vectors += [
        (7, [1.0], 4),
        (7, [1.0], 4),
        (7, [-1.0], 4),
        (8, [-2.0], 4),
        (None, [1.0], 5),
    ]
    df = spark.createDataFrame(vectors, VECTOR_SCHEMA)
    df = df.withColumns(dict.fromkeys(["digest", "node", "kept"], F.lit("mine")))
    result = find_near_duplicate_vectors(df, part_size=part_size)
    assert to_multiset(result.collect()) == to_multiset(brute_force_dedup(vectors))


def test_similarity_threshold_is_exact(spark):
    embeddings = [
        [cosine, (1 - cosine**2) ** 0.5] for cosine in (1.0, 0.930001, 1.0, 0.929999)
    ]
    vectors = spark.createDataFrame(
        [(n, v, n // 2) for n, v in enumerate(embeddings)], VECTOR_SCHEMA
    )
    result = find_near_duplicate_vectors(vectors).orderBy("vec_id")
    assert [row.n_links for row in result.collect()] == [1, 1, 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("vectors", [1000, 10**8])
def test_lsh_meets_target_recall_at_threshold_across_dataset_sizes(vectors):
    planes = Hyperplanes.sized_for(vectors, threshold=0.93, recall=0.99)
    bases, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(3000, 64, 2)))
    pair_sides = (
        pa.array((bases @ [cosine, (1 - cosine**2) ** 0.5]).tolist())
        for cosine in (1, 0.93)
    )
    hashed_sides = [planes.hashes(side) for side in pair_sides]
    left_signatures, right_signatures = (
        np.array(side.field("signatures").to_pylist()) for side in hashed_sides
    )
    left_sketches, right_sketches = (
        np.uint8([*map(list, side.field("sketch").to_pylist())])
        for side in hashed_sides
    )

    def sketches_match(left, right):
        return np.bitwise_count(left ^ right).sum(axis=1) <= planes.tolerance

    assert (
        (left_signatures == right_signatures).any(axis=1)
        & sketches_match(left_sketches, right_sketches)
    ).mean() > 0.98
    assert (
        left_signatures[1:] == right_signatures[:-1]
    ).mean() < 2 * 2.0**-planes.bits + 1e-4
    assert not sketches_match(left_sketches[1:], right_sketches[:-1]).any()
