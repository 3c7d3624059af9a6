from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graftwork.llm import covering_code, linking, queries, simhash
from graftwork.llm.inputs import read_corpus_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    min_id_per_component,
)
from tests.support import to_multiset, get_physical_plan, rows


def reference_fingerprint(text: str, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


def flip_random_bits(rng, value, n_bits, positions=range(64)):
    return (
        value ^ sum(1 << bit for bit in rng.sample(positions, n_bits)) ^ 2**63
    ) % 2**64 - 2**63


def test_groups_match_brute_force(spark, corpus):
    ids = [doc_id for doc_id, _ in corpus.docs]
    fingerprints = [reference_fingerprint(text) for _, text in corpus.docs]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        min_id_per_component(ids, pairs_within_hamming_distance(fingerprints, 3)),
    )
    assert to_multiset(
        queries.simhash_groups(spark, corpus.folder).collect()
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_with_all_columns(spark, corpus):
    docs = read_corpus_table(spark, corpus.folder)
    links = pairs_within_hamming_distance(
        [reference_fingerprint(text) for _, text in corpus.docs], 3
    )
    ids = [doc_id for doc_id, _ in corpus.docs]
    canonical_ids = dict(
        zip(
            min_id_per_component(range(len(ids)), links),
            min_id_per_component(ids, links),
        )
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    actual = deduplicated.collect()
    assert deduplicated.columns == docs.columns
    assert to_multiset(row.doc_id for row in actual) == to_multiset(
        canonical_ids.values()
    )
    assert to_multiset(actual) <= to_multiset(docs.collect())


def test_breaks_ties_by_row_content(spark):
    tied_rows = [(1, generate_text(1), lang, None, 0) for lang in ("fr", "de", "en")]
    for input_rows in (tied_rows, tied_rows[::-1]):
        deduplicated = simhash.drop_near_duplicates(
            spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA)
        )
        assert rows(deduplicated, "lang") == [("de",)]


def test_texts_are_shuffled_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, [(1, generate_text(1))])
    )
    assert (
        get_physical_plan(deduplicated)
        .partition("Scan ExistingRDD")[0]
        .count("Exchange")
        == 1
    )


def test_groups_near_duplicate_with_original(spark):
    text = generate_text(1, sentences=300)
    docs = documents(
        spark, [(5, text), (6, text.upper() + " Coda."), (7, generate_text(2, 300))]
    )
    groups = simhash.find_near_duplicate_groups(docs)
    assert rows(groups, "doc_id", "component_id") == [(5, 5), (6, 5), (7, 7)]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_fingerprint_matches_reference_for_custom_shingle_sizes(width):
    assert simhash.fingerprint(
        generate_text(1), width
    ) % 2**64 == reference_fingerprint(generate_text(1), width)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_pairs_within_distance_share_at_least_one_home_anchor(distance):
    rng = random.Random(distance)
    for _ in range(1000):
        fingerprint = rng.randrange(-(2**63), 2**63)
        pair = np.array(
            [fingerprint, flip_random_bits(rng, fingerprint, distance, range(46))]
        )
        source_indices, anchors, is_home = covering_code.find_pairing_anchors(
            pair, distance
        )
        first_home, second_home = anchors[is_home]
        assert (
            first_home in anchors[source_indices == 1]
            or second_home in anchors[source_indices == 0]
        )


@pytest.mark.parametrize("part_size", [25, 1000])
def test_connected_components_match_brute_force_regardless_of_part_size(
    spark, part_size
):
    rng = random.Random(0)
    dense_cluster = {
        flip_random_bits(rng, -7, rng.randint(3, 5), range(34, 64)) for _ in range(400)
    }
    chain = [12345]
    for _ in range(200):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([3, 3, 4])))
    nodes = sorted({*dense_cluster, *chain})
    df = spark.createDataFrame([(node,) for node in nodes], "node bigint")
    links = [
        map(nodes.index, link)
        for link in simhash.find_near_duplicate_links(df, 3, part_size).collect()
    ]
    assert min_id_per_component(nodes, links) == min_id_per_component(
        nodes, pairs_within_hamming_distance(nodes, 3)
    )


def test_splits_skewed_bucket_into_bounded_tiles_covering_all_pairs(spark):
    members = spark.range(200).select(
        F.col("id").alias("node"), F.lit(1).alias("bucket")
    )
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    tiles = linking.assign_tiles(members, sizes, ["bucket"], part_size=20).groupBy(
        "tile"
    )
    tile_nodes = [
        nodes for _, nodes in tiles.agg(F.sort_array(F.collect_list("node"))).collect()
    ]
    assert max(map(len, tile_nodes)) <= 60
    assert {pair for nodes in tile_nodes for pair in combinations(nodes, 2)} == {
        *combinations(range(200), 2)
    }
