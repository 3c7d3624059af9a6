from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest

from graftwork.llm.linking import assign_grid_tiles, assign_tiles

SIZE, PART = 600, 20


def bucket(spark, num_hosts, estimate):
    members = spark.range(SIZE).selectExpr(
        "1 AS anchor", "id AS node", f"id < {num_hosts} AS is_home"
    )
    sizes = spark.sql("SELECT 1 AS anchor, ? AS size, ? AS hosts", args=list(estimate))
    return members, sizes, ["anchor"], PART


def get_tiles(tiled_df):
    tiles = defaultdict(list)
    for member in tiled_df.collect():
        tiles[member.tile].append(member)
    return list(tiles.values())


@pytest.mark.parametrize("estimate", [(SIZE, 70), (SIZE, 0), (100, 100), (PART, 0)])
def test_tiles_cover_all_host_member_pairs_regardless_of_estimate(spark, estimate):
    tiles = get_tiles(assign_grid_tiles(*bucket(spark, 70, estimate)))
    candidate_pairs = {
        (a.node, b.node) for tile in tiles for a, b in product(tile, tile) if a.is_home
    }
    assert candidate_pairs == set(product(range(70), range(SIZE)))


def test_tile_size_is_bounded_when_all_members_are_hosts(spark):
    assert (
        max(map(len, get_tiles(assign_grid_tiles(*bucket(spark, SIZE, (SIZE, SIZE))))))
        <= 4 * PART
    )


def test_large_bucket_with_few_hosts_replicates_only_hosts(spark):
    bucket_args = bucket(spark, 4, (SIZE, 4))
    num_parts = SIZE // PART
    assert assign_grid_tiles(*bucket_args).count() == SIZE + 4 * (num_parts - 1)
    assert assign_tiles(*bucket_args).count() == SIZE * num_parts
