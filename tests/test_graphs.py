"""Test graph algorithms against brute force, using blocks small enough to force multiple levels."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from graftwork.graphs.components import connected_components
from graftwork.graphs.marks import propagate_best_marks, position_from_time
from graftwork.graphs.paths import find_chain_ends, longest_depths, shortest_depths
from graftwork.operators.releases import find_first_releases
from tests.support import commit, digest, make_df, rows

EDGE_SCHEMA = "source bigint, target bigint"


def shortest_distances(start, edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def chain(length, start=0):
    return [(node, node + 1) for node in range(start, start + length)]


def ladder(length):
    return chain(length) + [(node, node + 2) for node in range(length - 1)]


def hub(centre):
    incoming_edges = [(node, centre) for node in range(centre)]
    return incoming_edges + [(centre, node) for node in range(centre + 1, 2 * centre)]


def make_layered_edges(width, depth):
    """Return edges connecting each node to every node in the next layer."""
    nodes = range(width * (depth - 1))
    return [
        (node, width * (node // width + 1) + offset)
        for node in nodes
        for offset in range(width)
    ]


def renumber_nodes(edges):
    nodes = sorted({node for edge in edges for node in edge})
    new_ids = dict(zip(nodes, random.Random(0).sample(nodes, len(nodes))))
    return [(new_ids[source], new_ids[target]) for source, target in edges]


def count_cogroup_plans(plans):
    return sum("FlatMapCoGroupsInArrow" in plan for plan in plans)


def tangle(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def history(length, seed):
    rng = random.Random(seed)
    return chain(length) + [
        (node, node + rng.randint(2, 30)) for node in range(0, length, 7)
    ]


@pytest.mark.parametrize(
    ("edges", "time", "block_size", "most_levels"),
    [
        (history(3000, 1), lambda node: 0 if node % 97 == 0 else node, 60, 5),
        (chain(600), lambda node: 0, 100, 4),
        (hub(300), abs, 50, 3),
        (make_layered_edges(8, 6), abs, 10, 7),
        (make_layered_edges(12, 200), abs, 2000, 4),
    ],
    ids=[
        "deep with wrong times",
        "equal times",
        "hub",
        "too dense to reduce",
        "dense and deep",
    ],
)
def test_lowest_ancestor_mark_propagates_to_every_node(
    spark, written_plans, edges, time, block_size, most_levels
):
    rng = random.Random(2)
    nodes = sorted({node for edge in edges for node in edge})
    seeds = [
        (node, rng.randrange(4), f"t{node}") for node in [0, *rng.sample(nodes, 6)]
    ]
    edge_rows = [
        (str(source), str(target), time(source), 0, 0, "") for source, target in edges
    ]
    edge_rows += [
        (None, str(node), time(node), rank, 0, label) for node, rank, label in seeds
    ]
    schema = "source string, target string, place bigint, rank bigint, cost bigint, label string"
    edges_df = make_df(spark, schema, edge_rows).withColumn(
        "place", position_from_time(F.col("place"), F.coalesce("source", "target"))
    )

    expected = {}
    for seed, rank, label in sorted(seeds, key=lambda seed: seed[1:]):
        for node in shortest_distances(seed, edges):
            expected.setdefault(str(node), label)
    marks_df = propagate_best_marks(edges_df, len(edge_rows), block_size)
    assert rows(marks_df, "node", "label") == sorted(expected.items())
    assert count_cogroup_plans(written_plans) <= most_levels


def test_find_first_releases_raises_on_cycle(table):
    cyclic_commits_df = table(
        "commits", [commit(digest(i), [digest((i + 1) % 50)]) for i in range(50)]
    )
    with pytest.raises(Exception, match="cycle"):
        find_first_releases(cyclic_commits_df, table("release_tags", [])).collect()


@pytest.mark.parametrize(
    "edges",
    [chain(1500), tangle(900, 700, 1), [(node, 999) for node in range(-500, 500)], []],
    ids=["chain", "tangle", "hub", "none"],
)
def test_component_id_is_minimum_node_id(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {}
    for node, _ in sorted(undirected_edges):
        if node not in expected:
            expected |= dict.fromkeys(shortest_distances(node, undirected_edges), node)
    edges_df = make_df(spark, "a bigint, b bigint", edges).withColumn(
        "anywhere", F.hash("a", "b")
    )
    components_df = connected_components(edges_df, near=["anywhere"], block_size=150)
    assert rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize(
    "edges",
    [chain(300), chain(9) + [(9, 0)], tangle(60, 90, 2), hub(30) + chain(4, 59)],
    ids=["chain", "ring", "tangle", "hub"],
)
def test_shortest_depths_match_breadth_first_search(spark, edges):
    starts = [0, 0, 5, 17, 299, 1000]
    expected = sorted(
        (start, node, depth)
        for start in set(starts)
        for node, depth in shortest_distances(start, edges).items()
        if depth
    )
    starts_df = make_df(spark, "start bigint", zip(starts))
    assert (
        rows(shortest_depths(starts_df, make_df(spark, EDGE_SCHEMA, edges))) == expected
    )


def test_hub_does_not_slow_chain_traversal(spark, written_plans):
    edges_df = make_df(spark, EDGE_SCHEMA, hub(20) + chain(100, 50) + [(150, 20)])
    depths = rows(
        shortest_depths(make_df(spark, "start bigint", [(50,)]), edges_df), "depth"
    )
    assert depths == [(depth,) for depth in [*range(1, 102), *[102] * 19]]
    assert sum("fresh" in plan or "known" in plan for plan in written_plans) <= 9


@pytest.mark.parametrize(
    ("edges", "block_size", "most_levels"),
    [
        (chain(500) + chain(8, 600) + [(604, 600), (3, 607)], 50, 3),
        (ladder(7), 4, 8),
        (ladder(900) + [(850, 800)], 2000, 1),
        (renumber_nodes(ladder(3000)), 300, 3),
        (renumber_nodes(chain(300) + [(300, 0)]), 100, 4),
        (
            make_layered_edges(4, 3)
            + [(8 + node, target) for node in range(4) for target in range(4)],
            6,
            4,
        ),
        (tangle(80, 95, 3) * 2, 30, 5),
    ],
    ids=[
        "chain and cycle",
        "ladder",
        "long ladder into a cycle",
        "ladder of many blocks in random order",
        "ring of several blocks",
        "dense ring",
        "tangle",
    ],
)
def test_longest_depths_are_null_in_and_downstream_of_cycles(
    spark, written_plans, edges, block_size, most_levels
):
    expected = dict.fromkeys(target for _, target in edges)
    pending, depth = set(expected), 1
    while ready := pending - {target for source, target in edges if source in pending}:
        expected |= dict.fromkeys(ready, depth)
        pending, depth = pending - ready, depth + 1
    assert rows(
        longest_depths(make_df(spark, EDGE_SCHEMA, edges), block_size)
    ) == sorted(expected.items())
    assert count_cogroup_plans(written_plans) <= most_levels


@pytest.mark.parametrize(
    "steps",
    [
        dict(chain(400)) | {500: None},
        dict(chain(36)) | {36: 0},
        dict(chain(70)) | {70: 39, 80: 80, 81: 80},
        dict(tangle(150, 500, 4)),
    ],
    ids=["chain", "ring", "tails into cycles", "tangle"],
)
def test_chain_ends_match_sequential_traversal(spark, steps):
    expected = []
    for start in sorted(steps):
        visited = [start]
        while steps[visited[-1]] in steps.keys() - set(visited):
            visited.append(steps[visited[-1]])
        expected.append(
            (start, len(visited), visited[-1], steps[visited[-1]] in visited)
        )
    assert (
        rows(find_chain_ends(make_df(spark, "node bigint, next bigint", steps.items())))
        == expected
    )
