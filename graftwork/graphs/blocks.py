"""Graph algorithms that run within a single task on one size-bounded block of a graph."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows a task holds in memory at once: links as Python objects, or edges as numpy arrays.
LINKS_PER_BLOCK = 100_000
EDGES_PER_BLOCK = 1_000_000

# Sentinel rank for nodes on or downstream of a cycle. As the minimum, it overrides all other ranks.
ON_CYCLE = -(1 << 63)

# (rank, cost, label); the smallest tuple is the best mark.
Mark = tuple[int, int, str]
Link = tuple[str | None, str, Mark]

_MARK_FIELDS = [("rank", pa.int64()), ("cost", pa.int64()), ("label", pa.string())]
_LINK_FIELDS = [("source", pa.string()), ("target", pa.string()), ("place", pa.int64())]
_IDENTITY_MARK: Mark = (0, 0, "")


def make_block_reducer(max_origins: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that contracts a block to equivalent links between its ports (boundary nodes).

    Interior nodes are removed, except those with more than ``max_origins`` origins, which are
    retained to limit the number of shortcut links. A port resolved within the block becomes a seed.
    """

    def reduce_block(links: pa.Table, ports: pa.Table) -> pa.Table:
        nodes = _column_to_list(ports["node"])
        positions = dict(zip(nodes, _column_to_list(ports["place"])))
        has_external_input = dict(zip(nodes, _column_to_list(ports["fed_elsewhere"])))
        seeded = ports.filter(ports["rank"].is_valid())
        seeds = [
            (None, *seed)
            for seed in zip(_column_to_list(seeded["node"]), _iter_marks(seeded))
        ]
        input_links = [*_iter_links(links), *seeds]
        default_pos = min(positions.values(), default=0)

        def contract(limit: int) -> list[tuple]:
            return [
                (
                    origin,
                    node,
                    max(
                        positions.get(origin, default_pos),
                        positions.get(node, default_pos),
                    ),
                    *mark,
                )
                for node, inherited, is_retained in _traverse_topologically(
                    input_links, has_external_input, limit
                )
                if is_retained
                for origin, mark in inherited.items()
            ]

        rows = contract(max_origins)
        return _to_arrow_table(
            rows if len(rows) <= len(input_links) else contract(1),
            _LINK_FIELDS + _MARK_FIELDS,
        )

    return reduce_block


def settle_block(links: pa.Table) -> pa.Table:
    """Return the best mark propagated to each node from this block's seeds.

    Targets of ``borrowed`` seeds are excluded because another block emits them.
    """
    replica_nodes = set(_column_to_list(links.filter(links["borrowed"])["target"]))
    rows = [
        (node, *marks[None])
        for node, marks, _ in _traverse_topologically(_iter_links(links), {}, 1)
        if marks and node not in replica_nodes
    ]
    return _to_arrow_table(rows, [("node", pa.string()), *_MARK_FIELDS])


def merge_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a block of ``(a, b)`` edges to the smallest node in its local component."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _traverse_topologically(
    links: Iterable[Link], ports: Mapping[str, bool], max_origins: int
) -> Iterator[tuple[str, dict[str | None, Mark], bool]]:
    """Visit nodes in topological order, followed by those on or downstream of a cycle.

    ``ports`` maps each port to whether it has incoming links in other blocks. Yields each node, its
    best mark per origin (a retained node, or None for the seeds), and whether it is retained. A
    retained node that is still unresolved becomes the sole origin of the marks it propagates.
    """
    inherited = defaultdict(dict)
    outgoing = defaultdict(list)
    in_degree = defaultdict(int)
    for source, target, mark in links:
        if source is None:
            _relax_mark(inherited[target], None, mark)
        else:
            outgoing[source].append((target, mark))
            in_degree[target] += 1

    ready = [
        node for node in inherited.keys() | outgoing.keys() if node not in in_degree
    ]
    while ready:
        node = ready.pop()
        marks = inherited.pop(node, {})
        is_retained = node in ports or len(marks) > max_origins
        yield node, marks, is_retained
        if is_retained and (ports.get(node) or marks.keys() - {None}):
            marks = {node: _IDENTITY_MARK}
        for target, (_, link_cost, _) in outgoing.pop(node, ()):
            for origin, (rank, cost, label) in marks.items():
                _relax_mark(inherited[target], origin, (rank, cost + link_cost, label))
            in_degree[target] -= 1
            if not in_degree[target]:
                ready.append(target)
    for node in filter(in_degree.get, in_degree):
        yield node, {None: (ON_CYCLE, 0, "")}, node in ports


def _relax_mark(marks: dict[str | None, Mark], origin: str | None, mark: Mark) -> None:
    if origin not in marks or mark < marks[origin]:
        marks[origin] = mark


def _iter_links(table: pa.Table) -> Iterator[Link]:
    return zip(
        _column_to_list(table["source"]),
        _column_to_list(table["target"]),
        _iter_marks(table),
    )


def _iter_marks(table: pa.Table) -> Iterator[Mark]:
    return zip(*(_column_to_list(table[name]) for name, _ in _MARK_FIELDS))


def _column_to_list(column: pa.ChunkedArray) -> list:
    """Convert a column to a Python list via numpy, which is much faster than ``to_pylist``."""
    return column.to_numpy().tolist()


def _to_arrow_table(
    rows: list[tuple], fields: list[tuple[str, pa.DataType]]
) -> pa.Table:
    columns = [[row[i] for row in rows] for i in range(len(fields))]
    return pa.table(columns, schema=pa.schema(fields))
