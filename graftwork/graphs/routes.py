"""Compute git's tag-relative names for one size-bounded block of a release's commits.

git traverses the history from each tag, first parents first, and renames a commit whenever it finds
a lower-weight route to it. Parents keep any names already propagated to them, so the result depends
on traversal order. That order equals the sort order of the routes, so each commit's name can be
derived solely from the candidate names (``Offer`` tuples) propagated by its children.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The distance git assigns to a step into a merged branch; a first-parent step counts as 1. The
# weight of a name that ends in ~n is its distance plus this value.
MERGE_DISTANCE = 65535

# A route is (tag, _TURN - steps, parent, _TURN - steps, parent, ..., steps), where steps counts
# first-parent hops. This encoding makes routes sort in traversal order.
_TURN = 1 << 62

# A candidate name: (route of the child that proposed it, candidate route, candidate distance).
Offer = tuple[tuple, tuple, int]

OUTCOME = pa.schema(
    {
        "full_sha": pa.string(),
        "rank": pa.int64(),
        "tag": pa.string(),
        "made_at": pa.list_(pa.int64()),
        "route": pa.list_(pa.int64()),
        "distance": pa.int64(),
        "description": pa.string(),
    }
)


def name_block(commits: pa.Table, arriving: pa.Table) -> pa.Table:
    """Return each commit's ``description``, plus the offers to parents in other blocks.

    Offer rows have a null ``description``.
    """
    offers: dict[str, list[Offer]] = defaultdict(list)
    for row in arriving.to_pylist():
        child_route, route = (
            (row["tag"], *row[column]) for column in ("made_at", "route")
        )
        offers[row["full_sha"]].append((child_route, route, row["distance"]))

    rows, rank = [], commits["rank"][0].as_py()

    def append_row(full_sha: str, tag: str, **fields) -> None:
        rows.append({"full_sha": full_sha, "rank": rank, "tag": tag, **fields})

    for commit in (
        commits.sort_by("position").select(["full_sha", "parents"]).to_pylist()
    ):
        accepted = _filter_improving_offers(offers.pop(commit["full_sha"]))
        _, best_route, _ = accepted[-1]
        append_row(
            commit["full_sha"], best_route[0], description=_format_route(best_route)
        )
        # A name superseded before the traversal visits the commit is not propagated to its parents.
        propagated = [
            offer
            for offer, next_offer in pairwise(accepted)
            if offer[1] < next_offer[0]
        ] + accepted[-1:]
        for _, route, distance in propagated:
            for parent_number, parent in enumerate(commit["parents"], 1):
                offers[parent].append(_extend_route(route, distance, parent_number))

    for parent, outgoing in offers.items():
        for child_route, route, distance in _filter_improving_offers(outgoing):
            append_row(
                parent,
                route[0],
                made_at=child_route[1:],
                route=route[1:],
                distance=distance,
            )
    return pa.Table.from_pylist(rows, OUTCOME)


def _filter_improving_offers(offers: list[Offer]) -> list[Offer]:
    """Return the offers with a lower weight than every earlier offer in traversal order."""
    accepted, min_weight = [], float("inf")
    for offer in sorted(offers):
        _, route, distance = offer
        if (weight := distance + MERGE_DISTANCE * (route[-1] > 0)) < min_weight:
            accepted.append(offer)
            min_weight = weight
    return accepted


def _extend_route(route: tuple, distance: int, parent_number: int) -> Offer:
    *prefix, steps = route
    if parent_number == 1:
        return route, (*prefix, steps + 1), distance + 1
    return route, (*prefix, _TURN - steps, parent_number, 0), distance + MERGE_DISTANCE


def _format_route(route: tuple) -> str:
    def format_steps(steps: int) -> str:
        return f"~{steps}" if steps else ""

    segments = (
        f"{format_steps(_TURN - encoded)}^{parent}"
        for encoded, parent in zip(route[1::2], route[2::2])
    )
    return route[0] + ("".join(segments) + format_steps(route[-1]) or "^0")
