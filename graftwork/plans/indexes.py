"""Derived index tables, reused until their source tables change."""

from __future__ import annotations

from graftwork.sources.snapshots import Change, Snapshot

_INDEX_SOURCE_TABLES = {
    "commit_releases": ("commits", "release_tags"),
    "commit_hunks": ("commits",),
}


def is_current(store: Snapshot, index: str) -> bool:
    """Return whether the index exists and is up to date with its source tables."""
    return index in store.files and store.state.get(index) == store.stamp(
        *_INDEX_SOURCE_TABLES[index]
    )


def updated(store: Snapshot, index: str, change: Change) -> Snapshot:
    """Return a draft snapshot with the change applied and the index marked as current."""
    return store.written(**{index: change}).with_state(
        {index: store.stamp(*_INDEX_SOURCE_TABLES[index])}
    )
