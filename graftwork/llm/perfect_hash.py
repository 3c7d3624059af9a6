"""Minimal perfect hashing using hash-and-displace: map n keys to the slots 0 to n - 1.

Each key is a pair of independent 64-bit hashes. The first selects a bucket of about two keys, and
the bucket's *pilot* (displacement value) determines the slot, so a lookup takes two reads
regardless of the number of keys.
"""

from __future__ import annotations

import numpy as np

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index. ``keys`` is a two-column unsigned array, one row per key."""
    return (_mix(keys[..., 0]) % bucket_count(n_keys)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Negative pilots encode the slot directly."""
    hashed_slots = (
        _mix(keys[..., 1] ^ _mix(keys[..., 0] + pilots.astype(np.uint64))) % n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket so that no two keys collide. Keys must be distinct.

    The largest buckets are placed first, while most slots are free. Single-key buckets are
    assigned the remaining slots.
    """
    n_keys = len(keys)
    if len(np.unique(keys, axis=0)) < n_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)[buckets[order]]
    pilots = np.zeros(bucket_count(n_keys), PILOT_TYPE)
    is_free = np.ones(n_keys, bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending = order[sizes == size].reshape(-1, size)
        pilot = 0
        while len(pending):
            slots = compute_slots(keys[pending], np.array([pilot]), n_keys)
            can_place = is_free[slots].all(axis=1)
            can_place[can_place] = _first_occurrence_mask(slots[can_place]).all(axis=1)
            is_free[slots[can_place]] = False
            pilots[buckets[pending[can_place, 0]]] = pilot
            pending, pilot = pending[~can_place], pilot + 1
    pilots[buckets[order[sizes == 1]]] = ~np.flatnonzero(is_free)
    return pilots


def _first_occurrence_mask(slots: np.ndarray) -> np.ndarray:
    is_first = np.zeros(slots.size, bool)
    is_first[np.unique(slots, return_index=True)[1]] = True
    return is_first.reshape(slots.shape)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
