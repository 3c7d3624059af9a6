"""Anchor points for 64-bit fingerprints, derived from a covering code.

The binary Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
its 4096 codewords. An anchor is one codeword for each of two 23-bit blocks of a fingerprint, so
there are 2**24 anchors, and every fingerprint has one *home* anchor within the covering radius.

If two fingerprints differ in at most d bits, each is within the covering radius plus d of the
other's home anchor. The budget of d extra bits is shared between the blocks. The remaining 18 bits
can only increase the distance, so ignoring them causes no false negatives.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from graftwork.llm.workers import expand_ranges

_LENGTH = 23
_CHECK_BITS = 11
_RADIUS = 3
_BLOCKS = 2
# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def find_nearby_anchors(
    fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, ...]:
    """Find every anchor within the covering radius plus ``distance`` of each fingerprint.

    Returns parallel arrays: the fingerprint index, the anchor, and whether it is the home anchor.
    """
    errors, offsets, cum_counts = _build_error_table(distance)
    row_idx = np.arange(len(fingerprints))
    anchor = np.zeros_like(row_idx)
    bit_budget = np.full_like(row_idx, distance)
    for block in range(_BLOCKS):
        words = (fingerprints >> block * _LENGTH) & ((1 << _LENGTH) - 1)
        syndrome = _compute_syndromes(words)[row_idx]
        parent_idx, error_idx = expand_ranges(
            offsets[syndrome], cum_counts[syndrome, bit_budget]
        )
        row_idx = row_idx[parent_idx]
        error = errors[error_idx]
        codeword = words[row_idx] ^ error
        anchor = (anchor[parent_idx] << _LENGTH - _CHECK_BITS) | (
            codeword >> _CHECK_BITS
        )
        bit_budget = bit_budget[parent_idx] - _excess_weight(error)
    return row_idx, anchor, bit_budget == distance


def find_pairing_anchors(
    fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, ...]:
    """Filter ``find_nearby_anchors`` so that each candidate pair is generated once instead of twice.

    For any two home anchors, an unbiased parity rule selects the one where the pair is compared.
    """
    row_idx, anchor, is_home = find_nearby_anchors(fingerprints, distance)
    home_anchor = anchor[is_home][row_idx]
    mask = is_home | (
        (anchor > home_anchor) == (np.bitwise_count(anchor ^ home_anchor) % 2 == 1)
    )
    return row_idx[mask], anchor[mask], is_home[mask]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _excess_weight(errors: np.ndarray) -> np.ndarray:
    return np.maximum(np.bitwise_count(errors).astype(np.int64) - _RADIUS, 0)


@cache
def _build_error_table(distance: int) -> tuple[np.ndarray, ...]:
    """Return low-weight error patterns sorted by syndrome and weight, each syndrome's start offset,
    and its counts of patterns exceeding the covering radius by at most 0, 1, ... ``distance`` bits.
    """
    errors = np.zeros(1, np.int64)
    for bit in range(_LENGTH):
        low_weight = errors[np.bitwise_count(errors) < _RADIUS + distance]
        errors = np.concatenate([errors, low_weight | (1 << bit)])
    syndrome = _compute_syndromes(errors)
    excess = _excess_weight(errors)
    counts = np.zeros((1 << _CHECK_BITS, distance + 1), np.int64)
    np.add.at(counts, (syndrome, excess), 1)
    cum_counts = counts.cumsum(axis=1)
    return (
        errors[np.lexsort((excess, syndrome))],
        cum_counts[:, -1].cumsum() - cum_counts[:, -1],
        cum_counts,
    )
