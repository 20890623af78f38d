"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, its nearest codeword. The word's
single-bit flips decode to at most five other codewords. So if two segments differ in at most one bit, the nearest
codeword of each is among the other's six nearby codewords, and a 12-bit codeword index can replace the segment in a
join key.

A fingerprint consists of two such segments and a tail of two 9-bit halves. For any distribution of three differing bits
over these parts, one of `_LAYOUTS` has none in its exact-match parts and at most one in each decoded segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101

_LOW_AT, _HIGH_AT = 0, _LENGTH
_LOW_MASK = (1 << _LENGTH) - 1
_HIGH_MASK = _LOW_MASK << _HIGH_AT
_TAIL_HALF_MASKS = (0x1FF << 46, 0x1FF << 55)

# Each layout is (exact-match mask, bit offsets of the segments to decode). Keys have 30 to 35 significant bits.
_LAYOUTS = (
    # One segment matches exactly and the other has at most one bit error.
    (_LOW_MASK, (_HIGH_AT,)),
    (_HIGH_MASK, (_LOW_AT,)),
    # One segment matches exactly and the other has multiple errors, so at least one tail half matches exactly.
    *(
        (segment | half, ())
        for segment in (_LOW_MASK, _HIGH_MASK)
        for half in _TAIL_HALF_MASKS
    ),
    # Both segments have errors and the tail has none, so at least one segment has exactly one error.
    (sum(_TAIL_HALF_MASKS), (_LOW_AT,)),
    (sum(_TAIL_HALF_MASKS), (_HIGH_AT,)),
    # Both segments and the tail have one error each.
    *((half, (_LOW_AT, _HIGH_AT)) for half in _TAIL_HALF_MASKS),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Return the 2,048 error patterns of up to three bits, indexed by syndrome."""
    patterns = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(_LENGTH), n)
    ]
    errors = np.array(patterns, np.uint64)
    return errors[np.argsort(_compute_syndromes(errors))]


def _build_codeword_deltas() -> np.ndarray:
    """Return, for each syndrome, the six XOR deltas from a word to its nearby codewords.

    The delta to the nearest codeword comes first, and is repeated if there are no others.
    """
    errors = _build_syndrome_table()
    flips = np.uint64(1) << np.arange(_LENGTH, dtype=np.uint64)
    deltas = flips ^ errors[_compute_syndromes(errors[:, None] ^ flips)]
    return np.array(
        [
            np.resize([error, *sorted(set(row) - {error})], 6)
            for error, row in zip(errors, deltas)
        ]
    )


_CODEWORD_DELTAS = _build_codeword_deltas()


def nearby_codeword_indices(segments: np.ndarray) -> np.ndarray:
    """Return the indices of the six codewords that each 23-bit word and its single-bit flips decode to."""
    return (
        segments[:, None] ^ _CODEWORD_DELTAS[_compute_syndromes(segments)]
    ) >> _CHECK_BITS


def generate_fuzzy_keys(
    fingerprints: np.ndarray, nearest_only: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (layout ID, fingerprint indices, join keys) for each layout.

    For any two fingerprints within `MAX_DISTANCE`, one has a key equal to the other's nearest-codeword key in the same
    layout. Since matching is symmetric, a fingerprint emits only keys at or above its own nearest-codeword key: about
    46 in total.
    """
    for layout_id, (exact_mask, segment_offsets) in enumerate(_LAYOUTS):
        keys = (fingerprints & np.uint64(exact_mask))[:, None]
        for offset in segment_offsets:
            indices = nearby_codeword_indices(fingerprints >> offset & _LOW_MASK)[
                :, : 1 if nearest_only else None
            ]
            keys = (keys[:, :, None] | indices[:, None, :] << offset).reshape(
                len(fingerprints), -1
            )
        keys = np.sort(np.maximum(keys, keys[:, :1]), axis=1)
        is_distinct = np.insert(keys[:, 1:] != keys[:, :-1], 0, True, axis=1)
        yield layout_id, np.nonzero(is_distinct)[0], keys[is_distinct]
