"""A minimal perfect hash function based on BBHash (Limasset et al., 2017), using about 3.3 bits per key.

Each level hashes n keys into 2n bits. Keys without a collision set their bit, and colliding keys move to the next
level. A key's slot is the rank of its bit. A lookup probes 1.6 levels on average, regardless of the number of keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricetrail.llm.arrays import RankBitVector, lengths_to_offsets, splitmix64

_MAX_LEVELS = 64


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each key (a row of integers). Different seeds give independent hashes."""
    hashes = splitmix64(np.full(len(keys), seed + 1))
    for column in keys.T:
        hashes = splitmix64(hashes + column.astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as the concatenated bit arrays of all levels and the width of each level."""

    bits: RankBitVector
    widths: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash function that maps n distinct keys to slots 0 to n - 1."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("keys must be distinct")
            width = max(2 * len(keys), 64)
            positions = (hash_keys(keys, len(levels)) % width).astype(np.int64)
            levels.append(np.bincount(positions, minlength=width) == 1)
            keys = keys[~levels[-1][positions]]
        widths = np.array([len(level) for level in levels], np.int64)
        return cls(
            RankBitVector.pack(np.concatenate([np.zeros(0, bool), *levels])), widths
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, width) in enumerate(
            zip(lengths_to_offsets(self.widths), self.widths.tolist())
        ):
            positions = offset + (hash_keys(keys[pending], level) % width).astype(
                np.int64
            )
            is_hit = self.bits.get(positions)
            slots[pending[is_hit]] = self.bits.rank(positions[is_hit])
            if not len(pending := pending[~is_hit]):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialise as little-endian 64-bit words: the number of levels, their widths, then their bits."""
        return (
            np.array([len(self.widths), *self.widths], "<i8").tobytes()
            + self.bits.cells.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialise the output of `to_bytes`."""
        words = np.frombuffer(data, "<i8")
        return cls(
            RankBitVector(words[1 + words[0] :].view("<u8")), words[1 : 1 + words[0]]
        )
