"""Vectorized NumPy helpers for batches of variable-length groups (ragged arrays)."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each group's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the group ID of each element, given the group lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from the previous element, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On large integer arrays, sorting is faster than hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def between(
    sorted_values: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join half-open intervals to sorted values, returning the interval index and value index of each match."""
    starts = np.searchsorted(sorted_values, lower_bounds)
    match_counts = np.searchsorted(sorted_values, upper_bounds) - starts
    return lengths_to_group_ids(match_counts), concat_ranges(starts, match_counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    padded = np.concatenate([splitmix64(symbols), np.zeros(ngram_size, np.uint64)])
    hashes = np.zeros(len(symbols), np.uint64)
    for offset in range(ngram_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + len(symbols)]
    return splitmix64(hashes)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, words: np.ndarray) -> None:
        self.cells = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def pack(cls, bits: np.ndarray) -> RankBitVector:
        """Pack a boolean array into 64-bit words, padded so that position `len(bits)` can also be queried."""
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        return cls(np.packbits(padded, bitorder="little").view("<u8"))

    @property
    def ones(self) -> int:
        """The number of set bits."""
        return int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Check whether the bit at each position is set."""
        return (self.cells.view("<i8")[positions >> 6] >> (positions & 63)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self.cells.view("<i8")[word_idx] & ~(-1 << (positions & 63))
        )
