"""A word-level FM-index over one shard of short passages, with search vectorised across a batch of query passages.

The Burrows-Wheeler transform (BWT) is stored as a wavelet matrix, the level-wise form of a wavelet tree. Matching
statistics follow Ohlebusch, Gog and Kuegel (2010): search backward, and on a mismatch fall back to the enclosing LCP
interval.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from pricetrail.llm.arrays import RankBitVector
from pricetrail.llm.words import Words, strings_from_buffers, strings_to_buffers

_END_SYMBOL = 0


@dataclass(frozen=True)
class FmIndex:
    """An FM-index over passages tagged with owner IDs. It stores neither the text nor a suffix array.

    Attributes:
        vocabulary: The distinct words. A word's symbol is its position plus one.
        levels: The wavelet matrix: one bit vector per bit of the BWT symbols, least significant first.
        shared: The longest common prefix (LCP) array, in words, padded with a 0 at both ends.
        window: The length of the word sequences whose owners are recorded.
        owners: The minimum owner ID for each run of suffixes that begin with the same window.
    """

    vocabulary: pa.Array
    levels: list[RankBitVector]
    shared: np.ndarray
    window: int
    owners: np.ndarray

    @classmethod
    def build(cls, passages: Words, owners: np.ndarray, window: int) -> FmIndex:
        """Build the index. `passages` must contain at least one word."""
        encoded = passages.strings().dictionary_encode()
        symbols = np.insert(
            encoded.indices.to_numpy() + 1, passages.bounds[1:], _END_SYMBOL
        )
        suffix_array, lcp = _build_suffix_and_lcp_arrays(symbols)
        bwt, levels = symbols[suffix_array - 1], []
        for bit in range(len(encoded.dictionary).bit_length()):
            is_one = bwt >> bit & 1 == 1
            levels.append(RankBitVector.pack(is_one))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])
        # Suffixes shorter than a window are never queried, so zero their owners to improve compression.
        word_owners = np.where(
            passages.remaining >= window, owners[passages.text_numbers], 0
        )
        suffix_owners = np.insert(word_owners, passages.bounds[1:], 0)[suffix_array]
        min_owners = np.minimum.reduceat(
            suffix_owners, np.flatnonzero(lcp[:-1] < window)
        )
        return cls(encoded.dictionary, levels, lcp, window, min_owners)

    def to_bytes(self) -> bytes:
        """Serialise the index to zstd-compressed bytes for transfer."""
        vocab_data, vocab_offsets = strings_to_buffers(self.vocabulary)
        cells = np.stack([level.cells for level in self.levels])
        np.savez(
            buffer := io.BytesIO(),
            vocab_data,
            vocab_offsets,
            cells,
            self.shared,
            self.window,
            self.owners,
        )
        return zstandard.compress(buffer.getvalue(), 1)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> FmIndex:
        """Deserialise an index written by `to_bytes`."""
        vocab_data, vocab_offsets, cells, lcp, window, owners = np.load(
            io.BytesIO(zstandard.decompress(compressed))
        ).values()
        return cls(
            strings_from_buffers(vocab_data, vocab_offsets),
            [RankBitVector(level) for level in cells],
            lcp,
            int(window),
            owners,
        )

    def matching_statistics(self, passages: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each word, and the rank of a matching suffix."""
        symbols = passages.numbers_in(self.vocabulary) + 1
        lengths, suffix_ranks = np.zeros((2, len(passages)), np.int64)
        enclosing = self._enclosing_intervals()
        starts, pos = passages.bounds[:-1], passages.bounds[1:] - 1
        length = np.zeros(len(pos), np.int64)
        interval = enclosing.take(length, axis=1)
        while (is_active := pos >= starts).any():
            starts, pos, length, interval = (
                state.compress(is_active, -1)
                for state in (starts, pos, length, interval)
            )
            is_in_vocab = symbols[pos] != _END_SYMBOL
            extended = self._step_back(symbols[pos], interval)
            is_match = is_in_vocab & (extended[0] < extended[1])
            parent_lcp_idx = (
                np.where(
                    self.shared[interval[0]] >= self.shared[interval[1]], *interval
                )
                * is_in_vocab
            )
            should_advance = is_match | ~is_in_vocab | (length == 0)
            interval = np.where(
                is_match, extended, enclosing.take(parent_lcp_idx, axis=1)
            )
            length = np.where(is_match, length + 1, self.shared[parent_lcp_idx])
            lengths[pos], suffix_ranks[pos] = length, interval[0]
            pos = pos - should_advance
        return lengths, suffix_ranks

    def window_owners(self, passages: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and minimum owner ID of each window of `passages` found in the index."""
        lengths, suffix_ranks = self.matching_statistics(passages)
        starts = np.flatnonzero(lengths >= self.window)
        run_starts = RankBitVector.pack(self.shared < self.window)
        return starts, self.owners[run_starts.rank(suffix_ranks[starts] + 1) - 1]

    def _step_back(self, symbols: np.ndarray, interval: np.ndarray) -> np.ndarray:
        """Apply the last-to-first (LF) mapping. The levels sort the BWT by symbol, so no count table is needed."""
        n_suffixes = len(self.shared) - 1
        for bit, level in enumerate(self.levels):
            ones = level.rank(interval)
            interval = np.where(
                symbols >> bit & 1 == 1, n_suffixes - level.ones + ones, interval - ones
            )
        return interval

    def _enclosing_intervals(self) -> np.ndarray:
        """Return, for each LCP entry, the widest interval around it whose suffixes share a prefix of that length."""
        enclosing = np.repeat([[0], [len(self.shared) - 1]], len(self.shared), axis=1)
        for depth in range(1, self.shared.max() + 1):
            interval_bounds = np.flatnonzero(self.shared < depth)
            lcp_idx = np.flatnonzero(self.shared == depth)
            right_idx = np.searchsorted(interval_bounds, lcp_idx)
            enclosing[:, lcp_idx] = (
                interval_bounds[right_idx - 1],
                interval_bounds[right_idx],
            )
        return enclosing


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Each passage terminator is treated as a unique symbol."""
    is_end = symbols == _END_SYMBOL
    ranks = [np.where(is_end, np.cumsum(is_end), symbols + is_end.sum()) - 1]
    while ranks[-1].max() < len(symbols) - 1:
        pairs = ranks[-1] * len(symbols) + np.roll(ranks[-1], -(1 << (len(ranks) - 1)))
        ranks.append(np.unique(pairs, return_inverse=True)[1])
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[ranks.pop()] = np.arange(len(symbols))
    lcp = np.zeros(len(symbols) - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]).astype(
            np.int32
        ) << level
    return suffix_array, np.pad(lcp, 1)
