"""Vectorized word splitting for batches of texts, backed by flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    splitmix64,
)

SPACE = ord(" ")

# Byte translation tables that map every separator to a space. Non-ASCII bytes are treated as word characters.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWERCASE_SPLIT_TABLE = WHITESPACE_SPLIT_TABLE.lower()
PUNCTUATION_LOWERCASE_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Null texts are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        spaced: The bytes of every word, each followed by one space.
        starts: The byte offset of each word in `spaced`, followed by the length of `spaced`.
        bounds: The index of each text's first word, followed by the total word count.
    """

    spaced: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> Words:
        """Split texts into words using one of the `*_SPLIT_TABLE` translation tables. A null text has no words."""
        data, text_offsets = strings_to_buffers(texts)
        translated = np.frombuffer(
            np.insert(data, text_offsets[1:], SPACE).tobytes().translate(split_table),
            np.uint8,
        )
        keep_mask = translated != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        spaced = translated[keep_mask]
        starts = np.concatenate([[0], np.flatnonzero(spaced == SPACE) + 1])
        return cls(
            spaced,
            starts,
            np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_group_ids(self.counts)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        with_spaces = strings_from_buffers(self.spaced, self.starts).view(
            pa.large_binary()
        )
        return pc.binary_slice(with_spaces, 0, -1).view(pa.large_string())

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 for out-of-vocabulary words."""
        indices = pc.index_in(
            self.strings(), value_set=vocabulary.cast(pa.large_string())
        )
        return indices.fill_null(-1).to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        lengths = np.diff(self.starts) - 1
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        uint64_windows = np.ndarray(
            len(self.spaced), "<u8", np.pad(self.spaced, (0, 8)), strides=(1,)
        )
        excess_bits = 8 * np.maximum(
            chunk_offsets + 8 - np.repeat(lengths, n_chunks), 0
        )
        chunks = uint64_windows[
            np.repeat(self.starts[:-1], n_chunks) + chunk_offsets
        ] << excess_bits.view(np.uint64)
        return np.add.reduceat(
            splitmix64(chunks) * (chunk_offsets + 1).view(np.uint64),
            lengths_to_offsets(n_chunks)[:-1],
        )
