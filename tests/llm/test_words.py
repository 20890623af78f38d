"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.arrays import RankBitVector
from pricetrail.llm.batches import iter_chunk_slices
from pricetrail.llm.words import (
    PUNCTUATION_LOWERCASE_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    WHITESPACE_LOWERCASE_SPLIT_TABLE,
    Words,
)
from tests.llm.support import ascii_lower, plain_words, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB9 \n\v.-_É 😀\0", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_each_split_table_matches_reference_splitter(texts):
    array = pa.array(["not in the slice", *texts], pa.string())[1:]
    reference_splitters = {
        WHITESPACE_SPLIT_TABLE: words_of,
        WHITESPACE_LOWERCASE_SPLIT_TABLE: lambda text: words_of(ascii_lower(text)),
        PUNCTUATION_LOWERCASE_SPLIT_TABLE: plain_words,
    }
    for split_table, split in reference_splitters.items():
        words = Words.split(array, split_table)

        assert words.strings().to_pylist() == [
            word for text in texts for word in split(text)
        ]
        assert words.counts.tolist() == [len(split(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=26), max_size=30))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = Words.split(pa.array([" ".join(words)])).hashes().tolist()

    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(st.lists(st.booleans(), max_size=200))
def test_rank_counts_set_bits_before_each_position(bits):
    bit_vector = RankBitVector.pack(np.array(bits, bool))

    assert bit_vector.rank(np.arange(len(bits) + 1)).tolist() == [
        sum(bits[:i]) for i in range(len(bits) + 1)
    ]
    assert bit_vector.get(np.arange(len(bits))).tolist() == bits


def test_chunking_keeps_texts_whole_and_isolates_oversized_text():
    texts = pa.array(["abc", None, "de", "far too long", "f"])

    assert list(iter_chunk_slices(texts, piece_bytes=5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
