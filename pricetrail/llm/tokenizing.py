"""Batch tokenization with the `tokenizers` library.

Byte-level BPE pre-tokenizes with a fixed regex before merging, so splitting a text at boundaries guaranteed by that
regex does not change its token ids. Most of the resulting words repeat, so they are deduplicated and encoded once per
batch. All other tokenizers receive whole texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from pricetrail.llm.arrays import lengths_to_offsets
from pricetrail.llm.batches import iter_chunk_slices
from pricetrail.llm.words import SPACE, strings_from_buffers, strings_to_buffers

_WORDS_PER_CALL = 2_000
_WORD_TERMINATORS = ".,;:!?\n"
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_TERMINATOR = bytes(chr(byte) in _WORD_TERMINATORS for byte in range(256))


class BatchEncoder:
    """A tokenizer that encodes whole texts, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        """Load a tokenizer from the contents of its JSON file."""
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_word_ends(self._tokenizer)

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's row slice, flattened token ids and per-text offsets. Null texts are treated as empty.

        All chunks share one word dictionary, while large temporary arrays are allocated one chunk at a time.
        """
        slices = list(iter_chunk_slices(texts))
        split_chunks = [self._cut(texts[rows]) for rows in slices]
        # Append an empty string so that Arrow builds a dictionary even if all texts are empty.
        all_segments = pa.chunked_array(
            [*(segments for segments, _ in split_chunks), [""]], pa.large_string()
        )
        words = all_segments.dictionary_encode().combine_chunks()
        # `tokenizers` caches words per tokenizer and thread, and frees them only on thread exit. Use a temporary
        # thread, since every task would otherwise leak its cache on the Python worker's long-lived thread.
        with ThreadPoolExecutor(max_workers=1) as pool:
            encoded_words, start = (
                pool.submit(self._encode_each, words.dictionary).result(),
                0,
            )
        for rows, (segments, text_offsets) in zip(slices, split_chunks):
            ids = encoded_words.take(words.indices[start : start + len(segments)])
            yield rows, ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]
            start += len(segments)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments, returning the segments and per-text offsets into them."""
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = (
            _flag_word_ends(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_buffers(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(ids)
        )


def _flag_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the positions where the byte-level regex always splits.

    These are spaces next to a visible ASCII character, and sentence punctuation or newlines after an ASCII letter.
    """
    padded = np.pad(data, (1, 2))
    is_letter, is_terminator = (
        np.frombuffer(padded.tobytes().translate(table), bool)
        for table in (_IS_LETTER, _IS_TERMINATOR)
    )
    is_visible = (padded > SPACE) & (padded < 127)
    return (padded[1:-1] == SPACE) & (is_visible[:-2] | is_visible[2:]) | is_letter[
        :-2
    ] & is_terminator[1:-1]


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Return whether splitting texts at `_flag_word_ends` positions leaves this tokenizer's ids unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not tokenizer.model.dropout
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            set(token.content) & {" ", *_WORD_TERMINATORS} for token in added_tokens
        )
    )
