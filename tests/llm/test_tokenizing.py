"""Test batch encoding with a minimal synthetic tokenizer."""

from __future__ import annotations

import threading

import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from pricetrail.llm.tokenizing import BatchEncoder


def test_word_cache_thread_terminates_after_batch():
    threads = []

    class ThreadRecordingEncoder(BatchEncoder):
        def _encode_each(self, texts):
            threads.append(threading.current_thread())
            return super()._encode_each(texts)

    encoder = ThreadRecordingEncoder(
        Tokenizer(BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")])).to_str()
    )
    [(_, token_ids, offsets)] = encoder.encode(pa.array(["abb", None, "a"]))

    assert (token_ids.tolist(), offsets.tolist()) == ([2, 1, 0], [0, 2, 2, 3])
    assert threads and not any(thread.is_alive() for thread in threads)
