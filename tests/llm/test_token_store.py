"""Test that token store round trips exactly match the tokenizer's output."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetrail.llm.binary_files import publishing
from pricetrail.llm.perfect_hash import PerfectHash
from pricetrail.llm.queries import token_output
from pricetrail.llm.tables import default_tokenizer_path
from pricetrail.llm.token_store import TokenStore, read_token_store, write_token_store
from pricetrail.llm.tokenizing import BatchEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

FRAGMENTS = [
    *" \n\t\r.,!'",
    "  ",
    " ",
    " ",
    "\x1c",
    "'s",
    "'ll",
    "a",
    "The",
    "é",
    "7",
    "😀",
    "<|endoftext|>",
]
ROWS = [
    *((i * 7, generate_text(i, i % 30, "south")) for i in range(300)),
    *[(15, "a flood of copies")] * 150,
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def folder(scattered, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "store [1]"
    write_token_store(
        with_clashing_columns(documents(scattered, ROWS)),
        path,
        default_tokenizer_path(),
        keys_per_part=100,
    )
    return path


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders

    chunks = encoder.encode(pa.array(texts, pa.string()))

    encoded = [
        doc_tokens.tolist()
        for _, token_ids, offsets in chunks
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    assert encoded == [encode_with_eos(tokenizer, text)[:-1] for text in texts]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.stack(np.divmod(np.arange(n_keys) - 9, 3), axis=1)

    serialized = PerfectHash.build(keys).to_bytes()

    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert 8 * len(serialized) < 3.5 * n_keys + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([[1], [1]]))


def test_round_trip_preserves_rows_and_shard_token_order(scattered, tokenizer, folder):
    stored_rows = (
        read_token_store(scattered, TokenStore.open(folder)).orderBy("start").collect()
    )

    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert Counter(
        (row.doc_id, *doc_tokens) for row, doc_tokens in zip(stored_rows, token_ids)
    ) == Counter((row[0], *encode_with_eos(tokenizer, row[1])) for row in ROWS)
    keys = [(row.doc_id is not None, row.doc_id or 0, row.copy) for row in stored_rows]
    assert keys == sorted(set(keys))
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, token_ids))
    ).tolist()
    shards = [
        np.fromfile(file, "<u2") for file in sorted((folder / "tokens").iterdir())
    ]
    assert len(shards) > 1 and np.array_equal(
        np.concatenate(shards), np.concatenate(token_ids)
    )


def test_lookup_returns_documents_only_for_known_keys(spark, tokenizer, folder):
    store = TokenStore.open(folder)
    keys_df = spark.createDataFrame(
        [(doc_id, 0) for doc_id in range(16, 1_000)] + [(15, None)],
        "doc_id int, copy int",
    )

    assert store.get(70).tolist() == encode_with_eos(
        tokenizer, ROWS[10][1]
    ) and store.get(9_001).tolist() == [0]
    assert store.get(15, copy=149).tolist() == encode_with_eos(
        tokenizer, "a flood of copies"
    )
    assert_rows_equal(
        store.fetch(keys_df).select("doc_id"),
        [(doc_id,) for doc_id in range(21, 1_000, 7)],
    )
    with pytest.raises(KeyError):
        store.get(15, copy=150)


def test_large_eos_id_widens_token_dtype(spark, tokenizer, tmp_path):
    store = write_token_store(
        documents(spark, [(1, "wide")]),
        tmp_path / "store",
        default_tokenizer_path(),
        end_id=70_000,
    )

    assert store.get(1).tolist() == [*encode_with_eos(tokenizer, "wide")[:-1], 70_000]


def test_shard_of_empty_texts_contains_only_eos_tokens(spark, tmp_path):
    store = write_token_store(
        documents(spark, [(1, None), (2, "")]),
        tmp_path / "store",
        default_tokenizer_path(),
    )

    assert [store.get(doc_id).tolist() for doc_id in (1, 2)] == [[0], [0]]


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer, tmp_path):
    # "ok" with a synthetic invalid UTF-8 byte on each side.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'FF6F6BC3') AS text")

    store = write_token_store(docs_df, tmp_path / "store", default_tokenizer_path())

    assert store.get(1).tolist() == encode_with_eos(
        tokenizer, "\N{REPLACEMENT CHARACTER}ok\N{REPLACEMENT CHARACTER}"
    )


def test_write_rejects_existing_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), folder, default_tokenizer_path())


def test_failed_task_attempt_leaves_committed_file_intact(tmp_path):
    with publishing(f"file:{tmp_path}/shard.bin") as file:
        file.write(b"whole")

    with pytest.raises(OSError), publishing(f"{tmp_path}/shard.bin") as file:
        file.write(b"wh")
        raise OSError("executor lost")

    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "shard.bin": b"whole"
    }


def test_token_output_matches_tokenizer_on_sample_corpus(spark, tokenizer, sample_dir):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_sample_rows(sample_dir)):
        token_ids = np.array(encode_with_eos(tokenizer, text), "<u4")
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)

    assert_rows_equal(token_output(spark, sample_dir), expected)
