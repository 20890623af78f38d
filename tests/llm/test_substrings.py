"""Test repeated span removal against a brute-force n-gram lookup, and the FM-index against naive search."""

from __future__ import annotations

import random
from importlib import resources
from itertools import groupby

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.fm_index import FmIndex
from pricetrail.llm.queries import repeated_span_removal
from pricetrail.llm.substrings import remove_repeated_spans
from pricetrail.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal

RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed"]
BOILERPLATE = generate_text(0, 20)
ROWS = [
    *(
        (i, f"{generate_text(i, i % 17)}\n{BOILERPLATE}\t {generate_text(-i, i % 5)}")
        for i in range(1, 120)
    ),
    (200, f"{generate_text(200, 13)} one"),
    (201, f"two {generate_text(200, 13)}"),
    (202, f"{generate_text(200, 12)} three"),
    (203, generate_text(200, 13).upper()),
    (204, f"{generate_text(204, 30)} {generate_text(204, 30)}"),
    *EDGE_CASE_ROWS,
]


def remove_duplicate_spans_brute_force(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row[0], row[1] or "") for row in rows if row[0] is not None
    ):
        for _, ngram in enumerate_ngrams(words_of(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text, *_ in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


def spaced(texts):
    return Words.split(pa.array([" ".join(text) for text in texts], pa.string()))


@settings(deadline=None, max_examples=200)
@given(
    indexed_texts=st.lists(
        st.text("abc", min_size=1, max_size=12), min_size=1, max_size=6
    ),
    query_texts=st.lists(st.text("abcd", max_size=12)),
)
def test_fm_index_finds_longest_matches_and_min_doc_ids(indexed_texts, query_texts):
    index = FmIndex.from_bytes(
        FmIndex.build(
            spaced(indexed_texts), np.arange(len(indexed_texts)) - 2, window=3
        ).to_bytes()
    )
    suffixes = [text[i:] for text in query_texts for i in range(len(text))]
    match_lengths = [
        max(n for n in range(len(suffix) + 1) if suffix[:n] in "|".join(indexed_texts))
        for suffix in suffixes
    ]
    starts = [i for i, length in enumerate(match_lengths) if length >= 3]
    min_doc_ids = [
        min(
            doc_id
            for doc_id, text in enumerate(indexed_texts, -2)
            if suffixes[i][:3] in text
        )
        for i in starts
    ]

    assert index.matching_statistics(spaced(query_texts))[0].tolist() == match_lengths
    assert [array.tolist() for array in index.window_owners(spaced(query_texts))] == [
        starts,
        min_doc_ids,
    ]


@pytest.mark.parametrize(
    ("session", "shard_passages"), [("spark", 20_000), ("scattered", 60)]
)
def test_handles_edge_cases_and_high_frequency_passage(
    request, session, shard_passages
):
    docs_df = with_clashing_columns(documents(request.getfixturevalue(session), ROWS))

    result = remove_repeated_spans(docs_df, shard_passages=shard_passages).toArrow()

    assert_rows_equal(
        result.select(RESULT_COLUMNS), remove_duplicate_spans_brute_force(ROWS, 13)
    )
    assert keeps_clashing_columns(result)


def test_removes_long_duplicate_span_and_keeps_unique_words(spark):
    book = generate_text(1, 150_000)

    result_df = remove_repeated_spans(
        documents(spark, [(1, book), (2, f"Preface {book} Afterword")])
    ).filter("doc_id = 2")

    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), [(2, "Preface Afterword", 150_002, 150_000)]
    )


def test_merges_overlapping_spans_with_two_word_vocabulary(spark):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(80)]

    result = remove_repeated_spans(
        documents(spark, rows), window=10, shard_passages=200
    ).toArrow()

    assert_rows_equal(
        result.select(RESULT_COLUMNS), remove_duplicate_spans_brute_force(rows, 10)
    )
    for row in result.to_pylist():
        removed_positions = {
            span["start"] + offset
            for span in row["removed"]
            for offset in range(span["length"])
        }
        words = words_of(rows[row["doc_id"]][1])
        assert row["text"].split() == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert len(row["removed"]) == sum(
            is_removed
            for is_removed, _ in groupby(i in removed_positions for i in range(60))
        )


def test_query_matches_reference_sql(spark, sample_dir):
    database = duckdb.connect()
    database.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    sql = (
        resources.files("pricetrail.llm") / "sql" / "repeated_span_removal.sql"
    ).read_text()

    assert_tables_equal(
        repeated_span_removal(spark, sample_dir).toArrow(),
        database.sql(sql).to_arrow_table(),
    )
