"""Test decontamination on synthetic benchmark items: retrieval against brute-force scoring, and injected leaks."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pytest

from pricetrail.llm.bm25 import BlockMaxIndex, build_bm25_postings
from pricetrail.llm.decontamination import (
    split_prompt_and_continuation,
    drop_contaminated,
    find_leaks,
)
from pricetrail.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    plain_words,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

ITEM_SCHEMA = "item_id long, question string, answer string"
BENCHMARK_ITEMS = [
    (
        item_id,
        generate_text(500 + item_id, 30, "south"),
        generate_text(600 + item_id, 20, "south"),
    )
    for item_id in range(40)
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (50, None, None),
    (51, "the of", ""),
    (52, "to the of and in is to in of the", None),
    (None, generate_text(700, 4, "east"), generate_text(701, 3, "east")),
]


def inside(passage, lead=100):
    return f"{generate_text(lead, lead, 'south')} {passage} {generate_text(-lead, 80, 'south')}"


def replace_every_seventh_word(text):
    return " ".join(
        "changed" if i % 7 == 6 else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("max_cursors", [10**6, 500])
def test_wand_search_matches_brute_force_bm25(monkeypatch, max_cursors):
    monkeypatch.setattr("pricetrail.llm.bm25._MAX_CURSORS", max_cursors)
    rng = np.random.default_rng(0)
    items, queries = (
        [(rng.zipf(1.3, size) % 80).tolist() for size in rng.integers(1, 40, n)]
        for n in (70, 90)
    )
    thresholds = rng.uniform(2, 9, len(items))
    mean_length = np.mean([len(item) for item in items])

    def compute_bm25(term, item):
        doc_freq = sum(term in other for other in items)
        term_freq = item.count(term)
        idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(item) / mean_length))
        )

    term, item, score, _ = build_bm25_postings(
        np.concatenate(items), np.array([len(item) for item in items])
    )
    query_term_pairs = np.array(
        [(query, term) for query, terms in enumerate(queries) for term in set(terms)]
    )

    query, item, score = BlockMaxIndex(term, item, score, thresholds, 80).search(
        *query_term_pairs.T
    )

    expected = {
        (query_idx, item_idx): total_score
        for query_idx, terms in enumerate(queries)
        for item_idx, words in enumerate(items)
        if (
            total_score := sum(
                compute_bm25(term, words) for term in set(terms) & set(words)
            )
        )
        >= thresholds[item_idx]
    }
    assert 100 < len(query) == len(expected) < 3_000
    assert dict(zip(zip(query.tolist(), item.tolist()), score)) == pytest.approx(
        expected
    )


def test_detects_13_gram_but_not_12_gram_overlap_at_every_offset(spark):
    words = " ".join(BENCHMARK_ITEMS[3][1:]).split()
    ngrams = [
        (length, words[offset % 38 :][:length], offset)
        for offset in range(100)
        for length in (12, 13)
    ]
    docs_df = documents(
        spark,
        [
            (length, inside(f"x {' '.join(ngram)} x", offset))
            for length, ngram, offset in ngrams
        ],
    )

    for row in find_leaks(
        docs_df, spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).collect():
        assert [(leak.item_id, leak.longest_run) for leak in row.leaks] == [(3, 13)] * (
            row.doc_id == 13
        )


@pytest.mark.parametrize("index_bytes", [1 << 20, 5_000])
def test_detects_injected_leaks_without_flagging_edge_case_rows(scattered, index_bytes):
    cases = {
        1: (inside(" ".join(BENCHMARK_ITEMS[0][1:]).upper().replace(" ", ",\n")), [0]),
        2: (inside(replace_every_seventh_word(" ".join(BENCHMARK_ITEMS[1][1:]))), [1]),
        3: (
            inside(BENCHMARK_ITEMS[2][1])
            + " "
            + inside(BENCHMARK_ITEMS[4][2], lead=30_000),
            [2, 4],
        ),
        4: (inside(" ".join(sorted(" ".join(BENCHMARK_ITEMS[5][1:]).split()))), []),
        5: (inside(replace_every_seventh_word(BENCHMARK_ITEMS[6][1])), []),
        6: (inside(EDGE_CASE_ITEMS[3][1]), [52]),
        7: (" ".join(EDGE_CASE_ITEMS[4][1:]), [None]),
    }
    rows = [*((doc_id, text) for doc_id, (text, _) in cases.items()), *EDGE_CASE_ROWS]
    items_df = scattered.createDataFrame(
        [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS], ITEM_SCHEMA
    )

    result = find_leaks(
        with_clashing_columns(documents(scattered, rows)),
        items_df,
        index_bytes=index_bytes,
    ).toArrow()

    leaks_by_doc = {
        row["doc_id"]: row["leaks"] for row in result.to_pylist() if row["leaks"]
    }
    assert {
        doc_id: [leak["item_id"] for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    } == {doc_id: item_ids for doc_id, (_, item_ids) in cases.items() if item_ids}
    assert [
        (leak["question_overlap"], leak["answer_overlap"]) for leak in leaks_by_doc[3]
    ] == [(1, 0), (0, 1)]
    assert len(result) == len(rows) and keeps_clashing_columns(result)


def test_detects_leaks_despite_unicode_variants_and_invalid_utf8(spark):
    item_text = " ".join(BENCHMARK_ITEMS[7][1:])
    cjk_text = "".join(map(chr, range(0x5000, 0x5028)))
    # Deliberately obfuscated or corrupted copies of the benchmark item.
    variants = [
        item_text.replace(" ", "\N{NO-BREAK SPACE}").encode(),
        item_text.replace(" ", "\N{RIGHT DOUBLE QUOTATION MARK}\N{EM DASH}").encode(),
        item_text.replace("o", "o\N{SOFT HYPHEN}")
        .replace("a", "\N{FULLWIDTH LATIN CAPITAL LETTER A}")
        .encode(),
        unicodedata.normalize("NFD", item_text).encode(),
        item_text.encode().replace(b" ", b"\xff"),
    ]
    rows = [
        *((7, variant) for variant in variants),
        (60, f"山川{cjk_text}。".encode()),
        (0, inside("clean").encode() + b"\xc3"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    items_df = spark.createDataFrame(
        [*BENCHMARK_ITEMS, (60, cjk_text[:25], cjk_text[25:])], ITEM_SCHEMA
    )

    leaks_df = find_leaks(
        docs_df, items_df.union(spark.sql("SELECT 61, string(X'FF'), NULL"))
    )

    assert_rows_equal(
        leaks_df.selectExpr("doc_id", "explode(leaks.item_id)"),
        [(7, 7)] * len(variants) + [(60, 60)],
    )


def test_drop_contaminated_preserves_columns_and_uncontaminated_rows(spark):
    docs_df = documents(
        spark, [(1, inside(BENCHMARK_ITEMS[0][1])), (2, inside("clean"))]
    ).withColumnRenamed("lang", "leaks")

    for items, expected in (
        (BENCHMARK_ITEMS, [(2,)]),
        ([], [(1,), (2,)]),
        (EDGE_CASE_ITEMS[1:3], [(1,), (2,)]),
    ):
        clean_df = drop_contaminated(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
        assert clean_df.columns == docs_df.columns
        assert_rows_equal(clean_df.select("doc_id"), expected)


def test_splits_text_into_prompt_and_continuation_halves(spark):
    items_df = spark.createDataFrame(
        [(1, "a b\nc"), (2, "a"), (3, ""), (4, None)], "item_id long, text string"
    )

    assert_rows_equal(
        split_prompt_and_continuation(items_df),
        [(1, "a b", "c"), (2, "a", ""), (3, "", ""), (4, None, None)],
    )


def test_benchmark_leaks_flags_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = plain_words(text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in read_sample_rows(sample_dir, "benchmark"))
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text, *_ in read_sample_rows(sample_dir)
    ]

    assert any(is_leak for _, is_leak in expected)
    assert_rows_equal(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )
