"""Test the language model: exact counts, normalised probabilities and held-out gains over the unigram baseline."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pricetrail.llm.lm_scoring import train_language_model
from pricetrail.llm.log_bilinear import LogBilinear
from pricetrail.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support.compare import to_sorted_rows


def tokenize(text):
    return [*words_of(ascii_lower(text)), None]


def compute_unigram_scores(train_rows, eval_rows):
    """Yield the document ID, token count, known token count and unigram score for each evaluation row."""
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, *_ in eval_rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 0.1) / smoothed_total) for count in freqs
        )


def assert_scores_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-9),
        )


def make_cyclic_tokens(seed):
    start = random.Random(seed).randrange(20)
    return [f"w{(start + step) % 20}" for step in range(100)]


def test_counts_are_exact_for_tokens_inside_and_outside_lexicon(scattered):
    eval_rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 50, "east")),
        (2, generate_text(2, 50)),
    ]
    model = train_language_model(
        documents(scattered, EDGE_CASE_ROWS), modelled_words=20, lexicon_words=50
    )

    result = to_sorted_rows(
        model.score(with_clashing_columns(documents(scattered, eval_rows)))
    )

    assert 0 < len(model.lexicon.words) <= 50 and all(
        -math.inf < row[4] < 0 for row in result
    )
    assert_scores_close(
        [row[:4] for row in result], compute_unigram_scores(EDGE_CASE_ROWS, eval_rows)
    )


def test_untrained_network_matches_unigram_baseline(spark, monkeypatch):
    monkeypatch.setattr("pricetrail.llm.lm_scoring._STRETCHES", (1,))
    train_df, eval_df = (
        documents(spark, [(seed, generate_text(seed, 300)) for seed in seeds])
        for seeds in ((1, 2), (2, 3))
    )

    result = (
        train_language_model(train_df, modelled_words=10, lexicon_words=30)
        .score(eval_df)
        .collect()
    )

    assert [row.score for row in result] == pytest.approx(
        [row.base_score for row in result], rel=1e-5
    )


def test_probabilities_sum_to_one_in_any_context():
    network = LogBilinear.untrained(1 / np.arange(1.0, 201), 200, 2, 8)
    rng = np.random.default_rng(0)
    for _ in range(30):
        contexts = rng.integers(0, 200, (2, 500))
        network.learn(contexts, contexts[0] // 2, rng)

    for context in ([[0], [1]], [[150], [7]]):
        probabilities = np.exp(
            network.log_probabilities(np.repeat(context, 200, axis=1), np.arange(200))
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_distributed_model_averaging_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr("pricetrail.llm.lm_scoring._MODELS_PER_TASK", 2)
    train_df = documents(
        spark,
        [
            (seed, " ".join([*make_cyclic_tokens(seed), f"end{seed}"]))
            for seed in range(1_500)
        ],
    )
    shuffled_tokens = random.Random(0).sample(make_cyclic_tokens(0), 100)

    model = train_language_model(train_df.repartition(5))

    ordered, shuffled = to_sorted_rows(
        model.score(
            documents(
                spark,
                [(1, " ".join(make_cyclic_tokens(0))), (2, " ".join(shuffled_tokens))],
            )
        )
    )
    assert (
        ordered[3] == pytest.approx(shuffled[3])
        and ordered[4] > ordered[3] / 3
        and shuffled[4] < shuffled[3]
    )


def test_model_trained_on_empty_corpus_returns_finite_score(spark):
    [row] = (
        train_language_model(documents(spark, []))
        .score(documents(spark, [(1, "two words")]))
        .collect()
    )

    assert row[:4] == (1, 3, 0, 0.0) and math.isfinite(row.score)


def test_language_model_scores_beat_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir)
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 10]

    result = language_model_scores(spark, sample_dir).collect()

    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result]
    assert_scores_close(actual, compute_unigram_scores(train_rows, rows))
    assert {row.train_tokens for row in result} == {
        sum(len(tokenize(row[1])) for row in train_rows)
    }
    assert np.mean([row.score > row.base_score for row in result if row.held_out]) > 0.9
