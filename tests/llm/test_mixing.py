"""Test source mixing: targets against a reference calculation, and sampled word counts against those targets."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from pricetrail.llm.mixing import SourceMixture, assign_round_robin_weights
from pricetrail.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support.compare import assert_rows_equal, to_sorted_rows

# One source is large enough to trigger refinement of its boundary bucket.
SOURCES = ["rare", "small", None] * 100 + ["hot"] * 8_700
SKEWED_ROWS = [
    (i, generate_text(i, 1 + i % 9), None, source) for i, source in enumerate(SOURCES)
]


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row[3]] += len(words_of(row[1]))
    return word_counts


def expected_targets(rows, budget=1.0):
    word_counts = count_words_by_source(rows)
    capped_targets = {}
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    while True:
        remaining, uncapped_sources = (
            budget * word_counts.total() - sum(capped_targets.values()),
            weights.keys() - capped_targets.keys(),
        )
        shares = {
            source: remaining
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        newly_capped = {
            source: 3 * word_counts[source]
            for source, share in shares.items()
            if share > 3 * word_counts[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_samples_are_within_half_a_document_of_target_and_nested_across_budgets(
    scattered,
):
    docs_df = documents(scattered, SKEWED_ROWS)
    budgets = (0.03, 1.0, 5.0)
    mixture = SourceMixture.plan(
        docs_df, assign_round_robin_weights(docs_df, (5, 2, 1)), budgets
    )
    previous_counts = Counter()

    for budget in budgets:
        sample = to_sorted_rows(mixture.take(docs_df, budget))

        assert count_words_by_source(sample) == pytest.approx(
            expected_targets(SKEWED_ROWS, budget), abs=4.5
        )
        assert previous_counts <= Counter(sample) and max(Counter(sample).values()) <= 3
        previous_counts = Counter(sample)


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    mixture = SourceMixture.plan(
        docs_df, assign_round_robin_weights(docs_df, (5, 2, 1))
    )
    targets = expected_targets(EDGE_CASE_ROWS)
    word_counts = count_words_by_source(EDGE_CASE_ROWS)

    allocations = mixture.ledger().collect()
    sample = mixture.take(docs_df.repartition(5)).toArrow()

    assert Counter(
        (row.doc_id, row.size, row.source_size, round(row.target, 6))
        for row in allocations
    ) == Counter(
        (doc_id, len(words_of(text)), word_counts[source], round(targets[source], 6))
        for doc_id, text, _, source in EDGE_CASE_ROWS
    )
    assert Counter(sample["doc_id"].to_pylist()) == Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )
    assert keeps_clashing_columns(sample)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(0, "", None, source) for source in (None, "😀", "￮", "a", "B", "a")]
    )

    assert_rows_equal(
        assign_round_robin_weights(docs_df, (5, 2, 1)),
        [("B", 5.0), ("a", 2.0), ("￮", 1.0), ("😀", 5.0), (None, 2.0)],
    )


def test_excludes_sources_without_weights(spark):
    docs_df = documents(
        spark, [(1, "a b", None, "listed"), (2, "c d", None, "unlisted")]
    )
    mixture = SourceMixture.plan(
        docs_df,
        spark.createDataFrame(
            [("listed", 1), ("absent", 9)], "source string, weight int"
        ),
    )

    assert_rows_equal(mixture.ledger().select("doc_id", "copies"), [(1, 2), (2, 0)])
    with pytest.raises(ValueError, match="planned"):
        mixture.ledger(0.5)


def test_source_mix_meets_targets_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    result = to_sorted_rows(source_mix(spark, sample_dir))
    targets = expected_targets(rows)
    word_counts = count_words_by_source(rows)
    sampled_words = Counter()
    max_doc_words = Counter()

    for (doc_id, text, _, source, *_), actual in zip(sorted(rows), result, strict=True):
        n_words = len(words_of(text))
        assert (
            actual[:4]
            == (doc_id, n_words, word_counts[source], pytest.approx(targets[source]))
            and actual[4] <= 3 * n_words
        )
        sampled_words[source] += actual[4]
        max_doc_words[source] = max(max_doc_words[source], n_words)

    assert all(
        abs(sampled_words[source] - target) <= max_doc_words[source] / 2
        for source, target in targets.items()
    )
